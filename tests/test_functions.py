"""Unit tests for column expressions on individual values. The malformed inputs are synthetic."""

import json
from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import col, struct, unix_seconds, when

from chattergauge.functions import numbers, sentiment, strict_json, tags, text, times
from chattergauge.session import temporary_settings


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def evaluate(spark, request):
    def evaluate_expression(expression, values, data_type="string"):
        df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
        return [row[0] for row in df.select(expression(col("value"))).collect()]

    with temporary_settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield evaluate_expression


@pytest.fixture
def check(evaluate):
    def check_cases(expression, cases, data_type="string"):
        assert (
            dict(zip(cases, evaluate(expression, cases, data_type), strict=True))
            == cases
        )

    return check_cases


def test_tokens_are_lowercase_ascii_words(check):
    cases = {
        "[YTB a] Didn't café_x £4.5m 情感": [
            "ytb",
            "a",
            "didn",
            "t",
            "caf",
            "_x",
            "4",
            "5m",
        ],
        "\u212aELVIN İzmir": ["kelvin", "i", "zmir"],
        " ": [],
        None: [],
    }
    check(text.tokens, cases)


def test_invalid_bytes_become_replacement_characters(check):
    cases = {b"ok \xff\xc3": "ok \ufffd\ufffd", "é".encode(): "é", None: None}
    check(text.from_utf8, cases, "binary")


def test_non_breaking_spaces_are_not_blank(check):
    blank = dict.fromkeys([None, "", "\t\n", "\x1c", "\u2003\u2028"], True)
    check(
        text.is_blank,
        blank | dict.fromkeys(["\u00a0", "\u2007", "\x01", " a\n"], False),
    )


def test_parse_tag_extracts_only_complete_leading_tag(check):
    cases = {
        "[NEWS a b] [YTB c] x\ny": ("NEWS", "a b", "[YTB c] x\ny"),
        "[YTB 😀] ": ("YTB", "😀", ""),
        " [YTB a] x": (None, None, " [YTB a] x"),
        "[YTB a]x": (None, None, "[YTB a]x"),
        None: (None, None, None),
    }
    check(lambda value: struct(*tags.parse_tag(value).values()), cases)


def test_snippet_is_trimmed_then_truncated_by_code_points(check):
    cases = {"\x01 " + "😀" * 600: "😀" * 512, "\x01": "", "\u2003": None}
    check(sentiment.request_snippet, cases)


def test_payload_is_compact_json_with_lowercase_escapes(check):
    snippets = [f"a{chr(code)}\\u001F" for code in [*range(0x80), 0x2028, 0x1F600]]
    cases = {
        snippet: json.dumps(
            {"inputs": snippet}, ensure_ascii=False, separators=(",", ":")
        )
        for snippet in snippets
    }
    check(sentiment.request_payload, cases | {None: None})


def test_extracts_first_candidate_or_null_for_malformed_response(check):
    cases = {
        '[[{"label":"P","score":0.1},{"label":"N","score":0.9}]]': ("P", 0.1),
        '[{"label":"N","score":1}]': ("N", 1.0),
        '[{"label":5,"score":"0.7"}]': ("neutral", 0.0),
        '[{"label":true,"score":true}]': ("neutral", 0.0),
        '{"label":"P","score":0.5}': None,
        "[[]]": None,
        "oops": None,
        '[{"label":"negative","score":0.9}]],"x":[1': None,
        '[{"label":"negative","score":0.9},{"x":1,"x":2}]': ("negative", 0.9),
        '[[{"label":"P","label":"N","score":"1"}],3]': ("N", 0.0),
        '[{"x":1,"x":2}] and more': None,
        '["{}",{"x":1,"x":2}]': None,
    }

    def parse_sentiment(body):
        candidate = sentiment.extract_first_candidate(
            body, strict_json.parse_document(body)
        )
        return when(
            candidate.isNotNull(),
            struct(*sentiment.extract_sentiment(candidate).values()),
        )

    check(parse_sentiment, cases)


def test_strict_json_validates_entire_document(check):
    invalid = [
        '{"a":[1]} x',
        '{"a":[1]}}',
        '{"a":[1]},{}',
        '{"a":[1],"b":',
        "{'a':[1]}",
    ]
    invalid += ['{"b":NaN,"a":[1]}', '{"b":tru,"a":[1]}', '{"b":"\n","a":[1]}', ""]
    invalid += [
        '{"a":[1]}],"x":[1',
        '{}],"values":[{},{"a":[1]}',
        '{"a":[1]},{}]}',
        None,
    ]
    valid = {' {"a":[1]}\n': [1], '{"b":1,"b":2,"a":[]}': [], '{"a":[1,{}]}': [1, None]}
    cases = dict.fromkeys(invalid) | valid
    check(lambda value: strict_json.parse_field(value, "a", "array<int>"), cases)
    non_objects = dict.fromkeys(["null", '"x"', "1.5", "[]"], True)
    check(strict_json.is_valid, {body: body in valid for body in cases} | non_objects)


def test_utc_day_handles_midnight_and_pre_epoch_timestamps(check):
    cases = {
        datetime(2025, 3, 1, 23, 59, 59, 999999, UTC): date(2025, 3, 1),
        datetime(2025, 3, 2, tzinfo=UTC): date(2025, 3, 2),
        datetime(1969, 12, 31, 23, 59, 59, 500000, UTC): date(1969, 12, 31),
    }
    check(times.utc_day, cases, "timestamp")


def test_only_valid_utc_timestamps_are_parsed(check):
    invalid = [
        "2025-02-30T00:00:00Z",
        "2025-03-01T24:00:00Z",
        "2025-03-01T00:00:00+01:00",
        "today",
    ]
    cases = {"1970-01-02T00:00:01Z": 86401} | dict.fromkeys(invalid)
    check(lambda value: unix_seconds(times.parse_utc_instant(value)), cases)


def test_sortable_ratio_preserves_order_beyond_double_precision(evaluate):
    base = 10**11
    assert (base + 1) / base == (base + 2) / (base + 1)
    larger, smaller = evaluate(
        lambda n: numbers.sortable_ratio(n + 1, n), [base, base + 1], "long"
    )
    assert larger > smaller
