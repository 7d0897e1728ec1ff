"""Tests for secret candidate detection and the random forest classifier. All credentials are fake."""

import hashlib
import random
import string

import pytest

from chattergauge.llm.secret_scan import (
    CONTEXT_CHARS,
    SecretForest,
    find_candidates,
    fit_secret_forest,
    scan_secrets,
)
from tests.llm.samples import LONG_TEXT, EDGE_CASE_ROWS, documents, prose

SCHEMA = "path string, before string, value string, after string, is_secret boolean"


def generate_findings(seed, count):
    """Yield five kinds of finding so word, transition, dictionary and path features all matter."""
    rng = random.Random(seed)
    for n in range(count):
        size = rng.randrange(18, 41)
        hex_value = "".join(rng.choices("0123456789abcdef", k=size))
        key = "".join(rng.choices(string.ascii_letters + string.digits, k=size))
        joined_words = "".join(prose((seed, n), 7, vocabulary=60).split())[:size]
        path, prefix, value, is_secret = [
            ("src/app.py", "token = ", hex_value, True),
            ("src/app.py", "commit ", hex_value, False),
            ("tests/fixtures.py", "token = ", hex_value, False),
            ("src/app.py", "", key, True),
            ("src/app.py", "", joined_words, False),
        ][n % 5]
        before, after = (prose((side, seed, n), 4, vocabulary=60) for side in "ab")
        yield path, f"{before} {prefix}", value, f" {after}", is_secret


@pytest.fixture(scope="module")
def forest(spark):
    invalid_rows = [(None, None, None, None, True), ("a", "b", "c", "d", None)]
    return fit_secret_forest(
        spark.createDataFrame([*generate_findings(1, 600), *invalid_rows], SCHEMA)
    )


def test_forest_classifies_held_out_findings(spark, forest, capsys):
    held_out = list(generate_findings(2, 200))
    rows = [
        (n, "".join(finding[1:4]), finding[0]) for n, finding in enumerate(held_out)
    ]
    secrets = scan_secrets(
        documents(spark, rows + EDGE_CASE_ROWS), forest, path="source"
    )
    actual = {
        (row.doc_id, row.start, row.end, row.fingerprint) for row in secrets.collect()
    }
    expected = {
        (
            n,
            len(before),
            len(before + value),
            hashlib.sha256(value.encode()).hexdigest(),
        )
        for n, (_, before, value, _, is_secret) in enumerate(held_out)
        if is_secret
    }
    assert len(actual ^ expected) <= 2
    secrets.explain()
    assert "Python" not in capsys.readouterr().out


def test_untrained_forest_reports_every_candidate_with_offsets(spark):
    key, password = "Zk3" * 7, "hunter2!é"
    text = f'😀 {key}\n{LONG_TEXT} my_very_long_password_name = "{password}" pin=1234 {key}'
    docs = documents(
        spark, [(1, text), (1, text), (None, key), (2, None), (3, "9" * 100_000)]
    )
    rows = scan_secrets(
        docs, fit_secret_forest(spark.createDataFrame([], SCHEMA))
    ).collect()
    spans = sorted((row.start, row.end) for row in rows if row.doc_id == 1)
    assert [text[a:b] for a, b in spans] == [
        key,
        "my_very_long_password_name",
        password,
        key,
    ]
    assert {row.doc_id: row.end for row in rows if row.doc_id != 1} == {
        None: 21,
        3: 100_000,
    }


def test_context_is_surrounding_text_including_other_candidates(spark):
    text = (
        f"😀 GITHUB_ACCESS_TOKEN={'9f' * 20} {prose('gap', 20)} pwd{'=12345678' * 20} é"
    )
    rows = find_candidates(documents(spark, [(1, text), (1, text)])).collect()
    assert len(rows) == 22
    for row in rows:
        assert row.before == text[: row.start][-CONTEXT_CHARS:]
        assert row.after == text[row.end :][:CONTEXT_CHARS]


def test_short_values_assigned_to_credential_keys_are_candidates(spark):
    text = 'password=hunter2 port=5432 {"DB_PASS_1": "x7!"} pwd = a'
    rows = find_candidates(documents(spark, [(1, text)])).orderBy("start").collect()
    assert [text[row.start : row.end] for row in rows] == ["hunter2", "x7!", "a"]


def test_dictionary_coverage_counts_overlapping_words_once(spark):
    stub_forest = SecretForest(("word", "order", "not"), ("features.coverage",))
    finding = spark.createDataFrame([(None, None, "Worder_xyz", None, None)], SCHEMA)
    assert stub_forest.judge(finding).first().probability == 0.6


def test_empty_table(spark, forest):
    assert scan_secrets(documents(spark, []), forest).collect() == []
