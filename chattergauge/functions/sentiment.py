"""Sentiment labels and the remote scorer's request and response formats."""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    from_json,
    get,
    lit,
    replace,
    struct,
    substring,
    to_json,
    try_divide,
    when,
)

from chattergauge.functions.strict_json import is_valid, extract_value
from chattergauge.functions.text import is_blank, strip_edges

POSITIVE = "positive"
NEGATIVE = "negative"
NEUTRAL = "neutral"
LABELS = (POSITIVE, NEGATIVE, NEUTRAL)

# Scoring statuses: the outcome of a call, or the reason no call was made.
OK = "ok"
HTTP_ERROR = "http_error"
BAD_BODY = "bad_body"
BLANK = "blank"
UNSCORED = "unscored"
FAILED = "failed"

# Maximum input length of the remote model, in code points.
SCORER_INPUT_LENGTH = 512


def prepare_scorer_input(text: Column | str) -> Column:
    """Trim the text and truncate it to the sentiment model's maximum input length."""
    return substring(strip_edges(text), 1, SCORER_INPUT_LENGTH)


def request_snippet(text: Column | str) -> Column:
    """Return the text to send to the remote scorer, or null if it is blank and needs no call."""
    return when(~is_blank(text), prepare_scorer_input(text))


def request_payload(snippet: Column) -> Column:
    """Build the request body `{"inputs":"..."}`, or return null if the snippet is null.

    Unlike `to_json`, the request format escapes control characters in lower-case hexadecimal, so
    the rare snippets that contain one are escaped character by character.
    """

    def escape(text: Column, character: str) -> Column:
        return replace(text, lit(character), lit(json.dumps(character)[1:-1]))

    escaped = reduce(escape, ["\\", '"', *map(chr, range(0x20))], snippet)
    return when(
        snippet.rlike(r"[\x00-\x07\x0b\x0e-\x1f]"),
        concat(lit('{"inputs":"'), escaped, lit('"}')),
    ).when(snippet.isNotNull(), to_json(struct(snippet.alias("inputs"))))


def is_success(http_status: Column) -> Column:
    return coalesce(http_status.between(200, 299), lit(False))


def extract_first_candidate(body: Column, document: Column) -> Column:
    """Return the first object in `[[{...}]]` or `[{...}]`, even if a later one scores higher.

    `document` is the parsed `body`. Duplicate keys make it null, so `from_json` is the fallback.
    """

    def parse_first_element(text: Column) -> Column:
        return get(from_json(text, "array<string>"), 0)

    schema = "struct<label:variant,score:variant>"
    candidate_json = when(body.rlike(r"\A\s*\[\s*\{"), parse_first_element(body)).when(
        body.rlike(r"\A\s*\[\s*\[\s*\{"), parse_first_element(parse_first_element(body))
    )
    return coalesce(
        extract_value(document, "$[0][0]", schema),
        extract_value(document, "$[0]", schema),
        when(document.isNull() & is_valid(body), from_json(candidate_json, schema)),
    )


def extract_sentiment(candidate: Column) -> dict[str, Column]:
    """Extract `sentiment_label` and `sentiment_score`, using neutral and 0 if missing or mistyped."""
    # Strings are the only JSON values that can be cast to binary.
    label, quoted_score = (
        candidate[field].try_cast("binary") for field in ("label", "score")
    )
    score = when(
        quoted_score.isNull(), candidate["score"].cast("string").try_cast("double")
    )
    return {
        "sentiment_label": coalesce(label.cast("string"), lit(NEUTRAL)),
        "sentiment_score": coalesce(score, lit(0.0)),
    }


def label_counts(*labels: str) -> list[Column]:
    """Build a row count aggregate for each given `sentiment_label`, aliased to that label."""
    return [count_if(col("sentiment_label") == label).alias(label) for label in labels]


def net_sentiment(total: Column | str) -> Column:
    """Return `(positive - negative) / total`, or null if `total` is 0."""
    return try_divide(col("positive") - col("negative"), total)
