"""Parse the remote sentiment scorer's call log and derive each message's sentiment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    count_if,
    lit,
    struct,
    substring,
    when,
)

from chattergauge.functions.numbers import null_to_zero
from chattergauge.functions.planning import prevent_inlining, force_shuffle_join
from chattergauge.functions.sentiment import (
    BAD_BODY,
    BLANK,
    FAILED,
    HTTP_ERROR,
    NEUTRAL,
    OK,
    UNSCORED,
    extract_first_candidate,
    is_success,
    request_snippet,
    extract_sentiment,
)
from chattergauge.functions.strict_json import is_valid, parse_document, extract_string
from chattergauge.functions.text import digest, is_blank
from chattergauge.operators.groups import (
    latest_per_group,
    salted_join,
    with_group_totals,
)
from chattergauge.sources.schemas import RECORD_KEY
from chattergauge.storage import materialize

CALL_ORDER = ("called_at", "call_id")
SENTIMENT_COLUMNS = ("sentiment_label", "sentiment_score")
# Maximum number of code points of a failed call's response body to include in `detail`.
MAX_DETAIL_LENGTH = 120


def is_ok() -> Column:
    return col("outcome") == OK


def with_parsed_reply(
    df: DataFrame, http_status: Column, body: Column, elapsed_ns: Column
) -> DataFrame:
    """Add the `outcome`, sentiment and `latency_ms` columns for each call.

    Failed calls default to neutral with score 0, so only `outcome` distinguishes them from
    genuinely neutral results.
    """
    is_http_success = is_success(http_status)
    success_body = when(is_http_success, body)
    candidate = col("candidate")
    outcome = (
        when(~is_http_success, HTTP_ERROR)
        .when(candidate.isNull(), BAD_BODY)
        .otherwise(OK)
    )
    latency_ms = call_function("div", elapsed_ns, lit(1_000_000))
    return (
        df.withColumn("document", prevent_inlining(parse_document(success_body)))
        .withColumn(
            "candidate",
            prevent_inlining(extract_first_candidate(success_body, col("document"))),
        )
        .withColumns(
            {
                "outcome": outcome,
                **extract_sentiment(candidate),
                "latency_ms": latency_ms,
            }
        )
        .drop("document", "candidate")
    )


def parse_replies(calls: DataFrame) -> DataFrame:
    """Parse the reply of each logged call, without deduplicating."""
    replies = with_parsed_reply(
        calls, col("http_status"), col("body"), col("elapsed_ns")
    )
    return replies.drop("body", "elapsed_ns")


def parse_distinct_replies(calls: DataFrame) -> DataFrame:
    """Parse replies and deduplicate by `call_id` so that each call is counted once."""
    return parse_replies(calls).dropDuplicates(["call_id"])


def explain_failures(replies: DataFrame) -> DataFrame:
    """Return failed calls with a `reason` and the scorer's error or truncated body as `detail`."""
    status = col("http_status")
    error = extract_string("body", "error")
    reason = (
        when(status.isNull(), "no_answer")
        .when(~is_success(status), "refused")
        .when(~is_valid("body"), "malformed")
        .when(error.isNotNull(), "logic_error")
        .otherwise("unknown_payload")
    )
    truncated_body = substring("body", 1, MAX_DETAIL_LENGTH)
    detail = when(col("reason") == "logic_error", error).otherwise(truncated_body)
    return (
        replies.filter(~is_ok())
        .withColumn("reason", reason)
        .withColumn("detail", detail)
    )


def get_failed_calls(calls: DataFrame) -> DataFrame:
    """Return failed calls and their failure reasons, deduplicated by `call_id`."""
    replies = with_parsed_reply(
        calls, col("http_status"), col("body"), col("elapsed_ns")
    )
    columns = ("call_id", *RECORD_KEY, "called_at", "http_status", "reason", "detail")
    return explain_failures(replies).select(*columns).dropDuplicates(["call_id"])


def get_latest_sentiments(calls: DataFrame) -> DataFrame:
    """Return the sentiment from the latest successful call for each record that has one."""
    successes = parse_replies(calls).filter(is_ok())
    return force_shuffle_join(
        latest_per_group(successes, RECORD_KEY, CALL_ORDER, SENTIMENT_COLUMNS)
    )


def _latest_ok_call() -> Column:
    return F.max(when(is_ok(), struct(*CALL_ORDER, *SENTIMENT_COLUMNS)))


def with_logged_sentiment(messages: DataFrame, calls: DataFrame) -> DataFrame:
    """Add each message's latest logged sentiment. `sentiment_status` identifies default values."""
    call_summary = (
        parse_replies(calls)
        .groupBy(*RECORD_KEY)
        .agg(_latest_ok_call().alias("verdict"), count("*").alias("logged_calls"))
    )
    status = (
        when(is_blank("text"), BLANK)
        .when(col("verdict").isNotNull(), OK)
        .when(col("logged_calls") > 0, FAILED)
        .otherwise(UNSCORED)
    )
    sentiment = when(col("sentiment_status") == OK, col("verdict"))
    return (
        messages.join(force_shuffle_join(call_summary), list(RECORD_KEY), "left")
        .withColumn("sentiment_status", status)
        .withColumn(
            "sentiment_label", coalesce(sentiment["sentiment_label"], lit(NEUTRAL))
        )
        .withColumn("sentiment_score", coalesce(sentiment["sentiment_score"], lit(0.0)))
        .drop("verdict", "logged_calls")
    )


def _requests(messages: DataFrame) -> DataFrame:
    non_blank = messages.filter(~is_blank("text"))
    return non_blank.select(
        *RECORD_KEY, "event_time", request_snippet("text").alias("snippet")
    )


def build_retry_queue(messages: DataFrame, calls: DataFrame) -> DataFrame:
    """Return non-blank messages that have no successful call, with their last attempt's outcome."""
    attempts = latest_per_group(
        parse_distinct_replies(calls),
        RECORD_KEY,
        CALL_ORDER,
        ["outcome", "http_status"],
        totals=[count("*").alias("attempts"), count_if(is_ok()).alias("verdicts")],
    )
    return (
        _requests(messages)
        .join(force_shuffle_join(attempts), list(RECORD_KEY), "left")
        .filter(null_to_zero("verdicts") == 0)
        .select(
            *RECORD_KEY,
            null_to_zero("attempts").alias("attempts"),
            col("called_at").alias("last_called_at"),
            col("outcome").alias("last_outcome"),
            col("http_status").alias("last_status"),
            "snippet",
        )
    )


def get_snippet_sentiments(messages: DataFrame, calls: DataFrame) -> DataFrame:
    """Return the latest sentiment for each distinct, successfully scored request `snippet`."""
    scored = _requests(messages).join(get_latest_sentiments(calls), list(RECORD_KEY))
    return latest_per_group(scored, ["snippet"], CALL_ORDER, SENTIMENT_COLUMNS).select(
        "snippet", *SENTIMENT_COLUMNS
    )


def build_retry_plan(messages: DataFrame, calls: DataFrame) -> DataFrame:
    """Group the retry queue by `snippet` so that each snippet needs at most one call.

    `waiting` counts the unscored records. If another record with the same snippet has been scored,
    `action` is 'reuse' (use its latest sentiment). Otherwise it is 'call' (call the scorer).
    """
    is_pending = col("call_id").isNull()
    sentiment = F.max(when(~is_pending, struct(*CALL_ORDER, *SENTIMENT_COLUMNS)))
    return (
        _requests(messages)
        .join(get_latest_sentiments(calls), list(RECORD_KEY), "left")
        .groupBy("snippet")
        .agg(
            count_if(is_pending).alias("waiting"),
            F.min(when(is_pending, col("event_time"))).alias("waiting_since"),
            when(sentiment.isNull(), "call").otherwise("reuse").alias("action"),
            *(sentiment[name].alias(name) for name in SENTIMENT_COLUMNS),
        )
        .filter(col("waiting") > 0)
    )


def reply_cache(messages: DataFrame, calls: DataFrame) -> DataFrame:
    """Return each distinct `snippet` with its sentiment and the number of calls caching would save.

    A call is avoidable if it was made after the first successful call for the same snippet.
    """
    requests = _requests(messages).withColumn("snippet_key", digest("snippet"))
    parsed = materialize(
        parse_distinct_replies(calls).drop("http_status", "latency_ms")
    )
    request_keys = requests.select(*RECORD_KEY, "snippet_key")
    replies = materialize(
        salted_join(parsed, request_keys, RECORD_KEY, ["call_id"]).drop(*RECORD_KEY)
    )
    call_order = struct(*CALL_ORDER)
    first_ok = (F.min(when(is_ok(), call_order)), F.min)
    call_stats = (
        with_group_totals(replies, "snippet_key", "call_id", first_ok=first_ok)
        .groupBy("snippet_key")
        .agg(
            count("*").alias("calls"),
            _latest_ok_call().alias("verdict"),
            count_if(call_order > col("first_ok")).alias("avoidable_calls"),
        )
    )
    return (
        requests.groupBy("snippet_key", "snippet")
        .agg(count("*").alias("records"))
        .join(call_stats, "snippet_key", "left")
        .select(
            "snippet",
            "records",
            null_to_zero("calls").alias("calls"),
            *(f"verdict.{name}" for name in SENTIMENT_COLUMNS),
            null_to_zero("avoidable_calls").alias("avoidable_calls"),
        )
    )
