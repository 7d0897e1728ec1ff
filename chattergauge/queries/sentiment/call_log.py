"""Reports and repair jobs based on the remote scorer's call log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chattergauge.operators import scorer_log
from chattergauge.plans.repair import SentimentStore
from chattergauge.queries.inputs import Inputs
from chattergauge.reports import scorer
from chattergauge.sources.schemas import MESSAGE_LOG, RECORD_KEY, SCORER_CALLS
from chattergauge.storage import create_scratch_folder
from chattergauge.streaming.replies import ReplyMatcher
from chattergauge.streaming.runner import StreamRun


def sentiment_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome, sentiment and latency of each scorer call."""
    replies = scorer_log.parse_distinct_replies(Inputs(spark, data_dir).calls())
    return replies.select(
        "call_id",
        *RECORD_KEY,
        "called_at",
        "outcome",
        *scorer_log.SENTIMENT_COLUMNS,
        "latency_ms",
    )


def scorer_failure_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each failed call with the error reported by the scorer."""
    return scorer_log.get_failed_calls(Inputs(spark, data_dir).calls())


def sentiment_reply_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cache sentiment results by request text to avoid rescoring duplicate messages."""
    inputs = Inputs(spark, data_dir)
    cache_path = create_scratch_folder(spark, "reply-cache")
    cache = scorer_log.reply_cache(inputs.messages(), inputs.calls())
    cache.write.parquet(cache_path, mode="append")
    return spark.read.schema(cache.schema).parquet(cache_path)


def sentiment_retry_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages that have not yet been scored successfully."""
    inputs = Inputs(spark, data_dir)
    return scorer_log.build_retry_queue(inputs.messages(), inputs.calls())


def sentiment_retry_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine whether each unscored text can reuse a logged result or needs a new call."""
    inputs = Inputs(spark, data_dir)
    return scorer_log.build_retry_plan(inputs.messages(), inputs.calls())


def sentiment_repair_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each record's first sentiment result, then repair failed results from later calls."""
    inputs = Inputs(spark, data_dir)
    store = SentimentStore(spark, create_scratch_folder(spark, "verdicts"))
    store.update(inputs.read(MESSAGE_LOG), scorer_log.parse_replies(inputs.calls()))
    return store.read()


def stream_reply_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each streamed record to the sentiment result received within ten minutes, if any."""
    inputs = Inputs(spark, data_dir)
    folder = create_scratch_folder(spark, "reply-match")
    matcher = ReplyMatcher(spark, folder)
    records, calls = map(inputs.stream, (MESSAGE_LOG, SCORER_CALLS))
    matcher.follow(records, calls, StreamRun(f"{folder}/progress")).awaitTermination()
    return matcher.read()


def scorer_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the scorer's hourly call volume, failures and exact latency percentiles."""
    return scorer.compute_hourly_health(
        scorer_log.parse_distinct_replies(Inputs(spark, data_dir).calls())
    )


def scorer_latency_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the scorer's median and tail latency per day and outcome."""
    return scorer.estimate_daily_latency(
        scorer_log.parse_distinct_replies(Inputs(spark, data_dir).calls())
    )


def scorer_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare lexicon and remote scorer labels to evaluate the lexicon as a fallback."""
    inputs = Inputs(spark, data_dir)
    remote_sentiments = scorer_log.get_latest_sentiments(inputs.calls())
    return scorer.compute_label_agreement(inputs.scored_messages(), remote_sentiments)
