"""Streaming dashboard queries. Each consumes the whole topic and returns the final table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chattergauge.queries.inputs import Inputs
from chattergauge.storage import create_scratch_folder
from chattergauge.streaming import monitors
from chattergauge.streaming.runner import StreamRun


def _run_monitor(
    monitor_cls: type[monitors.SentimentMonitor], inputs: Inputs
) -> DataFrame:
    folder = create_scratch_folder(inputs.spark, "monitor")
    monitor = monitor_cls(inputs.spark, f"{folder}/table")
    run = StreamRun(f"{folder}/progress")
    monitor.follow(inputs.message_stream(), inputs.lexicon(), run).awaitTermination()
    return monitor.read()


def stream_keyword_scoreboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running sentiment totals and the latest message for each keyword."""
    return _run_monitor(monitors.KeywordScoreboard, Inputs(spark, data_dir))


def stream_sentiment_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each keyword's sentiment distribution in 1-hour windows sliding every 15 minutes."""
    return _run_monitor(monitors.SentimentWindows, Inputs(spark, data_dir))


def stream_mention_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of mentions per keyword and report their length and negative sentiment."""
    return _run_monitor(monitors.MentionBursts, Inputs(spark, data_dir))


def stream_trending_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent extracted keywords per hour."""
    inputs = Inputs(spark, data_dir)
    folder = create_scratch_folder(spark, "trending")
    monitor = monitors.TrendingKeywords(spark, folder)
    run = StreamRun(f"{folder}/progress")
    monitor.follow(
        inputs.message_stream(), inputs.term_weights(), run
    ).awaitTermination()
    return monitor.read()
