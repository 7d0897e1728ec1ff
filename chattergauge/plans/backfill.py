"""Backfill results from the topic's history without calling the sentiment scorer again."""

from __future__ import annotations

from pyspark.sql import SparkSession

from chattergauge.models.bundle import load_topic_model
from chattergauge.models.enrichment import RESULT_COLUMNS
from chattergauge.operators.messages import decode_records
from chattergauge.operators.scorer_log import with_logged_sentiment
from chattergauge.sinks.day_table import rebalance_by_day, write_by_day
from chattergauge.sources.schemas import MESSAGE_LOG, RECORD_KEY, SCORER_CALLS
from chattergauge.sources.tables import Table
from chattergauge.storage import replacing_entries

BACKFILLED_RESULTS = Table(
    "backfilled_results",
    {**MESSAGE_LOG.key_columns, **RESULT_COLUMNS, "sentiment_status": "string"},
    RECORD_KEY,
)


def backfill_results(
    spark: SparkSession,
    model_path: str,
    records_path: str,
    calls_path: str,
    output_path: str,
) -> None:
    """Write a result for every record to `output_path`, partitioned by UTC day.

    Partitions for the days in `records_path` are fully overwritten. All others are left unchanged.
    """
    messages = decode_records(MESSAGE_LOG.read_spread(spark, records_path))
    results = with_logged_sentiment(
        load_topic_model(spark, model_path).annotate(messages),
        SCORER_CALLS.read_spread(spark, calls_path),
    ).select(*BACKFILLED_RESULTS.columns)
    with replacing_entries(spark, output_path) as staging_path:
        write_by_day(
            rebalance_by_day(results, "event_time"), "event_time", staging_path
        )
