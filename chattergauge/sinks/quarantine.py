"""Quarantine table for rejected provider responses, including their raw bodies."""

from __future__ import annotations

from pyspark.sql import SparkSession

from chattergauge.sinks.day_table import DayPartitionedTable
from chattergauge.sources.tables import Table

REJECTED_RESPONSES = Table(
    "rejected_responses",
    {
        "source": "string",
        "response_id": "bigint",
        "feed": "string",
        "keyword": "string",
        "polled_at": "timestamp",
        "http_status": "int",
        "reason": "string",
        "message": "string",
        "body": "string",
    },
    ("source", "response_id"),
)


def quarantine_table(spark: SparkSession, root: str) -> DayPartitionedTable:
    return DayPartitionedTable(spark, root, REJECTED_RESPONSES, "polled_at")
