"""Publish messages, keyed by keyword, to a topic folder and from there to Kafka.

Ingestion jobs always publish to a folder, where duplicates can be detected. The processing job can
read that folder directly, or `relay_to_kafka` can forward its records to a broker.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, struct, unix_micros

from chattergauge.functions.tags import add_tag
from chattergauge.operators.responses import RESPONSE_ITEM_KEY
from chattergauge.sinks.day_table import DayPartitionedTable
from chattergauge.sources.kafka import MESSAGE_TOPIC, TIME_HEADER
from chattergauge.sources.schemas import PUBLISHED_RECORDS


def topic_table(spark: SparkSession, root: str) -> DayPartitionedTable:
    return DayPartitionedTable(spark, root, PUBLISHED_RECORDS, "record_time")


def to_records(
    posts_df: DataFrame,
    origin: str,
    id_cols: tuple[str, str],
    text: Column,
    record_time: Column,
) -> DataFrame:
    """Convert posts with a `keyword` to topic records identified by `origin` and `id_cols`."""
    origin_id, item_id = (col(name).cast("bigint") for name in id_cols)
    video_id = (
        col("video_id") if "video_id" in posts_df.columns else lit(None).cast("string")
    )
    return posts_df.select(
        lit(origin).alias("origin"),
        origin_id.alias("origin_id"),
        item_id.alias("item_id"),
        video_id.alias("video_id"),
        lit(MESSAGE_TOPIC).alias("topic"),
        col("keyword").cast("binary").alias("record_key"),
        text.cast("binary").alias("record_value"),
        record_time.alias("record_time"),
    )


def items_to_records(items_df: DataFrame, platform: str) -> DataFrame:
    """Convert polled articles or comments to topic records timestamped with their poll time."""
    text = add_tag(platform, "feed", "text")
    return to_records(items_df, platform, RESPONSE_ITEM_KEY, text, col("polled_at"))


def response_origin() -> list[Column]:
    """Return a polled record's origin columns, aliased to the response column names."""
    return [
        col("origin").alias("platform"),
        col("origin_id").alias("response_id"),
        col("item_id").cast("int").alias("item_pos"),
    ]


def as_kafka_rows(records_df: DataFrame) -> DataFrame:
    """Convert published records to the Kafka sink schema, with origin and timestamp headers."""
    header_values = {name: col(name) for name in PUBLISHED_RECORDS.key}
    header_values[TIME_HEADER] = unix_micros("record_time")
    headers = [
        struct(
            lit(name).alias("key"), value.cast("string").cast("binary").alias("value")
        )
        for name, value in header_values.items()
    ]
    return records_df.select(
        "topic",
        col("record_key").alias("key"),
        col("record_value").alias("value"),
        array(*headers).alias("headers"),
    )
