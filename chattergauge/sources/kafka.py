"""Kafka source for the message topic. Requires the `spark-sql-kafka-0-10` package."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    timestamp_micros,
    when,
)

from chattergauge.sources.schemas import PUBLISHED_RECORDS

MESSAGE_TOPIC = "social-text"

# The column holding a relayed record's origin, and the header holding its time in microseconds.
RELAYED_FROM = "relayed_from"
TIME_HEADER = "record_time"

# Maximum records per cluster core in one micro-batch.
BATCH_RECORDS_PER_CORE = 1_000_000


def as_message_log(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka source rows to the message log schema, plus a `relayed_from` column.

    The relay may deliver duplicates, which carry the same origin and timestamp headers.
    Records from other producers get a null origin and use the Kafka timestamp.
    """

    def get_header(name: str) -> Column:
        matches = F.filter("headers", lambda header: header["key"] == name)
        return get(matches, 0)["value"].cast("string")

    origin_cols = [get_header(name) for name in PUBLISHED_RECORDS.key]
    published_at = timestamp_micros(get_header(TIME_HEADER).try_cast("bigint"))
    return kafka_df.select(
        col("partition").cast("bigint").alias("record_partition"),
        col("offset").alias("record_offset"),
        "topic",
        col("key").alias("record_key"),
        col("value").alias("record_value"),
        coalesce(published_at, "timestamp").alias("record_time"),
        when(concat(*origin_cols).isNotNull(), concat_ws(":", *origin_cols)).alias(
            RELAYED_FROM
        ),
    )


def subscribe(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str = MESSAGE_TOPIC,
    starting_offsets: str = "latest",
) -> DataFrame:
    """Read the topic as a stream. `starting_offsets` applies only when there is no checkpoint.

    Records are keyed by keyword, so a popular keyword skews a single Kafka partition.
    `minPartitions` splits such a partition into offset ranges across multiple tasks.
    """
    num_cores = spark.sparkContext.defaultParallelism
    return as_message_log(
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("includeHeaders", True)
        .option("minPartitions", num_cores)
        .option("maxOffsetsPerTrigger", num_cores * BATCH_RECORDS_PER_CORE)
        .load()
    )
