"""Audit topic partitions for missing offsets and out-of-order records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lag,
    shiftright,
)

from chattergauge.functions.times import millis_between

# A record is late if it is more than one batch interval older than a record at a lower offset.
LATE_AFTER_MS = 10_000

# Offsets are unique, so a block of this many bits holds at most 16,384 records.
BLOCK_BITS = 14


def audit_offsets(records: DataFrame, block_bits: int = BLOCK_BITS) -> DataFrame:
    """Report the offset range, offset gaps and late records per `record_partition`.

    Partitions may be heavily skewed, so records are sorted only within blocks of offsets.
    The maximum offset and timestamp before each block come from one summary row per block.
    """
    block_key = ["record_partition", "block"]
    block_records = records.select(
        "record_partition",
        shiftright("record_offset", block_bits).alias("block"),
        "record_offset",
        "record_time",
    )
    preceding_blocks = (
        Window.partitionBy("record_partition")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_maxima = block_records.groupBy(*block_key).agg(
        F.max(F.max("record_offset")).over(preceding_blocks).alias("offset_before"),
        F.max(F.max("record_time")).over(preceding_blocks).alias("time_before"),
    )

    block_window = Window.partitionBy(*block_key).orderBy("record_offset")
    previous_offset = coalesce(lag("record_offset").over(block_window), "offset_before")
    running_max_time = greatest(F.max("record_time").over(block_window), "time_before")
    min_offset = F.min("record_offset")
    max_offset = F.max("record_offset")
    return (
        block_records.join(preceding_maxima, block_key)
        .select(
            "record_partition",
            "record_offset",
            (col("record_offset") > previous_offset + 1).alias("after_gap"),
            millis_between("record_time", running_max_time).alias("lateness_ms"),
        )
        .groupBy("record_partition")
        .agg(
            count("*").alias("records"),
            min_offset.alias("first_offset"),
            max_offset.alias("last_offset"),
            (max_offset - min_offset - count("*") + 1).alias("missing_offsets"),
            count_if("after_gap").alias("gaps"),
            count_if(col("lateness_ms") > LATE_AFTER_MS).alias("late_records"),
            F.max("lateness_ms").alias("max_lateness_ms"),
        )
    )
