"""Find runs of equal values per key (gaps and islands) without sending a whole key to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lag,
    lead,
    max_by,
    min_by,
    spark_partition_id,
    struct,
)

from chattergauge.storage import materialize


def find_runs(
    events: DataFrame, keys: Sequence[str], order_by: Sequence[str], value_col: str
) -> DataFrame:
    """Return one row per maximal run of a key's consecutive events with the same non-null value.

    `order_by` is the event time followed by tiebreakers. The result has the keys, `value_col`,
    `run` (1-based), `first` (the `order_by` columns of the run's first event), `last_at`, `events`
    and `next_at` (the start time of the next run, null for the last one).

    Events are range-partitioned into slices of roughly equal size, even when many share a
    timestamp. Sorting within each slice yields partial runs. A window over one summary row per
    slice then assigns the same run number to partial runs that continue across slice boundaries.
    """
    time_col = order_by[0]
    partitioned = events.select(*keys, *order_by, value_col).repartitionByRange(
        *keys, *order_by
    )
    # Range boundaries are sampled, so materialize before reuse to keep the partitions consistent.
    sliced = materialize(partitioned.withColumn("slice", spark_partition_id()))
    slice_runs = _find_slice_runs(sliced, [*keys, "slice"], order_by, value_col)
    return (
        slice_runs.join(
            _compute_slice_offsets(slice_runs, keys, time_col, value_col),
            [*keys, "slice"],
        )
        .groupBy(*keys, (col("first_run") + col("piece")).alias("run"), value_col)
        .agg(
            F.min("first").alias("first"),
            F.max("last_at").alias("last_at"),
            F.sum("events").alias("events"),
            max_by(coalesce("next_piece_at", "next_slice_at"), "slice").alias(
                "next_at"
            ),
        )
    )


def _find_slice_runs(
    events: DataFrame, keys: Sequence[str], order_by: Sequence[str], value_col: str
) -> DataFrame:
    """Return the partial runs within each slice, with a 0-based index in `piece`."""
    time_col = order_by[0]
    event_window = Window.partitionBy(*keys).orderBy(*order_by)
    run_window = Window.partitionBy(*keys).orderBy("piece")
    return (
        events.withColumn(
            "changed", col(value_col) != lag(value_col).over(event_window)
        )
        .withColumn("piece", count_if("changed").over(event_window))
        .groupBy(*keys, "piece", value_col)
        .agg(
            F.min(struct(*order_by)).alias("first"),
            F.max(time_col).alias("last_at"),
            count("*").alias("events"),
        )
        .withColumn("next_piece_at", lead(f"first.{time_col}").over(run_window))
    )


def _compute_slice_offsets(
    slice_runs: DataFrame, keys: Sequence[str], time_col: str, value_col: str
) -> DataFrame:
    """Return each slice's first run number and the start time of the next slice."""
    slice_window = Window.partitionBy(*keys).orderBy("slice")
    continues_previous_run = (
        lag("closing").over(slice_window).eqNullSafe(col("opening"))
    )
    return (
        slice_runs.groupBy(*keys, "slice")
        .agg(
            count("*").alias("pieces"),
            min_by(value_col, "piece").alias("opening"),
            max_by(value_col, "piece").alias("closing"),
            F.min(f"first.{time_col}").alias("started_at"),
        )
        .withColumn("new_runs", col("pieces") - continues_previous_run.cast("int"))
        .select(
            *keys,
            "slice",
            (F.sum("new_runs").over(slice_window) - col("pieces") + 1).alias(
                "first_run"
            ),
            lead("started_at").over(slice_window).alias("next_slice_at"),
        )
    )
