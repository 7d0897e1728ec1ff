"""Skew-resistant aggregations, rankings and joins that never send a whole group to one task."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from chattergauge.functions.planning import salt_bucket

# Up to this threshold, Spark applies the per-group limit within each task before a ranking window.
PARTIAL_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"
RANKING_BUCKETS = 64


def _select_row_per_group(
    df: DataFrame, keys: Sequence[str], row_selector: Column, totals: Sequence[Column]
) -> DataFrame:
    grouped = df.groupBy(*keys).agg(row_selector.alias("picked"), *totals)
    return grouped.select("*", "picked.*").drop("picked")


def latest_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    extra_cols: Sequence[str] = (),
    totals: Sequence[Column] = (),
) -> DataFrame:
    """Return `order_by` and `extra_cols` of each group's last row, plus `totals` aggregates."""
    return _select_row_per_group(
        df, keys, F.max(struct(*order_by, *extra_cols)), totals
    )


def earliest_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    extra_cols: Sequence[str] = (),
    totals: Sequence[Column] = (),
) -> DataFrame:
    """Return `order_by` and `extra_cols` of each group's first row, plus `totals` aggregates."""
    return _select_row_per_group(
        df, keys, F.min(struct(*order_by, *extra_cols)), totals
    )


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the top `limit` rows per group, with a 1-based rank in `rank_col`.

    `order_by` must define a total order.
    """

    def rank_and_limit(
        candidates: DataFrame, partition_by: Sequence[Column | str]
    ) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_by).orderBy(*order_by)
        )
        return candidates.withColumn(rank_col, row_number).filter(
            col(rank_col) <= limit
        )

    if limit > int(df.sparkSession.conf.get(PARTIAL_LIMIT_SETTING)):
        df = rank_and_limit(
            df, [*keys, salt_bucket(*df.columns, buckets=RANKING_BUCKETS)]
        )
    return rank_and_limit(df, keys)


def with_group_totals(
    df: DataFrame,
    key: str,
    salt_by: Column | str,
    **totals: tuple[Column, Callable[[Column], Column]],
) -> DataFrame:
    """Add group aggregates to each row with a non-null `key`, like a window partitioned by `key`.

    Each entry in `totals` pairs an aggregate with the function that merges its partial results,
    such as `count` and `sum`. Groups are salted by `salt_by`, so the window only processes
    per-bucket partial aggregates.
    """
    join_keys = [key, "bucket"]
    salted = df.withColumn("bucket", salt_bucket(salt_by))
    window = Window.partitionBy(key)
    aggs = (
        merge(partial).over(window).alias(name)
        for name, (partial, merge) in totals.items()
    )
    return salted.join(salted.groupBy(*join_keys).agg(*aggs), join_keys).drop("bucket")


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: Sequence[Column | str],
    how: str = "inner",
) -> DataFrame:
    """Perform an inner, left, semi or anti join, salting to handle skewed keys in `df`.

    Each key's rows are distributed across salt buckets by `salt_by`. A `lookup` row is replicated
    only to the buckets its key actually occupies, so a rare key needs just one copy.
    """
    join_keys = [*keys, "join_bucket"]
    salted = df.withColumn("join_bucket", salt_bucket(*salt_by))
    replicated_lookup = salted.select(*join_keys).distinct().join(lookup, list(keys))
    return salted.join(replicated_lookup, join_keys, how).drop("join_bucket")
