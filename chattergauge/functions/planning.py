"""Helpers that control query planning and data distribution without changing results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, lit, pmod, xxhash64

SALT_BUCKETS = 1024


def prevent_inlining(column: Column | str) -> Column:
    """Wrap `column` in a generator so that downstream filters do not recompute it.

    Predicate pushdown inlines projected expressions into filters, which repeats expensive parsing
    for every reference. Spark never inlines the output of a generator.
    """
    return explode(array(column))


def force_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join to avoid broadcasting a DataFrame that grows with the input.

    Spark's size estimate does not grow when a generator adds a column, but shrinks when the column
    is dropped. After `prevent_inlining`, millions of rows can fall below the broadcast threshold.
    """
    return df.hint("merge")


def salt_bucket(*columns: Column | str, buckets: int = SALT_BUCKETS) -> Column:
    """Return a salt for splitting skewed keys that is deterministic across task retries."""
    return pmod(xxhash64(*columns), lit(buckets))
