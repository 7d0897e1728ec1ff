"""Count arithmetic that avoids overflow and precision loss on large values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit


def null_to_zero(count: Column | str) -> Column:
    return coalesce(count, lit(0))


def to_decimal(count: Column) -> Column:
    """Cast a count to a 38-digit decimal so that products of counts stay exact."""
    return count.cast("decimal(38,0)")


def sortable_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide to 25 decimal places, enough to sort ratios of counts below 10^12 exactly."""
    return numerator.cast("decimal(13,0)") / denominator.cast("decimal(24,0)")
