"""Time range filters for reading historical data with predicate pushdown."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, timestamp_micros, unix_micros

from chattergauge.functions.times import DAY, MINUTE, period_number

MICROS_PER_SECOND = 1_000_000
# Above this limit, the closest spans are merged to keep the scan predicate small.
MAX_SPANS = 64


class TimeSpan(NamedTuple):
    """A time range with inclusive bounds, in microseconds since the epoch."""

    first: int
    last: int

    def days(self) -> list[date]:
        epoch_days = range(
            self.first // (DAY * MICROS_PER_SECOND),
            self.last // (DAY * MICROS_PER_SECOND) + 1,
        )
        return [date(1970, 1, 1) + timedelta(epoch_day) for epoch_day in epoch_days]


def compute_time_spans(
    df: DataFrame, time_col: str, margin_seconds: int = 0
) -> list[TimeSpan]:
    """Return sorted spans covering every `time_col` value, padded by `margin_seconds`.

    An isolated timestamp, such as that of a late-arriving row, gets a separate span.
    """
    micros = unix_micros(time_col)
    margin_micros = margin_seconds * MICROS_PER_SECOND
    minute_bounds_df = df.groupBy(period_number(time_col, MINUTE)).agg(
        F.min(micros), F.max(micros)
    )
    spans: list[TimeSpan] = []
    for _, start, end in sorted(minute_bounds_df.collect()):
        is_adjacent = (
            spans
            and start - margin_micros <= spans[-1].last + MINUTE * MICROS_PER_SECOND
        )
        spans.append(
            TimeSpan(
                spans.pop().first if is_adjacent else start - margin_micros,
                end + margin_micros,
            )
        )
    return spans


def within(spans: Sequence[TimeSpan], time_col: str) -> Column:
    """Build a pushdown predicate on `time_col` that covers at least the sorted `spans`."""
    if not spans:
        return lit(False)
    gaps = [
        (prev_span.last, next_span.first) for prev_span, next_span in pairwise(spans)
    ]
    largest_gaps = sorted(
        sorted(gaps, key=lambda gap: gap[0] - gap[1])[: MAX_SPANS - 1]
    )
    bounds = [
        spans[0].first,
        *(bound for gap in largest_gaps for bound in gap),
        spans[-1].last,
    ]
    return expr(
        " OR ".join(
            f"`{time_col}` BETWEEN timestamp_micros({start}) AND timestamp_micros({end})"
            for start, end in zip(bounds[::2], bounds[1::2], strict=True)
        )
    )


def split_into_loads(df: DataFrame, time_col: str, loads: int) -> list[DataFrame]:
    """Split `df` into `loads` equal time ranges, oldest first. `time_col` must be non-null."""
    min_micros, max_micros = df.agg(
        F.min(unix_micros(time_col)), F.max(unix_micros(time_col))
    ).first()
    if min_micros is None:
        return [df] * loads
    bounds_micros = [
        min_micros + (max_micros + 1 - min_micros) * i // loads
        for i in range(loads + 1)
    ]
    bounds = [timestamp_micros(lit(micros)) for micros in bounds_micros]
    return [
        df.filter((col(time_col) >= lo) & (col(time_col) < hi))
        for lo, hi in pairwise(bounds)
    ]
