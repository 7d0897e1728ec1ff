"""An append-only Parquet table partitioned by UTC day."""

from __future__ import annotations

import secrets
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from chattergauge.functions.times import utc_day
from chattergauge.session import temporary_settings
from chattergauge.sources.history import TimeSpan, compute_time_spans, within
from chattergauge.sources.tables import Table
from chattergauge.storage import (
    TIMESTAMP_STATS_SETTINGS,
    Folder,
    list_current_entries,
    apply_pending_commits,
    list_pending_entries,
    persisted,
    replacing_entries,
)

DAY_COLUMN = "day"

# Hadoop stages output under this attempt ID and commits everything it finds there. A new ID for
# each write avoids committing files left behind by a crashed one.
WRITE_ATTEMPT_OPTION = "mapreduce.job.application.attempt.id"


def write_by_day(df: DataFrame, time_col: str, path: str) -> None:
    writer = df.withColumn(DAY_COLUMN, utc_day(time_col)).write.partitionBy(DAY_COLUMN)
    with temporary_settings(df.sparkSession, TIMESTAMP_STATS_SETTINGS):
        writer.option(WRITE_ATTEMPT_OPTION, secrets.randbelow(2**31)).parquet(
            path, mode="append"
        )


def rebalance_by_day(df: DataFrame, time_col: str) -> DataFrame:
    """Rebalance rows by day to produce well-sized files. Spark splits oversized partitions."""
    return df.withColumn(DAY_COLUMN, utc_day(time_col)).hint("rebalance", DAY_COLUMN)


@dataclass(frozen=True)
class DayPartitionedTable:
    """A table at `root` with the schema of `layout`, partitioned by the day of its `time` column.

    Rows with the same key must have the same timestamp. Deduplication then scans only the key
    columns in the affected time ranges, regardless of table size or how late a row arrives.
    Assumes a single writer.
    """

    spark: SparkSession
    root: str
    layout: Table
    time: str

    @property
    def _folder(self) -> Folder:
        return Folder(self.spark, self.root)

    def is_empty(self) -> bool:
        return self._folder.is_empty() and not list_pending_entries(self._folder)

    def read(self) -> DataFrame:
        if list_pending_entries(self._folder):
            return self._rows(list(list_current_entries(self._folder).values()))
        return self._rows([] if self._folder.is_empty() else [self._folder])

    def read_days(self, days: Iterable[date]) -> DataFrame:
        """Read the given day partitions without listing the others."""
        root = self._folder
        pending = list_pending_entries(self._folder)
        partition_names = sorted({f"{DAY_COLUMN}={day}" for day in days})
        folders = (pending.get(name) or root / name for name in partition_names)
        return self._rows([folder for folder in folders if folder.exists()])

    def read_during(self, spans: Sequence[TimeSpan]) -> DataFrame:
        """Read a superset of the rows in `spans`, skipping files and pages by timestamp."""
        days = (day for span in spans for day in span.days())
        return self.read_days(days).filter(within(spans, self.time))

    def _rows(self, folders: Sequence[Folder]) -> DataFrame:
        if not folders:
            return self.layout.empty(self.spark)
        return self.layout.read(self.spark, *(folder.path for folder in folders))

    def append(self, df: DataFrame) -> None:
        """Append rows without deduplicating or shuffling them."""
        apply_pending_commits(self._folder)
        write_by_day(df.select(*self.layout.columns), self.time, self.root)

    def append_missing(self, df: DataFrame, gather: bool = False) -> None:
        """Append rows whose keys are not yet in the table, completing any partial write.

        `df` must already be deduplicated. Set `gather` to rebalance by day before writing.
        """
        with self._missing(df) as missing_df:
            self.append(
                rebalance_by_day(missing_df, self.time) if gather else missing_df
            )

    def append_new(self, df: DataFrame) -> None:
        """Deduplicate `df` by key, then append the rows that are not yet in the table."""
        deduplicated_df = df.select(*self.layout.columns).dropDuplicates(
            list(self.layout.key)
        )
        self.append_missing(deduplicated_df, gather=True)

    def replace_days(self, df: DataFrame, kept: DataFrame | None = None) -> None:
        """Atomically overwrite the day partitions covered by `df`.

        `kept` holds existing rows to retain in those partitions. They are copied without a shuffle.
        """
        with replacing_entries(self.spark, self.root) as staging_path:
            replacement_df = rebalance_by_day(
                df.select(*self.layout.columns), self.time
            )
            if kept is not None:
                replacement_df = replacement_df.drop(DAY_COLUMN).union(
                    kept.select(*self.layout.columns)
                )
            write_by_day(replacement_df, self.time, staging_path)

    @contextmanager
    def _missing(self, df: DataFrame) -> Iterator[DataFrame]:
        """Yield the rows of `df` whose keys are not in the table.

        For small batches, the semi-join lets Spark filter the existing keys without shuffling them.
        """
        apply_pending_commits(self._folder)
        if self.is_empty():
            yield df
            return
        key_cols = list(self.layout.key)
        with persisted(df):
            existing_df = self.read_during(compute_time_spans(df, self.time))
            yield df.join(
                existing_df.join(df, key_cols, "left_semi"), key_cols, "left_anti"
            )
