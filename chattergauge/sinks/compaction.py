"""Compaction of the small files that micro-batches leave in a day-partitioned table."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from typing import NamedTuple

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from chattergauge.session import parallel_map, temporary_settings
from chattergauge.sinks.day_table import DAY_COLUMN
from chattergauge.storage import (
    TIMESTAMP_STATS_SETTINGS,
    Folder,
    list_current_entries,
    apply_pending_commits,
    replacing_entries,
)

TARGET_FILE_BYTES = 128 * 2**20
DAYS_PER_STEP = 32
SPLITS_PER_FILE = 32


class DayFileStats(NamedTuple):
    files: int
    stored_bytes: int

    def files_needed(self, target_bytes: int) -> int:
        return 1 + self.stored_bytes // target_bytes

    def is_scattered(self, target_bytes: int) -> bool:
        """Return whether the partition has enough small files to need compaction.

        Files of half the target size are accepted, so that a partition that shrinks during
        compaction is not compacted again.
        """
        return self.files > 1 + 2 * self.stored_bytes // target_bytes


def get_file_stats_by_day(spark: SparkSession, root: str) -> dict[date, DayFileStats]:
    """Return the data file count and total size of each day partition."""
    stats_by_day = {}
    for name, folder in list_current_entries(Folder(spark, root)).items():
        day = date.fromisoformat(name.removeprefix(f"{DAY_COLUMN}="))
        sizes = folder.file_sizes()
        stats_by_day[day] = DayFileStats(len(sizes), sum(sizes))
    return stats_by_day


def compact_days(
    spark: SparkSession, root: str, target_bytes: int = TARGET_FILE_BYTES
) -> None:
    """Compact fragmented day partitions into files of up to roughly `target_bytes`.

    Row contents and other partitions are unchanged. After a failure, each partition is complete in
    either its old or its new files. Compaction is a write, so do not run it during an append.
    """
    apply_pending_commits(Folder(spark, root))
    while fragmented_days := [
        (day, stats)
        for day, stats in sorted(get_file_stats_by_day(spark, root).items())
        if stats.is_scattered(target_bytes)
    ]:
        _rewrite_days(spark, root, dict(fragmented_days[:DAYS_PER_STEP]), target_bytes)


def _even_split_settings(target_bytes: int) -> dict[str, str]:
    """Return scan settings for evenly sized splits, since `coalesce` groups splits by count.

    By default, Spark adds a 4 MB open cost to each file. Small files then account for most splits,
    and the few splits holding most of a partition's data end up in a single task.
    """
    return {
        "spark.sql.files.openCostInBytes": "1",
        "spark.sql.files.minPartitionNum": "1",
        "spark.sql.files.maxPartitionBytes": str(
            max(target_bytes // SPLITS_PER_FILE, 1024)
        ),
    }


def _rewrite_days(
    spark: SparkSession,
    root: str,
    stats_by_day: Mapping[date, DayFileStats],
    target_bytes: int,
) -> None:
    """Rewrite the given day partitions without a shuffle, using one task per output file."""
    reader = spark.read.options(basePath=root, mergeSchema=True)
    df = reader.parquet(*(f"{root}/{DAY_COLUMN}={day}" for day in stats_by_day))
    timestamp_cols = [name for name, dtype in df.dtypes if dtype == "timestamp"]

    def compact_partition(day: date, staging_path: str) -> None:
        coalesced_df = df.filter(col(DAY_COLUMN) == day).coalesce(
            stats_by_day[day].files_needed(target_bytes)
        )
        sorted_df = coalesced_df.sortWithinPartitions(DAY_COLUMN, *timestamp_cols).drop(
            DAY_COLUMN
        )
        sorted_df.write.parquet(f"{staging_path}/{DAY_COLUMN}={day}")

    with replacing_entries(spark, root) as staging_path:
        with temporary_settings(
            spark, TIMESTAMP_STATS_SETTINGS | _even_split_settings(target_bytes)
        ):
            parallel_map(
                spark, lambda day: compact_partition(day, staging_path), stats_by_day
            )
        if not stats_by_day.items() <= get_file_stats_by_day(spark, root).items():
            raise RuntimeError(
                f"{root} was appended to during its compaction, which is given up"
            )
