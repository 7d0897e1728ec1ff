"""A merge-on-read Parquet table that supports upserts without a full rewrite."""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Callable, Sequence
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from chattergauge.session import temporary_settings
from chattergauge.sources.tables import Table
from chattergauge.storage import TIMESTAMP_STATS_SETTINGS, Folder, OwnedFolder

Combine = Callable[[DataFrame], DataFrame]

# Retain replaced parts for this many more loads so that in-flight reads can finish.
RETAINED_LOADS = 360
# Parts with this many loads are sealed and left to `compact`, bounding the rewrite cost of a load.
SEALED_LOADS = 64

_PART_NAME = re.compile(r"loads-(\d+)-(\d+)-\w+")


class Part(NamedTuple):
    """A folder containing the merged rows of loads `first` through `last`."""

    first: int
    last: int
    folder: Folder

    @property
    def loads(self) -> int:
        return self.last - self.first + 1


class MergeTable:
    """A table of numbered incremental loads, which `combine` reduces to the current rows.

    `combine` must preserve the schema of `layout`, and its result must not depend on how rows were
    split into loads. Each load is written to a new folder and committed by Spark's `_SUCCESS`
    marker, so a failed load leaves the table unchanged. The new part is repeatedly merged with the
    latest unsealed part, as long as that part holds no more loads than the new one. Files are
    sorted by timestamp to speed up time range reads. Assumes a single writer.
    """

    def __init__(self, spark: SparkSession, root: str, layout: Table, combine: Combine):
        self.spark = spark
        self.layout = layout
        self._root = Folder(spark, root)
        self._combine = combine
        self._parts = self._current_parts()
        self._replaced: deque[Sequence[Part]] = deque()

    @property
    def last_load(self) -> int:
        """The number of the last known committed load, or -1 if there is none."""
        return self._parts[-1].last if self._parts else -1

    def read(self, key_filter: Combine | None = None) -> DataFrame:
        """Read the current rows.

        `key_filter` runs before parts are merged and must keep all or none of each key's rows.
        """
        parts = self._current_parts()
        df = key_filter(self._rows(parts)) if key_filter else self._rows(parts)
        return self._combined(df) if len(parts) > 1 else df

    def merge(self, changes_df: DataFrame, load: int | None = None) -> None:
        """Upsert changes as `load` (default: the next one). Replaying the last load is a no-op."""
        load = self.last_load + 1 if load is None else load
        if load == self.last_load:
            return
        if load < self.last_load:
            raise ValueError(
                f"{self._root.path} already holds load {self.last_load}, so load {load} comes from "
                "another checkpoint than the one that filled it"
            )
        retained_parts = list(self._parts)
        first_load = self.last_load + 1
        while retained_parts and retained_parts[-1].loads <= min(
            load - first_load + 1, SEALED_LOADS - 1
        ):
            first_load = retained_parts.pop().first
        df = changes_df.select(*self.layout.columns).union(
            self._rows(self._parts[len(retained_parts) :])
        )
        self._commit(self._combined(df), retained_parts, first_load, load)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with `df`, which may be derived from the table itself."""
        self._commit(df.select(*self.layout.columns), [], 0, self.last_load + 1)

    def compact(self) -> None:
        """Compact the sealed parts into one. Safe to run concurrently with the table's writer."""
        sealed_parts = list(
            takewhile(lambda part: part.loads >= SEALED_LOADS, self._current_parts())
        )
        if len(sealed_parts) > 1:
            self._write(
                self._combined(self._rows(sealed_parts)),
                sealed_parts[0].first,
                sealed_parts[-1].last,
            )

    def _combined(self, df: DataFrame) -> DataFrame:
        return self._combine(df).select(*self.layout.columns)

    def _rows(self, parts: Sequence[Part]) -> DataFrame:
        if not parts:
            return self.layout.empty(self.spark)
        return self.layout.read(self.spark, *(part.folder.path for part in parts))

    def _write(self, df: DataFrame, first_load: int, last_load: int) -> Part:
        folder = OwnedFolder(self._root, f"loads-{first_load}-{last_load}")
        if timestamp_cols := [
            name for name, dtype in self.layout.columns.items() if dtype == "timestamp"
        ]:
            df = df.sortWithinPartitions(timestamp_cols[0])
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        with temporary_settings(df.sparkSession, TIMESTAMP_STATS_SETTINGS):
            writer.parquet(folder.path, mode="append")
        return Part(first_load, last_load, folder)

    def _commit(
        self, df: DataFrame, kept: list[Part], first_load: int, last_load: int
    ) -> None:
        part = self._write(df, first_load, last_load)
        self._replaced.append(self._parts[len(kept) :])
        self._parts = [*kept, part]
        if len(self._replaced) > RETAINED_LOADS:
            for part in self._replaced.popleft():
                if isinstance(part.folder, OwnedFolder):
                    part.folder.remove()

    def _current_parts(self) -> list[Part]:
        """Return the committed parts that together cover each load exactly once, oldest first."""
        matches = filter(None, map(_PART_NAME.fullmatch, self._root.names()))
        parts: list[Part] = []
        for match in sorted(matches, key=lambda m: (-int(m[2]), int(m[1]))):
            first_load = int(match[1])
            last_load = int(match[2])
            is_uncovered = not parts or last_load < parts[0].first
            if is_uncovered and (self._root / f"{match[0]}/_SUCCESS").exists():
                parts.insert(0, Part(first_load, last_load, self._root / match[0]))
        return parts
