"""Parquet tables with explicit schemas. Schema inference is never used."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from chattergauge.storage import Folder

# Maximum bytes per cluster core in one micro-batch.
BATCH_BYTES_PER_CORE = 256 * 2**20


def is_underpartitioned(df: DataFrame) -> bool:
    return df.rdd.getNumPartitions() < df.sparkSession.sparkContext.defaultParallelism


def repartition_across_cores(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *key_cols)


@dataclass(frozen=True)
class Table:
    """A table's name, schema and key. Rows with the same `key` are duplicates."""

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...]

    @property
    def schema(self) -> str:
        return ", ".join(f"`{name}` {dtype}" for name, dtype in self.columns.items())

    @property
    def key_columns(self) -> dict[str, str]:
        return {name: self.columns[name] for name in self.key}

    def path_in(self, folder: str) -> str:
        return f"{folder}/{self.name}.parquet"

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame that the optimizer can prune from a query plan."""
        null_exprs = (
            f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in self.columns.items()
        )
        return spark.sql(f"SELECT {', '.join(null_exprs)} LIMIT 0")

    def read(self, spark: SparkSession, *paths: str) -> DataFrame:
        return spark.read.schema(self.schema).parquet(*paths).select(*self.columns)

    def read_spread(self, spark: SparkSession, path: str) -> DataFrame:
        """Read the table for CPU-bound work such as parsing or tokenising.

        Tables with fewer partitions than cores are repartitioned. Larger ones are not shuffled.
        """
        df = self.read(spark, path)
        return repartition_across_cores(df, self.key) if is_underpartitioned(df) else df

    def stream(
        self, spark: SparkSession, path: str, max_files_per_trigger: int | None = None
    ) -> DataFrame:
        """Stream existing and new files at `path` in micro-batches of bounded size."""
        reader = spark.readStream.schema(self.schema).option(
            "recursiveFileLookup", True
        )
        if max_files_per_trigger is None:
            num_cores = spark.sparkContext.defaultParallelism
            reader = reader.option(
                "maxBytesPerTrigger", num_cores * BATCH_BYTES_PER_CORE
            )
        else:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        location = Folder(spark, path)
        if location.is_file():
            # The file source only accepts directories and globs, so match the file with a glob.
            parent, _, name = location.qualified().rpartition("/")
            path = f"{parent}/{{{name}}}"
        return reader.parquet(path)


@dataclass(frozen=True)
class DataFolder:
    """A folder that stores each table as `<name>.parquet`, either a single file or a directory."""

    spark: SparkSession
    root: str

    def path(self, table: Table) -> str:
        return table.path_in(self.root)

    def read(self, table: Table) -> DataFrame:
        return table.read(self.spark, self.path(table))

    def read_spread(self, table: Table) -> DataFrame:
        return table.read_spread(self.spark, self.path(table))

    def stream(self, table: Table) -> DataFrame:
        """Read the table as a stream, repartitioning it if it has fewer partitions than cores."""
        df = table.stream(self.spark, self.path(table))
        return (
            repartition_across_cores(df, table.key)
            if is_underpartitioned(self.read(table))
            else df
        )
