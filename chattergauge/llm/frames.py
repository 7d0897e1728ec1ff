"""Shared helpers for the corpus operators: document keys and intermediate table storage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from chattergauge.llm.kernels import BLOCK_BYTES
from chattergauge.session import temporary_settings
from chattergauge.storage import Folder, create_scratch_folder

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
KEY_COLUMNS = ("doc", "version")
MIN_SPLIT_BYTES = 4 * 2**20
_INPUT_PREFIX = "given_"
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_texts(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    """Read a text table, repartitioning by its first column if it is too small to use all cores."""
    df = read_table(spark, folder, name)
    cores = spark.sparkContext.defaultParallelism
    is_small = (
        Folder(spark, f"{folder}/{name}.parquet").size() < cores * MIN_SPLIT_BYTES
    )
    return df.repartition(cores, df.columns[0]) if is_small else df


def limit_arrow_batches(rows: DataFrame) -> None:
    """Cap this session's Arrow batch size at `BLOCK_BYTES`.

    Each task holds several off-heap copies of a batch, in the JVM and in Python, and the default
    batch is 10,000 documents. The setting must stay in effect because evaluation is lazy.
    """
    rows.sparkSession.conf.set(
        "spark.sql.execution.arrow.maxBytesPerBatch", BLOCK_BYTES
    )


def text_or_empty() -> Column:
    return coalesce(col("text"), lit(""))


def document_key(*extra_columns: str) -> list[Column]:
    """Build the `KEY_COLUMNS`, which are never null and distinguish texts that share an id."""
    fallback_id = shiftrightunsigned(xxhash64(text_or_empty()), 2) + 2**62
    return [
        coalesce(col("doc_id").cast("long"), fallback_id).alias("doc"),
        F.hash(text_or_empty(), *extra_columns).alias("version"),
    ]


def _quoted_column(name: str) -> Column:
    return col(f"`{name.replace('`', '``')}`")


def prefix_input_columns(docs: DataFrame, *working_columns: Column | str) -> DataFrame:
    """Prefix the input columns to avoid name collisions, and append `working_columns`."""
    return docs.select(
        *(_quoted_column(name).alias(_INPUT_PREFIX + name) for name in docs.columns),
        *working_columns,
    )


def input_column(name: str) -> Column:
    """Look up a column renamed by `prefix_input_columns`, using its original name."""
    return _quoted_column(_INPUT_PREFIX + name)


def restore_input_columns(
    rows: DataFrame, *names: str, **computed: Column
) -> DataFrame:
    """Select the input columns under their original names, plus `names` and `computed` columns."""
    input_names = [
        name.removeprefix(_INPUT_PREFIX)
        for name in rows.columns
        if name.startswith(_INPUT_PREFIX)
    ]
    columns = {name.lower(): input_column(name).alias(name) for name in input_names}
    results = {name: col(name) for name in names} | computed
    columns |= {name: value.alias(name) for name, value in results.items()}
    return rows.select(*columns.values())


def joined(docs: DataFrame, results: DataFrame, how: str = "inner") -> DataFrame:
    """Prefix the columns of `docs` and join to `results` on whichever `KEY_COLUMNS` it has."""
    join_keys = [name for name in KEY_COLUMNS if name in results.columns]
    return prefix_input_columns(docs, *document_key()).join(results, join_keys, how)


def stored(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize `rows` as a new Parquet table at `path`, or on shared scratch storage.

    The table survives executor loss, so upstream shuffle files are cleaned up immediately. Peak
    disk usage for a pipeline is therefore that of its largest step, not the sum of all steps.
    """
    spark = rows.sparkSession
    path = path or f"{create_scratch_folder(spark, 'corpus')}/rows"
    with temporary_settings(spark, _SHUFFLE_CLEANUP_CONF):
        rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


def bounded_sample(
    rows: DataFrame, limit: int, key_columns: Sequence[str]
) -> DataFrame:
    """Sample at most `limit` rows to train a classifier on, independently of partitioning."""
    hash_fraction = shiftrightunsigned(xxhash64(*key_columns), 11) / 2**53
    sample_rate = 2 * (limit + 32) / max(rows.count(), 1)
    return (
        rows.filter(hash_fraction < sample_rate)
        .orderBy(hash_fraction, *rows.columns)
        .limit(limit)
    )


def most_frequent(rows: DataFrame, count_col: str, limit: int) -> DataFrame:
    """Return at most `limit` rows with the highest counts, using a cutoff to avoid a full sort."""
    histogram = rows.groupBy(count_col).agg(count("*").alias("rows"))
    running_total = F.sum("rows").over(Window.orderBy(desc(count_col)))
    over_limit = histogram.select(count_col, running_total.alias("reached")).filter(
        col("reached") > limit
    )
    cutoff = over_limit.agg(F.max(count_col)).first()[0]
    return rows if cutoff is None else rows.filter(col(count_col) > cutoff)


def shard_count(spark: SparkSession, num_entries: int, entries_per_shard: int) -> int:
    """Return the number of shards needed to bound per-shard memory and use the whole cluster."""
    return max(
        -(-num_entries // entries_per_shard), spark.sparkContext.defaultParallelism
    )
