"""The labelled training corpus: one file per document, in a folder named after its label."""

from __future__ import annotations

import re

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_extract, substr

from chattergauge.sources.schemas import CORPUS_FILES, STOP_WORDS
from chattergauge.storage import Folder, materialize

# Matches <label>/<name>.txt, excluding hidden files.
DOCUMENT_PATH = r"\A([^/]+)/[^/._][^/]*\.txt\z"
SPLIT_BYTES = 64 * 2**20


def extract_labelled_documents(files_df: DataFrame) -> DataFrame:
    """Filter to document files, extract their `label` and rename `file_text` to `text`.

    Nested, hidden and unreadable files are skipped, as is any other path that does not match
    `<label>/<name>.txt`. Empty files count as documents.
    """
    return (
        files_df.filter(
            col("file_text").isNotNull() & col("file_path").rlike(DOCUMENT_PATH)
        )
        .withColumn("label", regexp_extract("file_path", DOCUMENT_PATH, 1))
        .withColumnRenamed("file_text", "text")
    )


def read_corpus_files(spark: SparkSession, root: str) -> DataFrame:
    """Read each `<root>/*/*.txt` as one row of `file_path` (relative to `root`) and `file_text`.

    DataFrame file sources skip empty files, which count as documents for term weighting.
    `wholeTextFiles` keeps them and packs many small files into each task. It is called directly
    on the JVM to avoid serializing the text through Python.
    """
    folder = Folder(spark, root)
    prefix = folder.qualified()
    glob_pattern = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", prefix) + "/*/*.txt"
    min_partitions = max(
        spark.sparkContext.defaultParallelism, folder.size() // SPLIT_BYTES + 1
    )
    encoders = spark._jvm.org.apache.spark.sql.Encoders
    jvm_dataset = spark._jsparkSession.createDataset(
        spark._jsc.wholeTextFiles(glob_pattern, min_partitions).rdd(),
        encoders.tuple(encoders.STRING(), encoders.STRING()),
    )
    return DataFrame(jvm_dataset.toDF(), spark).select(
        substr("_1", lit(len(prefix) + 2)).alias("file_path"),
        col("_2").alias("file_text"),
    )


def read_corpus(spark: SparkSession, path: str) -> DataFrame:
    """Read `file_path`, `label` and `text` from a corpus folder or a `.parquet` table of files."""
    if path.rstrip("/").endswith(".parquet"):
        files_df = CORPUS_FILES.read_spread(spark, path)
    else:
        # Training makes several passes, and small files are slow to open.
        files_df = materialize(read_corpus_files(spark, path))
    return extract_labelled_documents(files_df).select("file_path", "label", "text")


def read_stop_words(spark: SparkSession, path: str | None = None) -> DataFrame:
    """Read the stop word table at `path`, or Spark's English stop words if no path is given."""
    if path is not None:
        return STOP_WORDS.read(spark, path)
    words = StopWordsRemover.loadDefaultStopWords("english")
    return spark.createDataFrame([(word,) for word in words], STOP_WORDS.schema)
