"""A plain-text message archive for manual inspection and searching with line-based tools."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit

# Archive format: the prefix and terminator of each message.
ENTRY_PREFIX = "Printer: "
LINE_END = "\n"


def append_to_archive(messages_df: DataFrame, path: str) -> None:
    """Append every non-null `text`. Nothing is escaped, so a message may span lines."""
    entries_df = messages_df.select(concat(lit(ENTRY_PREFIX), "text")).dropna()
    entries_df.write.mode("append").text(path, lineSep=LINE_END)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read the archive into a `line` column, preserving carriage returns."""
    return spark.read.text(path, lineSep=LINE_END).toDF("line")
