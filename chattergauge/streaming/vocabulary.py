"""Update the vocabulary incrementally as corpus files arrive, without rereading earlier files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chattergauge.models.vocabulary import select_vocabulary, term_statistics
from chattergauge.sinks.merge_table import MergeTable
from chattergauge.sources.corpus import extract_labelled_documents
from chattergauge.sources.tables import Table
from chattergauge.streaming.runner import StreamRun

# Rare terms are stored too, as later batches may make them frequent enough for the vocabulary.
TERM_STATISTICS = Table(
    "term_statistics",
    {
        "term": "string",
        "total_count": "bigint",
        "doc_freq": "bigint",
        "first_used": "timestamp",
    },
    ("term",),
)


def _add_up(statistics: DataFrame) -> DataFrame:
    return statistics.groupBy("term").agg(
        F.sum("total_count").alias("total_count"),
        F.sum("doc_freq").alias("doc_freq"),
        F.min("first_used").alias("first_used"),
    )


class LiveVocabulary:
    """Maintains cumulative term statistics in the table under `root`."""

    def __init__(self, spark: SparkSession, root: str):
        self._table = MergeTable(spark, root, TERM_STATISTICS, _add_up)

    def follow(self, files: DataFrame, run: StreamRun) -> StreamingQuery:
        def merge_batch(documents: DataFrame, batch_id: int) -> None:
            first_used = F.min("modified_at").alias("first_used")
            self._table.merge(term_statistics(documents, first_used), batch_id)

        return run.for_each_batch(extract_labelled_documents(files), merge_batch)

    def read(self, stop_words: DataFrame) -> DataFrame:
        """Return the current vocabulary, equivalent to a full fit on all documents processed so far."""
        return select_vocabulary(self._table.read(), stop_words)

    def compact(self) -> None:
        self._table.compact()
