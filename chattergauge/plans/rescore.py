"""Rescore stored results with a new topic model, keeping the baseline predictions for comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from chattergauge.models.topics import TopicModel
from chattergauge.sinks.merge_table import MergeTable
from chattergauge.sources.schemas import MESSAGE_LOG, RECORD_KEY
from chattergauge.sources.tables import Table

SCORED_TOPICS = Table(
    "scored_topics",
    {
        **MESSAGE_LOG.key_columns,
        "text": "string",
        "old_category": "string",
        "old_keywords": "array<string>",
        "category": "string",
        "keywords": "array<string>",
    },
    RECORD_KEY,
)


class TopicStore:
    """A table of each message's topic and keywords from both the baseline and current models."""

    def __init__(self, spark: SparkSession, root: str):
        self._table = MergeTable(spark, root, SCORED_TOPICS, DataFrame.distinct)

    def store(self, messages: DataFrame, model: TopicModel) -> None:
        """Overwrite the table with the deployed model's predictions, which become the baseline."""
        baseline = {"old_category": col("category"), "old_keywords": col("keywords")}
        self._table.replace(model.annotate(messages).withColumns(baseline))

    def rescore(self, model: TopicModel) -> None:
        """Rescore every row from its stored text, which avoids a join.

        The update is atomic and idempotent.
        """
        self._table.replace(model.annotate(self._table.read()))

    def read(self) -> DataFrame:
        return self._table.read().withColumn(
            "changed", col("category") != col("old_category")
        )
