"""Maintain the latest version of each article by upserting batches of news responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_set,
    flatten,
    sort_array,
)

from chattergauge.operators.groups import latest_per_group
from chattergauge.operators.responses import (
    RESPONSE_ITEM_KEY,
    RESPONSE_ITEM_ORDER,
    extract_articles,
    has_url,
)
from chattergauge.session import run_concurrently
from chattergauge.sinks.day_table import DayPartitionedTable
from chattergauge.sinks.merge_table import MergeTable
from chattergauge.sources.tables import Table
from chattergauge.storage import persisted

_RESPONSE_ITEM_COLUMNS = {
    "polled_at": "timestamp",
    "response_id": "bigint",
    "item_pos": "int",
}
_CONTENT_COLUMNS = {"outlet": "string", "title": "string", "text": "string"}

# Store the latest version's ordering columns so that late-arriving older data cannot overwrite it.
ARTICLES = Table(
    "articles",
    {
        "url": "string",
        **_RESPONSE_ITEM_COLUMNS,
        **_CONTENT_COLUMNS,
        "first_seen": "timestamp",
        "keywords": "array<string>",
    },
    ("url",),
)
ARTICLES_WITHOUT_URL = Table(
    "without_url",
    {**_RESPONSE_ITEM_COLUMNS, "keyword": "string", **_CONTENT_COLUMNS},
    RESPONSE_ITEM_KEY,
)


def _combine(articles: DataFrame) -> DataFrame:
    """Deduplicate by URL, keeping the latest content, the earliest `first_seen` and all keywords.

    The keyword array is bounded by the number of tracked keywords, however often an article appears.
    """
    keywords = sort_array(array_distinct(flatten(collect_set("keywords"))))
    aggregates = [F.min("first_seen").alias("first_seen"), keywords.alias("keywords")]
    return latest_per_group(
        articles, ["url"], RESPONSE_ITEM_ORDER, list(_CONTENT_COLUMNS), aggregates
    )


class ArticleStore:
    """The article table under `root`, plus a separate table for articles without a URL."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._articles = MergeTable(
            spark, f"{root}/{ARTICLES.name}", ARTICLES, _combine
        )
        self.without_url = DayPartitionedTable(
            spark,
            f"{root}/{ARTICLES_WITHOUT_URL.name}",
            ARTICLES_WITHOUT_URL,
            "polled_at",
        )

    def merge(self, responses: DataFrame) -> None:
        """Upsert the articles in a batch of responses. Idempotent and independent of batch order."""
        with persisted(extract_articles(responses)) as articles:
            updates = articles.filter(has_url()).withColumns(
                {"first_seen": col("polled_at"), "keywords": array("keyword")}
            )
            run_concurrently(
                self._spark,
                lambda: self._articles.merge(updates),
                lambda: self.without_url.append_new(articles.filter(~has_url())),
            )

    def read(self) -> DataFrame:
        last_seen = col("polled_at").alias("last_seen")
        return self._articles.read().select(
            "url", *_CONTENT_COLUMNS, "first_seen", last_seen, "keywords"
        )
