"""Streaming table with the latest text and like count for each comment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from chattergauge.operators.groups import latest_per_group
from chattergauge.operators.responses import RESPONSE_ITEM_ORDER, extract_comments
from chattergauge.sinks.merge_table import MergeTable
from chattergauge.sources.tables import Table
from chattergauge.streaming.runner import StreamRun

_CONTENT_COLUMNS = {
    "video_id": "string",
    "author_id": "string",
    "text": "string",
    "like_count": "bigint",
}

# Store the ordering columns so that an older version arriving late cannot overwrite a newer one.
COMMENTS = Table(
    "comments",
    {
        "comment_id": "string",
        "polled_at": "timestamp",
        "response_id": "bigint",
        "item_pos": "int",
        **_CONTENT_COLUMNS,
        "first_seen": "timestamp",
    },
    ("comment_id",),
)


def _combine(comments: DataFrame) -> DataFrame:
    first_seen = F.min("first_seen").alias("first_seen")
    return latest_per_group(
        comments,
        COMMENTS.key,
        RESPONSE_ITEM_ORDER,
        list(_CONTENT_COLUMNS),
        [first_seen],
    )


class LiveComments:
    """Upserts comments from a stream of responses into the table under `root`."""

    def __init__(self, spark: SparkSession, root: str):
        self._table = MergeTable(spark, root, COMMENTS, _combine)

    def follow(self, responses: DataFrame, run: StreamRun) -> StreamingQuery:
        comments = extract_comments(responses).filter(col("comment_id").isNotNull())
        updates = comments.withColumn("first_seen", col("polled_at"))
        return run.for_each_batch(updates, self._table.merge)

    def read(self) -> DataFrame:
        last_seen = col("polled_at").alias("last_seen")
        return self._table.read().select(
            "comment_id", *_CONTENT_COLUMNS, "first_seen", last_seen
        )

    def compact(self) -> None:
        self._table.compact()
