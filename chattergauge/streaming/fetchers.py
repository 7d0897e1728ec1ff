"""Streaming ingestion job that publishes posts as provider responses arrive.

A duplicate response, or the other side of a join, can arrive arbitrarily late. Handling that in
Spark's state store would require unbounded state, so the job uses day-partitioned tables instead.
Each batch reads only the time ranges of its own polls and skips the rest of the history.
"""

from __future__ import annotations

from collections.abc import Mapping
from contextlib import ExitStack
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from chattergauge.functions.tags import NEWS, VIDEO
from chattergauge.operators.responses import (
    COMMENT_PAGE,
    NEWS_PAGE,
    POLLED_VIDEO_KEY,
    RESPONSE_ITEM_KEY,
    VIDEO_PAGE,
    PageFormat,
    extract_articles,
    extract_comments,
    deduplicate_items,
    parse_pages,
    rejected_responses,
    find_listed_video_responses,
    extract_videos,
)
from chattergauge.session import run_concurrently
from chattergauge.sinks.day_table import DayPartitionedTable
from chattergauge.sinks.quarantine import quarantine_table
from chattergauge.sinks.topic import as_kafka_rows, items_to_records, topic_table
from chattergauge.sources.history import compute_time_spans
from chattergauge.sources.schemas import PUBLISHED_RECORDS
from chattergauge.sources.tables import Table
from chattergauge.storage import persisted
from chattergauge.streaming.runner import StreamRun

_VIDEO_COLUMNS = {
    "feed": "string",
    "keyword": "string",
    "polled_at": "timestamp",
    "video_id": "string",
}

LISTED_VIDEOS = Table("listed_videos", _VIDEO_COLUMNS, POLLED_VIDEO_KEY)
PENDING_COMMENTS = Table(
    "early_comments",
    {"response_id": "bigint", "item_pos": "int", **_VIDEO_COLUMNS, "text": "string"},
    RESPONSE_ITEM_KEY,
)


class Fetcher:
    """Publishes each response's posts to `topic` exactly once and quarantines invalid responses.

    All writes are idempotent, so a batch can be replayed after a failure at any point.
    """

    def __init__(
        self, spark: SparkSession, topic: str, quarantine: str, run: StreamRun
    ):
        self._spark = spark
        self._run = run
        self._topic = topic_table(spark, topic)
        self._quarantine = quarantine_table(spark, quarantine)
        self._listed, self._early = (
            DayPartitionedTable(
                spark, f"{run.checkpoint}/{table.name}", table, "polled_at"
            )
            for table in (LISTED_VIDEOS, PENDING_COMMENTS)
        )

    def follow(self, streams: Mapping[PageFormat, DataFrame]) -> StreamingQuery:
        """Start a single query over news responses, video and comment responses, or all three."""
        if (VIDEO_PAGE in streams) != (COMMENT_PAGE in streams):
            raise ValueError(
                "video and comment responses can only be followed together"
            )
        tagged = (
            df.withColumn("source", lit(page.source)) for page, df in streams.items()
        )
        merged = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged)

        def process_batch(batch: DataFrame, _: int) -> None:
            with ExitStack() as stack:
                responses = {}
                for page in streams:
                    parsed = parse_pages(
                        batch.filter(col("source") == page.source), page
                    )
                    responses[page] = stack.enter_context(persisted(parsed))
                run_concurrently(
                    self._spark,
                    lambda: self._publish(responses),
                    lambda: self._quarantine.append_new(rejected_responses(responses)),
                )

        return self._run.for_each_batch(merged, process_batch)

    def _publish(self, responses: Mapping[PageFormat, DataFrame]) -> None:
        if NEWS_PAGE in responses:
            self._topic.append_new(
                items_to_records(extract_articles(responses[NEWS_PAGE]), NEWS)
            )
        if COMMENT_PAGE in responses:
            self._publish_comments(responses[VIDEO_PAGE], responses[COMMENT_PAGE])

    def _publish_comments(
        self, video_responses: DataFrame, comment_responses: DataFrame
    ) -> None:
        """Publish comments whose video appears in the search results of the same poll.

        The responses can arrive in either order, so listed videos and unmatched comments are
        stored under the checkpoint directory for later batches.
        """
        poll_times = video_responses.select("polled_at").union(
            comment_responses.select("polled_at")
        )
        spans = compute_time_spans(poll_times, "polled_at")
        videos = (
            extract_videos(video_responses).select(*LISTED_VIDEOS.columns).distinct()
        )
        comments = deduplicate_items(
            extract_comments(comment_responses).select(*PENDING_COMMENTS.columns)
        )
        candidates = comments.unionByName(self._early.read_during(spans))
        matched = find_listed_video_responses(
            videos.union(self._listed.read_during(spans)), candidates
        )
        with persisted(videos), persisted(comments):
            matched_comments = candidates.join(matched, "response_id", "left_semi")
            pending_comments = comments.join(matched, "response_id", "left_anti")
            run_concurrently(
                self._spark,
                lambda: self._topic.append_new(
                    items_to_records(matched_comments, VIDEO)
                ),
                lambda: self._listed.append_new(videos),
                lambda: self._early.append_new(pending_comments),
            )


def relay_to_kafka(
    spark: SparkSession, topic: str, servers: str, run: StreamRun
) -> StreamingQuery:
    """Stream records from a topic directory to Kafka with at-least-once delivery."""
    writer = as_kafka_rows(PUBLISHED_RECORDS.stream(spark, topic)).writeStream.format(
        "kafka"
    )
    return run.start(writer.option("kafka.bootstrap.servers", servers))
