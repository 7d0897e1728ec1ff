"""Ingestion jobs that convert provider responses or a raw archive into tagged messages."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from chattergauge.functions.tags import NEWS, VIDEO
from chattergauge.functions.times import midnight_before
from chattergauge.operators.responses import (
    COMMENT_PAGE,
    NEWS_PAGE,
    POLLED_VIDEO_KEY,
    VIDEO_PAGE,
    PageFormat,
    extract_articles,
    extract_comments,
    parse_pages,
    rejected_responses,
    find_listed_video_responses,
    extract_videos,
)
from chattergauge.operators.search import search_archive
from chattergauge.session import parallel_map, run_concurrently
from chattergauge.sinks.day_table import DayPartitionedTable, rebalance_by_day
from chattergauge.sinks.quarantine import quarantine_table
from chattergauge.sinks.topic import items_to_records, to_records, topic_table
from chattergauge.sources.history import compute_time_spans
from chattergauge.sources.schemas import (
    COMMENT_RESPONSES,
    FEED_CONFIGS,
    NEWS_RESPONSES,
    POST_ARCHIVE,
    VIDEO_RESPONSES,
)
from chattergauge.sources.tables import Table
from chattergauge.storage import materialize

ARCHIVE_ORIGIN = "ARCHIVE"
SEARCH_DATES = Table("dates", {"as_of": "timestamp"}, ("as_of",))
RESPONSE_TABLES = {
    NEWS_PAGE: NEWS_RESPONSES,
    VIDEO_PAGE: VIDEO_RESPONSES,
    COMMENT_PAGE: COMMENT_RESPONSES,
}


class ResponsePaths(NamedTuple):
    """Storage paths for the three types of provider response."""

    news: str
    videos: str
    comments: str

    @classmethod
    def under(cls, root: str) -> ResponsePaths:
        return cls(*(table.path_in(root) for table in RESPONSE_TABLES.values()))

    def read(self, spark: SparkSession) -> dict[PageFormat, DataFrame]:
        sources = zip(RESPONSE_TABLES.items(), self, strict=True)
        return {page: table.read_spread(spark, path) for (page, table), path in sources}

    def stream(self, spark: SparkSession) -> dict[PageFormat, DataFrame]:
        sources = zip(RESPONSE_TABLES.items(), self, strict=True)
        return {page: table.stream(spark, path) for (page, table), path in sources}


def publish_responses(
    spark: SparkSession,
    response_paths: ResponsePaths,
    topic_path: str,
    quarantine_path: str,
) -> None:
    """Publish all articles and comments in the stored responses. Reruns append only new records.

    Invalid responses are quarantined. A post that is polled again becomes a new message; the
    monitoring reports deduplicate these.
    """
    raw = response_paths.read(spark)
    parsed = parallel_map(
        spark, lambda page: materialize(parse_pages(raw[page], page)), raw
    )
    pages = dict(zip(raw, parsed, strict=True))
    news, videos, comments = parsed

    def publish() -> None:
        listed_responses = find_listed_video_responses(
            extract_videos(videos).select(*POLLED_VIDEO_KEY), comments
        )
        response_key = ["response_id"]
        articles = extract_articles(news.dropDuplicates(response_key))
        threads = extract_comments(
            comments.dropDuplicates(response_key).join(listed_responses, response_key)
        )
        records = items_to_records(articles, NEWS).union(
            items_to_records(threads, VIDEO)
        )
        topic_table(spark, topic_path).append_missing(records, gather=True)

    def quarantine_rejected() -> None:
        quarantine_table(spark, quarantine_path).append_new(rejected_responses(pages))

    run_concurrently(spark, publish, quarantine_rejected)


def publish_archive_search(
    spark: SparkSession, configs_path: str, archive_path: str, topic_path: str
) -> None:
    """Search the archive for each feed config and publish the matches, dated by its `as_of`.

    Each post is published once per config, even if it matches again in a later search window.
    """
    configs = FEED_CONFIGS.read(spark, configs_path)
    messages = search_archive(configs, POST_ARCHIVE.read_spread(spark, archive_path))
    search_time = midnight_before("as_of", lit(0))
    new_records = to_records(
        messages, ARCHIVE_ORIGIN, ("config_id", "post_id"), col("text"), search_time
    )
    topic = topic_table(spark, topic_path)
    # Record search dates before publishing, so later runs only scan those times for duplicates.
    search_dates = DayPartitionedTable(
        spark, f"{topic_path}/_searches/{SEARCH_DATES.name}", SEARCH_DATES, "as_of"
    )
    if not search_dates.is_empty():
        existing = topic.read_during(
            compute_time_spans(search_dates.read(), search_dates.time)
        )
        new_records = new_records.join(existing, list(topic.layout.key), "left_anti")
    search_dates.append_new(configs.select(search_time.alias("as_of")))
    topic.append(rebalance_by_day(new_records, topic.time))
