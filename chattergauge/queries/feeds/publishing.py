"""Ingestion jobs. Each returns the published messages, read back from the topic folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from chattergauge.functions.text import from_utf8
from chattergauge.operators.responses import (
    COMMENT_PAGE,
    NEWS_PAGE,
    VIDEO_PAGE,
    PageFormat,
)
from chattergauge.plans.ingest import (
    RESPONSE_TABLES,
    ResponsePaths,
    publish_archive_search,
    publish_responses,
)
from chattergauge.queries.inputs import Inputs
from chattergauge.sinks.topic import response_origin, topic_table
from chattergauge.sources import schemas
from chattergauge.storage import create_scratch_folder
from chattergauge.streaming.fetchers import Fetcher
from chattergauge.streaming.runner import StreamRun


def _read_published_records(spark: SparkSession, folder: str) -> DataFrame:
    records = topic_table(spark, f"{folder}/topic").read()
    decoded_cols = {
        "keyword": from_utf8("record_key"),
        "text": from_utf8("record_value"),
    }
    return records.withColumns(decoded_cols)


def _run_fetchers(inputs: Inputs, *page_formats: PageFormat) -> DataFrame:
    spark = inputs.spark
    folder = create_scratch_folder(inputs.spark, "fetcher")
    streams = {fmt: inputs.stream(RESPONSE_TABLES[fmt]) for fmt in page_formats}
    run = StreamRun(f"{folder}/progress")
    fetcher = Fetcher(spark, f"{folder}/topic", f"{folder}/quarantine", run)
    fetcher.follow(streams).awaitTermination()
    output_cols = (*response_origin(), "video_id", "keyword", "record_time", "text")
    return _read_published_records(spark, folder).select(*output_cols).drop("platform")


def ingest_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the articles and comments from all stored responses as tagged messages."""
    folder = create_scratch_folder(spark, "ingest")
    response_paths = ResponsePaths.under(data_dir)
    publish_responses(spark, response_paths, f"{folder}/topic", f"{folder}/quarantine")
    return _read_published_records(spark, folder).select(
        *response_origin(), "keyword", "text"
    )


def ingest_news_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream news responses and publish their articles."""
    return _run_fetchers(Inputs(spark, data_dir), NEWS_PAGE).drop("video_id")


def ingest_comments_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match video and comment responses in either arrival order and publish the comments."""
    return _run_fetchers(Inputs(spark, data_dir), VIDEO_PAGE, COMMENT_PAGE)


def archive_search_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search the archive for each config and publish the matching articles and video comments."""
    folder = create_scratch_folder(spark, "archive-search")
    inputs = Inputs(spark, data_dir)
    configs_path, archive_path = map(
        inputs.path, (schemas.FEED_CONFIGS, schemas.POST_ARCHIVE)
    )
    publish_archive_search(spark, configs_path, archive_path, f"{folder}/topic")
    return _read_published_records(spark, folder).select(
        col("origin_id").alias("config_id"),
        col("item_id").alias("post_id"),
        "keyword",
        "text",
    )
