"""Queries that extract items from stored provider responses and report on feed health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chattergauge.operators.responses import deduplicate_items, rejected_responses
from chattergauge.plans.articles import ArticleStore
from chattergauge.plans.ingest import ResponsePaths
from chattergauge.queries.inputs import Inputs
from chattergauge.reports import audience, feeds
from chattergauge.reports.requests import audit_requests
from chattergauge.sinks.quarantine import quarantine_table
from chattergauge.sources.history import split_into_loads
from chattergauge.sources.schemas import (
    COMMENT_RESPONSES,
    NEWS_RESPONSES,
    VIDEO_RESPONSES,
)
from chattergauge.storage import create_scratch_folder
from chattergauge.streaming.comments import LiveComments
from chattergauge.streaming.runner import StreamRun


def news_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated articles from news polls, with their link, outlet and text."""
    return deduplicate_items(Inputs(spark, data_dir).articles())


def video_search_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated video search results."""
    return deduplicate_items(Inputs(spark, data_dir).videos())


def comment_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated top-level comments from comment polls."""
    return deduplicate_items(Inputs(spark, data_dir).comments())


def response_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid responses and return them with their rejection reasons."""
    quarantine = quarantine_table(spark, create_scratch_folder(spark, "quarantine"))
    quarantine.append_new(rejected_responses(ResponsePaths.under(data_dir).read(spark)))
    rejected = quarantine.read()
    return rejected.select(
        "source", "response_id", "keyword", "http_status", "reason", "message"
    )


def video_fetch_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile video search results with comment pages to find missed fetches and orphans."""
    inputs = Inputs(spark, data_dir)
    return feeds.reconcile_fetches(
        *map(inputs.read_spread, (VIDEO_RESPONSES, COMMENT_RESPONSES))
    )


def feed_poll_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report failed polls, idle polls and the duplicate item rate for each feed."""
    inputs = Inputs(spark, data_dir)
    return feeds.compute_poll_yield(
        *map(inputs.read_spread, (NEWS_RESPONSES, VIDEO_RESPONSES))
    )


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each feed's periods of consecutive failed polls and their recovery times."""
    inputs = Inputs(spark, data_dir)
    return feeds.find_outages(
        *map(inputs.read_spread, (NEWS_RESPONSES, VIDEO_RESPONSES))
    )


def poll_request_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each response against the page size and date window of its request."""
    responses = ResponsePaths.under(data_dir).read(spark)
    return audit_requests(Inputs(spark, data_dir).configs(), responses)


def article_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert articles in incremental loads and return the latest version of each."""
    responses = Inputs(spark, data_dir).read_spread(NEWS_RESPONSES)
    store = ArticleStore(spark, create_scratch_folder(spark, "articles"))
    for batch in split_into_loads(responses, "polled_at", loads=3):
        store.merge(batch)
    return store.read()


def stream_comment_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert comments from the response stream and return their latest text and like counts."""
    folder = create_scratch_folder(spark, "comments")
    comments = LiveComments(spark, f"{folder}/table")
    responses = Inputs(spark, data_dir).stream(COMMENT_RESPONSES)
    comments.follow(responses, StreamRun(f"{folder}/progress")).awaitTermination()
    return comments.read()


def comment_edit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each comment's text versions with their validity intervals."""
    return audience.build_edit_history(Inputs(spark, data_dir).comments())
