"""Poll the providers: run each feed config's search on the executors and store the responses.

Responses, including failures, are stored raw for the downstream ingestion jobs.
"""

from __future__ import annotations

from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64
from pyspark.sql.streaming import StreamingQuery

from chattergauge.functions.tags import NEWS, VIDEO
from chattergauge.operators.requests import build_request
from chattergauge.operators.responses import POLLED_VIDEO_KEY, extract_videos
from chattergauge.plans.ingest import RESPONSE_TABLES, ResponsePaths
from chattergauge.sources.http import Endpoint, SearchService, reply_from
from chattergauge.sources.schemas import (
    COMMENT_RESPONSES,
    NEWS_RESPONSES,
    VIDEO_RESPONSES,
)
from chattergauge.sources.tables import Table, repartition_across_cores
from chattergauge.storage import persisted
from chattergauge.streaming.runner import StreamRun


class Providers(NamedTuple):
    news: Endpoint
    video: Endpoint

    @classmethod
    def at(
        cls, news_url: str, news_key: str, video_url: str, video_key: str
    ) -> Providers:
        """Create the news and video API clients, which use different API key parameter names."""
        news = SearchService(news_url, "apiKey", news_key)
        return cls(news, SearchService(video_url, "key", video_key))


def _fetch_responses(df: DataFrame, endpoint: Endpoint, request: Column) -> DataFrame:
    """Fetch a response for each distinct request.

    Calls are I/O-bound, so even small inputs are repartitioned across all cores.
    """
    requests = df.withColumn(
        "response_id", xxhash64("feed", "keyword", "polled_at", request)
    )
    deduplicated = repartition_across_cores(requests, ["response_id"]).dropDuplicates(
        ["response_id"]
    )
    return deduplicated.withColumn("reply", reply_from(endpoint, request)).select(
        "*", "reply.*"
    )


def _append_responses(responses: DataFrame, table: Table, path: str) -> None:
    responses.select(*table.columns).hint("rebalance").write.parquet(
        path, mode="append"
    )


def poll_once(
    configs: DataFrame,
    providers: Providers,
    output_paths: ResponsePaths,
    polled_at: datetime,
) -> None:
    """Fetch one page for each config, and one page of comments for each video found."""
    news_request, video_request, comments_request = (
        build_request(page).target() for page in RESPONSE_TABLES
    )
    polls = configs.withColumn("polled_at", lit(polled_at))
    news, videos = (
        polls.filter(col("platform") == platform) for platform in (NEWS, VIDEO)
    )
    _append_responses(
        _fetch_responses(news, providers.news, news_request),
        NEWS_RESPONSES,
        output_paths.news,
    )
    with persisted(
        _fetch_responses(videos, providers.video, video_request)
    ) as video_responses:
        _append_responses(video_responses, VIDEO_RESPONSES, output_paths.videos)
        found_videos = (
            extract_videos(video_responses)
            .join(video_responses.select("response_id", "max_results"), "response_id")
            .groupBy(*POLLED_VIDEO_KEY)
            .agg(F.max("max_results").alias("max_results"))
        )
        _append_responses(
            _fetch_responses(found_videos, providers.video, comments_request),
            COMMENT_RESPONSES,
            output_paths.comments,
        )


def start_polling(
    configs: DataFrame,
    providers: Providers,
    output_paths: ResponsePaths,
    run: StreamRun,
) -> StreamingQuery:
    """Poll on each trigger: once, or every ten seconds if the run is live."""
    ticks = configs.sparkSession.readStream.format("rate-micro-batch").load(
        rowsPerBatch=1
    )
    return run.for_each_batch(
        ticks, lambda *_: poll_once(configs, providers, output_paths, datetime.now(UTC))
    )
