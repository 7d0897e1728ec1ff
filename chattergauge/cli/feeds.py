"""Commands that fetch and publish posts."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from chattergauge.cli.arguments import (
    STREAM_OPTIONS,
    command,
    get_secret,
    read_messages,
    build_stream_run,
)
from chattergauge.plans.articles import ArticleStore
from chattergauge.plans.ingest import (
    ResponsePaths,
    publish_archive_search,
    publish_responses,
)
from chattergauge.plans.poll import Providers, start_polling
from chattergauge.sinks.text_archive import append_to_archive
from chattergauge.sources.schemas import FEED_CONFIGS, NEWS_RESPONSES
from chattergauge.streaming.fetchers import Fetcher, relay_to_kafka


@command("configs", "responses", *STREAM_OPTIONS, "--news-url", "--video-url")
def poll(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Poll the provider APIs with the configured feed searches and store the responses."""
    providers = Providers.at(
        args.news_url, get_secret("NEWS_KEY"), args.video_url, get_secret("VIDEO_KEY")
    )
    configs = FEED_CONFIGS.read(spark, args.configs)
    return start_polling(
        configs, providers, ResponsePaths.under(args.responses), build_stream_run(args)
    )


@command("responses", "topic", "quarantine")
def ingest(spark: SparkSession, args: Namespace) -> None:
    """Publish articles and comments from stored responses."""
    publish_responses(
        spark, ResponsePaths.under(args.responses), args.topic, args.quarantine
    )


@command("responses", "topic", "quarantine", *STREAM_OPTIONS)
def follow(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Publish articles and comments as responses arrive."""
    responses = ResponsePaths.under(args.responses).stream(spark)
    return Fetcher(spark, args.topic, args.quarantine, build_stream_run(args)).follow(
        responses
    )


@command("configs", "archive", "topic")
def search(spark: SparkSession, args: Namespace) -> None:
    """Search archived posts using the feed configs and publish the matches."""
    publish_archive_search(spark, args.configs, args.archive, args.topic)


@command("topic", "servers", *STREAM_OPTIONS)
def relay(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Forward published messages to Kafka."""
    return relay_to_kafka(spark, args.topic, args.servers, build_stream_run(args))


@command("news", "output")
def merge_articles(spark: SparkSession, args: Namespace) -> None:
    """Merge a batch of news responses into the current articles table."""
    ArticleStore(spark, args.output).merge(NEWS_RESPONSES.read_spread(spark, args.news))


@command("records", "output")
def archive_text(spark: SparkSession, args: Namespace) -> None:
    """Append messages to a plain-text archive."""
    append_to_archive(read_messages(spark, args), args.output)


COMMANDS = (poll, ingest, follow, search, relay, merge_articles, archive_text)
