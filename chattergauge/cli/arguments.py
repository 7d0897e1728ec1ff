"""Shared CLI arguments and helpers that build objects from their parsed values."""

from __future__ import annotations

import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from chattergauge.models.bundle import load_topic_model
from chattergauge.models.scorers import (
    ClassifierScorer,
    EndpointScorer,
    Lexicon,
    SentimentScorer,
)
from chattergauge.operators.messages import decode_records
from chattergauge.sinks.compaction import TARGET_FILE_BYTES
from chattergauge.sources import kafka
from chattergauge.sources.http import JsonService
from chattergauge.sources.schemas import MESSAGE_LOG, SENTIMENT_LEXICON
from chattergauge.streaming.runner import StreamRun

KAFKA_PREFIX = "kafka://"

HELP = {
    "archive": "table of archived posts",
    "calls": "table of calls to the sentiment scorer",
    "comments": "table of comment responses",
    "configs": "table of feed configs",
    "corpus": "folder of <label>/<name>.txt files, or a .parquet table of them",
    "data": "folder with the input tables as <name>.parquet",
    "endpoint": "URL of the remote sentiment model",
    "files": "table of corpus files",
    "job": "the command that keeps the table",
    "model": "folder of the topic model",
    "name": "name of the query",
    "news": "table of news responses",
    "output": "folder to write to",
    "progress": "checkpoint folder; use the same one to resume",
    "quarantine": "folder for responses that cannot be used",
    "records": "table of the topic's records",
    "responses": "folder with the news, video and comment response tables",
    "results": "folder or JDBC URL of the result table",
    "servers": "Kafka bootstrap servers",
    "source": f"table of the topic's records, or {KAFKA_PREFIX}<servers>",
    "topic": "folder to which messages are published",
    "--batch-log": "folder for the offsets and duration of every batch",
    "--call-log": "folder for the calls to --endpoint, by default in the progress folder",
    "--endpoint": "score sentiment with the remote model at this URL",
    "--file-mb": "size that merged files should have",
    "--lexicon": "score sentiment with this table of words",
    "--live": "go on every ten seconds instead of ending when caught up",
    "--news-url": "scheme and host of the news provider's API",
    "--output": "folder for the whole result as Parquet",
    "--published": "the source is a folder to which messages were published",
    "--sentiment-model": "score sentiment with the model in this folder",
    "--starting-offsets": "where a first start on Kafka begins: latest if live, else earliest",
    "--stop-words": "table of stop words, in place of Spark's English ones",
    "--strip-tag": "analyse texts without their source tag",
    "--video-url": "scheme and host of the video provider's API",
}
SETTINGS = {
    **dict.fromkeys(("--live", "--published", "--strip-tag"), {"action": "store_true"}),
    **dict.fromkeys(("--news-url", "--video-url"), {"required": True}),
    "--file-mb": {"type": int, "default": TARGET_FILE_BYTES // 2**20},
}

Action = Callable[[SparkSession, Namespace], StreamingQuery | None]


@dataclass(frozen=True)
class OneOf:
    """A group of mutually exclusive CLI options."""

    names: tuple[str, ...]
    required: bool = False


SCORER_OPTIONS = OneOf(("--lexicon", "--endpoint", "--sentiment-model"), required=True)
STREAM_OPTIONS = ("progress", "--live")
SOURCE_OPTIONS = ("source", "--starting-offsets")


@dataclass(frozen=True)
class Command:
    """A subcommand and its arguments. The action function provides its name and help text."""

    action: Action
    arguments: tuple[str | OneOf, ...]

    @property
    def name(self) -> str:
        return self.action.__name__.replace("_", "-")

    def configure(self, parser: ArgumentParser) -> None:
        parser.set_defaults(action=self.action)
        for argument in self.arguments:
            target, names = parser, (argument,)
            if isinstance(argument, OneOf):
                target = parser.add_mutually_exclusive_group(required=argument.required)
                names = argument.names
            for name in names:
                target.add_argument(name, help=HELP[name], **SETTINGS.get(name, {}))


def command(*arguments: str | OneOf) -> Callable[[Action], Command]:
    return lambda action: Command(action, arguments)


def get_secret(name: str) -> str:
    """Read a credential from the environment, which keeps it out of process listings."""
    env_var = f"CHATTERGAUGE_{name}"
    if env_var not in os.environ:
        raise SystemExit(f"set the environment variable {env_var}")
    return os.environ[env_var]


def build_stream_run(args: Namespace) -> StreamRun:
    return StreamRun(args.progress, args.live)


def build_scorer(spark: SparkSession, args: Namespace) -> SentimentScorer:
    if args.endpoint:
        return EndpointScorer(JsonService(args.endpoint, get_secret("SCORER_TOKEN")))
    if args.sentiment_model:
        return ClassifierScorer(load_topic_model(spark, args.sentiment_model))
    return Lexicon.load(SENTIMENT_LEXICON.read(spark, args.lexicon))


def read_messages(spark: SparkSession, args: Namespace) -> DataFrame:
    return decode_records(MESSAGE_LOG.read_spread(spark, args.records))


def read_record_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.source.startswith(KAFKA_PREFIX):
        servers = args.source.removeprefix(KAFKA_PREFIX)
        offsets = args.starting_offsets or ("latest" if args.live else "earliest")
        return kafka.subscribe(spark, servers, starting_offsets=offsets)
    return MESSAGE_LOG.stream(spark, args.source)
