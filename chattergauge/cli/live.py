"""Commands that incrementally update tables from streams."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from chattergauge.cli.arguments import (
    SCORER_OPTIONS,
    SOURCE_OPTIONS,
    STREAM_OPTIONS,
    build_scorer,
    command,
    read_record_stream,
    build_stream_run,
)
from chattergauge.models.bundle import load_topic_model
from chattergauge.operators.messages import decode_records
from chattergauge.sources.schemas import COMMENT_RESPONSES, CORPUS_FILES, SCORER_CALLS
from chattergauge.streaming import monitors
from chattergauge.streaming.comments import LiveComments
from chattergauge.streaming.replies import ReplyMatcher
from chattergauge.streaming.repolls import PostDeduplicator
from chattergauge.streaming.vocabulary import LiveVocabulary


def _read_message_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    return decode_records(read_record_stream(spark, args))


def _start_monitor(
    monitor_cls: type[monitors.SentimentMonitor], spark: SparkSession, args: Namespace
) -> StreamingQuery:
    messages = _read_message_stream(spark, args)
    scorer = build_scorer(spark, args)
    return monitor_cls(spark, args.output).follow(
        messages, scorer, build_stream_run(args)
    )


@command(*SOURCE_OPTIONS, "output", *STREAM_OPTIONS, SCORER_OPTIONS)
def scoreboard(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Track running sentiment totals and the latest message per keyword."""
    return _start_monitor(monitors.KeywordScoreboard, spark, args)


@command(*SOURCE_OPTIONS, "output", *STREAM_OPTIONS, SCORER_OPTIONS)
def windows(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Aggregate sentiment per keyword over one-hour windows that slide every 15 minutes."""
    return _start_monitor(monitors.SentimentWindows, spark, args)


@command(*SOURCE_OPTIONS, "output", *STREAM_OPTIONS, SCORER_OPTIONS)
def bursts(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Track bursts of activity per keyword."""
    return _start_monitor(monitors.MentionBursts, spark, args)


@command("model", *SOURCE_OPTIONS, "output", *STREAM_OPTIONS)
def trending(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Maintain an hourly ranking of the most frequent extracted keywords."""
    monitor = monitors.TrendingKeywords(spark, args.output)
    weights = load_topic_model(spark, args.model).weights
    return monitor.follow(
        _read_message_stream(spark, args), weights, build_stream_run(args)
    )


@command(*SOURCE_OPTIONS, "output", *STREAM_OPTIONS)
def filter_repolls(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Deduplicate posts per keyword and day."""
    return PostDeduplicator(spark, args.output).follow(
        _read_message_stream(spark, args), build_stream_run(args)
    )


@command(*SOURCE_OPTIONS, "calls", "output", *STREAM_OPTIONS)
def match_replies(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Join each message to its scorer response, if one arrived within ten minutes."""
    records = read_record_stream(spark, args)
    calls = SCORER_CALLS.stream(spark, args.calls)
    return ReplyMatcher(spark, args.output).follow(
        records, calls, build_stream_run(args)
    )


@command("comments", "output", *STREAM_OPTIONS)
def track_comments(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Track the latest text and like count of each comment."""
    responses = COMMENT_RESPONSES.stream(spark, args.comments)
    return LiveComments(spark, args.output).follow(responses, build_stream_run(args))


@command("files", "output", *STREAM_OPTIONS)
def track_vocabulary(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Update corpus term statistics as new files arrive."""
    files = CORPUS_FILES.stream(spark, args.files)
    return LiveVocabulary(spark, args.output).follow(files, build_stream_run(args))


_LIVE_TABLES = {
    scoreboard.name: monitors.KeywordScoreboard,
    windows.name: monitors.SentimentWindows,
    bursts.name: monitors.MentionBursts,
    trending.name: monitors.TrendingKeywords,
    match_replies.name: ReplyMatcher,
    track_comments.name: LiveComments,
    track_vocabulary.name: LiveVocabulary,
}


@command("job", "output")
def compact_live(spark: SparkSession, args: Namespace) -> None:
    """Compact older data in a live table without stopping its streaming job."""
    if args.job not in _LIVE_TABLES:
        raise SystemExit(f"the job must be one of {', '.join(_LIVE_TABLES)}")
    _LIVE_TABLES[args.job](spark, args.output).compact()


COMMANDS = (
    scoreboard,
    windows,
    bursts,
    trending,
    filter_repolls,
    match_replies,
    track_comments,
    track_vocabulary,
    compact_live,
)
