"""Commands that enrich messages and maintain the result tables."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from chattergauge.cli.arguments import (
    SCORER_OPTIONS,
    SOURCE_OPTIONS,
    STREAM_OPTIONS,
    OneOf,
    build_scorer,
    command,
    read_record_stream,
    get_secret,
    read_messages,
    build_stream_run,
)
from chattergauge.models.bundle import load_topic_model
from chattergauge.models.enrichment import Enricher
from chattergauge.operators.scorer_log import parse_replies
from chattergauge.plans.backfill import backfill_results
from chattergauge.plans.end_to_end import run_end_to_end
from chattergauge.plans.ingest import ResponsePaths
from chattergauge.plans.recovery import Recovery
from chattergauge.plans.repair import SentimentStore
from chattergauge.plans.rescore import TopicStore
from chattergauge.sinks.call_log import call_log_table
from chattergauge.sinks.compaction import compact_days
from chattergauge.sinks.database import ResultDatabase
from chattergauge.sources.schemas import MESSAGE_LOG, PUBLISHED_RECORDS, SCORER_CALLS
from chattergauge.streaming.batch_log import BatchLog
from chattergauge.streaming.processing import result_folder, start_processing

# The batch log requires offsets, which published records do not have.
_SOURCE_OPTIONS = OneOf(("--published", "--batch-log"))


def _build_enricher(spark: SparkSession, args: Namespace) -> Enricher:
    source_schema = PUBLISHED_RECORDS if args.published else MESSAGE_LOG
    model = load_topic_model(spark, args.model)
    return Enricher(model, build_scorer(spark, args), source_schema, args.strip_tag)


@command(
    "model",
    *SOURCE_OPTIONS,
    "results",
    *STREAM_OPTIONS,
    SCORER_OPTIONS,
    "--call-log",
    "--strip-tag",
    _SOURCE_OPTIONS,
)
def process(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Enrich streamed messages with sentiment, topic and keywords, and write the results."""
    enricher = _build_enricher(spark, args)
    if args.published:
        records = PUBLISHED_RECORDS.stream(spark, args.source)
    else:
        records = read_record_stream(spark, args)
    if args.results.startswith("jdbc:"):
        credentials = get_secret("DB_USER"), get_secret("DB_PASSWORD")
        sink = ResultDatabase(
            spark, args.results, *credentials, with_status=enricher.is_remote
        )
    else:
        sink = result_folder(spark, args.results, enricher)
    batch_log = BatchLog(spark, args.batch_log) if args.batch_log else None
    call_log_path = args.call_log or f"{args.progress}/calls"
    call_log = (
        call_log_table(spark, call_log_path, enricher.source)
        if enricher.is_remote
        else None
    )
    return start_processing(
        records, enricher, sink, build_stream_run(args), batch_log, call_log
    )


@command("model", "output", "calls", "endpoint", "--strip-tag", "--published")
def recover(spark: SparkSession, args: Namespace) -> None:
    """Retry failed scorer calls logged by `process` and repair its result directory."""
    enricher = _build_enricher(spark, args)
    results = result_folder(spark, args.output, enricher)
    recovery = Recovery(
        enricher, results, call_log_table(spark, args.calls, enricher.source)
    )
    recovery.retry()
    recovery.repair()


@command("output", "--file-mb")
def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact small files in a result, call log or quarantine directory."""
    compact_days(spark, args.output, args.file_mb * 2**20)


@command("responses", "corpus", "output", SCORER_OPTIONS, "--stop-words")
def end_to_end(spark: SparkSession, args: Namespace) -> None:
    """Run ingestion, training and processing in sequence."""
    response_paths = ResponsePaths.under(args.responses)
    scorer = build_scorer(spark, args)
    run_end_to_end(
        spark, response_paths, args.corpus, scorer, args.output, args.stop_words
    )


@command("model", "records", "calls", "output")
def backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill results from stored records, using logged scorer responses for sentiment."""
    backfill_results(spark, args.model, args.records, args.calls, args.output)


@command("records", "calls", "output")
def repair(spark: SparkSession, args: Namespace) -> None:
    """Store each record's first sentiment result, replacing failures with later results."""
    responses = parse_replies(SCORER_CALLS.read_spread(spark, args.calls))
    SentimentStore(spark, args.output).update(
        MESSAGE_LOG.read(spark, args.records), responses
    )


@command("model", "records", "output")
def score_topics(spark: SparkSession, args: Namespace) -> None:
    """Store each message's topic and keywords as a baseline for comparing later models."""
    model = load_topic_model(spark, args.model)
    TopicStore(spark, args.output).store(read_messages(spark, args), model)


@command("model", "output")
def rescore(spark: SparkSession, args: Namespace) -> None:
    """Rescore the `score-topics` output with a new model, preserving the original predictions."""
    TopicStore(spark, args.output).rescore(load_topic_model(spark, args.model))


COMMANDS = (
    process,
    recover,
    compact,
    end_to_end,
    backfill,
    repair,
    score_topics,
    rescore,
)
