"""Streaming and batch enrichment jobs. Each returns the output it wrote."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from chattergauge.plans.backfill import BACKFILLED_RESULTS, backfill_results
from chattergauge.plans.end_to_end import run_end_to_end
from chattergauge.plans.ingest import ResponsePaths
from chattergauge.queries.inputs import Inputs
from chattergauge.sinks.topic import response_origin
from chattergauge.sources.history import split_into_loads
from chattergauge.sources.schemas import (
    CORPUS_FILES,
    MESSAGE_LOG,
    SCORER_CALLS,
    STOP_WORDS,
)
from chattergauge.storage import Folder, create_scratch_folder
from chattergauge.streaming.batch_log import BatchLog
from chattergauge.streaming.processing import result_folder, start_processing
from chattergauge.streaming.runner import StreamRun

CATCH_UP_BATCHES = 3


def enrich_message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each streamed record with a sentiment, a predicted topic and three keywords."""
    inputs = Inputs(spark, data_dir)
    folder = create_scratch_folder(spark, "processing")
    enricher = inputs.enricher()
    sink = result_folder(spark, f"{folder}/results", enricher)
    run = StreamRun(f"{folder}/progress")
    start_processing(inputs.stream(MESSAGE_LOG), enricher, sink, run).awaitTermination()
    return sink.read()


def micro_batch_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rows, offsets, duration and backlog per micro-batch and partition during catch-up."""
    inputs = Inputs(spark, data_dir)
    folder = create_scratch_folder(spark, "batch-log")
    landing_folder = Folder(spark, f"{folder}/inbox")
    for batch in split_into_loads(
        inputs.read_spread(MESSAGE_LOG), "record_time", CATCH_UP_BATCHES
    ):
        batch.write.parquet(landing_folder.path, mode="append")
    files_per_batch = math.ceil(len(landing_folder.names()) / CATCH_UP_BATCHES)

    enricher = inputs.enricher()
    batch_log = BatchLog(spark, f"{folder}/batches")
    start_processing(
        MESSAGE_LOG.stream(spark, landing_folder.path, files_per_batch),
        enricher,
        result_folder(spark, f"{folder}/results", enricher),
        StreamRun(f"{folder}/progress"),
        batch_log,
    ).awaitTermination()
    return batch_log.read_with_backlog(landing_folder.path)


def enrich_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the result table in batch, using sentiment from the scorer's logged replies."""
    inputs = Inputs(spark, data_dir)
    folder = create_scratch_folder(spark, "backfill")
    backfill_results(
        spark, data_dir, inputs.path(MESSAGE_LOG), inputs.path(SCORER_CALLS), folder
    )
    return BACKFILLED_RESULTS.read(spark, folder)


def feeds_to_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the responses, train on the corpus, and enrich the published messages."""
    inputs = Inputs(spark, data_dir)
    results = run_end_to_end(
        spark,
        ResponsePaths.under(data_dir),
        inputs.path(CORPUS_FILES),
        inputs.lexicon(),
        create_scratch_folder(spark, "end-to-end"),
        inputs.path(STOP_WORDS),
    )
    enrichment_cols = ("sentiment_label", "sentiment_score", "category", "keywords")
    return results.select(
        *response_origin(), "keyword", "event_time", "text", *enrichment_cols
    )
