"""Run the full pipeline: ingest, train and process."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chattergauge.models.bundle import load_topic_model
from chattergauge.models.enrichment import Enricher
from chattergauge.models.scorers import SentimentScorer
from chattergauge.plans.ingest import ResponsePaths, publish_responses
from chattergauge.plans.train import train_topics
from chattergauge.session import run_concurrently
from chattergauge.sources.schemas import PUBLISHED_RECORDS
from chattergauge.streaming.processing import result_folder, start_processing
from chattergauge.streaming.runner import StreamRun


def run_end_to_end(
    spark: SparkSession,
    response_paths: ResponsePaths,
    corpus_path: str,
    scorer: SentimentScorer,
    output_path: str,
    stop_words_path: str | None = None,
) -> DataFrame:
    """Update the result table under `output_path` from the stored responses and return it.

    The jobs share only the published records and the saved model. Reruns are incremental: only
    new records are published and processed.
    """
    topic_path = f"{output_path}/topic"
    model_path = f"{output_path}/model"
    run_concurrently(
        spark,
        lambda: publish_responses(
            spark, response_paths, topic_path, f"{output_path}/quarantine"
        ),
        lambda: train_topics(spark, corpus_path, model_path, stop_words_path),
    )
    enricher = Enricher(load_topic_model(spark, model_path), scorer, PUBLISHED_RECORDS)
    results = result_folder(spark, f"{output_path}/results", enricher)
    records = PUBLISHED_RECORDS.stream(spark, topic_path)
    start_processing(
        records, enricher, results, StreamRun(f"{output_path}/progress")
    ).awaitTermination()
    return results.read()
