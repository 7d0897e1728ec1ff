"""Queries for scoring message sentiment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from chattergauge.functions.sentiment import request_payload, request_snippet
from chattergauge.operators.scorer_log import SENTIMENT_COLUMNS
from chattergauge.plans.train import train_sentiment
from chattergauge.queries.inputs import Inputs
from chattergauge.sources.schemas import RECORD_KEY
from chattergauge.storage import create_scratch_folder


def sentiment_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the remote scorer request for each message, marking blank messages as skipped."""
    snippet = col("snippet")
    messages = (
        Inputs(spark, data_dir)
        .messages()
        .withColumn("snippet", request_snippet("text"))
    )
    return messages.select(
        *RECORD_KEY,
        snippet.isNull().alias("skipped"),
        snippet,
        request_payload(snippet).alias("payload"),
    )


def lexicon_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each message using the sentiment lexicon."""
    scored = Inputs(spark, data_dir).scored_messages()
    return scored.select(
        *RECORD_KEY, "positive_hits", "negative_hits", *SENTIMENT_COLUMNS
    )


def sentiment_model_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a local classifier on the remote scorer's labels and return test set predictions."""
    inputs = Inputs(spark, data_dir)
    folder = create_scratch_folder(spark, "sentiment-model")
    return train_sentiment(
        inputs.messages(), inputs.calls(), inputs.stop_words(), folder
    )
