"""Queries for topic signature terms and unsupervised theme discovery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chattergauge.models.discovery import cluster_posts, theme_shares
from chattergauge.models.vocabulary import fit_vocabulary
from chattergauge.operators.messages import deduplicate_mentions, distinct_posts
from chattergauge.operators.word_lists import without_stop_words
from chattergauge.queries.inputs import Inputs
from chattergauge.reports.model_health import find_signature_terms
from chattergauge.storage import create_scratch_folder


def topic_signature_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty most distinctive terms for each topic in the corpus."""
    inputs = Inputs(spark, data_dir)
    documents = inputs.corpus()
    return find_signature_terms(
        documents, fit_vocabulary(documents, inputs.stop_words())
    )


def message_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster distinct posts by text similarity, write a summary, and return the assignments."""
    inputs = Inputs(spark, data_dir)
    vocabulary = without_stop_words(inputs.model_terms(), inputs.stop_words())
    assignments, cluster_summary = cluster_posts(
        distinct_posts(inputs.messages()), vocabulary
    )
    cluster_summary.write.parquet(f"{create_scratch_folder(spark, 'clusters')}/summary")
    return assignments


def latent_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return overlapping latent themes with their top terms and shares per keyword and day."""
    inputs = Inputs(spark, data_dir)
    return theme_shares(
        deduplicate_mentions(inputs.messages(), ["body"]), inputs.stop_words()
    )
