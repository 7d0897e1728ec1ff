"""Term and phrase analysis of posts about the tracked keywords."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chattergauge.operators.messages import deduplicate_mentions, distinct_posts
from chattergauge.queries.inputs import Inputs
from chattergauge.reports import wording
from chattergauge.sources.schemas import SENTIMENT_LEXICON


def trending_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten fastest-rising terms per day, including out-of-vocabulary terms."""
    inputs = Inputs(spark, data_dir)
    return wording.find_rising_terms(
        deduplicate_mentions(inputs.messages(), ["body"]), inputs.stop_words()
    )


def sentiment_driver_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the distinctive terms in each keyword's positive and negative mentions."""
    inputs = Inputs(spark, data_dir)
    return wording.find_distinctive_terms(
        inputs.scored_mentions("body"),
        inputs.stop_words(),
        inputs.read(SENTIMENT_LEXICON),
    )


def key_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bigrams that occur far more often than expected by chance."""
    inputs = Inputs(spark, data_dir)
    return wording.find_collocations(
        distinct_posts(inputs.messages()), inputs.stop_words()
    )


def keyword_co_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tracked keywords that co-occur in the same posts."""
    inputs = Inputs(spark, data_dir)
    return wording.compute_co_mentions(inputs.messages(), inputs.configs())


def keyword_graph_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank extracted keywords by their centrality in the co-occurrence graph."""
    inputs = Inputs(spark, data_dir)
    return wording.rank_keywords_by_centrality(inputs.messages(), inputs.term_weights())
