"""Inference and model health queries for the deployed topic model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chattergauge.models.evaluation import confusion_counts, label_metrics
from chattergauge.models.term_weights import FEATURES, KEYWORDS
from chattergauge.models.vocabulary import fit_vocabulary
from chattergauge.queries.inputs import Inputs
from chattergauge.reports import model_health
from chattergauge.sources.schemas import RECORD_KEY


def message_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each message as a sparse TF-IDF vector over the deployed vocabulary."""
    inputs = Inputs(spark, data_dir)
    features = inputs.term_weights().apply(inputs.messages(), [FEATURES])
    return features.select(*RECORD_KEY, "term_idxs", "term_counts", "weights")


def message_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each message's top three keywords by TF-IDF weight."""
    inputs = Inputs(spark, data_dir)
    annotated = inputs.term_weights().apply(inputs.messages(), [KEYWORDS])
    return annotated.select(*RECORD_KEY, "keywords")


def topic_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's predicted topic and its probability."""
    inputs = Inputs(spark, data_dir)
    classified = inputs.topic_model().classify(inputs.messages())
    return classified.select(*RECORD_KEY, "category_idx", "category", "probability")


def deployed_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the deployed model's per-label precision, recall and F1 on the corpus."""
    inputs = Inputs(spark, data_dir)
    classified = inputs.topic_model().classify(inputs.corpus())
    predictions = classified.withColumnRenamed("category", "predicted_label")
    return label_metrics(confusion_counts(predictions))


def vocabulary_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the deployed vocabulary with a newly fitted one, with message volume per term."""
    inputs = Inputs(spark, data_dir)
    stop_words = inputs.stop_words()
    new_vocabulary = fit_vocabulary(inputs.corpus(), stop_words)
    return model_health.compare_vocabularies(
        inputs.model_terms(), new_vocabulary, inputs.messages(), stop_words
    )


def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the deployed vocabulary's daily coverage of message text."""
    inputs = Inputs(spark, data_dir)
    return model_health.compute_daily_coverage(
        inputs.messages(), inputs.model_terms(), inputs.stop_words()
    )


def unknown_terms_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the deployed model's most frequent out-of-vocabulary terms in the messages."""
    inputs = Inputs(spark, data_dir)
    return model_health.find_frequent_oov_terms(
        inputs.messages(), inputs.model_terms(), inputs.stop_words()
    )


def source_tag_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often each feed's source tag changes the predicted topic or keywords."""
    inputs = Inputs(spark, data_dir)
    return model_health.measure_tag_effects(inputs.messages(), inputs.topic_model())


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically sample ten full results per topic and sentiment for manual review."""
    inputs = Inputs(spark, data_dir)
    return model_health.sample_for_review(
        inputs.topic_model().classify(inputs.scored_messages())
    )
