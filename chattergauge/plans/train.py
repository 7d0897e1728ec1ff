"""Training jobs that fit, evaluate, tune and save classifiers."""

from __future__ import annotations

from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, try_divide

from chattergauge.functions.sentiment import LABELS
from chattergauge.functions.text import lower_case
from chattergauge.models import evaluation
from chattergauge.models.bundle import load_topic_model
from chattergauge.models.training import train_classifier
from chattergauge.operators.scorer_log import get_snippet_sentiments
from chattergauge.session import parallel_map
from chattergauge.sources.corpus import read_corpus, read_stop_words
from chattergauge.storage import materialize, replacing_entries

# Short texts with noisy labels need strong regularization to avoid overfitting to rare words.
SENTIMENT_PENALTY = 0.1

_TRIAL_SCHEMA = (
    "setting int, fold int, penalty double, train_docs bigint, test_docs bigint, "
    "vocabulary_size int, correct bigint"
)


def train_topics(
    spark: SparkSession,
    corpus_path: str,
    model_path: str,
    stop_words_path: str | None = None,
) -> None:
    """Fit the topic model on the full corpus and save it, overwriting any model at `model_path`."""
    documents = read_corpus(spark, corpus_path)
    train_classifier(documents, read_stop_words(spark, stop_words_path)).save(
        spark, model_path
    )


def evaluate_topics(
    documents: DataFrame, stop_words: DataFrame, report_path: str
) -> DataFrame:
    """Train on an 80/20 split of the documents and return the test set predictions.

    The `accuracy`, `confusion` and `labels` tables are written to `report_path`.
    """
    spark = documents.sparkSession
    train_df, test_df = evaluation.split_train_test(documents)
    model = train_classifier(train_df, stop_words).for_serving(spark)
    predictions = materialize(evaluation.predict_labels(model, test_df).drop("text"))
    confusion = evaluation.confusion_counts(predictions)
    tables = {
        "accuracy": evaluation.accuracy(confusion),
        "confusion": confusion,
        "labels": evaluation.label_metrics(confusion),
    }
    with replacing_entries(spark, report_path) as staging:
        parallel_map(
            spark, lambda name: tables[name].write.parquet(f"{staging}/{name}"), tables
        )
    return predictions


def tune_topics(
    documents: DataFrame, stop_words: DataFrame, model_path: str
) -> DataFrame:
    """Cross-validate the regularization penalty, save the best model, and return all trials."""
    spark = documents.sparkSession
    folds = evaluation.Folds.of(documents)
    trials = evaluation.cross_validate(folds, stop_words)
    best_setting = evaluation.select_best_setting(trials)
    (best_model,) = folds.train(stop_words, [evaluation.PENALTIES[best_setting]])
    best_model.save(spark, model_path)
    return (
        spark.createDataFrame([astuple(trial) for trial in trials], _TRIAL_SCHEMA)
        .withColumn("accuracy", try_divide("correct", "test_docs"))
        .withColumn("chosen", col("setting") == best_setting)
        .drop("correct")
    )


def train_sentiment(
    messages: DataFrame, calls: DataFrame, stop_words: DataFrame, model_path: str
) -> DataFrame:
    """Train a local sentiment classifier on the remote scorer's logged labels and save it.

    Returns the saved model's predictions for the 20% of snippets held out as a test set.
    """
    spark = messages.sparkSession
    labelled_snippets = get_snippet_sentiments(messages, calls).select(
        col("snippet").alias("text"), lower_case("sentiment_label").alias("label")
    )
    examples = materialize(labelled_snippets.filter(col("label").isin(*LABELS)))
    train_df, test_df = evaluation.split_train_test(examples)
    train_classifier(train_df, stop_words, SENTIMENT_PENALTY).save(spark, model_path)
    predictions = load_topic_model(spark, model_path).classify(test_df)
    return predictions.select(
        col("text").alias("snippet"), "label", col("category").alias("predicted_label")
    )
