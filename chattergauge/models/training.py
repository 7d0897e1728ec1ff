"""Fit the vectorizer, label indexer and classifier on documents with `label` and `text` columns."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import (
    IDF,
    CountVectorizerModel,
    RegexTokenizer,
    StringIndexerModel,
)
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, row_number

from chattergauge.functions.text import TOKEN_PATTERN, tokens
from chattergauge.models.bundle import ModelBundle
from chattergauge.models.logistic import sharded_examples
from chattergauge.models.vocabulary import select_vocabulary, token_statistics
from chattergauge.session import parallel_map, run_concurrently
from chattergauge.storage import persisted

# Stopping criteria for the classifier.
MAX_ITERATIONS = 100
TOLERANCE = 1e-6

# Each task returns a dense gradient per iteration, so it needs this much data to justify the cost.
MIN_ENTRIES_PER_TASK = 250_000
# MLlib iterates over a dense gradient for each block of examples. With the default 1 MB blocks and
# a large vocabulary, that takes longer than processing the examples.
EXAMPLE_BLOCK_MB = 32.0
# MLlib sends the full gradient to the driver on every pass: 1 MB for this many coefficients.
MAX_DRIVER_COEFFICIENTS = 2**17


def label_frequencies(documents: DataFrame) -> DataFrame:
    """Return each label's document count and share, with `label_idx` by descending frequency."""
    frequency_window = Window.orderBy(desc("documents"), "label")
    return (
        documents.groupBy("label")
        .agg(count("*").alias("documents"))
        .select(
            "label",
            (row_number().over(frequency_window) - 1).alias("label_idx"),
            "documents",
            (col("documents") / F.sum("documents").over(Window.partitionBy())).alias(
                "share"
            ),
        )
    )


def build_label_indexer(frequencies: DataFrame) -> StringIndexerModel:
    """Build a `label_idx` indexer from `label_frequencies` output. It fails on unseen labels."""
    labels = [
        label for _, label in sorted(frequencies.select("label_idx", "label").collect())
    ]
    if not labels:
        raise ValueError("training needs at least one labelled document")
    return StringIndexerModel.from_labels(
        labels, "label", "label_idx", handleInvalid="error"
    )


def build_count_vectorizer(
    spark: SparkSession, terms: Sequence[str]
) -> CountVectorizerModel:
    """Build a model that converts `tokens` to a sparse `counts` vector over `terms`.

    `from_vocabulary` makes one JVM call per term, which takes many seconds for a full vocabulary.
    Tokens contain no spaces, so they can be passed as a single space-delimited string instead.
    """
    jvm = spark._jvm
    vocabulary = jvm.org.apache.commons.lang3.StringUtils.split(" ".join(terms))
    uid = f"CountVectorizerModel_{uuid.uuid4().hex[:12]}"
    java_model = jvm.org.apache.spark.ml.feature.CountVectorizerModel(uid, vocabulary)
    return CountVectorizerModel(java_model).setInputCol("tokens").setOutputCol("counts")


def coalesce_small_partitions(df: DataFrame, entries: int) -> DataFrame:
    """Coalesce undersized partitions of a sparse matrix, given its number of `entries`."""
    return df.coalesce(entries // MIN_ENTRIES_PER_TASK + 1)


def tokenize_documents(documents: DataFrame) -> DataFrame:
    return documents.withColumn("tokens", tokens("text")).drop("text")


def count_terms(
    documents: DataFrame, vocabulary: DataFrame
) -> tuple[CountVectorizerModel, DataFrame, int]:
    """Return the count vectorizer, documents with `counts`, and the number of nonzero entries."""
    return count_tokens(tokenize_documents(documents), vocabulary)


def count_tokens(
    documents: DataFrame, vocabulary: DataFrame
) -> tuple[CountVectorizerModel, DataFrame, int]:
    """Like `count_terms`, but for documents that already have a `tokens` column."""
    terms = (
        vocabulary.select("term", "term_idx", "doc_freq").toArrow().sort_by("term_idx")
    )
    count_vectorizer = build_count_vectorizer(
        documents.sparkSession, terms["term"].to_pylist()
    )
    counts_df = count_vectorizer.transform(documents).drop("tokens")
    return count_vectorizer, counts_df, int(terms["doc_freq"].to_numpy().sum())


def fit_vectorizer(
    count_vectorizer: CountVectorizerModel, counts_df: DataFrame
) -> PipelineModel:
    """Fit a pipeline of standard MLlib stages that converts `text` to TF-IDF `features`.

    The vocabulary already excludes stop words, so no stage is needed to remove them.
    """
    tokenizer = RegexTokenizer(
        inputCol="text", outputCol="tokens", pattern=TOKEN_PATTERN, gaps=False
    )
    idf_model = IDF(inputCol="counts", outputCol="features").fit(counts_df)
    return PipelineModel([tokenizer, count_vectorizer, idf_model])


def train_classifiers(
    documents: DataFrame, stop_words: DataFrame, penalties: Sequence[float]
) -> list[ModelBundle]:
    """Train one logistic regression per L2 penalty, all on the same features."""
    documents = tokenize_documents(documents.select("label", "text").dropna())
    return train_on_tokens(
        documents, token_statistics(documents), stop_words, penalties
    )


def train_on_tokens(
    documents: DataFrame,
    term_stats: DataFrame,
    stop_words: DataFrame,
    penalties: Sequence[float],
) -> list[ModelBundle]:
    """Like `train_classifiers`, but for tokenized documents with precomputed term statistics."""
    spark = documents.sparkSession
    indexer, (count_vectorizer, counts_df, entries) = run_concurrently(
        spark,
        lambda: build_label_indexer(label_frequencies(documents)),
        lambda: count_tokens(documents, select_vocabulary(term_stats, stop_words)),
    )
    if entries == 0:
        raise ValueError("no term occurs in enough documents to make a vocabulary")

    with persisted(counts_df):
        vectorizer = fit_vectorizer(count_vectorizer, counts_df)
        idf_model = vectorizer.stages[-1]
        examples = indexer.transform(
            idf_model.transform(coalesce_small_partitions(counts_df, entries))
        )
        models = _fit_models(
            examples, idf_model.idf.toArray(), len(indexer.labels), penalties
        )
        return [ModelBundle(vectorizer, model, indexer) for model in models]


def _fit_models(
    examples: DataFrame, idf: np.ndarray, labels: int, penalties: Sequence[float]
) -> list[LogisticRegressionModel]:
    """Fit one model per penalty.

    Small models are optimized on the driver. Larger ones use the same algorithm on the executors.
    """
    spark = examples.sparkSession
    estimators = [
        LogisticRegression(
            labelCol="label_idx",
            regParam=penalty,
            maxIter=MAX_ITERATIONS,
            tol=TOLERANCE,
            maxBlockSizeInMB=EXAMPLE_BLOCK_MB,
        )
        for penalty in penalties
    ]
    # With a single label there is nothing to optimize.
    if labels == 1 or labels * len(idf) <= MAX_DRIVER_COEFFICIENTS:
        return parallel_map(
            spark, lambda estimator: estimator.fit(examples), estimators
        )
    with sharded_examples(examples, idf) as sharded:
        return parallel_map(spark, sharded.fit, estimators)


def train_classifier(
    documents: DataFrame, stop_words: DataFrame, penalty: float = 0.0
) -> ModelBundle:
    return train_classifiers(documents, stop_words, [penalty])[0]
