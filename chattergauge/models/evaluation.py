"""Evaluate classifiers on held-out data.

Documents are split by a hash of their text, so duplicates never leak between train and test sets.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    count,
    count_if,
    explode,
    get,
    lit,
    size,
    try_divide,
    when,
)

from chattergauge.functions.text import assign_fold
from chattergauge.models.bundle import ModelBundle
from chattergauge.models.term_weights import FEATURES
from chattergauge.models.topics import TopicModel
from chattergauge.models.training import tokenize_documents, train_on_tokens
from chattergauge.models.vocabulary import token_statistics
from chattergauge.session import parallel_map
from chattergauge.storage import materialize

HOLD_OUT_ONE_IN = 5
FOLDS = 3
PENALTIES = (0.0, 0.01, 0.1)


def split_train_test(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split documents into train and test sets, holding out about 20% for testing."""
    is_test = assign_fold("text", HOLD_OUT_ONE_IN) == 0
    return documents.filter(~is_test), documents.filter(is_test)


def predict_labels(model: TopicModel, documents: DataFrame) -> DataFrame:
    """Add `known_terms`, `predicted_label` and its `probability`."""
    return model.classify(documents, also=[FEATURES]).select(
        *documents.columns,
        size("term_idxs").alias("known_terms"),
        F.col("category").alias("predicted_label"),
        "probability",
    )


def confusion_counts(predictions: DataFrame) -> DataFrame:
    return predictions.groupBy("label", "predicted_label").agg(
        count("*").alias("documents")
    )


def _count_documents_if(condition: Column) -> Column:
    return F.sum(when(condition, F.col("documents")).otherwise(0))


def accuracy(confusion: DataFrame) -> DataFrame:
    correct = _count_documents_if(F.col("label") == F.col("predicted_label"))
    totals = confusion.agg(
        F.sum("documents").alias("documents"), correct.alias("correct")
    )
    return totals.withColumn("accuracy", try_divide("correct", "documents"))


def label_metrics(confusion: DataFrame) -> DataFrame:
    """Compute precision, recall and F1 for every true or predicted label."""
    is_true, is_predicted = (
        F.col("name") == F.col(col) for col in ("label", "predicted_label")
    )
    metrics = {
        "precision": try_divide("correct", "predicted"),
        "recall": try_divide("correct", "documents"),
        "f1": 2 * F.col("correct") / (F.col("documents") + F.col("predicted")),
    }
    label_names = explode(array_distinct(array("label", "predicted_label")))
    return (
        confusion.withColumn("name", label_names)
        .groupBy("name")
        .agg(
            _count_documents_if(is_true).alias("documents"),
            _count_documents_if(is_predicted).alias("predicted"),
            _count_documents_if(is_true & is_predicted).alias("correct"),
        )
        .withColumnRenamed("name", "label")
        .withColumns(metrics)
    )


@dataclass(frozen=True)
class Trial:
    """Cross-validation result for one hyperparameter setting on one fold."""

    setting: int
    fold: int
    penalty: float
    train_docs: int
    test_docs: int
    vocabulary_size: int
    correct: int


@dataclass(frozen=True)
class Folds:
    """Documents with `label`, `fold` and `tokens` columns, plus per-fold term statistics.

    Texts are read and tokenised once, then reused to train and evaluate every model.
    """

    documents: DataFrame
    statistics: DataFrame

    @classmethod
    def of(cls, documents: DataFrame) -> Folds:
        fold_df = documents.select(
            "label", "text", assign_fold("text", FOLDS).alias("fold")
        )
        fold_df = materialize(tokenize_documents(fold_df))
        return cls(
            fold_df,
            materialize(token_statistics(_drop_incomplete(fold_df), by=["fold"])),
        )

    def train(
        self,
        stop_words: DataFrame,
        penalties: Sequence[float],
        without: int | None = None,
    ) -> list[ModelBundle]:
        """Train one model per penalty on all folds, excluding fold `without` if given."""
        is_train = lit(True) if without is None else F.col("fold") != without
        sum_exprs = (F.sum(name).alias(name) for name in ("total_count", "doc_freq"))
        statistics = self.statistics.filter(is_train).groupBy("term").agg(*sum_exprs)
        documents = _drop_incomplete(self.documents).filter(is_train).drop("fold")
        return train_on_tokens(documents, statistics, stop_words, penalties)


def _drop_incomplete(fold_df: DataFrame) -> DataFrame:
    """Drop documents with a null label or fold. The fold is null when the text is missing."""
    return fold_df.dropna(subset=["label", "fold"])


def cross_validate(
    folds: Folds, stop_words: DataFrame, penalties: Sequence[float] = PENALTIES
) -> list[Trial]:
    """Evaluate each penalty on each fold, fitting one vocabulary per fold on the other folds."""
    documents = folds.documents
    fold_sizes = dict(documents.groupBy("fold").count().collect())

    def evaluate_fold(fold: int) -> list[Trial]:
        bundles = folds.train(stop_words, penalties, without=fold)
        labels = lit(list(bundles[0].label_index.labels))
        _, tf_model, idf_model = bundles[0].vectorizer.stages
        test_df = idf_model.transform(
            tf_model.transform(documents.filter(F.col("fold") == fold))
        )
        correct_count_exprs = []
        for setting, bundle in enumerate(bundles):
            test_df = bundle.classifier.transform(test_df).drop(
                "rawPrediction", "probability"
            )
            test_df = test_df.withColumnRenamed("prediction", f"choice_{setting}")
            predicted = get(labels, F.col(f"choice_{setting}").cast("int"))
            correct_count_exprs.append(count_if(predicted == F.col("label")))
        correct_counts = test_df.agg(*correct_count_exprs).first()
        test_docs = fold_sizes.get(fold, 0)
        sizes = (
            sum(fold_sizes.values()) - test_docs,
            test_docs,
            bundles[0].classifier.numFeatures,
        )
        return [
            Trial(setting, fold, penalty, *sizes, correct_counts[setting])
            for setting, penalty in enumerate(penalties)
        ]

    trials_by_fold = parallel_map(documents.sparkSession, evaluate_fold, range(FOLDS))
    return [trial for trials in trials_by_fold for trial in trials]


def select_best_setting(trials: Sequence[Trial]) -> int:
    """Return the setting with the highest mean fold accuracy, breaking ties by lowest index."""
    accuracy_sums = dict.fromkeys(
        sorted(trial.setting for trial in trials), Fraction(0)
    )
    for trial in trials:
        accuracy_sums[trial.setting] += Fraction(trial.correct, trial.test_docs or 1)
    return max(accuracy_sums, key=accuracy_sums.get)
