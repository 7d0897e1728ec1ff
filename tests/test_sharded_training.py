"""Tests for sharded classifier training, which keeps gradients on the executors."""

import random

import pytest
from pyspark.ml.classification import LogisticRegression

from chattergauge.models import logistic, training
from chattergauge.models.bundle import ModelBundle
from chattergauge.queries.catalog import discover_queries
from chattergauge.sources.corpus import read_stop_words
from tests import worked


def make_synthetic_documents(spark, num_labels, num_words=40):
    """Generate documents with one word in common and label-dependent word frequencies."""
    rng = random.Random(num_labels)
    rows = [("label0", "always")]
    for _ in range(150):
        label = min(rng.randrange(num_labels + 1), num_labels - 1)
        weights = [4 if word % num_labels == label else 1 for word in range(num_words)]
        tokens = [
            f"w{word}"
            for word in rng.choices(range(num_words), weights, k=rng.randrange(1, 30))
        ]
        rows.append(
            (f"label{label}", " ".join(["always"] * rng.randrange(1, 3) + tokens))
        )
    rows += [("label0", "always rare"), ("label1", "always " + "rare " * 300)]
    return spark.sparkContext.parallelize(rows, 3).toDF("label string, text string")


def forbid_driver_side_fit(monkeypatch):
    def fail_on_fit(*_):
        raise AssertionError("the gradients would go to the driver")

    monkeypatch.setattr(LogisticRegression, "fit", fail_on_fit)


@pytest.mark.parametrize(
    ("labels", "penalty", "iterations"), [(2, 0.1, 100), (3, 0.0, 14)]
)
def test_saved_sharded_model_matches_mllib(
    spark, tmp_path, monkeypatch, labels, penalty, iterations
):
    documents_df = make_synthetic_documents(spark, labels)
    stop_words = read_stop_words(spark)
    monkeypatch.setattr(training, "MAX_ITERATIONS", iterations)
    monkeypatch.setattr(training, "MIN_ENTRIES_PER_TASK", 1)
    mllib_model = training.train_classifier(
        documents_df, stop_words, penalty
    ).classifier

    monkeypatch.setattr(training, "MAX_DRIVER_COEFFICIENTS", 0)
    monkeypatch.setattr(logistic, "COEFFICIENTS_PER_SHARD", 50)
    forbid_driver_side_fit(monkeypatch)
    cached_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())
    training.train_classifier(documents_df, stop_words, penalty).save(
        spark, str(tmp_path)
    )
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_rdd_ids

    model = ModelBundle.load(spark, str(tmp_path)).classifier
    assert (model.numClasses, model.getRegParam()) == (labels, penalty)
    for attribute in ("coefficientMatrix", "interceptVector"):
        expected = getattr(mllib_model, attribute).toArray()
        assert getattr(model, attribute).toArray() == pytest.approx(
            expected, rel=1e-8, abs=1e-8
        )


@pytest.fixture
def with_large_vocabulary(spark, given, monkeypatch):
    """Return a query runner over a synthetic corpus of three labels with 15,000 words each."""
    files = [
        (
            f"{label}/{n}.txt",
            " ".join(f"{label}{k}" for k in range(15_000 + n)),
            worked.at(1),
        )
        for label in ("art", "law", "sport")
        for n in range(8)
    ]
    monkeypatch.setattr(training, "MAX_ITERATIONS", 3)
    forbid_driver_side_fit(monkeypatch)

    def run_query(name, **tables):
        return discover_queries()[name](
            spark, given(corpus_files=files, **tables).folder
        ).collect()

    return run_query


def test_training_keeps_large_gradients_off_the_driver(with_large_vocabulary):
    predictions = with_large_vocabulary("train_topic_model")
    assert [row.predicted_label == row.label for row in predictions] == [True] * 24


def test_retraining_keeps_large_gradients_off_the_driver(with_large_vocabulary):
    records = worked.records(
        ("k", "law7 goal", worked.at(2)), ("k", "art9", worked.at(2))
    )
    rescored = sorted(
        with_large_vocabulary("topic_retrain_rescore", message_log=records)
    )
    assert [row.old_category for row in rescored] == ["sport", "general"]
    assert [row.category for row in rescored] == ["law", "art"]


def test_end_to_end_pipeline_keeps_large_gradients_off_the_driver(
    with_large_vocabulary,
):
    body = {
        "status": "ok",
        "articles": [{"title": "sport5", "url": "https://example.org/1"}],
    }
    responses = [worked.response(1, worked.at(2), body)]
    (result,) = with_large_vocabulary("feeds_to_results", news_responses=responses)
    assert (result.category, result.keywords) == ("sport", ["sport5"])


def test_evaluation_keeps_large_gradients_off_the_driver(with_large_vocabulary):
    predictions = with_large_vocabulary("topic_holdout_eval")
    assert {row.predicted_label == row.label for row in predictions} == {True}
