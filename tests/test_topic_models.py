"""Tests for fitting, saving and serving topic models."""

import math
from collections import Counter
from dataclasses import replace
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import SparkRuntimeException
from pyspark.ml import PipelineModel
from pyspark.ml.feature import StringIndexerModel
from pyspark.sql.functions import format_string, lit, raise_error

from chattergauge.models.bundle import ModelBundle, load_topic_model, vocabulary_table
from chattergauge.models.evaluation import Folds, Trial, select_best_setting
from chattergauge.models.term_weights import FEATURES, KEYWORDS, JoinedTermWeights
from chattergauge.models.topics import TopicModel
from chattergauge.models.training import train_classifier
from chattergauge.models.vocabulary import select_vocabulary, term_statistics
from chattergauge.plans.rescore import TopicStore
from chattergauge.plans.train import evaluate_topics, tune_topics
from chattergauge.queries.inputs import Inputs
from chattergauge.queries.topics.fitting import label_index_fit, train_topic_model
from chattergauge.sources.corpus import read_stop_words
from chattergauge.sources.schemas import CORPUS_FILES, MODEL_CLASSES, MODEL_TERMS
from chattergauge.storage import Folder, materialize
from tests.comparison import (
    assert_matches_reference,
    first_hash_byte,
    reference_tokenize,
    stated_result,
)
from tests.faults import fail_after

CORPUS = [
    ("business", "news market market profit shares"),
    ("business", "news market profit bank"),
    ("sport", "news match goal goal team the"),
    ("sport", "news match team coach the"),
    ("sport", "news goal shares"),
]
THIRD_TOPIC = [("weather", "news rain wind"), ("weather", "rain wind team")]


def documents(spark, rows):
    return spark.createDataFrame(rows, "label string, text string")


def build_reference_vocabulary(inputs, corpus):
    doc_frequencies = Counter(
        term for row in corpus for term in set(reference_tokenize(row.text))
    )
    stop_words = {row.term.lower() for row in inputs.stop_words().collect()}
    return {term for term, count in doc_frequencies.items() if count >= 2} - stop_words


def compute_accuracy(predictions):
    return sum(row.label == row.predicted_label for row in predictions) / len(
        predictions
    )


@pytest.fixture(scope="module")
def two_topics(spark):
    rows_with_nulls = [(None, "coach bank"), ("sport", None)]
    return train_classifier(
        documents(spark, CORPUS + rows_with_nulls), read_stop_words(spark)
    )


@pytest.fixture(scope="module")
def three_topics(spark):
    return train_classifier(
        documents(spark, CORPUS + THIRD_TOPIC), read_stop_words(spark), 0.1
    )


@pytest.mark.parametrize("max_terms", [1, 3, 5, 100])
def test_vocabulary_is_ordered_by_count_then_term_and_truncated(spark, max_terms):
    term_stats_df = term_statistics(documents(spark, CORPUS))
    vocabulary_df = select_vocabulary(term_stats_df, read_stop_words(spark), max_terms)
    terms = ["news", "goal", "market", "match", "profit", "shares", "team"][:max_terms]
    expected = [
        (i, term, pytest.approx(math.log(2) * (i > 0))) for i, term in enumerate(terms)
    ]
    assert sorted(vocabulary_df.select("term_idx", "term", "idf").collect()) == expected


def test_keywords_are_ordered_by_weight_then_index(spark, two_topics):
    cases = {
        "team team market goal news": ["team", "goal", "market"],
        "news": ["news"],
        "coach the zzz": [],
        None: [],
    }
    result_df = two_topics.for_serving(spark).annotate(
        documents(spark, [("", text) for text in cases])
    )
    assert dict(result_df.select("text", "keywords").collect()) == cases


@pytest.mark.parametrize("fitted", ["two_topics", "three_topics"])
def test_loaded_model_matches_mllib_predictions(spark, tmp_path, request, fitted):
    bundle = request.getfixturevalue(fitted)
    documents_df = documents(
        spark, [*CORPUS, *THIRD_TOPIC, ("", ""), ("", "SHARES, rain & goal")]
    )
    expected = {
        row.text: (bundle.label_index.labels[int(row.prediction)], max(row.probability))
        for row in bundle.classifier.transform(
            bundle.vectorizer.transform(documents_df)
        ).collect()
    }
    bundle.save(spark, str(tmp_path))
    for row in load_topic_model(spark, str(tmp_path)).classify(documents_df).collect():
        assert (row.category, pytest.approx(row.probability)) == expected[row.text]


def test_save_overwrites_existing_model(spark, tmp_path, two_topics, three_topics):
    for bundle in (three_topics, two_topics):
        bundle.save(spark, str(tmp_path))
    assert ModelBundle.load(spark, str(tmp_path)).label_index.labels == [
        "sport",
        "business",
    ]


def test_crash_during_save_leaves_consistent_model(
    spark, tmp_path, monkeypatch, two_topics, three_topics
):
    three_topics.save(spark, str(tmp_path))
    with monkeypatch.context() as patched, pytest.raises(
        OSError, match="planned crash"
    ):
        patched.setattr(Folder, "move_to", fail_after(4, Folder.move_to))
        two_topics.save(spark, str(tmp_path))
    model = load_topic_model(spark, str(tmp_path))
    assert [topic.class_label for topic in model.classes] == ["sport", "business"]


def test_label_index_supports_high_cardinality(spark, tmp_path):
    path = format_string("label%04d/1.txt", "id").alias("file_path")
    files_df = spark.range(1001).select(path, lit("").alias("file_text"))
    files_df.write.parquet(CORPUS_FILES.path_in(str(tmp_path)))
    indexed_labels = sorted(
        row[:2] for row in label_index_fit(spark, str(tmp_path)).collect()
    )
    assert indexed_labels == [(f"label{n:04d}", n) for n in range(1001)]


def test_rescoring_is_atomic_and_idempotent(spark, tmp_path, two_topics, three_topics):
    schema = "record_partition bigint, record_offset bigint, text string"
    messages_df = spark.createDataFrame(
        [(0, 1, "rain wind rain"), (0, 2, "market profit")], schema
    )
    store = TopicStore(spark, str(tmp_path))
    retrained_model = three_topics.for_serving(spark)
    store.store(messages_df, two_topics.for_serving(spark))
    original_rows = sorted(store.read().collect())

    error_expr = raise_error("broken model").cast("string")
    with pytest.raises(SparkRuntimeException, match="broken model"):
        store.rescore(
            SimpleNamespace(annotate=lambda df: df.withColumn("category", error_expr))
        )
    assert sorted(store.read().collect()) == original_rows

    store.rescore(retrained_model)
    rescored_rows = sorted(store.read().collect())
    store.rescore(retrained_model)
    assert sorted(store.read().collect()) == rescored_rows
    assert [(row.category, row.changed) for row in rescored_rows] == [
        ("weather", True),
        ("business", False),
    ]


def test_single_label_is_always_predicted(spark):
    sport_df = documents(spark, CORPUS[2:])
    model = train_classifier(sport_df, read_stop_words(spark)).for_serving(spark)
    predictions_df = model.classify(documents(spark, CORPUS)).select(
        "category", "probability"
    )
    assert set(predictions_df.collect()) == {("sport", 1.0)}


def test_class_missing_from_label_index_maps_to_unknown(spark, two_topics):
    bundle = replace(
        two_topics, label_index=StringIndexerModel.from_labels(["sport"], "label")
    )
    predictions_df = bundle.for_serving(spark).classify(documents(spark, CORPUS))
    label_category_pairs = {
        (row.label, row.category) for row in predictions_df.collect()
    }
    assert label_category_pairs == {("sport", "sport"), ("business", "unknown")}


def test_encoding_unseen_label_raises(spark, two_topics):
    with pytest.raises(Py4JJavaError, match="Unseen label"):
        two_topics.label_index.transform(documents(spark, THIRD_TOPIC)).collect()


def test_rejects_missing_or_mismatched_vocabulary(spark, two_topics, three_topics):
    classes_df = spark.createDataFrame([(0, "only", 0.0)], MODEL_CLASSES.schema)
    with pytest.raises(ValueError, match="no vocabulary"):
        TopicModel.from_tables(
            MODEL_TERMS.empty(spark), classes_df, read_stop_words(spark)
        )
    with pytest.raises(ValueError, match="no vocabulary"):
        replace(two_topics, vectorizer=PipelineModel([])).for_serving(spark)
    with pytest.raises(ValueError, match="another vocabulary"):
        replace(two_topics, vectorizer=three_topics.vectorizer).for_serving(spark)
    with pytest.raises(ValueError, match="enough documents"):
        train_classifier(documents(spark, CORPUS[:1]), read_stop_words(spark))


def test_model_above_broadcast_limit_matches_reference(spark, awkward_dir):
    inputs = Inputs(spark, awkward_dir)
    model = TopicModel.from_tables(
        inputs.model_terms(),
        inputs.read(MODEL_CLASSES),
        inputs.stop_words(),
        max_broadcast_terms=9,
    )
    assert isinstance(model.weights, JoinedTermWeights)
    result_df = materialize(
        model.classify(inputs.messages(), also=[FEATURES, KEYWORDS])
    )
    for name in ("message_features", "message_keywords", "topic_predict"):
        columns = stated_result(name, awkward_dir).column_names
        assert_matches_reference(result_df.select(*columns), name, awkward_dir)


def test_bundle_above_broadcast_limit_falls_back_to_join(
    spark, three_topics, monkeypatch
):
    documents_df = documents(spark, CORPUS + THIRD_TOPIC)
    expected = sorted(three_topics.for_serving(spark).annotate(documents_df).collect())
    monkeypatch.setattr(
        "chattergauge.models.term_weights.MAX_BROADCAST_COEFFICIENTS", 1
    )
    model = three_topics.for_serving(spark)
    assert isinstance(model.weights, JoinedTermWeights)
    assert sorted(model.annotate(documents_df).collect()) == expected


def test_training_fits_the_corpus(spark, medium_dir):
    predictions = train_topic_model(spark, medium_dir).collect()
    tfidf_entries = stated_result("corpus_tfidf", medium_dir)
    labels = stated_result("label_index_fit", medium_dir).to_pylist()
    assert len(predictions) == sum(label["documents"] for label in labels)
    assert sum(row.known_terms for row in predictions) == len(tfidf_entries)
    assert {row[1:3] for row in predictions} == {
        (row["label"], row["label_idx"]) for row in labels
    }
    assert compute_accuracy(predictions) >= 0.9


def test_holdout_evaluation_reports_accuracy(spark, medium_dir, tmp_path):
    inputs = Inputs(spark, medium_dir)
    predictions = evaluate_topics(
        inputs.corpus(), inputs.stop_words(), str(tmp_path)
    ).collect()
    corpus = inputs.corpus().collect()
    vocabulary = build_reference_vocabulary(
        inputs, [row for row in corpus if first_hash_byte(row.text) % 5]
    )
    assert sorted(row[:3] for row in predictions) == sorted(
        (row.file_path, row.label, len(vocabulary & set(reference_tokenize(row.text))))
        for row in corpus
        if first_hash_byte(row.text) % 5 == 0
    )
    assert compute_accuracy(predictions) >= 0.7

    report = {
        name: spark.read.parquet(str(tmp_path / name))
        for name in ("accuracy", "labels")
    }
    assert report["accuracy"].first().accuracy == pytest.approx(
        compute_accuracy(predictions)
    )
    assert sum(row.predicted for row in report["labels"].collect()) == len(predictions)


def test_tuning_saves_model_with_best_mean_accuracy(spark, medium_dir, tmp_path):
    inputs = Inputs(spark, medium_dir)
    trials = tune_topics(inputs.corpus(), inputs.stop_words(), str(tmp_path)).collect()
    corpus = inputs.corpus().collect()
    assert sorted(row[:2] for row in trials) == [
        (s, f) for s in range(3) for f in range(3)
    ]
    for row in trials:
        train_rows = [
            doc for doc in corpus if first_hash_byte(doc.text) % 3 != row.fold
        ]
        assert row.train_docs == len(train_rows) == len(corpus) - row.test_docs
        assert row.vocabulary_size == len(
            build_reference_vocabulary(inputs, train_rows)
        )

    mean_accuracies = [
        sum(row.accuracy for row in trials if row.setting == s) / 3 for s in range(3)
    ]
    ((setting, penalty),) = {(row.setting, row.penalty) for row in trials if row.chosen}
    assert mean_accuracies[setting] == max(mean_accuracies) >= 0.75
    assert ModelBundle.load(spark, str(tmp_path)).classifier.getRegParam() == penalty


def test_folds_scan_source_once_and_match_direct_training(spark):
    rows = [*CORPUS, *THIRD_TOPIC] * 2
    read_count = spark.sparkContext.accumulator(0)

    def count_read(row):
        read_count.add(1)
        return row

    rows_with_nulls = [(None, "news coach"), ("sport", None)]
    source_rdd = spark.sparkContext.parallelize(rows + rows_with_nulls, 2).map(
        count_read
    )
    folds = Folds.of(documents(spark, source_rdd))
    stop_words = read_stop_words(spark)
    holdout_fold = first_hash_byte(rows[0][1]) % 3
    (actual,) = folds.train(stop_words, [0.1], without=holdout_fold)
    assert read_count.value == len(rows + rows_with_nulls)

    train_rows = [row for row in rows if first_hash_byte(row[1]) % 3 != holdout_fold]
    expected = train_classifier(documents(spark, train_rows), stop_words, 0.1)
    assert vocabulary_table(actual.vectorizer) == vocabulary_table(expected.vectorizer)
    weights = [
        bundle.classifier.coefficientMatrix.toArray() for bundle in (actual, expected)
    ]
    assert weights[0] == pytest.approx(weights[1], abs=1e-6)


def test_select_best_setting_breaks_ties_by_lowest_index():
    correct = {2: (3, 2, 1), 1: (1, 2, 3), 0: (1, 1, 1)}
    trials = [
        Trial(s, f, 0.0, 20, 10, 5, n)
        for s in correct
        for f, n in enumerate(correct[s])
    ]
    assert select_best_setting(trials) == 1
