"""Queries that fit vocabularies and topic classifiers."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import StringIndexerModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, arrays_zip, col, inline, lit

from chattergauge.models import bundle, training
from chattergauge.models.evaluation import predict_labels
from chattergauge.models.term_weights import (
    FEATURES,
    KEYWORDS,
    TERMS,
    load_term_weights,
)
from chattergauge.models.topics import TopicModel
from chattergauge.models.vocabulary import fit_vocabulary
from chattergauge.plans.rescore import TopicStore
from chattergauge.plans.train import evaluate_topics, train_topics, tune_topics
from chattergauge.queries.inputs import Inputs
from chattergauge.session import run_concurrently
from chattergauge.sources.corpus import extract_labelled_documents
from chattergauge.sources.history import split_into_loads
from chattergauge.sources.schemas import CORPUS_FILES, DOCUMENTS, STOP_WORDS
from chattergauge.storage import materialize, create_scratch_folder
from chattergauge.streaming.runner import StreamRun
from chattergauge.streaming.vocabulary import LiveVocabulary


def _train_and_reload(inputs: Inputs) -> TopicModel:
    spark = inputs.spark
    folder = create_scratch_folder(inputs.spark, "topic-model")
    train_topics(spark, inputs.path(CORPUS_FILES), folder, inputs.path(STOP_WORDS))
    return bundle.load_topic_model(spark, folder)


def vocabulary_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload the vectorizer, and return its vocabulary."""
    inputs = Inputs(spark, data_dir)
    folder = create_scratch_folder(spark, "vectorizer")
    documents = inputs.corpus()
    vocabulary = materialize(fit_vocabulary(documents, inputs.stop_words()))
    output_cols = (
        "term",
        col("term_idx").cast("int"),
        "total_count",
        "doc_freq",
        "idf",
    )
    count_model, term_counts, num_entries = training.count_terms(documents, vocabulary)
    if num_entries == 0:
        return vocabulary.select(*output_cols)
    vectorizer = training.fit_vectorizer(count_model, term_counts)
    bundle.save_models(spark, folder, {bundle.VECTORIZER: vectorizer})
    saved_vocabulary = bundle.vocabulary_table(
        PipelineModel.load(f"{folder}/{bundle.VECTORIZER}")
    )
    return (
        spark.createDataFrame(saved_vocabulary)
        .join(vocabulary.select("term", "total_count", "doc_freq"), "term")
        .select(*output_cols)
    )


def stream_vocabulary_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the vocabulary incrementally by streaming the corpus files, oldest first."""
    inputs = Inputs(spark, data_dir)
    folder = create_scratch_folder(spark, "live-vocabulary")
    vocabulary = LiveVocabulary(spark, f"{folder}/table")
    landing_path = f"{folder}/inbox"
    run = StreamRun(f"{folder}/progress")
    for batch in split_into_loads(
        inputs.read_spread(CORPUS_FILES), "modified_at", loads=3
    ):
        batch.write.parquet(landing_path, mode="append")
        vocabulary.follow(
            CORPUS_FILES.stream(spark, landing_path), run
        ).awaitTermination()
    return vocabulary.read(inputs.stop_words()).select(
        "term", "term_idx", "total_count", "doc_freq", "idf", "first_used"
    )


def corpus_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the corpus as a sparse document-term matrix of counts and TF-IDF weights."""
    inputs = Inputs(spark, data_dir)
    documents = inputs.corpus()
    vocabulary = materialize(fit_vocabulary(documents, inputs.stop_words()))
    entries = inline(arrays_zip("known", "term_idxs", "term_counts", "weights"))
    return (
        load_term_weights(vocabulary)
        .apply(documents, [FEATURES, TERMS])
        .select("file_path", entries.alias("term", "term_idx", "term_count", "weight"))
        .select(
            "file_path", "term", col("term_idx").cast("int"), "term_count", "weight"
        )
    )


def document_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each long document's top three keywords, using TF-IDF fitted on those documents."""
    inputs = Inputs(spark, data_dir)
    documents = inputs.read_spread(DOCUMENTS)
    weights = load_term_weights(fit_vocabulary(documents, inputs.stop_words()))
    return weights.apply(documents, [KEYWORDS]).select("doc_id", "keywords")


def label_index_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload the label indexer, and return each label's index and frequency."""
    documents = extract_labelled_documents(Inputs(spark, data_dir).read(CORPUS_FILES))
    frequencies = materialize(training.label_frequencies(documents))
    if frequencies.isEmpty():
        return frequencies
    folder = create_scratch_folder(spark, "label-index")
    bundle.save_models(
        spark, folder, {bundle.LABEL_INDEX: training.build_label_indexer(frequencies)}
    )
    saved_indexer = StringIndexerModel.load(f"{folder}/{bundle.LABEL_INDEX}")
    indexed_labels = saved_indexer.transform(frequencies.drop("label_idx"))
    return indexed_labels.select(
        "label", col("label_idx").cast("int"), "documents", "share"
    )


def train_topic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload the topic model, and return its predictions for the corpus."""
    inputs = Inputs(spark, data_dir)
    model = _train_and_reload(inputs)
    labels = lit([topic.class_label for topic in model.classes])
    label_idx = (array_position(labels, col("label")) - 1).cast("int")
    return predict_labels(
        model, inputs.corpus().withColumn("label_idx", label_idx)
    ).drop("text")


def topic_holdout_eval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic classifier's predictions for a held-out test set."""
    inputs = Inputs(spark, data_dir)
    return evaluate_topics(
        inputs.corpus(), inputs.stop_words(), create_scratch_folder(spark, "holdout")
    )


def topic_model_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the regularization penalty, save the best model, and return all trials."""
    inputs = Inputs(spark, data_dir)
    return tune_topics(
        inputs.corpus(),
        inputs.stop_words(),
        create_scratch_folder(spark, "tuned-model"),
    )


def topic_retrain_rescore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's topic and keywords from both the deployed and a retrained model."""
    inputs = Inputs(spark, data_dir)
    store = TopicStore(spark, create_scratch_folder(spark, "rescore"))
    _, retrained_model = run_concurrently(
        spark,
        lambda: store.store(inputs.messages(), inputs.topic_model()),
        lambda: _train_and_reload(inputs),
    )
    store.rescore(retrained_model)
    return store.read().drop("text")
