"""Persistence of a trained classifier as the MLlib model folders `vec`, `lr` and `indexer`."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel, IDFModel, StringIndexerModel
from pyspark.ml.util import MLWritable
from pyspark.sql import SparkSession

from chattergauge.models.term_weights import term_weights_from_arrays
from chattergauge.models.topics import TopicClass, TopicModel
from chattergauge.session import parallel_map
from chattergauge.sources.schemas import MODEL_CLASSES, MODEL_TERMS, STOP_WORDS
from chattergauge.sources.tables import DataFolder
from chattergauge.storage import (
    Folder,
    list_current_entries,
    list_pending_entries,
    replacing_entries,
)

VECTORIZER = "vec"
CLASSIFIER = "lr"
LABEL_INDEX = "indexer"


def save_models(
    spark: SparkSession, root: str, models: Mapping[str, MLWritable]
) -> None:
    """Save the models by name, atomically: readers see either all old or all new models."""
    with replacing_entries(spark, root) as staging:
        parallel_map(spark, lambda name: models[name].save(f"{staging}/{name}"), models)


def vocabulary_table(vectorizer: PipelineModel) -> pa.Table:
    """Return the vectoriser's vocabulary as an Arrow table of `term`, `term_idx` and `idf`."""
    stages = {type(stage): stage for stage in reversed(vectorizer.stages)}
    if CountVectorizerModel not in stages or IDFModel not in stages:
        raise ValueError("the vectoriser has no vocabulary with term weights")
    terms = stages[CountVectorizerModel].vocabulary
    return pa.table(
        {
            "term": pa.array(terms, pa.string()),
            "term_idx": np.arange(len(terms)),
            "idf": stages[IDFModel].idf.toArray(),
        }
    )


@dataclass(frozen=True)
class ModelBundle:
    vectorizer: PipelineModel
    classifier: LogisticRegressionModel
    label_index: StringIndexerModel

    def save(self, spark: SparkSession, root: str) -> None:
        models = {
            VECTORIZER: self.vectorizer,
            CLASSIFIER: self.classifier,
            LABEL_INDEX: self.label_index,
        }
        save_models(spark, root, models)

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> ModelBundle:
        model_types = {
            VECTORIZER: PipelineModel,
            CLASSIFIER: LogisticRegressionModel,
            LABEL_INDEX: StringIndexerModel,
        }
        entries = list_current_entries(Folder(spark, root))
        if missing := model_types.keys() - entries.keys():
            raise ValueError(f"the model in {root} lacks {', '.join(sorted(missing))}")
        return cls(
            *parallel_map(
                spark,
                lambda name: model_types[name].load(entries[name].path),
                model_types,
            )
        )

    def for_serving(self, spark: SparkSession) -> TopicModel:
        """Convert to a `TopicModel` for batch and streaming inference.

        The bundle's components must be consistent with each other.
        """
        terms = vocabulary_table(self.vectorizer)
        if len(terms) == 0:
            raise ValueError("the topic model has no vocabulary")
        if len(terms) != self.classifier.numFeatures:
            raise ValueError("the classifier was trained on another vocabulary")
        coefficients = self.classifier.coefficientMatrix.toArray()
        intercepts = self.classifier.interceptVector.toArray().tolist()
        if len(intercepts) == 1:
            # A binary model only gives the margin of class 1 over class 0, so use zeros for class 0.
            coefficients = np.vstack([np.zeros_like(coefficients), coefficients])
            intercepts = [0.0, *intercepts]
        labels = dict(enumerate(self.label_index.labels))
        classes = [
            TopicClass(idx, labels.get(idx), intercept)
            for idx, intercept in enumerate(intercepts)
        ]
        return TopicModel(term_weights_from_arrays(spark, terms, coefficients), classes)


def load_topic_model(spark: SparkSession, root: str) -> TopicModel:
    """Load the model in `root` from a saved bundle or from term, class and stop word tables."""
    folder = Folder(spark, root)
    if (folder / VECTORIZER).exists() or VECTORIZER in list_pending_entries(folder):
        return ModelBundle.load(spark, root).for_serving(spark)
    tables = DataFolder(spark, root)
    return TopicModel.from_tables(
        *map(tables.read, (MODEL_TERMS, MODEL_CLASSES, STOP_WORDS))
    )
