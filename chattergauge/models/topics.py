"""Topic model inference: linear classification over TF-IDF weights and keyword extraction."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    coalesce,
    col,
    element_at,
    exp,
    get,
    lit,
    zip_with,
)

from chattergauge.models.term_weights import (
    KEYWORDS,
    MAX_BROADCAST_TERMS,
    SCORES,
    TermWeights,
    load_term_weights,
)
from chattergauge.operators.word_lists import without_stop_words

# Fallback category for classes missing from the label index.
UNKNOWN = "unknown"


class TopicClass(NamedTuple):
    class_idx: int
    class_label: str | None
    intercept: float


@dataclass(frozen=True)
class TopicModel:
    """Linear topic classifier. `weights` scores each of `classes`, which are sorted by index."""

    weights: TermWeights
    classes: Sequence[TopicClass]

    @classmethod
    def from_tables(
        cls,
        terms: DataFrame,
        classes: DataFrame,
        stop_words: DataFrame,
        max_broadcast_terms: int = MAX_BROADCAST_TERMS,
    ) -> TopicModel:
        """Load a model from its terms and classes tables."""
        class_rows = classes.select(*TopicClass._fields).collect()
        if not class_rows:
            raise ValueError("the topic model has no classes")
        if terms.isEmpty():
            raise ValueError("the topic model has no vocabulary")
        sorted_classes = sorted(TopicClass(*row) for row in class_rows)
        coefficients = [
            coalesce(get("weights", lit(topic.class_idx).try_cast("int")), lit(0.0))
            for topic in sorted_classes
        ]
        vocabulary = without_stop_words(terms, stop_words)
        return cls(
            load_term_weights(vocabulary, coefficients, max_broadcast_terms),
            sorted_classes,
        )

    def classify(
        self, df: DataFrame, also: Sequence[str] = (), text: str = "text"
    ) -> DataFrame:
        """Predict the most likely class, adding `category_idx`, `category` and `probability`.

        No confidence threshold is applied, so text with no in-vocabulary terms is classified by the
        intercepts alone. Extra term weight outputs listed in `also` are computed in the same pass.
        """
        class_indices, labels, intercepts = map(list, zip(*self.classes, strict=True))
        categories = [UNKNOWN if label is None else label for label in labels]
        argmax_pos = array_position("margins", col("top_margin")).cast("int")
        softmax_denominator = aggregate(
            "margins",
            lit(0.0),
            lambda acc, margin: acc + exp(margin - col("top_margin")),
        )
        prediction_columns = {
            "category_idx": element_at(lit(class_indices), argmax_pos).cast("bigint"),
            "category": element_at(lit(categories), argmax_pos),
            "probability": 1 / softmax_denominator,
        }
        return (
            self.weights.apply(df, [SCORES, *also], text)
            .withColumn(
                "margins", zip_with("scores", lit(intercepts), lambda s, i: s + i)
            )
            .withColumn("top_margin", array_max("margins"))
            .withColumns(prediction_columns)
            .drop("scores", "margins", "top_margin")
        )

    def annotate(self, df: DataFrame) -> DataFrame:
        """Add `category` and `keywords` for `text`."""
        return self.classify(df, also=[KEYWORDS]).drop("category_idx", "probability")
