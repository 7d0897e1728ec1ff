"""Apply a fitted vocabulary to text to compute TF-IDF features, keywords and linear scores.

Two implementations produce the same results. A vocabulary within the size limits is broadcast and
applied to Arrow batches, avoiding a shuffle. Built-in Spark expressions are unsuitable for this
because map lookups are linear scans. Larger vocabularies are joined with the tokens instead.
"""

from collections.abc import Sequence
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    arrow_udf,
    col,
    lit,
    sort_array,
    struct,
    transform,
    zip_with,
)

from chattergauge.functions.text import lower_case, null_to_empty, tokens
from chattergauge.models.term_matrix import TermMatrix
from chattergauge.operators.word_lists import join_matches
from chattergauge.storage import materialize

KEYWORDS_PER_TEXT = 3

# Broadcast size limits: about 20 MB of terms and 64 MB of coefficients.
MAX_BROADCAST_TERMS = 2**19
MAX_BROADCAST_COEFFICIENTS = 2**23

# Supported outputs and the columns each one adds.
FEATURES = "features"
TERMS = "terms"
KEYWORDS = "keywords"
SCORES = "scores"
_OUTPUT_COLUMNS = {
    FEATURES: "term_idxs array<bigint>, term_counts array<int>, weights array<double>",
    TERMS: "known array<string>",
    KEYWORDS: "keywords array<string>",
    SCORES: "scores array<double>",
}


class TermWeights(Protocol):
    def apply(
        self, df: DataFrame, outputs: Sequence[str], text: str = "text"
    ) -> DataFrame:
        """Add the requested `outputs`, computed from the `text` column.

        FEATURES adds the indices of in-vocabulary terms in ascending order, with their counts and
        TF-IDF weights. TERMS adds the term strings in the same order, and KEYWORDS the top terms by
        weight. SCORES adds the dot product of the weights with each coefficient vector.
        """


def load_term_weights(
    terms: DataFrame,
    coefficients: Sequence[Column] = (),
    max_terms: int = MAX_BROADCAST_TERMS,
) -> TermWeights:
    """Load weights from `term`, `term_idx` and `idf`, with one coefficient column per score."""
    num_scores = len(coefficients)
    vocab_df = terms.filter(col("term") != "").select(
        "term",
        col("term_idx").cast("bigint"),
        "idf",
        array(*coefficients).cast("array<double>").alias("coefficients"),
    )
    limit = min(max_terms, MAX_BROADCAST_COEFFICIENTS // max(num_scores, 1))
    table = vocab_df.limit(limit + 1).toArrow()
    if len(table) > limit:
        return JoinedTermWeights(vocab_df, num_scores)
    table = table.sort_by("term_idx")
    values = table["coefficients"].combine_chunks().flatten().to_numpy()
    return BroadcastTermWeights(
        terms.sparkSession, table, values.reshape(len(table), num_scores).T
    )


def term_weights_from_arrays(
    spark: SparkSession, terms: pa.Table, coefficients: np.ndarray
) -> TermWeights:
    """Build term weights from an in-memory model. See `BroadcastTermWeights` for the layout."""
    if (
        len(terms) <= MAX_BROADCAST_TERMS
        and coefficients.size <= MAX_BROADCAST_COEFFICIENTS
    ):
        return BroadcastTermWeights(spark, terms, coefficients)
    table = terms.append_column("coefficients", pa.array(list(coefficients.T)))
    return JoinedTermWeights(
        materialize(spark.createDataFrame(table)), len(coefficients)
    )


class BroadcastTermWeights:
    """Term weights applied by an Arrow UDF using a broadcast vocabulary.

    `terms` must be sorted by `term_idx`, and `coefficients` has shape (num_scores, num_terms).
    """

    def __init__(self, spark: SparkSession, terms: pa.Table, coefficients: np.ndarray):
        self._model = spark.sparkContext.broadcast(
            {
                "term": terms["term"].combine_chunks(),
                "term_idx": terms["term_idx"].to_numpy(),
                "idf": terms["idf"].to_numpy(),
                "coefficients": np.ascontiguousarray(coefficients),
            }
        )

    def apply(
        self, df: DataFrame, outputs: Sequence[str], text: str = "text"
    ) -> DataFrame:
        model = self._model
        schema = ", ".join(_OUTPUT_COLUMNS[output] for output in outputs)
        names = [column.split()[0] for column in schema.split(", ")]

        @arrow_udf(schema)
        def compute_weights(texts: pa.Array) -> pa.Array:
            matrix = TermMatrix(texts, model.value)
            builders = {
                FEATURES: matrix.features,
                TERMS: lambda: [matrix.known_terms()],
                KEYWORDS: lambda: [matrix.top_terms(KEYWORDS_PER_TEXT)],
                SCORES: lambda: [matrix.times(model.value["coefficients"])],
            }
            columns = [column for output in outputs for column in builders[output]()]
            return pa.StructArray.from_arrays(columns, names)

        result = df.withColumn(
            "weighed", compute_weights(lower_case(null_to_empty(text)))
        )
        return result.withColumns({name: col("weighed")[name] for name in names}).drop(
            "weighed"
        )


class JoinedTermWeights:
    """Term weights applied by joining tokens with the vocabulary.

    `vocab_df` has `term`, `term_idx`, `idf` and a `coefficients` array of length `num_scores`.
    """

    def __init__(self, vocab_df: DataFrame, num_scores: int):
        self._table = vocab_df.select("term_idx", "term", "idf", "coefficients")
        self._width = num_scores

    def apply(
        self, df: DataFrame, outputs: Sequence[str], text: str = "text"
    ) -> DataFrame:
        def tf_idf(match: Column) -> Column:
            return match["term_count"] * match["idf"]

        def add_match(scores: Column, match: Column) -> Column:
            return zip_with(
                scores, match["coefficients"], lambda s, c: s + tf_idf(match) * c
            )

        by_weight = sort_array(
            transform(
                "matches", lambda match: struct(-tf_idf(match), match.alias("match"))
            )
        )
        output_columns = {
            FEATURES: {
                "term_idxs": col("matches.term_idx"),
                "term_counts": col("matches.term_count"),
                "weights": transform("matches", tf_idf),
            },
            TERMS: {"known": col("matches.term")},
            KEYWORDS: {
                "keywords": F.slice(by_weight, 1, KEYWORDS_PER_TEXT)["match"]["term"]
            },
            SCORES: {
                "scores": aggregate(
                    "matches", array_repeat(lit(0.0), self._width), add_match
                )
            },
        }
        matched = join_matches(
            df.withColumn("looked_up", tokens(text)), "looked_up", self._table
        )
        matched = matched.withColumn("matches", sort_array("matches"))
        for output in outputs:
            matched = matched.withColumns(output_columns[output])
        return matched.drop("looked_up", "matches")
