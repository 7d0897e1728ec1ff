"""Passage-level deduplication across a corpus, using sliding windows of sentences."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode_outer,
    length,
    lit,
)
from pyspark.sql.pandas.types import from_arrow_type

from chattergauge.functions.planning import prevent_inlining
from chattergauge.llm.frames import (
    document_key,
    input_column,
    joined,
    limit_arrow_batches,
    restore_input_columns,
    text_or_empty,
)
from chattergauge.llm.kernels.sentences import SpanRule, Spans

DEFAULT_RULE = SpanRule()
_DEDUPLICATED_TYPE = pa.struct(
    {"text": pa.string(), "sentences": pa.int64(), "removed": pa.int64()}
)


def find_first_occurrences(docs: DataFrame, rule: SpanRule = DEFAULT_RULE) -> DataFrame:
    """Return the 64-bit hash of each distinct `span` and the first `doc` that contains it.

    Partial aggregation reduces even a very common passage to one row per task.
    """

    @arrow_udf("array<long>")
    def hash_spans(texts: pa.Array) -> pa.Array:
        return pa.array(
            [Spans(text.as_py(), rule).hashes for text in texts], pa.list_(pa.int64())
        )

    limit_arrow_batches(docs)
    spans = docs.select(*document_key(), text_or_empty().alias("text")).select(
        "doc", explode_outer(hash_spans("text")).alias("span")
    )
    return (
        spans.where(col("span").isNotNull())
        .groupBy("span")
        .agg(F.min("doc").alias("doc"))
    )


def remove_repeated_spans(docs: DataFrame, rule: SpanRule = DEFAULT_RULE) -> DataFrame:
    """Remove from each `text` the sentences of every span that occurs earlier in the corpus.

    An earlier occurrence is in a document with a lower id, or earlier in the same text. Each
    document is joined only with the spans that first occur in it, never with their other
    occurrences, so no span becomes a hot key.

    Adds `n_sentences`, `n_removed_sentences` and `n_removed_chars`. Texts that are null, too short
    for a span or free of duplicates are unchanged. A fully duplicated text becomes empty. Rows
    with the same id are not deduplicated against each other.
    """

    def deduplicate_text(text: str, first_seen_hashes: np.ndarray) -> dict:
        spans = Spans(text, rule)
        is_duplicate = spans.repeated_sentences(first_seen_hashes)
        deduplicated_text = (
            spans.text_without(is_duplicate) if is_duplicate.any() else None
        )
        return {
            "text": deduplicated_text,
            "sentences": len(is_duplicate),
            "removed": is_duplicate.sum(),
        }

    @arrow_udf(from_arrow_type(_DEDUPLICATED_TYPE))
    def deduplicate_texts(texts: pa.Array, first_seen_hashes: pa.Array) -> pa.Array:
        pairs = zip(texts, first_seen_hashes, strict=True)
        return pa.array(
            [
                deduplicate_text(text.as_py(), spans.values.to_numpy())
                for text, spans in pairs
            ],
            _DEDUPLICATED_TYPE,
        )

    first_occurrences = find_first_occurrences(docs, rule).repartition("doc")
    first_seen_by_doc = first_occurrences.groupBy("doc").agg(
        collect_list("span").alias("owned")
    )
    text = input_column("text")
    deduplicated_text = col("cut.text")
    result = deduplicate_texts(coalesce(text, lit("")), coalesce("owned", array()))
    return restore_input_columns(
        joined(docs, first_seen_by_doc, "left").withColumn(
            "cut", prevent_inlining(result)
        ),
        text=coalesce(deduplicated_text, text),
        n_sentences=col("cut.sentences"),
        n_removed_sentences=col("cut.removed"),
        n_removed_chars=coalesce(length(text) - length(deduplicated_text), lit(0)).cast(
            "long"
        ),
    )
