"""Select a vocabulary and compute its inverse document frequencies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    col,
    concat,
    count,
    count_if,
    desc,
    first,
    lit,
    log,
    posexplode,
    row_number,
    size,
    substring,
)

from chattergauge.functions.text import tokens
from chattergauge.operators.word_lists import without_stop_words
from chattergauge.storage import materialize

# Minimum document frequency and maximum vocabulary size. The most frequent terms are kept.
MIN_DOCUMENTS = 2
MAX_TERMS = 262_144

# Length of the prefix used to prune terms tied at the frequency cutoff.
PREFIX_LENGTH = 3

# Added once to every document to count documents. It can never occur as a real token.
ALL_DOCUMENTS_SENTINEL = ""


def term_statistics(documents: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute `total_count`, `doc_freq` and any `extra_aggs` for each `term` in `text`."""
    return token_statistics(documents.withColumn("tokens", tokens("text")), *extra_aggs)


def token_statistics(
    documents: DataFrame, *extra_aggs: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Compute `term_statistics` for tokenized documents, also grouping by the `by` columns.

    Both counts are computed in one pass without shuffling by document: each exploded array starts
    with the document's distinct tokens, which count towards `doc_freq`, followed by all its tokens.
    The statistics are additive across sets of documents.
    """
    distinct_tokens = array_append(array_distinct("tokens"), ALL_DOCUMENTS_SENTINEL)
    is_distinct_token = col("position") < col("distinct_terms")
    return (
        documents.withColumn("holds", distinct_tokens)
        .withColumn("distinct_terms", size("holds"))
        .select("*", posexplode(concat("holds", "tokens")).alias("position", "term"))
        .groupBy("term", *by)
        .agg(
            count_if(~is_distinct_token).alias("total_count"),
            count_if(is_distinct_token).alias("doc_freq"),
            *extra_aggs,
        )
    )


def _find_rank_cutoff(
    terms: DataFrame, sort_key: Column, limit: int
) -> tuple[Column, int]:
    """Return the `sort_key` value at ascending rank `limit` and the slots left for that value."""
    histogram = terms.groupBy(sort_key.alias("key")).agg(count("*").alias("terms"))
    preceding_count = F.sum("terms").over(Window.orderBy("key")) - col("terms")
    within_limit = histogram.withColumn("before", preceding_count).filter(
        col("before") < limit
    )
    cutoff, num_before_cutoff = within_limit.agg(F.max("key"), F.max("before")).first()
    return lit(cutoff), limit - num_before_cutoff


def _prune_candidates(candidates: DataFrame, max_terms: int) -> DataFrame:
    """Use histograms to filter out terms that cannot be in the top `max_terms`, without sorting."""
    is_term = col("term") != ALL_DOCUMENTS_SENTINEL
    neg_count = -col("total_count")
    prefix = substring("term", 1, PREFIX_LENGTH)
    cutoff, slots_left = _find_rank_cutoff(
        candidates.filter(is_term), neg_count, max_terms
    )
    prefix_cutoff, _ = _find_rank_cutoff(
        candidates.filter(neg_count == cutoff), prefix, slots_left
    )
    is_eligible_tie = (neg_count == cutoff) & (prefix <= prefix_cutoff)
    return candidates.filter(~is_term | (neg_count < cutoff) | is_eligible_tie)


def select_vocabulary(
    term_stats: DataFrame, stop_words: DataFrame, max_terms: int | None = MAX_TERMS
) -> DataFrame:
    """Select the vocabulary from `term_stats` and add `term_idx` and `idf`.

    Frequency ties are broken by code point, so the result does not depend on how the documents
    were partitioned. The unpartitioned window only processes the selected vocabulary.
    """
    is_term = col("term") != ALL_DOCUMENTS_SENTINEL
    order_by = [is_term, desc("total_count"), "term"]
    frequent_terms = term_stats.filter(col("doc_freq") >= MIN_DOCUMENTS)
    vocab_df = materialize(
        without_stop_words(frequent_terms, stop_words.filter(is_term))
    )
    if max_terms is not None and vocab_df.count() > max_terms + 1:
        vocab_df = (
            _prune_candidates(vocab_df, max_terms)
            .orderBy(*order_by)
            .limit(max_terms + 1)
        )

    rank_window = Window.orderBy(*order_by)
    num_documents = first("doc_freq").over(rank_window)
    columns = {
        "term_idx": row_number().over(rank_window) - 2,
        "idf": log((num_documents + 1) / (col("doc_freq") + 1)),
    }
    return vocab_df.withColumns(columns).filter(is_term)


def fit_vocabulary(documents: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Fit a vocabulary on `text`: `term`, `total_count`, `doc_freq`, `term_idx` and `idf`."""
    return select_vocabulary(term_statistics(documents), stop_words)
