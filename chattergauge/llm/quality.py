"""Filter low-quality documents with two fixed rules and a decision list learned from labels."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, greatest, lit

from chattergauge.llm.decision_list import DecisionList, learn_decision_list
from chattergauge.llm.frames import (
    bounded_sample,
    restore_input_columns,
    prefix_input_columns,
)
from chattergauge.llm.text_statistics import with_text_statistics

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_EXAMPLES = 20_000

# Features available to the rules, each a (numerator, denominator) pair of text statistics.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "exclamations_per_word": ("n_exclamations", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "repeated_line_share": ("n_dup_lines", "n_lines"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
}


def _feature_columns() -> dict[str, Column]:
    return {
        name: col(numerator) / greatest(col(denominator), lit(1))
        for name, (numerator, denominator) in RATIOS.items()
    }


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> DecisionList:
    """Learn rules that detect documents with quality 0 in `labels` (`doc_id`, `quality`).

    The rules are fitted on a deterministic sample of at most `max_examples` labelled documents;
    only their features are collected to the driver. Labels with nulls or no matching document are
    ignored. Unless both classes are present, the list is empty and rejects nothing.
    """
    valid_labels = (
        labels.select("doc_id", (col("quality") == 0).alias("junk")).dropna().distinct()
    )
    sample = broadcast(bounded_sample(valid_labels, max_examples, ["doc_id"]))
    labelled = with_text_statistics(
        docs.select("doc_id", "text").join(sample, "doc_id")
    )
    features = labelled.select(
        "doc_id",
        "junk",
        *(value.alias(name) for name, value in _feature_columns().items()),
    )
    examples = features.orderBy(*features.columns).limit(max_examples).collect()
    return learn_decision_list(
        {name: np.array([row[name] for row in examples], float) for name in RATIOS},
        np.array([row.junk for row in examples], bool),
    )


def with_quality(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Add text statistics, `base_failed`, `rejected_by` (first matching rule, if any) and `kept`.

    A text fails the base rules if it is too short (including null or empty) or mostly repetition.
    """
    n_words = col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    rejected_by = rules.first_match(_feature_columns())
    return with_text_statistics(docs).withColumns(
        {
            "base_failed": base_failed,
            "rejected_by": rejected_by,
            "kept": ~base_failed & rejected_by.isNull(),
        }
    )


def drop_low_quality(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Return the documents that pass all quality rules, unchanged."""
    return restore_input_columns(
        with_quality(prefix_input_columns(docs, "text"), rules).filter("kept")
    )
