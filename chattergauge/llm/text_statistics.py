"""Text quality statistics, computed per row with Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_size,
    arrays_zip,
    coalesce,
    col,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from chattergauge.functions.planning import prevent_inlining
from chattergauge.llm.frames import (
    WORD_PATTERN,
    restore_input_columns,
    text_or_empty,
    prefix_input_columns,
)

REPEAT_WINDOW = 3
_CHARACTER_CLASSES = {
    "n_symbols": "[#*$%&|<>]",
    "n_capitals": r"\p{Lu}",
    "n_digits": "[0-9]",
    "n_exclamations": "[!?]",
}


def with_text_statistics(docs: DataFrame) -> DataFrame:
    """Add counts over each full `text` without a shuffle. All are zero for null or blank text.

    - `n_words` and `word_chars`: words delimited by ASCII whitespace, and their total code points.
    - `n_symbols`, `n_capitals`, `n_digits`, `n_exclamations`: characters in each class.
    - `n_lines` and `n_dup_lines`: non-blank lines, and those that duplicate an earlier line.
    - `n_repeat_words`: words covered by a trigram that occurs more than once in the text.
    """
    text = col("text")
    words = col("parts.words")
    lines = col("parts.lines")
    parts = struct(
        regexp_extract_all(text, lit(WORD_PATTERN), 0).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
    )
    counts = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        **{
            name: regexp_count(text, lit(pattern))
            for name, pattern in _CHARACTER_CLASSES.items()
        },
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(col("windows")),
    }
    stats = struct(*(count.cast("long").alias(name) for name, count in counts.items()))
    docs_with_stats = (
        prefix_input_columns(docs, text_or_empty().alias("text"))
        .withColumn("parts", prevent_inlining(parts))
        .withColumn("hashes", prevent_inlining(_window_hashes(words)))
        .withColumn("windows", prevent_inlining(_sorted_if_repeated(col("hashes"))))
        .select("*", inline(array(stats)))
    )
    return restore_input_columns(docs_with_stats, *counts)


def _window_hashes(words: Column) -> Column:
    start_words = F.slice(words, 1, greatest(size(words) - REPEAT_WINDOW + 1, lit(0)))
    return transform(
        start_words,
        lambda word, idx: xxhash64(
            word, *(words[idx + offset] for offset in range(1, REPEAT_WINDOW))
        ),
    )


def _sorted_if_repeated(hashes: Column) -> Column:
    """Return n-gram hashes and positions sorted by hash, or null if there are no duplicates."""
    positions = sequence(lit(0), size(hashes) - 1)
    ngrams = arrays_zip(hashes.alias("hash"), positions.alias("place"))
    return when(size(array_distinct(hashes)) < size(hashes), sort_array(ngrams))


def _count_repeated_words(ngrams: Column) -> Column:
    def has_duplicate(ngram: Column, idx: Column) -> Column:
        prev_hash, next_hash = (get(ngrams, idx + offset)["hash"] for offset in (-1, 1))
        return (ngram["hash"] == prev_hash) | (ngram["hash"] == next_hash)

    starts = F.filter(ngrams, has_duplicate)["place"]
    covered_positions = flatten(
        transform(starts, lambda start: sequence(start, start + REPEAT_WINDOW - 1))
    )
    return coalesce(array_size(array_distinct(covered_positions)), lit(0))
