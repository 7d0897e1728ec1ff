"""Match token arrays against a lookup table of terms."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    collect_list,
    concat_ws,
    count,
    explode,
    expr,
    struct,
    xxhash64,
)

from chattergauge.functions.text import TOKEN_PATTERN, digest, lower_case, tokens
from chattergauge.operators.groups import salted_join
from chattergauge.storage import materialize

# Lists up to this length are inlined in the query plan as a hash set. Longer ones are joined.
MAX_INLINE_WORDS = 50_000


def collect_if_small(df: DataFrame, limit: int) -> list[Row] | None:
    """Collect `df` to the driver, or return None if it has more than `limit` rows."""
    rows = df.take(limit + 1)
    return rows if len(rows) <= limit else None


def join_matches(df: DataFrame, column: str, lookup: DataFrame) -> DataFrame:
    """Add `matches`: the rows of `lookup` whose `term` is in the array `column`, with `term_count`.

    Use this for lookup tables too large to broadcast. `matches` is never longer than the row's
    token array. The join key hashes the whole row to avoid skew from duplicate texts. `df` is
    evaluated twice, so it is materialized first if its plan is nondeterministic.
    """
    if df.isStreaming:
        raise ValueError(
            "a list too long to send to the tasks must be applied batch by batch"
        )
    if not df._jdf.queryExecution().analyzed().deterministic():
        df = materialize(df)
    fingerprint = concat_ws(" ", xxhash64(*df.columns).cast("string"), column)
    keyed = df.withColumn("row_key", digest(fingerprint))
    term_counts = (
        keyed.dropDuplicates(["row_key"])
        .select("row_key", explode(column).alias("term"))
        .groupBy("row_key", "term")
        .agg(count("*").cast("int").alias("term_count"))
    )
    matches = (
        salted_join(term_counts, lookup, ["term"], ["row_key"])
        .groupBy("row_key")
        .agg(collect_list(struct(*lookup.columns, "term_count")).alias("matches"))
    )
    return (
        keyed.join(matches, "row_key", "left")
        .withColumn("matches", coalesce("matches", array()))
        .drop("row_key")
    )


@dataclass(frozen=True)
class WordList:
    """A set of words used to filter token arrays, preserving token order and duplicates."""

    table: DataFrame
    inline: Sequence[str] | None

    @classmethod
    def load(cls, df: DataFrame, limit: int = MAX_INLINE_WORDS) -> WordList:
        """Build a word list from the `term` column of `df`."""
        terms = df.select("term")
        rows = collect_if_small(terms, limit)
        return cls(terms, None if rows is None else [row.term for row in rows])

    def keep(self, df: DataFrame, column: str) -> DataFrame:
        """Keep only the listed words in the array `column`."""
        return self._filter(df, column, listed=True)

    def drop(self, df: DataFrame, column: str) -> DataFrame:
        """Remove the listed words from the array `column`."""
        return self._filter(df, column, listed=False)

    def _filter(self, df: DataFrame, column: str, listed: bool) -> DataFrame:
        if self.inline is not None:
            # Sending one SQL string to the JVM is much faster than creating a literal per word.
            # Only words that are valid tokens can match, and those need no escaping.
            words = (
                word
                for word in self.inline
                if re.fullmatch(TOKEN_PATTERN, word, re.ASCII)
            )
            literals = ", ".join(f"'{word}'" for word in ("", *words))
            filtered = expr(
                f"filter(`{column}`, token -> (token IN ({literals})) = {listed})"
            )
            return df.withColumn(column, filtered)
        filtered = F.filter(
            column, lambda token: array_contains("matches.term", token) == listed
        )
        return (
            join_matches(df, column, self.table)
            .withColumn(column, filtered)
            .drop("matches")
        )


def normalize_stop_words(stop_words: DataFrame) -> DataFrame:
    """Lowercase stop words for comparison with tokens."""
    return stop_words.select(lower_case("term").alias("term"))


def without_stop_words(df: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Return the rows whose `term` is not a stop word."""
    return df.join(normalize_stop_words(stop_words), "term", "left_anti")


def with_terms(df: DataFrame, text_col: str, stop_words: DataFrame) -> DataFrame:
    """Add `terms`: the tokens of `text_col` with stop words removed."""
    tokenised = df.withColumn("terms", tokens(text_col))
    return WordList.load(normalize_stop_words(stop_words)).drop(tokenised, "terms")
