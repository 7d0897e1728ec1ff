"""An n-gram language model with Good-Turing discounts and backoff (Katz, 1987).

    P(w | h) = d(c) * c / total(h)       if h was followed by w, c times
             = backoff(h) * P(w | h')    otherwise, where h' is h without its oldest word

Tokens are ASCII-lowercased words plus one end-of-text token. Every n-gram in the corpus is counted,
with no pruning. The probability mass discounted from unigrams goes to a single unknown-word class,
so for any history the probabilities of the vocabulary and that class sum to exactly one.

A model is a folder of Parquet tables: `vocabulary`, `ngrams` in hash shards of bounded size,
`histories` with totals and backoff weights, and one row of `settings`. Words are 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    get,
    inline,
    least,
    lit,
    log10,
    octet_length,
    sequence,
    when,
)

from chattergauge.functions.planning import salt_bucket
from chattergauge.llm.frames import (
    KEY_COLUMNS,
    document_key,
    joined,
    limit_arrow_batches,
    most_frequent,
    shard_count,
    stored,
    restore_input_columns,
    text_or_empty,
)
from chattergauge.llm.kernels import ngrams
from chattergauge.llm.kernels.arrays import combine
from chattergauge.operators.groups import salted_join
from chattergauge.storage import create_scratch_folder

ORDER = 2
# Counts above this are considered reliable and are not discounted.
MAX_DISCOUNTED = 5
TOKENS_PER_SHARD = 1_500_000
TEXT_BYTES_PER_LANE = 64 * 2**20
# Maximum number of words, n-grams and histories to broadcast. Does not affect scores.
HEAD_SIZE = 2**19

_PACKED_SCHEMA = "shard long, grams binary"
_NGRAMS_SCHEMA = "shard long, order long, history long, word long, count long, shorter long, shorter_count long"
_PARTIAL_SCORES_SCHEMA = (
    f"doc long, version int, {' double, '.join(ngrams.SUM_COLUMNS)} double, "
    "deferred array<struct<history: long, seen: boolean>>"
)


def good_turing_discounts(counts_of_counts: Mapping[int, int]) -> list[float]:
    """Compute discount ratios for counts 0, 1, 2, ... from the number of n-grams with each count.

    No discount is applied where sparse or irregular counts put the estimate outside (0, 1].
    """
    min_reliable = MAX_DISCOUNTED + 1
    singletons = counts_of_counts.get(1, 0)
    correction = (
        min_reliable * counts_of_counts.get(min_reliable, 0) / singletons
        if singletons
        else 1.0
    )
    discounts = [1.0] * (min_reliable + 1)
    for count in range(1, min_reliable):
        if correction < 1 and counts_of_counts.get(count):
            turing_ratio = (
                (count + 1)
                * counts_of_counts.get(count + 1, 0)
                / (count * counts_of_counts[count])
            )
            discount = (turing_ratio - correction) / (1 - correction)
            discounts[count] = discount if 0 < discount <= 1 else 1.0
    return discounts


def fit_katz(
    docs: DataFrame,
    folder: str | None = None,
    order: int = ORDER,
    head_size: int = HEAD_SIZE,
    tokens_per_shard: int = TOKENS_PER_SHARD,
) -> KatzModel:
    """Fit a model on the `text` column and write it to a new `folder`, or to scratch storage.

    A null or empty text counts as one end token. Rows are not deduplicated.
    """
    if order < 2:
        raise ValueError("a backoff model needs an order of at least 2")
    limit_arrow_batches(docs)
    spark = docs.sparkSession
    model = KatzModel(spark, folder or create_scratch_folder(spark, "katz"))
    texts = docs.select(text_or_empty().alias("text"))

    word_counts = texts.mapInArrow(ngrams.count_words, "word long, count long")
    word_counts = word_counts.groupBy("word").agg(F.sum("count").alias("count"))
    vocabulary = stored(word_counts, model.path("vocabulary"))
    vocab_size, num_tokens = vocabulary.agg(
        F.count("*"), coalesce(F.sum("count"), lit(0))
    ).first()
    num_shards = shard_count(spark, num_tokens, tokens_per_shard)
    layout = _broadcast_layout(vocabulary, order, num_shards, head_size)

    packed_counts = texts.mapInArrow(
        lambda batches: ngrams.partition_counts(
            batches, ngrams.NgramEncoder(layout.value)
        ),
        _PACKED_SCHEMA,
    )
    counts = packed_counts.repartitionById(
        num_shards, col("shard").cast("int")
    ).mapInArrow(
        lambda batches: ngrams.sum_counts(batches, ngrams.NgramEncoder(layout.value)),
        _NGRAMS_SCHEMA,
    )
    counts = _with_all_unigrams(stored(counts, model.path("ngrams")), vocabulary)
    layout.destroy()
    discounts = _compute_discounts(counts, order)
    stored(_compute_backoff_weights(counts, discounts), model.path("histories"))

    settings = {"order": order, "shards": num_shards, "head_size": head_size}
    settings |= {"types": vocab_size, "tokens": num_tokens, "discounts": discounts}
    columns = (lit(value).alias(name) for name, value in settings.items())
    stored(spark.range(0, 1, numPartitions=1).select(*columns), model.path("settings"))
    return model


def _broadcast_layout(
    vocabulary: DataFrame, order: int, num_shards: int, head_size: int
) -> Broadcast:
    top_words = most_frequent(vocabulary, "count", head_size).toArrow()
    top_words = top_words.sort_by([("count", "descending"), ("word", "ascending")])
    ranked = {
        "word_keys": top_words["word"].to_numpy(),
        "word_counts": top_words["count"].to_numpy(),
    }
    sc = vocabulary.sparkSession.sparkContext
    return sc.broadcast({"order": order, "shards": num_shards, **ranked})


def _with_all_unigrams(counts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Replace the sharded unigram counts, which cover only rare words, with the full vocabulary."""
    unigram_columns = [lit(1).alias("order"), lit(ngrams.NO_HISTORY).alias("history")]
    higher_order = counts.filter(col("order") > 1)
    return higher_order.unionByName(
        vocabulary.select(*unigram_columns, "count"), allowMissingColumns=True
    )


def _compute_discounts(counts: DataFrame, order: int) -> list[list[float]]:
    rare_ngrams = counts.filter(col("count") <= MAX_DISCOUNTED + 1)
    histogram = rare_ngrams.groupBy("order", "count").agg(F.count("*")).collect()
    return [
        good_turing_discounts(
            {count: num_grams for length, count, num_grams in histogram if length == n}
        )
        for n in range(1, order + 1)
    ]


def _compute_backoff_weights(
    counts: DataFrame, discounts: Sequence[Sequence[float]]
) -> DataFrame:
    """Compute each history's total and the weight that gives unseen words its reserved mass."""

    def apply_discount(count: Column, order: Column) -> Column:
        capped = least(count, lit(MAX_DISCOUNTED + 1)).cast("int")
        return count * get(get(lit(discounts), (order - 1).cast("int")), capped)

    count, order = col("count"), col("order")
    sums = counts.groupBy("history", "shorter").agg(
        F.sum(count).alias("total"),
        F.sum(count - apply_discount(count, order)).alias("reserved"),
        F.sum(apply_discount(col("shorter_count"), order - 1)).alias("shorter_kept"),
    )
    # A history with no discounted counts would leave no mass for unseen words, so add a pseudocount.
    pseudocount = (col("reserved") == 0).cast("int")
    sums = stored(
        sums.withColumns(
            {name: col(name) + pseudocount for name in ("total", "reserved")}
        )
    )
    lower_order_totals = sums.select(
        col("history").alias("shorter"), col("total").alias("shorter_total")
    )
    unseen_mass = coalesce(1 - col("shorter_kept") / col("shorter_total"), lit(1.0))
    return salted_join(
        sums, lower_order_totals, ["shorter"], ["history"], "left"
    ).select(
        "history",
        "total",
        (col("reserved") / col("total") / unseen_mass).alias("backoff"),
    )


@dataclass(frozen=True)
class KatzModel:
    """A Katz backoff model written to `folder` by `fit_katz`."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add `score`, the log10 probability of each full text, and related metrics.

        The metrics are `n_tokens`, `n_known`, the model's `train_tokens`, `base_score` under an
        add-one unigram model, and `perplexity`. A null or empty text counts as one end token. If
        the model was trained on an empty corpus, all words are unknown and every score is 0.
        """
        limit_arrow_batches(docs)
        settings = self.table("settings").first()
        partial_scores = stored(self._partial_scores(docs, settings))
        deferred = partial_scores.select(*KEY_COLUMNS, inline("deferred"))
        deferred = deferred.join(self.table("histories"), "history")
        log_factor = when(col("seen"), -log10("total")).otherwise(log10("backoff"))
        contributions = partial_scores.drop("deferred").unionByName(
            deferred.select(*KEY_COLUMNS, log_factor.alias("score")),
            allowMissingColumns=True,
        )
        sums = contributions.groupBy(*KEY_COLUMNS).agg(
            *(F.sum(name).alias(name) for name in ngrams.SUM_COLUMNS)
        )
        num_tokens, num_known, log_counts, score = (
            col(name) / col("copies")
            for name in ("n_tokens", "n_known", "log_counts", "score")
        )
        return restore_input_columns(
            joined(docs, sums),
            n_tokens=num_tokens.cast("long"),
            n_known=num_known.cast("long"),
            train_tokens=lit(settings.tokens).cast("long"),
            base_score=log_counts
            - num_tokens * math.log10(settings.tokens + settings.types + 1),
            score=score,
            perplexity=F.pow(10.0, -score / num_tokens),
        )

    def _partial_scores(self, docs: DataFrame, settings: Row) -> DataFrame:
        """Co-partition tokens and counts by shard, score them, and aggregate the results by block.

        If the input is much larger than the training corpus, each shard is replicated across
        several salt buckets (the `lane` column).
        """
        num_shards = settings.shards
        text_bytes = docs.agg(F.sum(octet_length(text_or_empty()))).first()[0] or 0
        num_replicas = text_bytes // (num_shards * TEXT_BYTES_PER_LANE) + 1
        layout = _broadcast_layout(
            self.table("vocabulary"), settings.order, num_shards, settings.head_size
        )
        head = self._head(settings)

        def partition_tokens(batches):
            return ngrams.partition_tokens(
                batches, ngrams.NgramEncoder(layout.value), head.value
            )

        def score_shard(batches):
            return ngrams.score_shard(
                batches, ngrams.NgramEncoder(layout.value), head.value
            )

        counts = self.table("ngrams").select("shard", "history", "word", "count")
        counts = counts.mapInArrow(ngrams.pack_model, _PACKED_SCHEMA)
        counts = counts.withColumn(
            "lane", explode(sequence(lit(0), lit(num_replicas - 1)))
        )
        tokens = docs.select(*document_key(), text_or_empty().alias("text"))
        tokens = tokens.mapInArrow(
            partition_tokens, f"{_PACKED_SCHEMA}, runs binary, block long"
        )
        return (
            tokens.withColumn("lane", salt_bucket("block", buckets=num_replicas))
            .unionByName(counts, allowMissingColumns=True)
            .repartitionById(
                num_shards * num_replicas,
                (col("shard") * num_replicas + col("lane")).cast("int"),
            )
            .sortWithinPartitions(col("runs").isNotNull())
            .mapInArrow(score_shard, "block long, sums binary, deferred binary")
            .groupBy("block")
            .applyInArrow(ngrams.gather_scores, _PARTIAL_SCORES_SCHEMA)
        )

    def _head(self, settings: Row) -> Broadcast:
        """Broadcast the most frequent n-grams and histories, which would otherwise be hot keys."""
        grams = most_frequent(self.table("ngrams"), "count", settings.head_size // 8)
        grams = grams.select("history", "word", "count").toArrow()
        histories = most_frequent(
            self.table("histories"), "total", settings.head_size
        ).toArrow()
        factors = [histories["backoff"].to_numpy(), 1 / histories["total"].to_numpy()]
        return self.spark.sparkContext.broadcast(
            {
                "gram_keys": combine(
                    grams["history"].to_numpy(), grams["word"].to_numpy()
                ),
                "gram_counts": grams["count"].to_numpy(),
                "histories": histories["history"].to_numpy(),
                "log_factors": np.log10(np.column_stack(factors)),
                "discounts": np.array(settings.discounts),
            }
        )
