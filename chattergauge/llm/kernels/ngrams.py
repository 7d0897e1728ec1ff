"""Map-side and reduce-side kernels for counting and scoring n-grams.

N-grams are the columns of a matrix: row 0 holds the predicted words, row 1 the preceding words,
and so on. Frequent words are encoded by rank, which compresses well, and all others by hash.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa

from chattergauge.llm.kernels.arrays import (
    Lookup,
    combine,
    group_indices_by_shard,
    groups,
    pack_columns,
    run_lengths,
    iter_text_blocks,
    unpack,
    word_keys,
)

BEGIN, NO_HISTORY, END = -1, -2, -3
MERGE_ENTRIES = 2**21
OUTPUT_ROWS = 2**16
SUM_COLUMNS = ("n_tokens", "copies", "n_known", "log_counts", "score")
# Scale factor for shuffling sums of logarithms as fixed-point integers.
FIXED_POINT = 2.0**34

Batches = Iterable[pa.RecordBatch]


def count_words(batches: Batches) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        keys, counts = np.unique(word_keys(block["text"])[0], return_counts=True)
        keys = np.append(keys, END)
        counts = np.append(counts, len(block))
        yield pa.record_batch({"word": keys, "count": counts})


def hash_histories(grams: np.ndarray) -> list[np.ndarray]:
    """Hash the histories of length 0, 1, 2, ... preceding each predicted word."""
    return [np.full(grams.shape[1], NO_HISTORY), *accumulate(grams[1:], combine)]


def hash_ngrams(grams: np.ndarray) -> np.ndarray:
    return combine(hash_histories(grams)[-1], grams[0])


class NgramEncoder:
    """Encodes texts as n-grams and assigns them to shards, using the model's broadcast `layout`."""

    def __init__(self, layout: Mapping):
        self.order = layout["order"]
        self.shards = layout["shards"]
        self.ranks = pd.Index(layout["word_keys"])
        self.word_counts = layout["word_counts"]

    def is_ranked(self, words: np.ndarray) -> np.ndarray:
        return (words >= 0) & (words < len(self.ranks))

    def grams(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the n-gram ending at each token and the index of its source text."""
        keys, words_per_text = word_keys(texts)
        keys = np.insert(keys, np.cumsum(words_per_text), END)
        lengths = words_per_text + 1
        ranks = self.ranks.get_indexer(keys)
        grams = np.empty((self.order, len(keys)), np.int64)
        grams[0] = np.where(ranks < 0, keys, ranks)
        for lag in range(1, self.order):
            grams[lag, 1:] = grams[lag - 1, :-1]
            grams[lag, np.cumsum(lengths) - lengths] = BEGIN
        return grams, np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)

    def shard_of(self, grams: np.ndarray) -> np.ndarray:
        """Return shard ids that co-locate each n-gram with the n-grams it backs off to.

        Frequent words are spread across shards by their preceding word to avoid skew.
        """
        return (
            combine(np.where(self.is_ranked(grams[0]), grams[1], 0), grams[0])
            % self.shards
        )


def _sum_by_ngram(grams: np.ndarray, counts: np.ndarray | None) -> np.ndarray:
    """Return the distinct n-grams with their total counts appended as the last row."""
    group_ids, unique_indices = groups(hash_ngrams(grams))
    return np.vstack(
        [grams[:, unique_indices], np.bincount(group_ids, counts).astype(np.int64)]
    )


def partition_counts(
    batches: Batches, encoder: NgramEncoder
) -> Iterator[pa.RecordBatch]:
    """Count the n-grams in each block of texts and pack them by shard."""
    for block in iter_text_blocks(batches):
        gram_counts = _sum_by_ngram(encoder.grams(block["text"])[0], None)
        shard_groups = group_indices_by_shard(encoder.shard_of(gram_counts))
        yield pa.RecordBatch.from_pylist(
            [
                {"shard": shard, "grams": pack_columns(*gram_counts[:, indices])}
                for shard, indices in shard_groups
            ]
        )


def _merge_counts(parts: list[np.ndarray]) -> np.ndarray:
    stacked = np.hstack(parts)
    parts.clear()
    return _sum_by_ngram(stacked[:-1], stacked[-1])


def sum_counts(batches: Batches, encoder: NgramEncoder) -> Iterator[pa.RecordBatch]:
    """Aggregate a shard's partial counts into n-gram table rows for every order."""
    parts, num_buffered = [], 0
    for packed in (packed for batch in batches for packed in batch["grams"]):
        parts.append(unpack(packed.as_py()))
        num_buffered += parts[-1].shape[1]
        if num_buffered > MERGE_ENTRIES:
            parts, num_buffered = [_merge_counts(parts)], 0
    if not parts:
        return
    gram_counts = _merge_counts(parts)
    words = gram_counts[0]
    shard_ids = encoder.shard_of(gram_counts)
    is_ranked = encoder.is_ranked(words)
    histories = hash_histories(gram_counts[:-1])
    lower_order_counts = np.zeros_like(words)
    for length, history in enumerate(histories):
        group_ids, unique_indices = groups(combine(history, words))
        counts = np.bincount(group_ids, gram_counts[-1]).astype(np.int64)[group_ids]
        if length == 0:
            counts[is_ranked] = encoder.word_counts[words[is_ranked]]
            unique_indices = unique_indices[~is_ranked[unique_indices]]
        unique_indices = unique_indices[np.argsort(history[unique_indices])]
        for start in range(0, len(unique_indices), OUTPUT_ROWS):
            indices = unique_indices[start : start + OUTPUT_ROWS]
            yield pa.record_batch(
                {
                    "shard": shard_ids[indices],
                    "order": np.full(len(indices), length + 1),
                    "history": history[indices],
                    "word": words[indices],
                    "count": counts[indices],
                    "shorter": histories[max(length - 1, 0)][indices],
                    "shorter_count": lower_order_counts[indices],
                }
            )
        lower_order_counts = counts


def pack_model(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns = np.stack(
            [batch[name].to_numpy() for name in ("history", "word", "count")]
        )
        shard_groups = group_indices_by_shard(batch["shard"].to_numpy())
        yield pa.RecordBatch.from_pylist(
            [
                {"shard": shard, "grams": pack_columns(*columns[:, indices])}
                for shard, indices in shard_groups
            ]
        )


def partition_tokens(
    batches: Batches, encoder: NgramEncoder, head: Mapping
) -> Iterator[pa.RecordBatch]:
    """Partition tokens by their n-gram's shard. Broadcast n-grams can be scored on any shard."""
    hot_keys = pd.Index(head["gram_keys"])
    for block in iter_text_blocks(batches):
        doc_ids = block["doc"].to_numpy()
        versions = block["version"].to_numpy().view(np.uint32)
        grams, doc_indices = encoder.grams(block["text"])
        is_hot = hot_keys.get_indexer(hash_ngrams(grams)) >= 0
        doc_hashes = combine(doc_ids, versions)
        doc_shards = doc_hashes % encoder.shards
        records = []
        for shard, indices in group_indices_by_shard(
            np.where(is_hot, doc_shards[doc_indices], encoder.shard_of(grams))
        ):
            run_docs, lengths = run_lengths(doc_indices[indices])
            runs = pack_columns(doc_ids[run_docs], versions[run_docs], lengths)
            packed_grams = pack_columns(*grams[:, indices])
            records.append(
                {
                    "shard": shard,
                    "grams": packed_grams,
                    "runs": runs,
                    "block": doc_hashes.sum(),
                }
            )
        yield pa.RecordBatch.from_pylist(records)


class _Shard:
    """One shard of n-gram counts, combined with `head`, the broadcast most frequent entries."""

    def __init__(self, parts: list[np.ndarray], encoder: NgramEncoder, head: Mapping):
        keys = np.concatenate(
            [head["gram_keys"], *(combine(*part[:2]) for part in parts)]
        )
        counts = np.concatenate([head["gram_counts"], *(part[2] for part in parts)])
        parts.clear()
        unique_indices = groups(keys)[1]
        self.stored = Lookup(keys[unique_indices], counts[unique_indices])
        self.histories = pd.Index(head["histories"])
        self.coder, self.head = encoder, head

    def counts(self, words: np.ndarray, histories: list[np.ndarray]) -> np.ndarray:
        if len(histories) > 1:
            return self.stored[combine(histories[-1], words)]
        is_ranked = self.coder.is_ranked(words)
        counts = np.empty_like(words)
        counts[is_ranked] = self.coder.word_counts[words[is_ranked]]
        counts[~is_ranked] = self.stored[
            combine(histories[0][~is_ranked], words[~is_ranked])
        ]
        return counts

    def log_probabilities(
        self,
        words: np.ndarray,
        histories: list[np.ndarray],
        doc_indices: np.ndarray,
        deferred: list,
    ) -> np.ndarray:
        """Compute log10 probabilities by recursive Katz backoff.

        Histories not in the broadcast are appended to `deferred`; their factors are applied later.
        """
        result = np.zeros(len(words))
        if not histories:
            return result
        counts = self.counts(words, histories)
        seen = counts > 0
        discounts = self.head["discounts"][len(histories) - 1]
        result[seen] = np.log10(
            counts[seen] * discounts.take(counts[seen], mode="clip")
        )
        backoff_histories = [history[~seen] for history in histories[:-1]]
        result[~seen] = self.log_probabilities(
            words[~seen], backoff_histories, doc_indices[~seen], deferred
        )
        head_indices = self.histories.get_indexer(histories[-1])
        in_head = head_indices >= 0
        result[in_head] += self.head["log_factors"][
            head_indices[in_head], seen[in_head].view(np.uint8)
        ]
        deferred.append(
            (doc_indices[~in_head], histories[-1][~in_head], seen[~in_head])
        )
        return result

    def score(self, grams: np.ndarray, runs: np.ndarray) -> dict[str, bytes]:
        """Compute per-document `SUM_COLUMNS` and deferred factors for one record of tokens."""
        doc_ids, versions, lengths = runs
        doc_indices = np.repeat(np.arange(len(doc_ids)), lengths)
        histories, deferred = hash_histories(grams), []
        counts = self.counts(grams[0], histories[:1])
        log_terms = np.log10(counts + 1), self.log_probabilities(
            grams[0], histories, doc_indices, deferred
        )
        contributions = [
            grams[1] == BEGIN,
            counts > 0,
            *(values * FIXED_POINT for values in log_terms),
        ]
        sums = np.rint(
            [np.bincount(doc_indices, values) for values in contributions]
        ).astype(np.int64)
        deferred_docs, *factors = map(np.concatenate, zip(*deferred, strict=True))
        return {
            "sums": pack_columns(doc_ids, versions, lengths, *sums),
            "deferred": pack_columns(deferred_docs, *factors),
        }


def score_shard(
    batches: Batches, encoder: NgramEncoder, head: Mapping
) -> Iterator[pa.RecordBatch]:
    """Load the shard's model records, which must come first, then score each record of tokens."""
    parts, shard = [], None
    for record in (record for batch in batches for record in batch.to_pylist()):
        if record["runs"] is None:
            parts.append(unpack(record["grams"]))
        else:
            shard = shard or _Shard(parts, encoder, head)
            scores = shard.score(unpack(record["grams"]), unpack(record["runs"]))
            yield pa.RecordBatch.from_pylist([{"block": record["block"], **scores}])


def gather_scores(answers: pa.Table) -> pa.Table:
    """Aggregate a block's partial scores from all shards into one row per document."""
    sums, deferred = (
        [*map(unpack, answers[name].to_pylist())] for name in ("sums", "deferred")
    )
    ends = np.cumsum([part.shape[1] for part in sums])
    for factors, offset in zip(deferred[1:], ends[:-1], strict=True):
        factors[0] += offset
    (doc_ids, versions, *contributions), (deferred_docs, histories, seen) = np.hstack(
        sums
    ), np.hstack(deferred)
    group_ids, unique_indices = groups(combine(doc_ids, versions))
    totals = [np.bincount(group_ids, values) for values in contributions]
    totals[-2:] = (log_sums / FIXED_POINT for log_sums in totals[-2:])
    order = np.argsort(group_ids[deferred_docs], kind="stable")
    offsets = np.searchsorted(
        group_ids[deferred_docs][order], np.arange(len(unique_indices) + 1)
    )
    factors = pa.record_batch({"history": histories[order], "seen": seen[order] > 0})
    return pa.table(
        {
            "doc": doc_ids[unique_indices],
            "version": versions[unique_indices].astype(np.int32),
            **dict(zip(SUM_COLUMNS, totals, strict=True)),
            "deferred": pa.ListArray.from_arrays(offsets, factors.to_struct_array()),
        }
    )
