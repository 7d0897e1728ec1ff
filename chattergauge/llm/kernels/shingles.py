"""Build word shingle sets, find shared shingles, and run the similarity join within a tile."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

from chattergauge.llm.kernels.arrays import (
    GOLDEN,
    Lookup,
    combine,
    group_indices_by_shard,
    groups,
    hash_values,
    pack_columns,
    ranges,
    run_lengths,
    iter_text_blocks,
    unpack,
    word_keys,
)

# A shingle is reported as common if it occurs in at least this many texts of one block.
COMMON_IN_BLOCK = 8
SETS_PER_BATCH = 256

Batches = Iterable[pa.RecordBatch]


@dataclass(frozen=True)
class Similarity:
    """Sets of `width`-word shingles match at a Jaccard similarity of `percent` or more."""

    width: int = 5
    percent: int = 75
    orders: int = 3

    def prefix(
        self, size: int, shared: np.ndarray, counts: np.ndarray, order: int = 0
    ) -> np.ndarray:
        """Return the indices of the `shared` shingles in a set's prefix under one global ordering.

        The prefixes of two matching sets intersect under any ordering. Shingles unique to one set
        always sort first; they occupy prefix positions but cannot match. Ordering 0 sorts the rest
        by ascending count. Later orderings use ever wider count bands, each shuffled differently.
        """
        band = np.frexp(counts)[1] // (2 * order) if order else counts
        length = len(shared) + size * self.percent // -100 + 1
        return np.lexsort((combine(shared, order), band))[: max(length, 0)]


def _build_shingle_sets(
    texts: pa.Array, similarity: Similarity
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's set id and size, plus the concatenated 64-bit shingle hashes.

    Equal sets have equal ids. A text shorter than the shingle width is zero-padded to one shingle.
    """
    width = similarity.width
    keys, word_counts = word_keys(texts)
    padding = np.where(word_counts > 0, np.maximum(width - word_counts, 0), 0)
    keys = np.insert(keys, np.repeat(np.cumsum(word_counts), padding), 0)
    word_counts = word_counts + padding
    window_hashes = keys
    for offset in range(1, width):
        window_hashes = window_hashes[:-1] * GOLDEN + keys[offset:]
    sets = []
    for start, end in pairwise([0, *np.cumsum(word_counts).tolist()]):
        hashes = np.sort(window_hashes[start : max(end - width + 1, start)])
        duplicates = np.flatnonzero(hashes[1:] == hashes[:-1])
        sets.append(np.delete(hashes, duplicates) if len(duplicates) else hashes)
    ids = hash_values([shingles.tobytes() for shingles in sets])
    return ids, np.fromiter(map(len, sets), np.int64), np.concatenate(sets)


def summarize_sets(
    batches: Batches, similarity: Similarity
) -> Iterator[pa.RecordBatch]:
    """Replace each text with its set id and size. A block's first row lists its common shingles."""
    for block in iter_text_blocks(batches):
        ids, sizes, shingles = _build_shingle_sets(block["text"], similarity)
        distinct, counts = np.unique(shingles, return_counts=True)
        is_common = counts >= COMMON_IN_BLOCK
        common_shingles = pa.record_batch(
            {"shingle": distinct[is_common], "count": counts[is_common]}
        )
        offsets = np.append(0, np.full(len(block), len(common_shingles))).astype(
            np.int32
        )
        columns = {name: block[name] for name in block.schema.names if name != "text"}
        common_lists = pa.ListArray.from_arrays(
            offsets, common_shingles.to_struct_array()
        )
        yield pa.record_batch(
            columns | {"set_id": ids, "size": sizes, "common": common_lists}
        )


def _pack_by_shard(
    shards: np.ndarray,
    ids: np.ndarray,
    sizes: np.ndarray,
    set_indices: np.ndarray,
    *columns: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Pack entries into one row per shard. Entries must be sorted by set index."""
    rows = []
    for shard, indices in group_indices_by_shard(shards):
        sets, lengths = run_lengths(set_indices[indices])
        runs = pack_columns(ids[sets], sizes[sets], lengths)
        entries = pack_columns(*(c[indices] for c in columns))
        rows.append({"shard": shard, "runs": runs, "entries": entries})
    if rows:
        yield pa.RecordBatch.from_pylist(rows)


def _unpack_shard(batches: Batches) -> tuple[np.ndarray, ...]:
    """Unpack a shard into (ids, sizes, set indices, columns), or () if it has no rows."""
    rows = [row for batch in batches for row in batch.to_pylist()]
    if not rows:
        return ()
    (ids, sizes, lengths), columns = (
        np.hstack([unpack(row.pop(field)) for row in rows])
        for field in ("runs", "entries")
    )
    return ids, sizes, np.repeat(np.arange(len(ids), dtype=np.int32), lengths), columns


def partition_shingles(
    batches: Batches,
    similarity: Similarity,
    num_shards: int,
    wave: range,
    hot_counts: Lookup,
) -> Iterator[pa.RecordBatch]:
    """Pack the shingles for the shards in `wave`, keyed by each shard's index within the wave.

    Hot shingles need no counting, so they are partitioned by set id to avoid skew.
    """
    for block in iter_text_blocks(batches):
        ids, sizes, shingles = _build_shingle_sets(block["text"], similarity)
        set_indices = np.repeat(np.arange(len(ids)), sizes)
        dedup_mask = ~pd.Index(ids).duplicated()[set_indices]
        set_indices = set_indices[dedup_mask]
        shingles = shingles[dedup_mask]
        partition_keys = np.where(hot_counts[shingles], ids[set_indices], shingles) >> 8
        shards = partition_keys % num_shards - wave.start
        in_wave = (shards >= 0) & (shards < len(wave))
        yield from _pack_by_shard(
            shards[in_wave], ids, sizes, set_indices[in_wave], shingles[in_wave]
        )


def find_shared_shingles(
    batches: Batches, num_shards: int, hot_counts: Lookup
) -> Iterator[pa.RecordBatch]:
    """Yield a shard's shingles that occur in multiple sets, with counts, resharded by set id."""
    if not (unpacked := _unpack_shard(batches)):
        return
    ids, sizes, set_indices, (shingles,) = unpacked
    dedup_mask = ~pd.Index(ids).duplicated()[set_indices]
    set_indices = set_indices[dedup_mask]
    shingles = shingles[dedup_mask]
    distinct, counts = np.unique(shingles, return_counts=True)
    estimated_counts = hot_counts[shingles]
    exact_counts = Lookup(distinct[counts > 1], counts[counts > 1])[shingles]
    counts = np.where(estimated_counts, estimated_counts, exact_counts)
    set_indices = set_indices[counts > 1]
    shingles = shingles[counts > 1]
    counts = counts[counts > 1]
    yield from _pack_by_shard(
        ids[set_indices] % num_shards, ids, sizes, set_indices, shingles, counts
    )


def find_candidate_sets(
    batches: Batches, similarity: Similarity
) -> Iterator[pa.RecordBatch]:
    """Yield a row per set with enough shared shingles to match. Lower rarity means more typical."""
    if not (unpacked := _unpack_shard(batches)):
        return
    ids, sizes, set_indices, (shingles, counts) = unpacked
    group_ids, representatives = groups(ids)
    set_indices, ids, sizes = (
        group_ids[set_indices],
        ids[representatives],
        sizes[representatives],
    )
    is_candidate = (100 * np.bincount(set_indices) >= similarity.percent * sizes)[
        set_indices
    ]
    shingles, counts = shingles[is_candidate], counts[is_candidate]
    rows = (
        {
            "set_id": ids[i],
            "size": sizes[i],
            "weight": len(indices),
            "shingles": shingles[indices],
            "counts": counts[indices],
            "prefix": shingles[
                indices[similarity.prefix(sizes[i], shingles[indices], counts[indices])]
            ],
            "rarity": 1 - np.sum(1 - 1 / np.sort(counts[indices])) / sizes[i],
        }
        for i, indices in group_indices_by_shard(set_indices[is_candidate])
    )
    for batch in batched(rows, SETS_PER_BATCH):
        yield pa.RecordBatch.from_pylist(batch)


class _PrefixIndex:
    """Inverted index from prefix token to tile members, for one ordering."""

    def __init__(self, prefixes: list[np.ndarray]):
        self.prefixes = prefixes
        tokens = np.concatenate(prefixes)
        set_indices = np.repeat(
            np.arange(len(prefixes)), [len(prefix) for prefix in prefixes]
        )
        self.members = set_indices[np.argsort(tokens)]
        self.lengths = np.bincount(tokens)
        self.starts = np.cumsum(self.lengths) - self.lengths

    def meets(self, member: int) -> np.ndarray:
        tokens = self.prefixes[member]
        shares_token = np.zeros(len(self.prefixes), bool)
        shares_token[
            self.members[ranges(self.starts[tokens], self.lengths[tokens])]
        ] = True
        return shares_token


def label_tile(tile: pa.Table, similarity: Similarity) -> pa.Table:
    """Label the tile's `is_own` rows by component, using `pivot` for the pivot's component."""
    labels = _find_connected_components(tile, similarity)
    pivot = tile["pivot"][0].as_py()
    labels[labels == labels[tile["set_id"].to_numpy() == pivot]] = pivot
    members = tile.select(["set_id", "weight", "pivot", "was_cut"])
    return members.append_column("label", pa.array(labels)).filter(tile["is_own"])


def link_tile(tile: pa.Table, similarity: Similarity) -> pa.Table:
    """Return enough edges (`a`, `b`) between labels to connect all verified matches."""
    labels = _find_connected_components(tile, similarity)
    input_labels = tile["label"].to_numpy()
    return pa.table(
        {"a": labels[labels != input_labels], "b": input_labels[labels != input_labels]}
    )


def _find_connected_components(tile: pa.Table, similarity: Similarity) -> np.ndarray:
    """Return the minimum `label` each member can reach via equal labels and verified matches.

    A pair of sets is verified only if its labels still differ and it passes the length filter and
    the prefix filter under every ordering.
    """
    sizes = tile["size"].to_numpy()
    labels = tile["label"].to_numpy().copy()
    shingle_lists = tile["shingles"].combine_chunks()
    lengths = shingle_lists.value_lengths().to_numpy().astype(np.int64)
    starts = np.cumsum(lengths) - lengths
    shingles = shingle_lists.flatten().to_numpy()
    counts = tile["counts"].combine_chunks().flatten().to_numpy()
    tokens, distinct = pd.factorize(shingles)
    slices = [
        slice(start, start + length)
        for start, length in zip(starts, lengths, strict=True)
    ]
    indexes = [
        _PrefixIndex(
            [
                tokens[part][
                    similarity.prefix(size, shingles[part], counts[part], order)
                ]
                for size, part in zip(sizes, slices, strict=True)
            ]
        )
        for order in range(similarity.orders)
    ]

    def meets_threshold(
        overlaps: np.ndarray, member: int, candidates: np.ndarray
    ) -> np.ndarray:
        return 100 * overlaps >= similarity.percent * (
            sizes[member] + sizes[candidates] - overlaps
        )

    token_mask = np.zeros(len(distinct), np.int32)
    for member in range(len(tile) - 1):
        candidates = member + np.flatnonzero(labels[member:] != labels[member])
        candidates = candidates[
            meets_threshold(
                np.minimum(lengths[member], lengths[candidates]), member, candidates
            )
        ]
        for index in indexes:
            candidates = (
                candidates[index.meets(member)[candidates]]
                if len(candidates)
                else candidates
            )
        if len(candidates):
            token_mask[tokens[slices[member]]] = 1
            hits = token_mask[tokens[ranges(starts[candidates], lengths[candidates])]]
            token_mask[tokens[slices[member]]] = 0
            overlaps = np.add.reduceat(
                hits, np.cumsum(lengths[candidates]) - lengths[candidates]
            )
            merged = np.append(
                labels[candidates[meets_threshold(overlaps, member, candidates)]],
                labels[member],
            )
            labels[np.isin(labels, merged)] = merged.min()
    return labels
