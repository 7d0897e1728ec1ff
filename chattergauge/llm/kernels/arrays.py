"""Helpers to hash words, split input into size-bounded blocks, and pack integers for a shuffle."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard

from chattergauge.llm.kernels import BLOCK_BYTES

# Matches a run of letters and digits, or a single character in scripts written without spaces.
TERM_PATTERN = re.compile(r"[^\W぀-ヿ㐀-鿿]+|\w")
# SplitMix64 generator constants.
GOLDEN, _FIRST_MIXER, _SECOND_MIXER = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
).view(np.int64)


def hash_values(values: Sequence[bytes] | Sequence[str]) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values)
    ).view(np.int64)


def combine(first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    """Return a well-mixed hash of each pair of 64-bit integers."""
    mixed = (first ^ GOLDEN) * GOLDEN + second
    bits = mixed.view(np.uint64)
    for shift, factor in ((30, _FIRST_MIXER), (27, _SECOND_MIXER)):
        bits ^= bits >> np.uint64(shift)
        mixed *= factor
    bits ^= bits >> np.uint64(31)
    return mixed


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose total weight, excluding the last entry, is below `limit`."""
    starts = np.cumsum(weights, dtype=np.int64) - weights
    boundaries = [*np.flatnonzero(np.diff(starts // limit, prepend=-1)), len(weights)]
    return (slice(start, end) for start, end in pairwise(boundaries))


def iter_text_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into blocks of about `BLOCK_BYTES` of non-null `text`."""
    for batch in batches:
        for row_slice in slice_by_weight(
            pc.binary_length(batch["text"]).to_numpy(), BLOCK_BYTES
        ):
            yield batch[row_slice]


def word_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every word in `texts` and the word count of each text.

    Words are split on ASCII whitespace and ASCII-lowercased. They are hashed directly from the
    buffer, eight bytes at a time, to avoid creating a Python object per word.
    """
    raw_texts = texts.cast(pa.large_binary()).to_pylist()
    buffer = b" ".join([b"", *raw_texts, b" " * 8]).lower()
    codes = np.frombuffer(buffer, np.uint8)
    is_space = (codes == 0x20) | (codes - np.uint8(0x09) <= 0x0D - 0x09)
    boundaries = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    chunks = np.ndarray(len(buffer) - 7, "<i8", buffer, strides=(1,))

    def hash_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        # The mixer prevents a word of NUL bytes from colliding with a pair of small integers.
        return combine(
            chunks[positions] << 8 * (8 - np.minimum(remaining, 8)),
            remaining ^ _FIRST_MIXER,
        )

    keys = hash_chunks(starts, lengths)
    long_words = np.flatnonzero(lengths > 8)
    extra_chunks = (lengths[long_words] - 1) // 8
    word_indices = np.repeat(long_words, extra_chunks)
    offsets = 8 * ranges(np.ones_like(long_words), extra_chunks)
    tail_hashes = hash_chunks(
        starts[word_indices] + offsets, lengths[word_indices] - offsets
    )
    keys[long_words] = combine(
        keys[long_words],
        np.add.reduceat(tail_hashes, np.cumsum(extra_chunks) - extra_chunks),
    )
    text_ends = np.cumsum([len(text) + 1 for text in raw_texts])
    return keys, np.diff(np.searchsorted(starts, text_ends), prepend=0)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by `starts` and `lengths`."""
    offsets = np.cumsum(lengths) - lengths
    return np.repeat(starts - offsets, lengths) + np.arange(lengths.sum())


def groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's group id and the index of one representative per group."""
    group_ids, unique_keys = pd.factorize(keys)
    unique_indices = np.empty(len(unique_keys), np.int64)
    unique_indices[group_ids] = np.arange(len(keys))
    return group_ids, unique_indices


def group_indices_by_shard(shard_ids: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct shard id with its indices in ascending order."""
    order = np.argsort(
        shard_ids.astype(np.min_scalar_type(shard_ids.max(initial=0))), kind="stable"
    )
    boundaries = [*np.flatnonzero(np.diff(shard_ids[order], prepend=-1)), len(order)]
    return (
        (int(shard_ids[order[start]]), order[start:end])
        for start, end in pairwise(boundaries)
    )


def run_lengths(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Run-length encode non-negative values, returning each run's value and length."""
    starts = np.flatnonzero(np.diff(values, prepend=-1))
    return values[starts], np.diff(starts, append=len(values))


def pack_columns(*columns: np.ndarray) -> bytes:
    """Compress integer columns into one blob, several times smaller than the equivalent rows."""
    matrix = np.stack(columns, dtype="<i8")
    byte_planes = matrix.view(np.uint8).reshape(*matrix.shape, 8).transpose(0, 2, 1)
    return bytes([len(columns)]) + zstandard.compress(byte_planes.ravel(), 1)


def unpack(packed: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], 8, -1
    )
    return byte_planes.transpose(0, 2, 1).copy().view("<i8")[:, :, 0]


class Lookup:
    """A vectorized lookup table with unique 64-bit keys. Missing keys return zero."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.index = pd.Index(keys)
        self.values = np.append(values, 0)

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        return self.values[self.index.get_indexer(keys)]
