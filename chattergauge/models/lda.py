"""Latent Dirichlet allocation by expectation maximisation, with one Spark job per iteration.

The update is the MAP estimate of Asuncion et al., "On Smoothing and Inference for Topic Models"
(2009). Documents and their theme counts stay in their partition. Each iteration broadcasts the term
weights and shuffles only per-partition term sums, so network traffic scales with vocabulary size.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast, StorageLevel, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, lit, shiftrightunsigned, unwrap_udt, xxhash64

from chattergauge.storage import materialize

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DOCUMENTS_PER_BLOCK = 4096
TERMS_PER_RANGE = 2**14


class Themes(NamedTuple):
    """LDA result: the theme-by-term count matrix `usage`, and `documents` with their `mixture`."""

    usage: np.ndarray
    documents: DataFrame


class _Block(NamedTuple):
    """A block of documents with passthrough columns (`carried`) and flattened term `counts`.

    `places` maps each count to an index into the block's distinct `terms`. `assigned` is the
    theme-by-document matrix of expected token counts.
    """

    carried: bytes
    terms: np.ndarray
    lengths: np.ndarray
    places: np.ndarray
    counts: np.ndarray
    assigned: np.ndarray


def _serialize_batch(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _deserialize_batch(serialized: bytes) -> pa.RecordBatch:
    return pa.ipc.open_stream(serialized).read_next_batch()


def _pack_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), DOCUMENTS_PER_BLOCK):
            yield pa.record_batch(
                {"block": [_serialize_batch(batch.slice(start, DOCUMENTS_PER_BLOCK))]}
            )


def _unpack_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        _deserialize_batch(block.as_py())
        for batch in batches
        for block in batch["block"]
    )


def _init_block(serialized: bytes) -> _Block:
    batch = _deserialize_batch(serialized)
    draws = batch["draws"].flatten().to_numpy().reshape(len(batch), -1)
    terms, local_indices = np.unique(
        batch["indices"].flatten().to_numpy(), return_inverse=True
    )
    return _Block(
        _serialize_batch(batch.drop_columns(["indices", "values", "draws"])),
        terms,
        batch["indices"].value_lengths().to_numpy(),
        local_indices.astype(np.min_scalar_type(len(terms))),
        batch["values"].flatten().to_numpy(),
        draws.T.copy(),
    )


def _reassign_tokens(
    states: Iterable[tuple[list[_Block], list]], weights: Broadcast, prior: float
) -> Iterator[tuple[list[_Block], list]]:
    """Run the E-step, yielding a partition's updated blocks and its partial sums by term range."""
    for blocks, _ in states:
        usage, updated_blocks = np.zeros(weights.value.shape), []
        for block in blocks:
            local_indices, lengths = block.places.astype(np.intp), block.lengths
            nonempty = np.flatnonzero(lengths)
            offsets = (np.cumsum(lengths) - lengths)[nonempty]
            assigned = np.zeros_like(block.assigned)
            responsibilities = [
                np.repeat(theme_counts + (prior - 1), lengths)
                * theme[block.terms][local_indices]
                for theme_counts, theme in zip(
                    block.assigned, weights.value, strict=True
                )
            ]
            scale = block.counts / sum(responsibilities)
            for theme, responsibility in enumerate(responsibilities):
                responsibility *= scale
                assigned[theme, nonempty] = np.add.reduceat(responsibility, offsets)
                usage[theme, block.terms] += np.bincount(local_indices, responsibility)
            updated_blocks.append(block._replace(assigned=assigned))
        starts = range(0, usage.shape[1], TERMS_PER_RANGE)
        yield updated_blocks, list(
            enumerate(usage[:, i : i + TERMS_PER_RANGE] for i in starts)
        )


def _aggregate_term_usage(state: RDD, terms: int) -> np.ndarray:
    """Sum each term range on the executors and collect only the totals to the driver."""
    totals = (
        state.values().flatMap(iter).reduceByKey(np.add, -(-terms // TERMS_PER_RANGE))
    )
    range_totals = totals.mapValues(np.float32).collectAsMap()
    return np.hstack(
        [range_totals[range_idx] for range_idx in sorted(range_totals)], dtype=float
    )


def _with_mixtures(block: _Block, prior: float) -> tuple[bytes]:
    mixtures = ((block.assigned + prior) / (block.assigned + prior).sum(axis=0)).T
    offsets = np.arange(len(mixtures) + 1, dtype=np.int32) * mixtures.shape[1]
    column = pa.ListArray.from_arrays(offsets, mixtures.ravel())
    return (
        _serialize_batch(
            _deserialize_batch(block.carried).append_column("mixture", column)
        ),
    )


def fit_themes(
    documents: DataFrame,
    keep_cols: Sequence[str],
    *,
    terms: int,
    themes: int,
    iterations: int,
    mixture_prior: float,
    term_prior: float,
    seed: int,
) -> Themes:
    """Fit LDA on sparse `counts` vectors of size `terms`. Both priors must be greater than 1.

    Random initialisation is derived from each document's `content`, so it is independent of row
    order and partitioning. Output documents contain `keep_cols` and the posterior mean mixture.
    """
    spark = documents.sparkSession
    counts = unwrap_udt("counts")
    hashes = (xxhash64("content", lit(seed), lit(theme)) for theme in range(themes))
    blocks = documents.select(
        *keep_cols,
        counts["indices"].alias("indices"),
        counts["values"].cast("array<int>").alias("values"),
        array(*(shiftrightunsigned(bits, 11) / 2**53 for bits in hashes)).alias(
            "draws"
        ),
    ).mapInArrow(_pack_blocks, "block binary")
    state = blocks.rdd.mapPartitions(
        lambda rows: [([_init_block(row.block) for row in rows], [])]
    )

    usage = np.zeros((themes, terms))
    try:
        for _ in range(iterations):
            smoothed = usage + (term_prior - 1)
            weights = spark.sparkContext.broadcast(
                smoothed / smoothed.sum(axis=1, keepdims=True)
            )
            prev_state = state
            state = prev_state.mapPartitions(
                partial(_reassign_tokens, weights=weights, prior=mixture_prior)
            )
            try:
                usage = _aggregate_term_usage(
                    state.persist(StorageLevel.MEMORY_AND_DISK), terms
                )
            finally:
                prev_state.unpersist()
                weights.unpersist()
        mixtures = (
            state.keys().flatMap(iter).map(partial(_with_mixtures, prior=mixture_prior))
        )
        schema = documents.select(
            *keep_cols, lit(None).cast("array<double>").alias("mixture")
        ).schema
        result = spark.createDataFrame(mixtures, "block binary").mapInArrow(
            _unpack_blocks, schema
        )
        return Themes(usage, materialize(result))
    finally:
        state.unpersist()
