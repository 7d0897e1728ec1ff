"""Logistic regression for vocabularies whose gradients are too large to collect to the driver.

Examples stay in their partition, and coefficients are sharded by term range. On each pass, every
shard sends each partition the coefficients for the terms it uses and receives their gradients.
Loss, standardisation and initialisation match MLlib's, as does the resulting model.
"""

from __future__ import annotations

import pickle
import sys
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast, StorageLevel, cloudpickle
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.linalg import DenseMatrix, DenseVector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, unwrap_udt

from chattergauge.models.lbfgs import minimize
from chattergauge.storage import shared_root

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EXAMPLES_PER_BLOCK = 2048
COEFFICIENTS_PER_SHARD = 2**18


def _pack_blocks(
    batches: Iterable[pa.RecordBatch], intercept: int
) -> Iterator[pa.RecordBatch]:
    """Pack examples into pickled blocks of distinct terms, labels and flattened term counts.

    Each count has an index into the block's distinct terms. `intercept` is the index of an extra
    term with a count of 1 in every example.
    """
    for batch in batches:
        for start in range(0, len(batch), EXAMPLES_PER_BLOCK):
            labels, indices, values = batch.slice(start, EXAMPLES_PER_BLOCK).columns
            lengths = indices.value_lengths().to_numpy()
            end_offsets = np.cumsum(lengths)
            term_indices = np.insert(
                indices.flatten().to_numpy(), end_offsets, intercept
            )
            terms, local_indices = np.unique(term_indices, return_inverse=True)
            counts = np.insert(values.flatten().to_numpy(), end_offsets, 1)
            downcast = (
                a.astype(np.min_scalar_type(a.max())) for a in (local_indices, counts)
            )
            block = (terms, labels.to_numpy(), lengths + 1, *downcast)
            yield pa.record_batch({"block": [pickle.dumps(block)]})


def _terms_in_use(
    blocks: Iterable[tuple], terms: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the partition index and a bitmask of the terms it uses."""
    partition, term_mask = None, np.zeros(terms, bool)
    for partition, block in blocks:
        term_mask[block[0]] = True
    if partition is not None:
        yield partition, np.packbits(term_mask)


def _partition_term_mask(layout: Broadcast, partition: int) -> np.ndarray:
    return np.unpackbits(layout.value["used"][partition]).view(bool)


def _shard_terms(layout: Broadcast, shard: int) -> tuple[slice, np.ndarray, np.ndarray]:
    """Return a shard's term range and the factors to standardise as `count * scale - centre`."""
    terms = layout.value["ranges"][shard]
    return terms, layout.value["scale"][terms], layout.value["centre"][terms]


def _distribute_coefficients(
    row: tuple[int, np.ndarray], layout: Broadcast
) -> Iterator[tuple]:
    """Emit the scaled coefficients and margin shift that each partition needs from a shard.

    Centring shifts every example's margin equally, so the counts can stay sparse.
    """
    shard, coefficients = row
    terms, scale, centre = _shard_terms(layout, shard)
    scaled = coefficients * scale
    shift = coefficients @ centre
    for partition in layout.value["used"]:
        yield partition, (
            shard,
            scaled.compress(_partition_term_mask(layout, partition)[terms], 1),
            shift,
        )


def _loss_and_errors(
    margins: np.ndarray, labels: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the total cross-entropy loss and its gradient with respect to the margins.

    `margins` has one row per class, or a single row of class 1 log-odds in the binary case.
    """
    num_rows = len(margins)
    label_indices = (labels, np.arange(len(labels)))
    if num_rows == 1:
        margins = np.vstack([np.zeros_like(margins), margins])
    margins = margins - margins.max(axis=0)
    exp_margins = np.exp(margins)
    totals = exp_margins.sum(axis=0)
    errors = exp_margins / totals
    errors[label_indices] -= 1
    return (np.log(totals) - margins[label_indices]).sum(), errors[-num_rows:]


def _partition_gradients(rows: Iterator[tuple], layout: Broadcast) -> Iterator[tuple]:
    """Yield a partition's loss and gradient sums by shard. `rows` has coefficients, then blocks."""
    shard_rows = sorted(
        islice(rows, len(layout.value["ranges"])), key=lambda row: row[1][0]
    )
    if not shard_rows:
        return
    _, chunks, shifts = zip(*(chunk for _, chunk in shard_rows), strict=True)
    term_to_col = np.cumsum(_partition_term_mask(layout, shard_rows[0][0])) - 1
    coefficients = np.hstack(chunks)
    shift = sum(shifts)[:, None]
    loss, gradient = 0.0, np.zeros(coefficients.shape)
    for _, (terms, labels, lengths, indices, counts) in rows:
        cols, offsets = term_to_col[terms], np.cumsum(lengths) - lengths
        indices, counts = indices.astype(np.intp), counts.astype(float)
        margins = [
            np.add.reduceat(row[cols][indices] * counts, offsets)
            for row in coefficients
        ]
        block_loss, errors = _loss_and_errors(margins - shift, labels)
        loss += block_loss
        for row, error in zip(gradient, errors, strict=True):
            row[cols] += np.bincount(indices, np.repeat(error, lengths) * counts)
    end_offsets = np.cumsum([chunk.shape[1] for chunk in chunks])
    for shard, chunk in enumerate(np.hsplit(gradient, end_offsets[:-1])):
        # The intercept gradient is the sum of all errors, which every shard needs for centring.
        yield shard, (
            shard_rows[0][0],
            loss if shard == 0 else 0.0,
            chunk,
            gradient[:, -1],
        )


def _mean_gradient(
    rows: Iterable[tuple], layout: Broadcast, examples: int
) -> Iterator[tuple]:
    """Aggregate partition sums into a shard's mean loss and gradient for standardised features."""
    loss, errors, gradient = 0.0, 0.0, None
    for shard, (partition, partial_loss, partial_gradient, partial_errors) in rows:
        terms, scale, centre = _shard_terms(layout, shard)
        if gradient is None:
            gradient = np.zeros((len(partial_gradient), len(scale)))
        active_indices = np.flatnonzero(_partition_term_mask(layout, partition)[terms])
        for row, partial_row in zip(gradient, partial_gradient, strict=True):
            row[active_indices] += partial_row
        loss = loss + partial_loss
        errors = errors + partial_errors
    if gradient is not None:
        yield shard, (
            loss / examples,
            (gradient * scale - np.outer(errors, centre)) / examples,
        )


def _l2_penalties(shard: int, layout: Broadcast, penalty: float) -> np.ndarray:
    terms = layout.value["ranges"][shard]
    intercept = len(layout.value["scale"]) - 1
    return penalty * (np.arange(terms.start, terms.stop) != intercept)


@dataclass(frozen=True)
class ShardedExamples:
    """Training examples reusable across model fits. `label_counts` is ordered by label index."""

    blocks: RDD
    layout: Broadcast
    label_counts: np.ndarray
    inverse_deviations: np.ndarray

    def fit(self, estimator: LogisticRegression) -> LogisticRegressionModel:
        """Fit a model with intercepts, using the estimator's L2 penalty and stopping criteria."""
        penalty = estimator.getRegParam()
        num_classes = len(self.label_counts)
        penalties = partial(_l2_penalties, layout=self.layout, penalty=penalty)
        stopping_criteria = estimator.getMaxIter(), estimator.getTol()
        solution = np.hstack(
            minimize(self._evaluate, self._start(), penalties, *stopping_criteria)
        )
        coefficients = solution[:, :-1] * self.inverse_deviations
        intercepts = solution[:, -1] - solution @ self.layout.value["centre"]
        model = LogisticRegressionModel._create_from_java_class(
            "org.apache.spark.ml.classification.LogisticRegressionModel",
            estimator.uid,
            DenseMatrix(*coefficients.shape, coefficients.ravel(), isTransposed=True),
            DenseVector(intercepts),
            num_classes,
            num_classes > 2,
        )
        return estimator._copyValues(model)

    def _start(self) -> RDD:
        """Initialise coefficients to zero and intercepts to match the class priors."""
        counts = self.label_counts
        ranges = self.layout.value["ranges"]
        log_counts = np.log1p(counts)
        intercepts = (
            log_counts - log_counts.mean()
            if len(counts) > 2
            else np.diff(np.log(counts))
        )

        def init_shard(terms: slice) -> np.ndarray:
            return np.outer(
                intercepts, np.arange(terms.start, terms.stop) == ranges[-1].stop - 1
            )

        shards = self.blocks.context.parallelize(enumerate(ranges), 1)
        return shards.partitionBy(len(ranges)).mapValues(init_shard)

    def _evaluate(self, coefficients: RDD) -> RDD:
        layout = self.layout
        num_examples = self.label_counts.sum()
        average_gradients = partial(
            _mean_gradient, layout=layout, examples=num_examples
        )
        return (
            coefficients.flatMap(partial(_distribute_coefficients, layout=layout))
            .partitionBy(self.blocks.getNumPartitions())
            .union(self.blocks)
            .mapPartitions(partial(_partition_gradients, layout=layout))
            .partitionBy(coefficients.getNumPartitions())
            .mapPartitions(average_gradients, preservesPartitioning=True)
        )


@contextmanager
def sharded_examples(examples: DataFrame, idf: np.ndarray) -> Iterator[ShardedExamples]:
    """Cache training examples until the context exits. Features are sparse `counts` times `idf`.

    `label_idx` values must be contiguous from 0 and cover at least two classes.
    """
    spark = examples.sparkSession
    counts = unwrap_udt("counts")
    num_terms = len(idf) + 1
    shared_root(spark)
    label_counts = np.array(
        [n for _, n in sorted(examples.groupBy("label_idx").count().collect())]
    )
    (moments,) = examples.select(
        Summarizer.metrics("mean", "std").summary(col("counts"))
    ).first()
    means, stds = (moment.toArray() * idf for moment in moments)
    inv_stds = np.divide(1, stds, out=np.zeros(len(idf)), where=stds > 0)
    num_shards = min(
        num_terms * len(label_counts) // COEFFICIENTS_PER_SHARD + 1, num_terms
    )
    boundaries = [num_terms * shard // num_shards for shard in range(num_shards + 1)]

    packed = examples.select(
        col("label_idx").cast("int"),
        counts["indices"].alias("indices"),
        counts["values"].cast("array<int>").alias("values"),
    ).mapInArrow(partial(_pack_blocks, intercept=len(idf)), "block binary")
    blocks = (
        packed.rdd.mapPartitionsWithIndex(
            lambda index, rows: ((index, row.block) for row in rows)
        )
        .partitionBy(packed.rdd.getNumPartitions())
        .mapValues(pickle.loads)
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:
        layout = {
            "ranges": [slice(*bounds) for bounds in pairwise(boundaries)],
            "scale": np.append(idf * inv_stds, 1),
            "centre": np.append(means * inv_stds, 0),
            "used": blocks.mapPartitions(
                partial(_terms_in_use, terms=num_terms)
            ).collectAsMap(),
        }
        yield ShardedExamples(
            blocks, spark.sparkContext.broadcast(layout), label_counts, inv_stds
        )
    finally:
        blocks.unpersist()
