"""k-means for sparse unit vectors, initialised by hashing rows into clusters.

MLlib initialises each centroid from a single row. Short texts share few terms, so such a cluster
often remains a singleton, and the sampled rows depend on the partitioning. Initialising centroids
from the means of hash buckets avoids both problems.
"""

import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, lit, pmod, xxhash64

from chattergauge.storage import persisted

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Stop iterating when at most this fraction of rows would be reassigned to another cluster.
# Every iteration reduces the total distance, so convergence is guaranteed.
CONVERGENCE_THRESHOLD = 0.01

_VECTOR_COLUMNS = ("start", "places", "values")

# Indices of the two counters after a cluster's coordinate sums: total rows and newly assigned rows.
_SIZE, _MOVED = -1, -2


class Clusters(NamedTuple):
    """`members` holds each row's `cluster` and squared `distance` to its centroid in `means`."""

    members: DataFrame
    sizes: list[int]
    means: np.ndarray


class _VectorBatch:
    """One Arrow batch of sparse vectors, processed on an executor."""

    def __init__(self, start: pa.Array, places: pa.ListArray, values: pa.ListArray):
        self.start = start.to_numpy()
        self.rows = np.repeat(np.arange(len(start)), places.value_lengths().to_numpy())
        self.places = places.flatten().to_numpy()
        self.values = values.flatten().to_numpy()

    def distances(self, means: np.ndarray) -> np.ndarray:
        """Return squared distances to each centroid, or infinity for empty (NaN) clusters."""
        dot_products = [
            np.bincount(self.rows, self.values * mean[self.places]) for mean in means
        ]
        squared_distances = (
            1 - 2 * np.stack(dot_products, axis=1) + (means**2).sum(axis=1)
        )
        return np.nan_to_num(squared_distances, nan=np.inf).clip(min=0)

    def nearest(self, means: np.ndarray | None) -> np.ndarray:
        return self.start if means is None else self.distances(means).argmin(axis=1)


def k_means(
    vectors: DataFrame, key_col: str, num_clusters: int, num_features: int
) -> Clusters:
    """Cluster sparse vectors given as non-empty `places` (indices < `num_features`) and `values`.

    Each iteration broadcasts the centroids and shuffles only per-task sums by cluster and feature.
    """
    sc = vectors.sparkSession.sparkContext
    vectors = vectors.withColumn("start", pmod(xxhash64(key_col), lit(num_clusters)))
    # The state holds the centroids used to assign rows, then those recomputed from that assignment.
    state, sizes = sc.broadcast((None, None)), None
    with persisted(vectors.select(*_VECTOR_COLUMNS)) as cached:
        while True:
            totals = _compute_cluster_totals(
                cached, state, (num_clusters, num_features + 2)
            )
            if (
                sizes is not None
                and totals[:, _MOVED].sum() <= CONVERGENCE_THRESHOLD * sizes.sum()
            ):
                break
            sizes = totals[:, _SIZE]
            means = (
                totals[:, :num_features] / np.where(sizes > 0, sizes, np.nan)[:, None]
            )
            state.unpersist()
            state = sc.broadcast((state.value[1], means))
    return Clusters(_assign_clusters(vectors, state), sizes.astype(int).tolist(), means)


def _compute_cluster_totals(
    vectors: DataFrame, state: Broadcast, shape: tuple[int, int]
) -> np.ndarray:
    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            vector_batch = _VectorBatch(*batch.columns)
            previous, assigned = map(vector_batch.nearest, state.value)
            np.add.at(
                sums,
                (assigned[vector_batch.rows], vector_batch.places),
                vector_batch.values,
            )
            np.add.at(sums, (assigned, _SIZE), 1)
            np.add.at(sums, (assigned, _MOVED), assigned != previous)
        flat_indices = np.flatnonzero(sums)
        yield pa.record_batch({"cell": flat_indices, "total": sums.flat[flat_indices]})

    partial_sums = vectors.mapInArrow(aggregate_partition, "cell bigint, total double")
    flat_indices, values = partial_sums.groupBy("cell").sum("total").toArrow().columns
    totals = np.zeros(shape)
    totals.flat[flat_indices.to_numpy()] = values.to_numpy()
    return totals


def _assign_clusters(vectors: DataFrame, state: Broadcast) -> DataFrame:
    @arrow_udf("cluster int, distance double")
    def assign_cluster(start: pa.Array, places: pa.Array, values: pa.Array) -> pa.Array:
        vector_batch = _VectorBatch(start, places, values)
        previous_means, updated_means = state.value
        cluster = vector_batch.nearest(previous_means).astype(np.int32)
        distance = vector_batch.distances(updated_means)[
            np.arange(len(cluster)), cluster
        ]
        return pa.StructArray.from_arrays([cluster, distance], ["cluster", "distance"])

    assigned_df = vectors.withColumn("located", assign_cluster(*_VECTOR_COLUMNS))
    return assigned_df.select("*", "located.*").drop("located", *_VECTOR_COLUMNS)
