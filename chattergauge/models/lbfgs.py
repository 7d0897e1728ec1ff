"""Distributed L-BFGS over sharded vectors that stay on the executors.

The search direction is a linear combination of recent steps and gradients, with weights computed
from their dot products alone (Chen et al., "Large-scale L-BFGS using MapReduce", 2014). Only these
products are collected to the driver. Line search and stopping criteria match MLlib's, so both
produce the same iterates.

A vector is an RDD of (shard index, array) pairs, with at most one shard per partition.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from pyspark import RDD, StorageLevel, cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

STEP_HISTORY_SIZE = 10
LOSS_HISTORY_SIZE = 20
GRADIENT_TOLERANCE = 1e-8
# Strong Wolfe constants, and the iteration limit for each of the bracketing and zoom phases.
SUFFICIENT_DECREASE = 1e-4
CURVATURE = 0.9
MAX_LINE_SEARCH_STEPS = 10


class _Point(NamedTuple):
    """An iterate at step size `length`. `products` is the Gram matrix of its `_build_basis`."""

    shards: RDD
    loss: float
    products: np.ndarray
    length: float = 0.0
    slope: float = 0.0

    @property
    def steepness(self) -> float:
        return np.sqrt(self.products[-1, -1])


def _combined(vectors: Sequence[RDD], combine: Callable) -> RDD:
    """Call `combine` with each shard's index and parts. The union preserves partitioning."""

    def combine_shard(rows: Iterable[tuple]) -> Iterator[tuple]:
        if parts := list(rows):
            shard = parts[0][0]
            yield shard, combine(shard, [part for _, part in parts])

    return (
        vectors[0]
        .context.union(vectors)
        .mapPartitions(combine_shard, preservesPartitioning=True)
    )


def _build_basis(path: Sequence[tuple]) -> np.ndarray:
    """Stack each step's position and gradient deltas as rows, followed by the latest gradient."""
    basis = np.empty((2 * len(path) - 1, *path[0][0].shape))
    for step, (previous, current) in enumerate(pairwise(path)):
        np.subtract(current[0], previous[0], out=basis[2 * step])
        np.subtract(current[1], previous[1], out=basis[2 * step + 1])
    basis[-1] = path[-1][1]
    return basis.reshape(len(basis), -1)


def _update_position(_: int, path: Sequence[tuple], weights: np.ndarray) -> np.ndarray:
    position = path[-1][0]
    return position + (weights @ _build_basis(path)).reshape(position.shape)


def _evaluate_shard(
    shard: int, parts: Sequence, penalties: Callable[[int], np.ndarray]
) -> tuple:
    """Return a shard's position, regularised gradient, partial loss and partial Gram matrix."""
    *path, position, (loss, gradient) = parts
    l2_gradient = penalties(shard) * position
    gradient = gradient + l2_gradient
    basis = _build_basis([*path, (position, gradient)])
    return (
        position,
        gradient,
        loss + np.vdot(l2_gradient, position) / 2,
        basis @ basis.T,
    )


def _search_direction(gram: np.ndarray) -> np.ndarray:
    """Run the two-loop recursion on a Gram matrix, returning weights for `_build_basis` rows."""
    weights = np.zeros(len(gram))
    weights[-1] = -1
    steps, alphas = range(0, len(gram) - 1, 2), {}
    for step in reversed(steps):
        alphas[step] = gram[step] @ weights / gram[step, step + 1]
        weights[step + 1] -= alphas[step]
    if steps:
        weights *= gram[-3, -2] / gram[-2, -2]
    for step in steps:
        weights[step] += alphas[step] - gram[step + 1] @ weights / gram[step, step + 1]
    return weights


def _cubic_minimum(*endpoints: _Point) -> float:
    """Return the step size minimising the cubic interpolant, clipped to the bracket's inner 80%."""
    left, right = sorted(endpoints, key=lambda point: point.length)
    width = right.length - left.length
    d1 = left.slope + right.slope - 3 * (right.loss - left.loss) / width
    d2 = np.sqrt(max(d1**2 - left.slope * right.slope, 0))
    fraction = (right.slope + d2 - d1) / (right.slope - left.slope + 2 * d2)
    return right.length - width * np.clip(fraction, 0.1, 0.9)


def _line_search(
    step: Callable[[float], _Point], origin: _Point, step_size: float
) -> _Point | None:
    """Return the first point found that satisfies the strong Wolfe conditions, or None."""

    def violates_armijo(point: _Point) -> bool:
        return (
            point.loss > origin.loss + SUFFICIENT_DECREASE * point.length * origin.slope
        )

    def satisfies_curvature(point: _Point) -> bool:
        return abs(point.slope) <= CURVATURE * abs(origin.slope)

    def zoom(low: _Point, high: _Point) -> _Point | None:
        for _ in range(MAX_LINE_SEARCH_STEPS):
            point = step(_cubic_minimum(low, high))
            if violates_armijo(point) or point.loss >= low.loss:
                high = point
            elif satisfies_curvature(point):
                return point
            else:
                low, high = point, (
                    low if point.slope * (high.length - low.length) >= 0 else high
                )
        return None

    if not origin.slope < 0:
        return None
    low = origin
    for trial in range(MAX_LINE_SEARCH_STEPS):
        point = step(step_size)
        if violates_armijo(point) or (trial > 0 and point.loss >= low.loss):
            return zoom(low, point)
        if satisfies_curvature(point):
            return point
        if point.slope >= 0:
            return zoom(point, low)
        low, step_size = point, step_size * 1.5
    return None


def _has_converged(point: _Point, losses: Sequence[float], tolerance: float) -> bool:
    """Check for a small gradient relative to the loss, or improvement relative to initial loss."""
    improvement = max(losses[-LOSS_HISTORY_SIZE:]) - point.loss
    has_stalled = (
        len(losses) > LOSS_HISTORY_SIZE and improvement <= tolerance * losses[0]
    )
    return has_stalled or point.steepness <= max(
        tolerance * point.loss, GRADIENT_TOLERANCE
    )


def minimize(
    objective: Callable[[RDD], RDD],
    initial_position: RDD,
    penalties: Callable[[int], np.ndarray],
    max_iterations: int,
    tolerance: float,
) -> list[np.ndarray]:
    """Minimise the loss and return the solution's shards in order. Requires a checkpoint directory.

    `objective` maps a vector to each shard's partial loss and gradient, partitioned like
    `initial_position`. `penalties` maps a shard index to the L2 penalty for each of its entries.
    """

    def cache_vector(vector: RDD) -> RDD:
        cleanup.callback(lambda: vector.is_cached and vector.unpersist())
        return vector.persist(StorageLevel.MEMORY_AND_DISK)

    def evaluate_point(position: RDD, history: Sequence[RDD]) -> _Point:
        """Evaluate a position, checkpointing to truncate lineage so old shuffles can be freed."""
        evaluated = objective(cache_vector(position))
        shards = _combined(
            [*history, position, evaluated],
            partial(_evaluate_shard, penalties=penalties),
        )
        cache_vector(shards).checkpoint()
        partial_sums = (
            shards.values().map(lambda shard_state: shard_state[2:]).collect()
        )
        evaluated.cleanShuffleDependencies()
        position.unpersist()
        return _Point(shards, *map(sum, zip(*partial_sums, strict=True)))

    def step(step_size: float) -> _Point:
        position = _combined(
            path, partial(_update_position, weights=step_size * direction)
        )
        candidate = evaluate_point(position, path[-STEP_HISTORY_SIZE:])
        return candidate._replace(
            length=step_size, slope=candidate.products[-1, -3] / step_size
        )

    with ExitStack() as cleanup:
        point = evaluate_point(initial_position, [])
        path, losses = [point.shards], [point.loss]
        while len(losses) <= max_iterations and not _has_converged(
            point, losses, tolerance
        ):
            direction = _search_direction(point.products)
            origin = point._replace(length=0.0, slope=point.products[-1] @ direction)
            accepted = _line_search(
                step, origin, 1 / point.steepness if len(losses) == 1 else 1.0
            )
            if accepted is not None:
                point, history_size = accepted, STEP_HISTORY_SIZE + 1
                path.append(point.shards)
                losses.append(point.loss)
            elif len(path) > 1:
                # Line search failed: reset the history and fall back to steepest descent.
                point, history_size = (
                    point._replace(products=point.products[-1:, -1:]),
                    1,
                )
            else:
                break
            while len(path) > history_size:
                path.pop(0).unpersist()
        positions = point.shards.mapValues(
            lambda shard_state: shard_state[0]
        ).collectAsMap()
        return [positions[shard] for shard in sorted(positions)]
