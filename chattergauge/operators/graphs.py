"""Iterative algorithms on undirected graphs, represented as edge lists with columns `a` and `b`."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from chattergauge.operators.groups import salted_join
from chattergauge.storage import cut_lineage, persisted

STEPS_PER_CHECKPOINT = 8
MAX_BROADCAST_NODES = 500_000
MIN_EDGES_PER_TASK = 50_000


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions as `node` and `neighbour`, keeping its other columns."""
    pairs = [
        struct(col(x).alias("node"), col(y).alias("neighbour")) for x, y in ("ab", "ba")
    ]
    return edges.select("*", inline(array(*pairs))).drop("a", "b")


def connected_components(
    edges: DataFrame, checkpoint: Callable[[DataFrame], DataFrame] = cut_lineage
) -> DataFrame:
    """Return each non-isolated `node` with its `component`, identified by one of its members.

    Uses randomized contraction (Bögeholz, Brand and Todor, 2020). Each node merges into the first
    node in hash order among itself and its neighbours. This shrinks the graph by a constant factor,
    so even a long chain takes a logarithmic number of progressively cheaper iterations. The first
    iteration orders by node ID, which fully contracts star graphs centered on their smallest node.
    `checkpoint` saves each iteration's state to shared storage.
    """
    contractions = []
    edges = checkpoint(_deduplicate_edges(edges))
    components = edges.select(
        col("a").alias("node"), col("a").alias("component")
    ).limit(0)
    while num_edges := edges.count():
        representatives = checkpoint(
            _choose_representatives(edges, step=len(contractions))
        )
        contractions.append((representatives, num_edges))
        edges = checkpoint(_contract_edges(edges, representatives, num_edges))
    for representatives, num_edges in reversed(contractions):
        components = _join_nodes(
            representatives, components, "leader", num_edges, "left"
        ).select("node", coalesce("component", "leader").alias("component"))
    return components


def _join_nodes(
    df: DataFrame, nodes: DataFrame, join_key: str, num_edges: int, how: str = "inner"
) -> DataFrame:
    """Join `nodes` on `join_key`, salting if the graph is large enough for hubs to cause skew."""
    nodes = nodes.withColumnRenamed("node", join_key)
    if num_edges <= MIN_EDGES_PER_TASK:
        return df.join(nodes, join_key, how)
    return salted_join(df, nodes, [join_key], df.columns, how)


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    sorted_endpoints = [least("a", "b").alias("a"), greatest("a", "b").alias("b")]
    return edges.filter(col("a") != col("b")).select(*sorted_endpoints).distinct()


def _choose_representatives(edges: DataFrame, step: int) -> DataFrame:
    candidates = [
        struct(
            (xxhash64(lit(step), endpoint) if step else lit(0)).alias("priority"),
            col(endpoint).alias("name"),
        )
        for endpoint in ("node", "neighbour")
    ]
    representative = F.min(least(*candidates))["name"]
    return symmetrize_edges(edges).groupBy("node").agg(representative.alias("leader"))


def _contract_edges(
    edges: DataFrame, representatives: DataFrame, num_edges: int
) -> DataFrame:
    for endpoint in "ab":
        joined = _join_nodes(edges, representatives, endpoint, num_edges)
        edges = joined.drop(endpoint).withColumnRenamed("leader", endpoint)
    return _deduplicate_edges(edges)


def page_rank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-3,
    max_broadcast_nodes: int = MAX_BROADCAST_NODES,
) -> DataFrame:
    """Compute weighted PageRank, returning `neighbours`, `strength` and `score` for each `node`.

    `edges` must be distinct and have a `weight` column. Every score is within the relative
    `tolerance` of the exact solution. Edges are partitioned once and never reshuffled. If there are
    few enough nodes, scores are broadcast; otherwise each iteration shuffles per-node partial sums.
    """
    directed_edges = symmetrize_edges(cut_lineage(edges))
    degree_aggs = [count("*").alias("neighbours"), F.sum("weight").alias("strength")]
    nodes = cut_lineage(directed_edges.groupBy("node").agg(*degree_aggs))
    num_nodes, num_edges, total_strength = nodes.agg(
        count("*"), F.sum("neighbours"), F.sum("strength")
    ).first()
    if num_nodes == 0:
        return nodes.withColumn("score", lit(0.0))

    transitions = _build_transitions(directed_edges, nodes, num_edges)
    if num_nodes <= max_broadcast_nodes:
        parallelism = edges.sparkSession.sparkContext.defaultParallelism
        num_partitions = min(num_edges // MIN_EDGES_PER_TASK + 1, parallelism)
        transitions = transitions.repartition(num_partitions, "neighbour")
        hint = "broadcast"
    else:
        transitions = transitions.repartition("node")
        hint = "shuffle_hash"

    teleport = (1 - damping) / num_nodes
    initial_score = teleport + damping * col("strength") / total_strength
    state = nodes.select(
        "node", initial_score.alias("guess"), initial_score.alias("previous")
    )
    momenta = _chebyshev_momenta(damping)
    with persisted(transitions):
        # Spark only knows a cached table's partitioning once the cache is materialized.
        transitions.count()
        while True:
            for momentum in islice(momenta, STEPS_PER_CHECKPOINT):
                state = _page_rank_step(
                    transitions, state.hint(hint), damping, teleport, momentum
                )
            state = cut_lineage(state)
            scores = nodes.join(state, "node")
            if _has_converged(scores, damping, teleport, tolerance):
                return scores.select(*nodes.columns, "score")


def _has_converged(
    scores: DataFrame, damping: float, teleport: float, tolerance: float
) -> bool:
    """Return whether the latest residuals guarantee that every score is within `tolerance`.

    Residuals of at most a * teleport + b * strength bound a node's error by
    a * score + b * strength / (1 - damping). Each term is allotted half of the tolerance.
    """
    half_tolerance = tolerance / (2 + tolerance)
    excess = F.abs(col("score") - col("previous")) - half_tolerance * teleport
    error_bound = F.max(excess / col("strength")) * F.max(
        col("strength") / col("score")
    )
    return scores.agg(error_bound / (1 - damping) <= half_tolerance).first()[0]


def _build_transitions(edges: DataFrame, nodes: DataFrame, num_edges: int) -> DataFrame:
    """Build transition probabilities, plus zero-weight self-loops that preserve node state."""
    transitions = _join_nodes(edges, nodes, "node", num_edges).select(
        "node", "neighbour", (col("weight") / col("strength")).alias("share")
    )
    self_loops = nodes.select(
        "node", col("node").alias("neighbour"), lit(0.0).alias("share")
    )
    return transitions.unionByName(self_loops)


def _chebyshev_momenta(spectral_radius: float) -> Iterator[float]:
    """Yield the weights of the Chebyshev semi-iterative method (Golub and Varga, 1961).

    A random walk on an undirected graph has real eigenvalues, so this converges in about a third of
    the iterations that plain power iteration needs in the worst case.
    """
    yield 1.0
    momentum = 2.0
    while True:
        momentum = 1 / (1 - spectral_radius**2 * momentum / 4)
        yield momentum


def _page_rank_step(
    transitions: DataFrame,
    state: DataFrame,
    damping: float,
    teleport: float,
    momentum: float,
) -> DataFrame:
    is_self_loop = col("node") == col("neighbour")
    return (
        transitions.join(state, "node")
        .groupBy("neighbour")
        .agg(
            (teleport + damping * F.sum(col("guess") * col("share"))).alias("score"),
            F.max(when(is_self_loop, col("guess"))).alias("last"),
            F.max(when(is_self_loop, col("previous"))).alias("before_last"),
        )
        .select(
            col("neighbour").alias("node"),
            "score",
            (momentum * col("score") + (1 - momentum) * col("before_last")).alias(
                "guess"
            ),
            col("last").alias("previous"),
        )
    )
