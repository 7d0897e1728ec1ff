"""Tests that compare distributed operators with plain Python results on the same data."""

import random
from datetime import datetime, timedelta
from itertools import groupby, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, desc, sort_array

from chattergauge.operators.graphs import connected_components, page_rank
from chattergauge.operators.groups import top_per_group, with_group_totals
from chattergauge.operators.runs import find_runs
from chattergauge.operators.word_lists import WordList
from chattergauge.queries.inputs import Inputs
from chattergauge.reports.offsets import audit_offsets
from chattergauge.session import temporary_settings
from chattergauge.sources.schemas import MESSAGE_LOG
from tests.comparison import assert_matches_reference


@pytest.mark.parametrize("slices", ["1", "7", "60"])
def test_find_runs_is_independent_of_partition_boundaries(spark, slices):
    rng = random.Random(1)
    start = datetime(2025, 1, 1)
    events = sorted(
        (
            rng.choice("aaab"),
            start + timedelta(seconds=rng.randrange(9)),
            n,
            rng.choice("xxxy"),
        )
        for n in range(400)
    )
    expected = set()
    for key, key_events in groupby(events, key=lambda event: event[0]):
        runs = [list(run) for _, run in groupby(key_events, key=lambda event: event[3])]
        for run_id, (run, next_run) in enumerate(pairwise([*runs, None]), start=1):
            next_start = next_run and next_run[0][1]
            expected.add(
                (key, run_id, run[0][3], run[0][1:3], run[-1][1], len(run), next_start)
            )

    df = spark.createDataFrame(events, "key string, at timestamp, n int, value string")
    conf = {
        "spark.sql.shuffle.partitions": slices,
        "spark.sql.adaptive.enabled": "false",
    }
    with temporary_settings(spark, conf):
        actual = find_runs(df, ["key"], ["at", "n"], "value").collect()
    assert len(actual) == len(expected)
    assert set(actual) == expected


@pytest.mark.parametrize("limit", [0, 3, 1500])
def test_top_per_group_handles_skewed_groups(spark, limit):
    df = spark.range(4000).select("id", (col("id") < 2).alias("rare"))
    actual = top_per_group(df, ["rare"], [desc("id")], limit, "place").collect()
    expected = [(3999 - n, False, n + 1) for n in range(limit)]
    expected += [(1, True, 1), (0, True, 2)][:limit]
    assert sorted(actual) == sorted(expected)


def test_group_totals_are_added_to_every_row(spark):
    df = spark.range(3000).select("id", (col("id") >= 10).alias("hot"))
    aggregates = {"size": (count("*"), F.sum), "least": (F.min("id"), F.min)}
    actual_df = (
        with_group_totals(df, "hot", "id", **aggregates)
        .groupBy("size", "least")
        .count()
    )
    assert sorted(actual_df.collect()) == [(10, 0, 10), (2990, 10, 2990)]


def test_connected_components_of_chain_star_and_cycle(spark):
    edges = [*pairwise(range(60)), *((199, leaf) for leaf in range(100, 199))]
    edges += [(200, 201), (201, 202), (202, 200), (201, 200), (200, 200)]
    components = connected_components(spark.createDataFrame(edges, "a int, b int"))
    members = (
        components.groupBy("component").agg(sort_array(collect_list("node"))).collect()
    )
    expected = [list(range(60)), list(range(100, 200)), [200, 201, 202]]
    assert sorted(nodes for _, nodes in members) == expected


def test_graph_operators_handle_empty_graph(spark):
    edges = spark.createDataFrame([], "a int, b int, weight bigint")
    assert connected_components(edges).collect() == []
    assert page_rank(edges).collect() == []


@pytest.mark.parametrize("limit", [0, 1000], ids=["shuffled", "broadcast"])
def test_page_rank_matches_exact_solution_within_tolerance(spark, limit):
    """A heavily weighted star and a chain are bipartite, the worst case for convergence."""
    edges = [(0, leaf, 1 + leaf**2) for leaf in range(1, 80)]
    edges += [(a, b, 1) for a, b in pairwise(range(79, 118))] + [(118, 119, 7)]
    weights = np.zeros((120, 120))
    for a, b, weight in edges:
        weights[a, b] = weights[b, a] = weight
    exact = np.linalg.solve(
        np.eye(120) - 0.85 * weights / weights.sum(0), np.full(120, 0.15 / 120)
    )

    edges_df = spark.createDataFrame(edges, "a int, b int, weight bigint")
    ranks_df = page_rank(edges_df, max_broadcast_nodes=limit)
    _, degrees, weighted_degrees, scores = zip(*sorted(ranks_df.collect()), strict=True)
    assert list(degrees) == (weights > 0).sum(0).tolist()
    assert list(weighted_degrees) == weights.sum(0).tolist()
    np.testing.assert_allclose(scores, exact, rtol=1e-3)


@pytest.mark.parametrize("limit", [1, 100], ids=["joined", "inline"])
def test_word_list_filters_preserve_order_and_duplicates(spark, limit):
    words = WordList.load(
        spark.createDataFrame([("a",), ("it's",), ("b",)], "term string"), limit
    )
    token_lists = [["b", "x", "a", "b", "x"], ["b", "x", "a", "b", "x"], ["y"], []]
    df = spark.createDataFrame(
        [(tokens,) for tokens in token_lists], "tokens array<string>"
    )
    matched, unmatched = (
        sorted(fn(df, "tokens").collect()) for fn in (words.keep, words.drop)
    )
    assert [row.tokens for row in matched] == [[], [], ["b", "a", "b"], ["b", "a", "b"]]
    assert [row.tokens for row in unmatched] == [[], ["x", "x"], ["x", "x"], ["y"]]


def test_offset_audit_is_independent_of_block_boundaries(spark, awkward_dir):
    audit = audit_offsets(Inputs(spark, awkward_dir).read(MESSAGE_LOG), block_bits=2)
    assert_matches_reference(audit, "topic_offset_audit", awkward_dir)
