"""Tests that approximate reports match exact results within their error bounds."""

import math
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
from pyspark.sql.functions import col, floor, lit, timestamp_seconds

from chattergauge.queries.monitoring.reputation import (
    commenter_reach_approx,
    distinct_posts_approx,
)
from chattergauge.queries.monitoring.wording import keyword_graph_rank
from chattergauge.queries.sentiment.call_log import scorer_latency_approx
from chattergauge.queries.topics.deployed import unknown_terms_approx
from chattergauge.reports.audience import (
    build_daily_post_sketches,
    estimate_distinct_posts,
)
from chattergauge.reports.model_health import find_frequent_oov_terms
from tests.comparison import stated_result


def assert_close_count(estimate, values):
    exact = len(set(values) - {None})
    assert abs(estimate - exact) <= max(0.05 * exact, 2)


def assert_heavy_hitters(estimates, exact_counts):
    total = exact_counts.total()
    assert {row.total_unknown for row in estimates} == {total}
    assert {t for t, n in exact_counts.items() if n >= 0.001 * total} <= {
        row.term for row in estimates
    }
    for row in estimates:
        assert exact_counts[row.term] >= 0.0005 * total
        assert abs(row.occurrences - exact_counts[row.term]) <= 0.0005 * total


def test_distinct_posts(spark, awkward_dir):
    bodies = defaultdict(list)
    for message in stated_result("message_decode", awkward_dir).to_pylist():
        if None not in (message["keyword"], message["body"]):
            for period in (str(message["event_time"].date()), "all"):
                bodies[message["keyword"], period].append(message["body"])
    estimates = distinct_posts_approx(spark, awkward_dir).collect()
    assert sorted(row[:3] for row in estimates) == sorted(
        (*k, len(v)) for k, v in bodies.items()
    )
    for row in estimates:
        assert_close_count(row.distinct_posts, bodies[row[:2]])


def test_post_sketches_stay_small_and_merge_across_days(spark):
    body = (col("id") % 70_000).cast("string")
    event_time = timestamp_seconds(floor(col("id") / 50_000) * 86400)
    columns = {
        "keyword": lit("hot"),
        "event_time": event_time,
        "text": body,
        "body": body,
    }
    sketches = build_daily_post_sketches(spark.range(100_000).withColumns(columns))
    assert all(len(row.posts) < 10_000 for row in sketches.collect())
    for row in estimate_distinct_posts(sketches).collect():
        assert_close_count(
            row.distinct_posts, range(70_000 if row.period == "all" else 50_000)
        )


def test_commenter_reach(spark, awkward_dir):
    comments = defaultdict(list)
    for comment in stated_result("comment_threads", awkward_dir).to_pylist():
        comments[comment["keyword"]].append(comment)
    reach = commenter_reach_approx(spark, awkward_dir).collect()
    assert sorted(row[:2] for row in reach) == sorted(
        (k, len(v)) for k, v in comments.items()
    )
    for row in reach:
        assert_close_count(
            row.commenters, [c["author_id"] for c in comments[row.keyword]]
        )
        assert_close_count(row.videos, [c["video_id"] for c in comments[row.keyword]])


def test_latency_percentiles(spark, medium_dir):
    latencies = defaultdict(list)
    for reply in stated_result("sentiment_replies", medium_dir).to_pylist():
        if reply["latency_ms"] is not None:
            latencies[reply["called_at"].date(), reply["outcome"]].append(
                reply["latency_ms"]
            )
    estimates = scorer_latency_approx(spark, medium_dir).collect()
    group_sizes = [(*group, len(values)) for group, values in latencies.items()]
    assert sorted(row[:3] for row in estimates) == sorted(group_sizes)
    for row in estimates:
        sorted_latencies = sorted(latencies[row[:2]])
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:], strict=True):
            min_rank = max(math.floor((quantile - 0.005) * row.calls), 1)
            assert (
                estimate
                in sorted_latencies[
                    min_rank - 1 : math.ceil((quantile + 0.005) * row.calls)
                ]
            )


def test_frequent_oov_terms(spark, awkward_dir):
    body_counts = Counter(
        stated_result("message_decode", awkward_dir)["body"].to_pylist()
    )
    known_terms = set(
        stated_result("known_message_terms", awkward_dir)["term"].to_pylist()
    )
    exact_counts = Counter()
    for token in stated_result("post_tokens", awkward_dir).to_pylist():
        if not token["stopped"] and token["term"] not in known_terms:
            exact_counts[token["term"]] += body_counts[token["body"]]
    assert_heavy_hitters(
        unknown_terms_approx(spark, awkward_dir).collect(), exact_counts
    )


def test_frequent_oov_terms_when_rare_terms_exceed_sketch_capacity(spark):
    exact_counts = Counter({f"common{n}": 20 * n for n in range(1, 60)})
    common_df = spark.createDataFrame(
        [(f"{term} " * n,) for term, n in exact_counts.items()], "body string"
    )
    rare_df = spark.range(500_000).select(col("id").cast("string").alias("body"))
    exact_counts.update(map(str, range(500_000)))
    empty_df = spark.createDataFrame([], "term string")
    estimates = find_frequent_oov_terms(
        common_df.union(rare_df), empty_df, empty_df
    ).collect()
    assert_heavy_hitters(estimates, exact_counts)
    assert (
        find_frequent_oov_terms(
            rare_df.filter("body = 'none'"), empty_df, empty_df
        ).collect()
        == []
    )


def test_keyword_page_rank(spark, awkward_dir):
    results = stated_result("enrich_message_stream", awkward_dir).to_pylist()
    keywords_by_text = {result["text"]: result["keywords"] for result in results}
    edges = Counter(
        pair
        for keywords in keywords_by_text.values()
        for pair in permutations(keywords, 2)
    )
    terms, node_indices = np.unique(list(edges), return_inverse=True)
    weights = np.zeros((len(terms), len(terms)))
    weights[tuple(node_indices.reshape(-1, 2).T)] = list(edges.values())
    coefficients = np.eye(len(terms)) - 0.85 * weights / weights.sum(0)
    exact_scores = np.linalg.solve(coefficients, np.full(len(terms), 0.15 / len(terms)))

    ranked = sorted(keyword_graph_rank(spark, awkward_dir).collect())
    expected_degrees = zip(terms, (weights > 0).sum(0), weights.sum(0), strict=True)
    assert [row[:3] for row in ranked] == list(expected_degrees)
    np.testing.assert_allclose([row.score for row in ranked], exact_scores, rtol=1e-3)
