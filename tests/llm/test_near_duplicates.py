"""Tests for near-duplicate clustering, checked against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from chattergauge.llm import near_duplicates
from chattergauge.llm.frames import stored
from chattergauge.llm.kernels.shingles import Similarity
from chattergauge.llm.near_duplicates import drop_near_duplicates, with_components
from chattergauge.llm.queries import near_duplicate_groups
from tests.comparison import assert_same_rows, run_duckdb_query
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    collect_and_check_passthrough,
    documents,
    split_lowercase_words,
    prose,
    replace_words,
    statement,
)


def extract_shingles(text):
    words = split_lowercase_words(text)
    return (
        {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def find_reference_components(rows):
    shingles = {row: extract_shingles(row[1]) for row in rows}
    components = {row: {row} for row in shingles}
    for a, b in combinations(shingles, 2):
        if shingles[a] and 7 * len(shingles[a] & shingles[b]) >= 3 * (
            len(shingles[a]) + len(shingles[b])
        ):
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return components


def make_edge_case_texts():
    """Build near-threshold groups, a transitive chain, shared-prefix texts and exact duplicates."""
    rng = random.Random(4)
    chain = prose("chain", 300).split()
    shared_prefix = prose("common", 30)
    edited = [
        replace_words(
            prose(group, 70), rng.sample(range(70), rng.randrange(5)), rng.randrange(2)
        )
        for group in [0] * 90 + [*range(1, 16)] * 4
    ]
    return [
        *edited,
        *(" ".join(chain[start : start + 60]) for start in range(0, 240, 6)),
        *(
            f"{shared_prefix} {prose(n, rng.randrange(12), vocabulary=3)}"
            for n in range(60)
        ),
        *[prose("copy", 20)] * 30,
        *(
            "a b c d e f g",
            "A B\tc d\ne f g h",
            "a b c d e f g x y",
            "Ä b",
            "ä b",
            "ä  B",
            "ä b c",
        ),
    ]


@pytest.mark.parametrize("tile_size", [250, 10**6], ids=["cut", "whole"])
def test_components_match_brute_force(spark, tile_size):
    texts = make_edge_case_texts()
    rows = [*enumerate(random.Random(5).sample(texts, len(texts))), *EDGE_CASE_ROWS]
    components = find_reference_components(rows)
    docs = documents(spark, rows).coalesce(2)
    result = collect_and_check_passthrough(
        with_components(docs, shingles_per_tile=tile_size)
    )
    assert len(result) == len(rows)
    for row in result:
        component = components[row.doc_id, row.text]
        min_doc_id = min(
            (doc_id for doc_id, _ in component if doc_id is not None), default=None
        )
        assert (row.component_id, row.component_size) == (min_doc_id, len(component))
        assert row.n_shingles == len(extract_shingles(row.text))


def test_batched_shingle_counting_preserves_components(spark, monkeypatch):
    stored_columns = []

    def spy_stored(df):
        stored_columns.append(df.columns)
        return stored(df)

    n_shards = 2 * spark.sparkContext.defaultParallelism + 1
    monkeypatch.setattr(near_duplicates, "shard_count", lambda *_: n_shards)
    monkeypatch.setattr(near_duplicates, "stored", spy_stored)
    rows = list(enumerate(make_edge_case_texts()))
    result = collect_and_check_passthrough(
        with_components(documents(spark, rows).coalesce(2))
    )
    expected = {
        row[0]: min(component)[0]
        for row, component in find_reference_components(rows).items()
    }
    assert {row.doc_id: row.component_id for row in result} == expected
    assert stored_columns.count(["shard", "runs", "entries"]) == 3


def test_shingle_orderings_produce_distinct_prefixes_of_equal_length():
    shared = np.arange(90)
    counts = np.arange(90) % 7 + 2
    prefixes = [
        frozenset(Similarity().prefix(100, shared, counts, order)) for order in range(3)
    ]
    assert [len(prefix) for prefix in set(prefixes)] == [26 - 10] * 3


def test_query_matches_reference_sql(spark, medium_dir):
    expected = run_duckdb_query(statement("jaccard_components"), medium_dir)
    assert_same_rows(near_duplicate_groups(spark, medium_dir).toArrow(), expected)


def test_empty_table(spark):
    assert (
        collect_and_check_passthrough(drop_near_duplicates(documents(spark, []))) == []
    )
