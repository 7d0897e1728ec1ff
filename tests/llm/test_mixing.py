"""Tests for source mixing: target sizes, per-document allocations and output order."""

import random
from collections import Counter
from itertools import accumulate

import pytest

from chattergauge.llm.mixing import cyclic_weights, named_weights, plan_mix
from tests.llm.samples import EDGE_CASE_ROWS, collect_and_check_passthrough, documents


def make_source_rows(word_counts):
    """Build rows that split each source's word count into alternating 5- and 15-word documents."""
    pairs = [
        (source, n)
        for source, total in word_counts.items()
        for n in (5, 15) * (total // 20)
    ]
    return [(doc_id, "word " * n, source) for doc_id, (source, n) in enumerate(pairs)]


# Weights are assigned in code point order: B=5, a=2, é=1, null=5. B is capped immediately, and
# é only after B's excess is redistributed; a and null split the remaining 8,620 words.
ROWS = make_source_rows({"a": 6000, "B": 160, None: 3540, "é": 300})
TARGET_WORD_COUNTS = {"B": 480, "é": 900, "a": 8620 * 2 / 7, None: 8620 * 5 / 7}


@pytest.fixture(scope="module")
def mix(spark):
    return plan_mix(documents(spark, ROWS), cyclic_weights(5, 2, 1))


@pytest.fixture(scope="module")
def served(mix):
    return collect_and_check_passthrough(mix.documents())


def test_each_source_is_within_one_document_of_target(mix, served):
    shares = collect_and_check_passthrough(mix.shares())
    occurrences = Counter(row.doc_id for row in served)
    assert {row.source: row.target for row in shares} == pytest.approx(
        TARGET_WORD_COUNTS
    )
    assert all(
        row.taken == row.size * occurrences[row.doc_id] <= 3 * row.size
        for row in shares
    )
    for source, target in TARGET_WORD_COUNTS.items():
        source_rows = [row for row in shares if row.source == source]
        assert sum(row.size for row in source_rows) == source_rows[0].source_size
        assert sum(row.taken for row in source_rows) == pytest.approx(target, abs=15)
        assert (
            max(occurrences[r.doc_id] for r in source_rows)
            - min(occurrences[r.doc_id] for r in source_rows)
            <= 1
        )


def test_every_prefix_preserves_source_proportions(served):
    sizes = [len(row.text.split()) for row in served]
    assert [row.position for row in served] == [0, *accumulate(sizes[:-1])]
    assert 10_000 - 15 < sum(sizes) <= 10_000
    word_counts = Counter()
    for row, size in zip(served, sizes, strict=True):
        word_counts[row.source] += size
        for source, target in TARGET_WORD_COUNTS.items():
            assert word_counts[source] == pytest.approx(
                word_counts.total() * target / 10_000, abs=30
            )


def test_mix_is_independent_of_row_order_and_partitioning(spark, served):
    shuffled = documents(spark, random.Random(0).sample(ROWS, len(ROWS))).repartition(3)
    assert plan_mix(shuffled, cyclic_weights(5, 2, 1)).documents().collect() == served


def test_edge_case_rows_with_named_weights_and_oversized_budget(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "left out", "unnamed"),
        (2, "", "silent"),
        (906, "two words", "b"),
    ]
    weights = named_weights({None: 1.0, "b": 2.0, "silent": 1.0})
    shares = collect_and_check_passthrough(
        plan_mix(documents(spark, rows), weights, budget=10**9).shares()
    )
    assert len(shares) == len(rows)
    for row in shares:
        epochs = 0 if row.source == "unnamed" else 3
        assert (row.target, row.taken) == (epochs * row.source_size, epochs * row.size)


def test_empty_table(spark):
    empty_mix = plan_mix(documents(spark, []), cyclic_weights(1))
    assert (
        collect_and_check_passthrough(empty_mix.shares())
        == collect_and_check_passthrough(empty_mix.documents())
        == []
    )
