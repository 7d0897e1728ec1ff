"""Tests for benchmark decontamination, checked against a brute-force search of all alignments."""

import random
from itertools import combinations

import pytest

from chattergauge.llm.decontamination import decontaminate, with_overlaps
from chattergauge.llm.kernels.seeds import MASKS, build_index, find_overlaps
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    collect_and_check_passthrough,
    documents,
    prose,
    replace_words,
)

BENCHMARK_ITEMS = [
    (n, prose(("item", n), size)) for n, size in enumerate((40, 14, 8, 7, 30))
]
DOCS = [
    (
        1,
        f"{prose(1, 10)} {BENCHMARK_ITEMS[0][1].upper().replace('.', ' —')} {prose(2, 10)}",
    ),
    (2, replace_words(BENCHMARK_ITEMS[0][1], range(3, 40, 4))),
    (
        3,
        f"{LONG_TEXT} {replace_words(BENCHMARK_ITEMS[1][1], {2, 7, 11})} and {BENCHMARK_ITEMS[4][1]}",
    ),
    (4, replace_words(BENCHMARK_ITEMS[1][1], {2, 5, 8, 11})),
    (5, " ".join(BENCHMARK_ITEMS[0][1].split()[:11])),
    (6, BENCHMARK_ITEMS[3][1]),
]


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


@pytest.mark.parametrize("window", range(8, 17))
def test_some_seed_mask_matches_when_any_quarter_of_window_is_replaced(window):
    placements = [
        {shift + offset for offset, bit in enumerate(mask) if bit == "1"}
        for mask in MASKS
        for shift in range(window - len(mask) + 1)
    ]
    for replaced in combinations(range(window), window // 4):
        assert any(placement.isdisjoint(replaced) for placement in placements)


def test_seed_index_overlaps_match_brute_force():
    rng = random.Random(2)
    items = [rng.choices("abc", k=rng.randrange(5, 24)) for _ in range(25)]
    texts = [rng.choices("abc", k=rng.randrange(60)) for _ in range(40)]

    def has_overlap(text, item):
        for shift in range(-len(item), len(text)):
            matches = [
                0 <= n + shift < len(text) and text[n + shift] == w
                for n, w in enumerate(item)
            ]
            if any(
                4 * sum(matches[n : n + 16]) >= 3 * min(len(item), 16)
                for n in range(len(item))
            ):
                return len(item) >= 8
        return False

    index = build_index(range(len(items)), [" ".join(item) for item in items])
    actual = find_overlaps([" ".join(text) for text in texts], index)
    expected = [
        [n for n, item in enumerate(items) if has_overlap(text, item)] for text in texts
    ]
    assert [
        [overlap["item_id"] for overlap in overlaps] for overlaps in actual
    ] == expected
    assert 0 < sum(map(bool, expected)) < len(texts)


@pytest.mark.parametrize("block_bytes", [300, 10**6], ids=["blocks", "whole"])
def test_detects_overlaps_despite_case_punctuation_and_replaced_words(
    spark, block_bytes
):
    items = benchmark(
        spark,
        [
            *BENCHMARK_ITEMS,
            BENCHMARK_ITEMS[0],
            (7, None),
            (8, ""),
            (None, prose("unnamed", 9)),
        ],
    )
    rows = collect_and_check_passthrough(
        with_overlaps(documents(spark, DOCS + EDGE_CASE_ROWS), items, block_bytes)
    )
    assert len(rows) == len(DOCS + EDGE_CASE_ROWS)
    assert {
        row.doc_id: row.overlaps for row in rows if row.contaminated or row.overlaps
    } == {
        1: [(0, 10, 50, 40, 40)],
        2: [(0, 0, 39, 30, 40)],
        3: [(1, 40_000, 40_014, 11, 14), (4, 40_015, 40_045, 30, 30)],
    }


def test_empty_tables(spark):
    assert (
        collect_and_check_passthrough(
            decontaminate(documents(spark, []), benchmark(spark, BENCHMARK_ITEMS))
        )
        == []
    )
    assert len(
        collect_and_check_passthrough(
            decontaminate(documents(spark, DOCS), benchmark(spark, []))
        )
    ) == len(DOCS)
