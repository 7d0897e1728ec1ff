"""Tests for the sharded Katz backoff model, checked against a full-vocabulary reference model."""

import math
import random
import shutil
import zlib
from collections import Counter, defaultdict
from functools import cache

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from chattergauge.llm.katz import KatzModel, fit_katz, good_turing_discounts
from chattergauge.llm.queries import language_model_scores
from tests.comparison import assert_same_rows, run_duckdb_query
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    collect_and_check_passthrough,
    documents,
    split_lowercase_words,
    statement,
)

UNKNOWN = object()


def generate_zipf_texts(seed, count):
    rng = random.Random(seed)
    words = [f"W{n}" for n in range(600)]
    weights = [1 / (n + 1) ** 1.2 for n in range(600)]
    return [
        " ".join(rng.choices(words, weights, k=rng.randrange(40))) for _ in range(count)
    ]


def extract_ngrams(text, order):
    tokens = [*[None] * (order - 1), *split_lowercase_words(text), ""]
    return [tuple(tokens[n : n + order]) for n in range(len(tokens) - order + 1)]


def fit_reference_model(texts, order):
    """Return a function from history to next-word distribution; unseen words share leftover mass."""
    next_word_counts = defaultdict(Counter)
    for ngram in (ngram for text in texts for ngram in extract_ngrams(text, order)):
        for start in range(order):
            next_word_counts[ngram[start:-1]][ngram[-1]] += 1
    discounts = [
        good_turing_discounts(
            Counter(
                n
                for h, counts in next_word_counts.items()
                if len(h) == length
                for n in counts.values()
            )
        )
        for length in range(order)
    ]

    @cache
    def distribution(history):
        lower_order = distribution(history[1:]) if history else {UNKNOWN: 1.0}
        if not (counts := next_word_counts.get(history)):
            return lower_order
        discounted = {
            word: n * discounts[len(history)][min(n, 6)] for word, n in counts.items()
        }
        total = counts.total() + (discounted == counts)
        unseen = {word: p for word, p in lower_order.items() if word not in counts}
        backoff_weight = (1 - sum(discounted.values()) / total) / sum(unseen.values())
        return {w: p * backoff_weight for w, p in unseen.items()} | {
            w: n / total for w, n in discounted.items()
        }

    return distribution


def test_discounted_mass_equals_singleton_count():
    frequencies = {1: 1000, 2: 300, 3: 140, 4: 80, 5: 50, 6: 35}
    discounts = good_turing_discounts(frequencies)
    assert discounts[1] == pytest.approx((0.6 - 0.21) / (1 - 0.21))
    assert sum(
        n * c * (1 - discounts[c]) for c, n in frequencies.items()
    ) == pytest.approx(1000)
    assert good_turing_discounts({}) == good_turing_discounts({1: 3, 6: 9}) == [1.0] * 7


@pytest.mark.parametrize(("order", "head_size"), [(2, 10**5), (3, 48)])
def test_scores_match_reference_model(spark, tmp_path, monkeypatch, order, head_size):
    monkeypatch.setattr("chattergauge.llm.katz.TEXT_BYTES_PER_LANE", 20_000)
    train_texts = [*generate_zipf_texts(1, 150), *["always the same"] * 9, None, ""]
    model_dir = str(tmp_path)
    fit_katz(
        documents(spark, [(1, text) for text in train_texts]),
        model_dir,
        order,
        head_size,
        300,
    )
    rows = [
        *enumerate([*train_texts[::5], *generate_zipf_texts(2, 30), "always w0 never"]),
        *EDGE_CASE_ROWS,
    ]
    scored = collect_and_check_passthrough(
        KatzModel(spark, model_dir).score(documents(spark, rows))
    )

    distribution = fit_reference_model(train_texts, order)
    unigrams = distribution(())
    assert sum(distribution(("w0",) * (order - 1)).values()) == pytest.approx(1)
    assert len(scored) == len(rows)
    for row in scored:
        ngrams = extract_ngrams(row.text, order)
        probs = [
            distribution(g[:-1])[g[-1] if g[-1] in unigrams else UNKNOWN]
            for g in ngrams
        ]
        assert row.score == pytest.approx(sum(map(math.log10, probs)), rel=1e-9)
        assert (row.n_tokens, row.n_known) == (
            len(ngrams),
            sum(g[-1] in unigrams for g in ngrams),
        )


def test_query_matches_reference_sql_and_beats_baseline(spark, medium_dir, tmp_path):
    ids = pq.read_table(shutil.copy(f"{medium_dir}/documents.parquet", tmp_path))[
        "doc_id"
    ]
    held_out = [zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in ids.to_pylist()]
    pq.write_table(
        pa.table({"doc_id": ids, "held_out": held_out}), tmp_path / "folds.parquet"
    )
    expected = run_duckdb_query(statement("add_one_scores"), str(tmp_path))
    scores = language_model_scores(spark, medium_dir).toArrow()
    assert_same_rows(scores.select(expected.column_names), expected)
    held_out_scores = scores.filter(scores["held_out"]).to_pydict()
    assert sum(held_out_scores["base_score"]) < sum(held_out_scores["score"]) < 0


def test_model_fit_on_empty_table(spark):
    model = fit_katz(documents(spark, []))
    assert collect_and_check_passthrough(model.score(documents(spark, []))) == []
    (row,) = collect_and_check_passthrough(
        model.score(documents(spark, [(1, "any words")]))
    )
    assert (row.n_tokens, row.n_known, row.train_tokens) == (3, 0, 0)
    assert row.base_score == row.score == 0
