"""Tests that clustering and LDA themes satisfy their mathematical definitions."""

import random
from collections import Counter, defaultdict
from datetime import UTC, datetime

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql.functions import format_string, lit

from chattergauge.models import lda
from chattergauge.models.discovery import cluster_posts, theme_shares
from chattergauge.operators.word_lists import without_stop_words
from chattergauge.queries.inputs import Inputs
from chattergauge.queries.topics.themes import latent_themes, message_clusters
from chattergauge.sources.schemas import STOP_WORDS
from tests.comparison import run_duckdb_query, stated_result


def compute_reference_tfidf(data_dir):
    """Return the TF-IDF weights (term count * IDF) of each distinct body, keyed by term."""
    terms = run_duckdb_query("SELECT term, idf FROM model_terms", data_dir).to_pydict()
    idf = dict(zip(terms["term"], terms["idf"], strict=True))
    weights = defaultdict(Counter)
    for token in stated_result("post_tokens", data_dir).to_pylist():
        if token["term"] in idf and not token["stopped"]:
            weights[token["body"]][token["term"]] += idf[token["term"]]
    return weights


def test_posts_are_assigned_to_nearest_centroid(spark, awkward_dir):
    members = sorted(message_clusters(spark, awkward_dir).collect())
    weights = compute_reference_tfidf(awkward_dir)
    expected = sorted(
        (body, len(terms)) for body, terms in weights.items() if terms.total() > 0
    )
    assert [(row.body, row.known_terms) for row in members] == expected

    vocab = sorted({term for terms in weights.values() for term in terms})
    vectors = np.array([[weights[row.body][term] for term in vocab] for row in members])
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    labels, clusters = np.unique([row.cluster for row in members], return_inverse=True)
    centroids = [
        vectors[clusters == cluster].mean(axis=0) for cluster in range(len(labels))
    ]
    distances = np.stack(
        [((vectors - centroid) ** 2).sum(axis=1) for centroid in centroids], axis=1
    )
    assigned_distances = distances[np.arange(len(members)), clusters]
    assert 4 <= len(labels) <= 8
    assert [row.distance for row in members] == pytest.approx(
        assigned_distances, abs=1e-9
    )
    assert np.mean(distances.argmin(axis=1) == clusters) >= 0.95

    inputs = Inputs(spark, awkward_dir)
    reordered = spark.createDataFrame(
        [row[:1] for row in reversed(members)], "body string"
    )
    refit = cluster_posts(
        reordered, without_stop_words(inputs.model_terms(), inputs.stop_words())
    )
    assert [row[:3] for row in sorted(refit.members.collect())] == [
        row[:3] for row in members
    ]
    for (_, size, top_terms), centroid in zip(
        sorted(refit.clusters.collect()), centroids, strict=True
    ):
        assert size in np.bincount(clusters)
        assert [centroid[vocab.index(term)] for term in top_terms] == pytest.approx(
            -np.sort(-centroid)[:10]
        )


def test_lda_recovers_two_synthetic_themes(spark):
    rng = random.Random(3)
    first_seen = datetime(2025, 3, 1, tzinfo=UTC)
    words = {theme: [f"{theme}{n}" for n in range(12)] for theme in ("sea", "sky")}
    words["both"] = words["sea"] + words["sky"]
    posts = [
        (key, first_seen, " ".join(rng.choices(words[key], k=20)))
        for key in [*words] * 100
    ]
    posts += [("sea", first_seen, "unique"), ("silent", first_seen, "")]
    schema = "keyword string, first_seen timestamp, body string"
    fits = []
    for ordered_posts in (posts, posts[::-1]):
        mentions = spark.createDataFrame(ordered_posts, schema)
        fits.append(
            sorted(theme_shares(mentions, STOP_WORDS.empty(spark), themes=2).collect())
        )

    shares = {}
    for row, refit_row in zip(*fits, strict=True):
        assert (refit_row.share, refit_row.top_terms) == (
            pytest.approx(row.share),
            row.top_terms,
        )
        (theme,) = {term[:3] for term in row.top_terms}
        shares[row.keyword, theme] = row.share
    assert min(shares["sea", "sea"], shares["sky", "sky"]) > 0.9
    assert shares["both", "sea"] == pytest.approx(0.5, abs=0.1)
    counts = {row.keyword: (row.mentions, row.without_terms) for row in fits[0]}
    assert counts == {
        "both": (100, 0),
        "sea": (101, 1),
        "silent": (1, 1),
        "sky": (100, 0),
    }


@pytest.mark.parametrize("partitions", [1, 3])
def test_lda_matches_em_update_regardless_of_partitioning(
    spark, monkeypatch, partitions
):
    monkeypatch.setattr(lda, "DOCUMENTS_PER_BLOCK", 2)
    monkeypatch.setattr(lda, "TERMS_PER_RANGE", 4)
    counts = np.vstack([np.zeros((2, 7)), np.random.default_rng(1).poisson(1, (9, 7))])
    rows = [
        (n, Vectors.sparse(7, row.nonzero()[0], row[row > 0]))
        for n, row in enumerate(counts)
    ]
    documents = spark.createDataFrame(rows, ["content", "counts"]).coalesce(partitions)
    priors = {"mixture_prior": 1.5, "term_prior": 1.25}
    fit = lda.fit_themes(
        documents, ["content"], terms=7, themes=2, iterations=3, seed=5, **priors
    )

    init_exprs = (
        f"shiftrightunsigned(xxhash64(content, 5, {n}), 11) / pow(2, 53)"
        for n in range(2)
    )
    doc_theme = np.array(documents.selectExpr(*init_exprs).collect())
    theme_term = np.zeros((2, 7))
    for _ in range(3):
        weights = (theme_term + 0.25) / (theme_term + 0.25).sum(axis=1, keepdims=True)
        soft_counts = (doc_theme + 0.5)[:, :, None] * weights
        soft_counts *= counts[:, None] / soft_counts.sum(axis=1, keepdims=True)
        doc_theme = soft_counts.sum(axis=2)
        theme_term = soft_counts.sum(axis=0)
    mixtures = np.array([row.mixture for row in sorted(fit.documents.collect())])
    assert fit.usage == pytest.approx(theme_term)
    assert mixtures == pytest.approx(
        (doc_theme + 1.5) / (counts.sum(axis=1, keepdims=True) + 3)
    )


def test_theme_shares_sum_to_one_and_cover_all_mentions(spark, awkward_dir):
    daily_groups = latent_themes(spark, awkward_dir).groupBy(
        "keyword", "day", "mentions"
    )
    totals = daily_groups.sum("share").collect()
    assert [total for *_, total in totals] == pytest.approx([1.0] * len(totals))
    assert sum(row.mentions for row in totals) == len(
        stated_result("repoll_collapse", awkward_dir)
    )


def test_clustering_supports_large_vocabulary(spark):
    term_col = format_string("w%d", "id").alias("term")
    vocabulary = spark.range(2**20 + 1).select(term_col, lit(1.0).alias("idf"))
    posts = spark.createDataFrame(
        [("w1 w1048576",), ("w2",), ("other",)], "body string"
    )
    members = cluster_posts(posts, vocabulary).members.select("body", "known_terms")
    assert dict(members.collect()) == {"w1 w1048576": 2, "w2": 1}
