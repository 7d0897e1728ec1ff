"""Unsupervised discovery of themes in posts that the predefined topics miss."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    lit,
    posexplode,
    split,
    sqrt,
    transform,
    unwrap_udt,
    when,
    xxhash64,
)

from chattergauge.functions.text import tokens
from chattergauge.functions.times import utc_day
from chattergauge.models.k_means import k_means
from chattergauge.models.lda import fit_themes
from chattergauge.models.term_weights import FEATURES, term_weights_from_arrays
from chattergauge.models.training import MIN_ENTRIES_PER_TASK, count_terms
from chattergauge.models.vocabulary import select_vocabulary, term_statistics
from chattergauge.sources.tables import Table
from chattergauge.storage import materialize

TOP_TERMS = 10

CLUSTERS = 8

THEMES = 8
THEME_SEED = 7
# Each iteration is one pass over all mentions. The priors are weak because posts are short.
THEME_ITERATIONS = 30
MIXTURE_PRIOR, TERM_PRIOR = 1.1, 1.01
# Each task holds its partition of the term counts in memory.
MAX_ENTRIES_PER_TASK = 4_000_000

THEME_SHARES = Table(
    "theme_shares",
    {
        "keyword": "string",
        "day": "date",
        "theme": "int",
        "mentions": "bigint",
        "without_terms": "bigint",
        "share": "double",
        "top_terms": "array<string>",
    },
    ("keyword", "day", "theme"),
)


class Clustering(NamedTuple):
    """Per-post cluster assignments (`members`) and per-cluster size and top terms (`clusters`)."""

    members: DataFrame
    clusters: DataFrame


def _get_top_terms(terms: list[str], weights: np.ndarray) -> list[str]:
    top_indices = np.argsort(-weights, kind="stable")[:TOP_TERMS]
    return [terms[idx] for idx in top_indices if weights[idx] > 0]


def cluster_posts(posts: DataFrame, vocabulary: DataFrame) -> Clustering:
    """Cluster each distinct `body` with k-means on its L2-normalised TF-IDF vector.

    Members have `known_terms`, `cluster` and the squared `distance` to their centroid. Posts with
    a zero vector are excluded. Centroids cover only the terms that occur in at least one post.
    """
    used_terms = posts.select(explode(tokens("body")).alias("term")).distinct()
    terms = (
        vocabulary.join(used_terms, "term", "semi")
        .select("term", "idf")
        .toArrow()
        .sort_by("term")
    )
    members, sizes, centroids = k_means(
        _unit_vectors(posts, terms), "body", CLUSTERS, len(terms)
    )
    words = terms["term"].to_pylist()
    summary = [
        (idx, size, _get_top_terms(words, centroids[idx]))
        for idx, size in enumerate(sizes)
        if size
    ]
    schema = "cluster int, posts bigint, top_terms array<string>"
    return Clustering(members, posts.sparkSession.createDataFrame(summary, schema))


def _unit_vectors(posts: DataFrame, terms: pa.Table) -> DataFrame:
    indexed_terms = terms.append_column("term_idx", pa.array(np.arange(len(terms))))
    weights = term_weights_from_arrays(
        posts.sparkSession, indexed_terms, np.empty((0, len(terms)))
    )
    l2_norm = sqrt(aggregate("weights", lit(0.0), lambda acc, w: acc + w * w))
    features = weights.apply(posts, [FEATURES], text="body").withColumn(
        "length", l2_norm
    )
    return (
        materialize(features)
        .filter(col("length") > 0)
        .select(
            "body",
            F.size("term_idxs").alias("known_terms"),
            col("term_idxs").alias("places"),
            transform("weights", lambda weight: weight / col("length")).alias("values"),
        )
    )


def theme_shares(
    mentions: DataFrame, stop_words: DataFrame, themes: int = THEMES
) -> DataFrame:
    """Fit overlapping themes with LDA and return each theme's `share` per keyword and day.

    The model is fitted on all mentions, using every term that occurs in at least two. Each mention
    is a mixture of themes, and `share` is the mean mixture weight for the keyword and day. Mentions
    counted in `without_terms` are included in `mentions` but excluded from the mean; if no mention
    has terms, the shares are uniform. A theme's `top_terms` are both frequent in that theme and
    more frequent there than in the others.
    """
    documents = materialize(
        mentions.select(
            "keyword", utc_day("first_seen").alias("day"), col("body").alias("text")
        )
    )
    vocabulary = select_vocabulary(
        term_statistics(documents), stop_words, max_terms=None
    )
    hashed = documents.withColumn("content", xxhash64(*documents.columns))
    vectorizer, term_counts, n_entries = count_terms(hashed, vocabulary)
    if n_entries == 0:
        return THEME_SHARES.empty(mentions.sparkSession)
    n_cores = mentions.sparkSession.sparkContext.defaultParallelism
    task_waves = n_entries // (n_cores * MAX_ENTRIES_PER_TASK) + 1
    partitioned = term_counts.repartition(
        min(n_entries // MIN_ENTRIES_PER_TASK + 1, task_waves * n_cores), "content"
    )
    words = vectorizer.vocabulary
    has_terms = col("has_terms")
    term_weights, mixtures = fit_themes(
        partitioned.withColumn("has_terms", F.size(unwrap_udt("counts")["values"]) > 0),
        ["keyword", "day", "has_terms"],
        terms=len(words),
        themes=themes,
        iterations=THEME_ITERATIONS,
        mixture_prior=MIXTURE_PRIOR,
        term_prior=TERM_PRIOR,
        seed=THEME_SEED,
    )

    term_weights = term_weights + np.finfo(np.float32).tiny
    term_weights = term_weights / term_weights.sum(axis=1, keepdims=True)
    term_scores = term_weights * np.log(term_weights / term_weights.mean(axis=0))
    top_terms = [" ".join(_get_top_terms(words, scores)) for scores in term_scores]
    return (
        mixtures.select("*", posexplode("mixture").alias("theme", "part"))
        .groupBy("keyword", "day", "theme")
        .agg(
            count("*").alias("mentions"),
            count_if(~has_terms).alias("without_terms"),
            coalesce(avg(when(has_terms, col("part"))), lit(1 / themes)).alias("share"),
        )
        .withColumn("top_terms", split(get(lit(top_terms), col("theme")), " "))
    )
