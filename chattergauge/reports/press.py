"""News coverage reports: outlet sentiment per keyword, and story clustering across outlets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, nullif, struct, when

from chattergauge.functions.sentiment import (
    NEGATIVE,
    POSITIVE,
    label_counts,
    net_sentiment,
)
from chattergauge.functions.text import digest, lower_case, strip_edges
from chattergauge.models.scorers import SentimentScorer
from chattergauge.operators.graphs import connected_components
from chattergauge.operators.groups import latest_per_group, with_group_totals
from chattergauge.operators.responses import RESPONSE_ITEM_ORDER, has_url
from chattergauge.storage import materialize


def compute_outlet_sentiment(
    observations: DataFrame, scorer: SentimentScorer
) -> DataFrame:
    """Compute net sentiment per keyword and outlet, alongside the keyword's overall value."""
    articles = latest_per_group(
        observations.filter(has_url()),
        ["url", "keyword"],
        RESPONSE_ITEM_ORDER,
        ["outlet", "text"],
    )
    keyword_window = Window.partitionBy("keyword")
    net_count = F.sum(col(POSITIVE) - col(NEGATIVE)).over(keyword_window)
    return (
        scorer.score(articles.filter(col("outlet").isNotNull()))
        .groupBy("keyword", "outlet")
        .agg(count("*").alias("articles"), *label_counts(POSITIVE, NEGATIVE))
        .withColumn("net_sentiment", net_sentiment("articles"))
        .withColumn(
            "keyword_net_sentiment", net_count / F.sum("articles").over(keyword_window)
        )
    )


def cluster_stories(observations: DataFrame) -> DataFrame:
    """Assign each article to a story: a connected component of articles that share headlines.

    Each article is linked only to the minimum URL for each of its headlines. This gives the same
    components as linking all pairs, with at most one edge per observation.
    """
    headline_hash = digest(nullif(strip_edges(lower_case("title")), lit("")))
    versions = materialize(
        observations.filter(has_url())
        .groupBy("url", "outlet", headline_hash.alias("headline"))
        .agg(F.min("polled_at").alias("first_seen"))
    )
    with_headline = versions.filter(col("headline").isNotNull())
    edges = with_group_totals(with_headline, "headline", "url", b=(F.min("url"), F.min))
    components = connected_components(edges.select(col("url").alias("a"), "b"))
    clustered = materialize(
        versions.join(components.toDF("url", "component"), "url", "left").select(
            "url", "outlet", "first_seen", coalesce("component", "url").alias("story")
        )
    )

    # Union each story's distinct outlets as null-URL rows to count them along with its articles.
    articles = clustered.groupBy("story", "url").agg(
        F.min("first_seen").alias("first_seen")
    )
    outlets = clustered.select("story", "outlet").dropna().distinct()
    is_article = col("url").isNotNull()
    with_story_totals = with_group_totals(
        articles.unionByName(outlets, allowMissingColumns=True),
        "story",
        coalesce("url", "outlet"),
        origin=(F.min(when(is_article, struct("first_seen", "url"))), F.min),
        story_articles=(count("url"), F.sum),
        story_outlets=(count("outlet"), F.sum),
    )
    return with_story_totals.filter(is_article).select(
        "url",
        "first_seen",
        col("origin.url").alias("story_url"),
        "story_articles",
        "story_outlets",
    )
