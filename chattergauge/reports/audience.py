"""Audience reports: video sentiment, comment edit history, and distinct commenters and posts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    when,
    xxhash64,
)

from chattergauge.functions.numbers import to_decimal
from chattergauge.functions.sentiment import NEGATIVE, POSITIVE, label_counts
from chattergauge.functions.times import utc_day
from chattergauge.models.scorers import SentimentScorer
from chattergauge.operators.groups import latest_per_group
from chattergauge.operators.messages import with_body_digest
from chattergauge.operators.responses import RESPONSE_ITEM_ORDER, deduplicate_items
from chattergauge.operators.runs import find_runs
from chattergauge.sources.tables import Table

# HyperLogLog sketches with 2^13 registers: at most 8 KB each, with a standard error near 1%.
SKETCH_BITS = 13
ALL_TIME = "all"

POST_SKETCHES = Table(
    "post_sketches",
    {"keyword": "string", "day": "date", "records": "bigint", "posts": "binary"},
    ("keyword", "day"),
)


def _filter_comments_with_id(comments: DataFrame) -> DataFrame:
    return comments.filter(col("comment_id").isNotNull())


def _distinct_sketch(col_name: str) -> Column:
    """Build an HLL sketch of a column, hashing values first so empty strings are not ignored."""
    return hll_sketch_agg(
        when(col(col_name).isNotNull(), xxhash64(col_name)), SKETCH_BITS
    )


def build_edit_history(comments: DataFrame) -> DataFrame:
    """Return each version of a comment's text with its validity interval (SCD Type 2)."""
    observations = deduplicate_items(_filter_comments_with_id(comments))
    return find_runs(observations, ["comment_id"], RESPONSE_ITEM_ORDER, "text").select(
        "comment_id",
        col("run").cast("int").alias("version"),
        "text",
        col("first.polled_at").alias("valid_from"),
        col("next_at").alias("valid_to"),
        col("events").alias("sightings"),
    )


def compute_video_sentiment(
    videos: DataFrame, comments: DataFrame, scorer: SentimentScorer
) -> DataFrame:
    """Compute the like-weighted comment sentiment for each video in the search results."""
    latest_comments = latest_per_group(
        _filter_comments_with_id(comments),
        ["comment_id", "video_id"],
        RESPONSE_ITEM_ORDER,
        ["text", "like_count"],
    )
    weight = to_decimal(greatest("like_count", lit(0))) + 1
    label = col("sentiment_label")
    sign = when(label == POSITIVE, 1).when(label == NEGATIVE, -1).otherwise(0)
    weighted_net = F.sum(sign * weight).cast("double") / F.sum(weight).cast("double")
    video_totals = (
        scorer.score(latest_comments)
        .groupBy("video_id")
        .agg(
            count("*").alias("comments"),
            *label_counts(POSITIVE, NEGATIVE),
            weighted_net.alias("weighted_net"),
        )
    )
    return (
        latest_per_group(videos, ["video_id"], RESPONSE_ITEM_ORDER, ["title"])
        .select("video_id", "title")
        .join(video_totals, "video_id", "left")
        .fillna(0, ["comments", POSITIVE, NEGATIVE])
    )


def estimate_commenter_reach(comments: DataFrame) -> DataFrame:
    """Estimate the number of distinct commenters and commented videos per keyword."""
    return (
        deduplicate_items(comments)
        .groupBy("keyword")
        .agg(
            count("*").alias("sightings"),
            hll_sketch_estimate(_distinct_sketch("author_id")).alias("commenters"),
            hll_sketch_estimate(_distinct_sketch("video_id")).alias("videos"),
        )
    )


def build_daily_post_sketches(messages: DataFrame) -> DataFrame:
    """Count records and build a mergeable sketch of distinct bodies per keyword and UTC day."""
    return (
        with_body_digest(messages)
        .groupBy("keyword", utc_day("event_time").alias("day"))
        .agg(count("*").alias("records"), _distinct_sketch("body").alias("posts"))
    )


def estimate_distinct_posts(sketches: DataFrame) -> DataFrame:
    """Estimate daily and all-time distinct posts per keyword using only the sketches."""
    periods = explode(array(col("day").cast("string"), lit(ALL_TIME)))
    return (
        sketches.withColumn("period", periods)
        .groupBy("keyword", "period")
        .agg(
            F.sum("records").alias("records"),
            hll_sketch_estimate(hll_union_agg("posts")).alias("distinct_posts"),
        )
    )
