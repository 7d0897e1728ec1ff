"""Queries that search the post archive using the feed configs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chattergauge.operators.search import (
    select_first_pages,
    get_max_page_size,
    find_window_matches,
)
from chattergauge.queries.inputs import Inputs
from chattergauge.reports.feeds import compute_recall_by_keyword


def keyword_window_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each config to the posts that mention its keyword within its date window."""
    inputs = Inputs(spark, data_dir)
    matches = find_window_matches(inputs.configs(), inputs.archive())
    window_cols = ("published_after", "published_before")
    return matches.select(
        "config_id", "post_id", "keyword", *window_cols, "kind", "published_at"
    )


def per_feed_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each config's matches, ranked newest first and limited to its page size."""
    inputs = Inputs(spark, data_dir)
    configs = inputs.configs()
    hits = select_first_pages(
        find_window_matches(configs, inputs.archive()), get_max_page_size(configs)
    )
    return hits.select("config_id", "hit_rank", "post_id", "kind", "published_at")


def search_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per keyword, posts that date windows miss or match twice and that page limits keep."""
    inputs = Inputs(spark, data_dir)
    return compute_recall_by_keyword(inputs.configs(), inputs.archive())
