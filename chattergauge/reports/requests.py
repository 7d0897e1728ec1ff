"""Audit provider responses against the requested page size and date window."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, col, lit, transform, when

from chattergauge.functions.tags import NEWS, VIDEO
from chattergauge.functions.times import parse_utc_instant
from chattergauge.operators.groups import earliest_per_group, salted_join
from chattergauge.operators.requests import build_request
from chattergauge.operators.responses import (
    NEWS_PAGE,
    VIDEO_PAGE,
    PageFormat,
    parse_pages,
)
from chattergauge.operators.search import with_search_windows
from chattergauge.reports.feeds import FEED_KEY
from chattergauge.storage import materialize


def _summarize_responses(responses: DataFrame, page: PageFormat) -> DataFrame:
    """Return one row per response with its `items` count and, for searches, publication `dates`."""
    columns = {
        "source": lit(page.source),
        "platform": lit(NEWS if page is NEWS_PAGE else VIDEO),
        "items": array_size("items"),
    }
    if date_col := {
        NEWS_PAGE: "items.publishedAt",
        VIDEO_PAGE: "items.snippet.publishedAt",
    }.get(page):
        columns["dates"] = transform(date_col, parse_utc_instant)
    summaries = parse_pages(responses, page).withColumns(columns)
    return summaries.drop("body", "http_status", "polled_at").dropDuplicates(
        ["response_id"]
    )


def audit_requests(
    configs: DataFrame, responses: Mapping[PageFormat, DataFrame]
) -> DataFrame:
    """Reconstruct each response's request and count its `surplus` and `in_window` items.

    Uses the feed's first config for the keyword. If there is none, the audit columns are null.
    """
    summaries = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True),
        (_summarize_responses(df, page) for page, df in responses.items()),
    )
    config_cols = ["as_of", "from_days", "to_days", "max_results"]
    first_configs = with_search_windows(
        earliest_per_group(configs, FEED_KEY, ["config_id"], config_cols)
    )
    requests = [
        (col("source") == page.source, build_request(page)) for page in responses
    ]
    start = col("published_after")
    end = col("published_before")
    excess = col("items").cast("bigint") - col("max_results")
    audit_cols = {
        "path": coalesce(
            *(when(is_source, request.path) for is_source, request in requests)
        ),
        "parameters": coalesce(
            *(when(is_source, request.pairs()) for is_source, request in requests)
        ),
        "surplus": when(excess < 0, 0).otherwise(excess),
        "in_window": array_size(
            F.filter("dates", lambda ts: (ts >= start) & (ts < end))
        ),
    }
    has_config = col("config_id").isNotNull()
    return (
        salted_join(
            materialize(summaries), first_configs, FEED_KEY, ["response_id"], "left"
        )
        .withColumns(
            {name: when(has_config, value) for name, value in audit_cols.items()}
        )
        .select(
            *("source", "response_id", "config_id", "path", "parameters"),
            *("items", "surplus", "in_window"),
        )
    )
