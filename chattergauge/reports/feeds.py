"""Feed health reports: failed and idle polls, missed fetches, and search recall."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_size,
    coalesce,
    col,
    contains,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    size,
    struct,
    try_divide,
    when,
)

from chattergauge.functions.numbers import null_to_zero
from chattergauge.functions.tags import NEWS, VIDEO
from chattergauge.functions.text import lower_case, tokens
from chattergauge.operators.messages import deduplicate_mentions
from chattergauge.operators.responses import (
    COMMENT_PAGE,
    NEWS_PAGE,
    POLL_KEY,
    POLLED_VIDEO_KEY,
    VIDEO_PAGE,
    has_comment_text,
    is_video,
    deduplicate_items,
    extract_videos,
)
from chattergauge.operators.runs import find_runs
from chattergauge.operators.search import (
    select_first_pages,
    is_subset,
    find_keyword_matches,
    get_max_page_size,
)
from chattergauge.storage import materialize

FEED_KEY = ("platform", "feed", "keyword")
POLL_ORDER = ("polled_at", "response_id")
MIN_OUTAGE_POLLS = 2


def polls(news: DataFrame, videos: DataFrame) -> DataFrame:
    """Return one row per search response with its `items` (URLs or video IDs) and `failed` flag."""

    def summarize_polls(
        responses: DataFrame, platform: str, items: Column
    ) -> DataFrame:
        return (
            responses.select("response_id", *POLL_KEY, items.alias("items"))
            .withColumn("failed", col("items").isNull())
            .dropDuplicates(["response_id"])
            .withColumn("platform", lit(platform))
        )

    urls = F.filter(NEWS_PAGE.items()["url"], lambda url: url != "")
    video_ids = F.filter(VIDEO_PAGE.items(), is_video)["id"]["videoId"]
    return summarize_polls(news, NEWS, urls).union(
        summarize_polls(videos, VIDEO, video_ids)
    )


def compute_poll_yield(news: DataFrame, videos: DataFrame) -> DataFrame:
    """Compute failed polls, idle polls (no new items) and the share of repeated items per feed.

    A poll is productive if and only if it is the first to return some item, which avoids sorting
    each feed's history. Polls are counted in the same pass using a null sentinel item.
    """
    items_with_sentinel = array_append(
        coalesce("items", array()), lit(None).cast("string")
    )
    is_item = col("item").isNotNull()
    productive_polls = count_distinct(when(is_item, col("first_poll.response_id")))
    total_polls = F.sum(when(~is_item, col("sightings")))
    return (
        polls(news, videos)
        .select(
            *FEED_KEY, *POLL_ORDER, "failed", explode(items_with_sentinel).alias("item")
        )
        .groupBy(*FEED_KEY, "item")
        .agg(
            count("*").alias("sightings"),
            count_if("failed").alias("failures"),
            F.min(struct(*POLL_ORDER)).alias("first_poll"),
        )
        .groupBy(*FEED_KEY)
        .agg(
            total_polls.alias("polls"),
            F.sum("failures").alias("failed_polls"),
            null_to_zero(F.sum(when(is_item, col("sightings")))).alias("items"),
            count("item").alias("distinct_items"),
            (total_polls - F.sum("failures") - productive_polls).alias("idle_polls"),
        )
        .withColumn("repeat_share", 1 - try_divide("distinct_items", "items"))
    )


def find_outages(news: DataFrame, videos: DataFrame) -> DataFrame:
    """Find runs of consecutive failed polls per feed, along with their recovery times."""
    runs = find_runs(polls(news, videos), FEED_KEY, POLL_ORDER, "failed")
    return runs.filter(col("failed") & (col("events") >= MIN_OUTAGE_POLLS)).select(
        "platform",
        col("first.response_id").alias("first_response_id"),
        "feed",
        "keyword",
        col("first.polled_at").alias("started_at"),
        col("last_at").alias("last_failed_at"),
        col("events").alias("failed_polls"),
        col("next_at").alias("recovered_at"),
    )


def reconcile_fetches(videos: DataFrame, comments: DataFrame) -> DataFrame:
    """Reconcile listed videos against comment fetches, returning a `state` per poll and video."""
    comment_count = array_size(F.filter(COMMENT_PAGE.items(), has_comment_text))
    fetched = (
        comments.select(
            "response_id",
            *POLLED_VIDEO_KEY,
            null_to_zero(comment_count).alias("comments"),
        )
        .dropDuplicates(["response_id"])
        .drop("response_id")
    )
    listed = deduplicate_items(extract_videos(videos)).select(*POLLED_VIDEO_KEY)
    state = (
        when(col("times_listed") == 0, "orphan")
        .when(col("responses") == 0, "not_fetched")
        .when(col("comments") == 0, "no_comments")
        .otherwise("ok")
    )
    return (
        fetched.unionByName(listed, allowMissingColumns=True)
        .groupBy(*POLLED_VIDEO_KEY)
        .agg(
            count_if(col("comments").isNull()).alias("times_listed"),
            count("comments").alias("responses"),
            null_to_zero(F.sum("comments")).alias("comments"),
        )
        .withColumn("state", state)
    )


def compute_recall_by_keyword(configs: DataFrame, archive: DataFrame) -> DataFrame:
    """Compute search recall per platform and keyword, given the date windows and page sizes."""
    search_key = ["platform", "keyword"]
    matches = materialize(
        find_keyword_matches(configs, archive).select(
            *search_key,
            "config_id",
            "max_results",
            "post_id",
            "published_at",
            "in_window",
        )
    )
    coverage = (
        matches.groupBy(*search_key, "post_id")
        .agg(count_if("in_window").alias("windows"))
        .groupBy(*search_key)
        .agg(
            count("*").alias("matching"),
            count_if(col("windows") >= 1).alias("in_window"),
            count_if(col("windows") >= 2).alias("in_several"),
        )
    )
    returned_counts = (
        select_first_pages(matches, get_max_page_size(configs))
        .groupBy(*search_key)
        .agg(count_distinct("post_id").alias("returned"))
    )
    return (
        configs.select(*search_key)
        .distinct()
        .join(coverage, search_key, "left")
        .join(returned_counts, search_key, "left")
        .fillna(0)
        .withColumn("recall", try_divide("returned", "matching"))
    )


def compute_keyword_relevance(messages: DataFrame, configs: DataFrame) -> DataFrame:
    """Compute, for each configured or observed keyword, the share of its mentions that contain it.

    `state` is 'silent' for a configured keyword without mentions, and 'retired' for one that still
    has mentions but no config. A low `relevance` means that the providers match it loosely.
    """
    keyword_tokens = tokens("keyword")
    contains_keyword = when(
        size(keyword_tokens) > 0, is_subset(keyword_tokens, tokens("body"))
    ).otherwise(contains(lower_case("body"), lower_case("keyword")))
    mention_stats = (
        deduplicate_mentions(
            messages.withColumn("names_keyword", contains_keyword), ["names_keyword"]
        )
        .groupBy("keyword")
        .agg(
            count("*").alias("mentions"),
            count_if("names_keyword").alias("naming"),
            F.max("last_seen").alias("last_seen"),
        )
    )
    state = (
        when(col("configs") == 0, "retired")
        .when(col("mentions") == 0, "silent")
        .otherwise("active")
    )
    return (
        configs.groupBy("keyword")
        .agg(count("*").alias("configs"))
        .join(mention_stats, "keyword", "full")
        .fillna(0)
        .withColumns({"relevance": try_divide("naming", "mentions"), "state": state})
    )
