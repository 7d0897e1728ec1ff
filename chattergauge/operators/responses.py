"""Flatten provider responses to one row per article, video or comment.

The `extract_*` functions work row by row and keep duplicate responses, which is safe for callers
that take the first, last or distinct values. Callers that count rows apply `deduplicate_items`.
Deduplication runs after parsing, so only the required columns are shuffled, never the raw body.
Jobs that need both items and rejected responses should materialize the output of `parse_pages`
and pass it instead of the raw responses.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, posexplode, when

from chattergauge.functions.planning import prevent_inlining
from chattergauge.functions.strict_json import is_valid, parse_field, extract_string
from chattergauge.functions.tags import build_article_text
from chattergauge.functions.text import null_to_empty
from chattergauge.functions.times import parse_utc_instant
from chattergauge.operators.groups import salted_join

# Composite keys for a poll, a video within a poll, and an item within a response.
POLL_KEY = ("feed", "keyword", "polled_at")
POLLED_VIDEO_KEY = (*POLL_KEY, "video_id")
RESPONSE_ITEM_KEY = ("response_id", "item_pos")
RESPONSE_ITEM_ORDER = ("polled_at", *RESPONSE_ITEM_KEY)

# The `kind` value that marks a search result as a video rather than a channel or playlist.
VIDEO_KIND = "youtube#video"


@dataclass(frozen=True)
class PageFormat:
    """A provider's JSON response format: list field, item schema and error message path."""

    source: str
    list_field: str
    item_schema: str
    refusal_path: tuple[str, ...]

    def items(self) -> Column:
        """Parse the item list from `body`, returning null if the response is invalid."""
        return parse_field(
            "body", self.list_field, f"array<struct<{self.item_schema}>>"
        )


NEWS_PAGE = PageFormat(
    "news",
    "articles",
    "source:struct<name:string>, title:string, description:string, url:string, publishedAt:string",
    ("message",),
)
VIDEO_PAGE = PageFormat(
    "video",
    "items",
    "id:struct<kind:string, videoId:string>, "
    "snippet:struct<title:string, channelId:string, publishedAt:string>",
    ("error", "message"),
)
COMMENT_PAGE = PageFormat(
    "comment",
    "items",
    "id:string, snippet:struct<topLevelComment:struct<snippet:struct<"
    "textOriginal:string, authorChannelId:struct<value:string>, likeCount:bigint>>>",
    ("error", "message"),
)


def is_video(item: Column) -> Column:
    """Return whether a search result is a video with a non-empty ID."""
    return (item["id"]["kind"] == VIDEO_KIND) & (item["id"]["videoId"] != "")


def top_level_comment(item: Column) -> Column:
    return item["snippet"]["topLevelComment"]["snippet"]


def has_comment_text(item: Column) -> Column:
    return top_level_comment(item)["textOriginal"] != ""


def parse_pages(responses: DataFrame, page_format: PageFormat) -> DataFrame:
    """Add the parsed `items`, keeping `body` only for responses without a valid item list."""
    if "items" in responses.columns:
        return responses
    parsed = responses.withColumn("items", prevent_inlining(page_format.items()))
    return parsed.withColumn("body", when(col("items").isNull(), col("body")))


def _explode_items(responses: DataFrame, page_format: PageFormat) -> DataFrame:
    items = col("items") if "items" in responses.columns else page_format.items()
    return responses.select("*", posexplode(items).alias("item_pos", "item"))


def extract_articles(responses: DataFrame) -> DataFrame:
    """Return one row per article in each news response, including empty articles."""
    return _explode_items(responses, NEWS_PAGE).select(
        *RESPONSE_ITEM_KEY,
        *POLL_KEY,
        "item.url",
        col("item.source.name").alias("outlet"),
        "item.title",
        parse_utc_instant(col("item.publishedAt")).alias("published_at"),
        build_article_text("item.title", "item.description").alias("text"),
    )


def extract_videos(responses: DataFrame) -> DataFrame:
    """Return one row per video search result, excluding channels, playlists and missing IDs."""
    videos = _explode_items(responses, VIDEO_PAGE).filter(is_video(col("item")))
    return videos.select(
        *RESPONSE_ITEM_KEY,
        *POLL_KEY,
        col("item.id.videoId").alias("video_id"),
        "item.snippet.title",
        col("item.snippet.channelId").alias("channel_id"),
    )


def extract_comments(responses: DataFrame) -> DataFrame:
    """Return one row per non-empty top-level comment, including whitespace-only comments."""
    comment = top_level_comment(col("item"))
    comments = _explode_items(responses, COMMENT_PAGE).filter(
        has_comment_text(col("item"))
    )
    return comments.select(
        *RESPONSE_ITEM_KEY,
        *POLLED_VIDEO_KEY,
        col("item.id").alias("comment_id"),
        comment["authorChannelId"]["value"].alias("author_id"),
        comment["likeCount"].alias("like_count"),
        comment["textOriginal"].alias("text"),
    )


def deduplicate_items(items: DataFrame) -> DataFrame:
    """Drop duplicate items caused by repeated response rows."""
    return items.dropDuplicates(list(RESPONSE_ITEM_KEY))


def find_listed_video_responses(
    videos: DataFrame, comment_responses: DataFrame
) -> DataFrame:
    """Return the IDs of comment responses whose video is in the same poll's search results.

    Only key columns are joined, which avoids shuffling comments by video, a potentially skewed key.
    """
    requested = comment_responses.select("response_id", *POLLED_VIDEO_KEY).distinct()
    matched = salted_join(
        requested, videos.distinct(), POLLED_VIDEO_KEY, ["response_id"], "semi"
    )
    return matched.select("response_id")


def has_url() -> Column:
    return null_to_empty("url") != ""


def rejected_responses(responses: Mapping[PageFormat, DataFrame]) -> DataFrame:
    """Return responses with no valid item list, with the `reason` and the provider's `message`."""
    return reduce(
        DataFrame.union,
        (_get_rejected_responses(df, fmt) for fmt, df in responses.items()),
    )


def _get_rejected_responses(responses: DataFrame, page_format: PageFormat) -> DataFrame:
    reason = when(null_to_empty("body") == "", "no_body").when(
        is_valid("body"), "no_list"
    )
    error = when(
        col("reason") == "no_list", extract_string("body", *page_format.refusal_path)
    )
    return (
        parse_pages(responses, page_format)
        .filter(col("items").isNull())
        .withColumn("reason", reason.otherwise("malformed"))
        .select(
            lit(page_format.source).alias("source"),
            "response_id",
            *POLL_KEY,
            "http_status",
            "reason",
            error.alias("message"),
            "body",
        )
    )
