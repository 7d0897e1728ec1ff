"""Build and parse message text: a source tag such as `[NEWS alder] ` followed by the post body."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    length,
    lit,
    nullif,
    regexp_extract,
    substr,
)

from chattergauge.functions.text import null_to_empty

# Wire format: platform names, tag pattern and the separator between title and description.
NEWS = "NEWS"
VIDEO = "YTB"
TAG_PATTERN = rf"\A\[({NEWS}|{VIDEO}) ([^\]]+)\] "
TITLE_SEPARATOR = " \n "

UNTAGGED = "OTHER"


def build_article_text(title: Column | str, description: Column | str) -> Column:
    """Concatenate an article's title and description, treating nulls as empty strings."""
    return concat(
        null_to_empty(title), lit(TITLE_SEPARATOR), null_to_empty(description)
    )


def add_tag(platform: str, feed: Column | str, body: Column | str) -> Column:
    return concat(lit(f"[{platform} "), feed, lit("] "), body)


def parse_tag(text: Column | str) -> dict[str, Column]:
    """Split text into `platform`, `feed` and `body`. If untagged, the entire text is the body."""

    def extract_group(group: int) -> Column:
        return regexp_extract(text, TAG_PATTERN, group)

    return {
        "platform": nullif(extract_group(1), lit("")),
        "feed": nullif(extract_group(2), lit("")),
        "body": substr(text, length(extract_group(0)) + 1),
    }


def platform_or_other(platform: Column | str = "platform") -> Column:
    """Return the platform for reporting, defaulting to `OTHER` for untagged messages."""
    return coalesce(platform, lit(UNTAGGED))
