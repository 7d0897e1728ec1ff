"""Decode records from the message topic and deduplicate them into mentions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from chattergauge.functions.tags import parse_tag
from chattergauge.functions.text import digest, from_utf8
from chattergauge.operators.groups import earliest_per_group
from chattergauge.sources.schemas import RECORD_KEY

# Order records by event time, breaking ties by their position in the topic.
RECORD_ORDER = ("event_time", *RECORD_KEY)


def decode_records(records: DataFrame) -> DataFrame:
    """Decode key, value and time into `keyword`, `text` and `event_time`, and parse the tag."""
    decoded_columns = {
        "event_time": col("record_time"),
        "keyword": from_utf8("record_key"),
        "text": from_utf8("record_value"),
    }
    return (
        records.withColumns(decoded_columns)
        .withColumns(parse_tag("text"))
        .drop("record_key", "record_value", "record_time")
    )


def with_body_digest(messages: DataFrame) -> DataFrame:
    """Drop messages with a null keyword or text, and add `body_digest` for deduplication."""
    valid_messages = messages.filter(
        col("keyword").isNotNull() & col("text").isNotNull()
    )
    return valid_messages.withColumn("body_digest", digest("body"))


def deduplicate_mentions(
    messages: DataFrame, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row per mention (a distinct keyword and body), removing duplicates from polling.

    Each row has `first_seen`, `last_seen` and `copies`, plus the record key and `extra_cols` of the
    earliest record. Bodies are compared by digest, so text is only shuffled if in `extra_cols`.
    """
    mentions = earliest_per_group(
        with_body_digest(messages),
        ["body_digest", "keyword"],
        RECORD_ORDER,
        extra_cols,
        totals=[
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
            count("*").alias("copies"),
        ],
    )
    return mentions.select(
        *RECORD_KEY, "keyword", *extra_cols, "first_seen", "last_seen", "copies"
    )


def distinct_posts(messages: DataFrame) -> DataFrame:
    """Return the distinct `body` values across all keywords and feeds."""
    return messages.filter(col("text").isNotNull()).select("body").distinct()
