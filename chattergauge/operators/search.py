"""Keyword search over a post archive, as an alternative to the providers' search APIs.

A text matches a keyword if it contains all of the keyword's tokens. Each text is first reduced to
the tokens that appear in any keyword, then equi-joined to the keywords on their anchor token.
This avoids both a cross join of posts and keywords and shuffling post text during matching.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_max,
    asc,
    broadcast,
    coalesce,
    col,
    concat_ws,
    desc_nulls_last,
    explode,
    length,
    lit,
    size,
    sort_array,
    struct,
    timestamp_micros,
    transform,
    unix_micros,
    when,
)

from chattergauge.functions.planning import prevent_inlining
from chattergauge.functions.tags import NEWS, VIDEO, build_article_text, add_tag
from chattergauge.functions.text import tokens
from chattergauge.functions.times import midnight_before
from chattergauge.operators.groups import salted_join, top_per_group
from chattergauge.operators.word_lists import WordList
from chattergauge.storage import materialize

SEARCHED_KINDS = ("article", "video", "channel", "playlist")
VERSION_KEY = ("post_id", "fetched_at")
MAX_BROADCAST_KEYWORDS = 100_000


def with_keyword_tokens(keywords: DataFrame) -> DataFrame:
    """Add `keyword_tokens` and the join key `anchor`: the longest, so likely the rarest, token."""
    tokens_with_length = transform(
        "keyword_tokens", lambda token: struct(length(token), token.alias("token"))
    )
    tokenised = keywords.withColumn("keyword_tokens", array_distinct(tokens("keyword")))
    return tokenised.withColumn("anchor", array_max(tokens_with_length)["token"])


def with_tracked_tokens(
    df: DataFrame, text: Column | str, keywords: DataFrame
) -> DataFrame:
    """Add `tracked`: the sorted, distinct tokens of `text` that appear in any `keyword`."""
    vocabulary = WordList.load(
        keywords.select(explode(tokens("keyword")).alias("term")).distinct()
    )
    filtered = vocabulary.keep(df.withColumn("tracked", tokens(text)), "tracked")
    return filtered.withColumn("tracked", sort_array(array_distinct("tracked")))


def is_subset(subset: Column | str, superset: Column | str) -> Column:
    return size(array_except(subset, superset)) == 0


def join_matching_keywords(
    df: DataFrame, keywords: DataFrame, on: Sequence[str] = ()
) -> DataFrame:
    """Join each row to the `keywords` whose tokens are all in `tracked`, with extra join keys `on`.

    Common anchors cause skew, so the join is salted when there are too many keywords to broadcast.
    """
    exploded = df.withColumn("anchor", explode("tracked"))
    join_keys = ["anchor", *on]
    tokenised_keywords = with_keyword_tokens(keywords)
    if keywords.count() <= MAX_BROADCAST_KEYWORDS:
        candidates = exploded.join(broadcast(tokenised_keywords), join_keys)
    else:
        candidates = salted_join(
            materialize(exploded), tokenised_keywords, join_keys, df.columns
        )
    return candidates.filter(is_subset("keyword_tokens", "tracked")).drop("anchor")


def with_search_windows(configs: DataFrame) -> DataFrame:
    """Add each config's half-open search window, [`published_after`, `published_before`)."""
    return configs.withColumns(
        {
            "published_after": midnight_before("as_of", col("from_days")),
            "published_before": midnight_before("as_of", col("to_days")),
        }
    )


def _filter_latest_versions(versions: DataFrame, archive: DataFrame) -> DataFrame:
    """Keep the `versions` that are the latest for their post. Reads only two archive columns."""
    latest = archive.groupBy("post_id").agg(F.max("fetched_at").alias("latest"))
    joined = versions.distinct().join(latest, "post_id")
    return joined.filter(col("fetched_at") >= col("latest")).drop("latest")


def find_window_matches(configs: DataFrame, archive: DataFrame) -> DataFrame:
    """Return in-window keyword matches. Text outside the windows' overall range is not read."""
    bound_exprs = F.min(unix_micros("published_after")), F.max(
        unix_micros("published_before")
    )
    bounds = with_search_windows(configs).agg(*bound_exprs).first()
    start, end = (timestamp_micros(lit(micros)) for micros in bounds)
    in_range = (col("published_at") >= start) & (col("published_at") < end)
    return find_keyword_matches(configs, archive, in_range).filter("in_window")


def find_keyword_matches(
    configs: DataFrame, archive: DataFrame, post_filter: Column | None = None
) -> DataFrame:
    """Join each config to the latest post versions that match its platform and keyword.

    `in_window` flags posts published within the config's window. `post_filter` optionally restricts
    the posts; a post is excluded if its latest version fails the filter, even if an older one passes.
    """
    searchable = archive.filter(col("kind").isin(*SEARCHED_KINDS))
    searchable = searchable if post_filter is None else searchable.filter(post_filter)
    candidates = (
        with_tracked_tokens(searchable, concat_ws(" ", "title", "body"), configs)
        .select(*VERSION_KEY, "platform", "kind", "published_at", "tracked")
        .withColumn("tracked", prevent_inlining("tracked"))
        .filter(size("tracked") > 0)
    )
    posts = _filter_latest_versions(candidates, archive)
    published = col("published_at")
    in_window = (published >= col("published_after")) & (
        published < col("published_before")
    )
    matches = join_matching_keywords(
        posts, with_search_windows(configs), on=["platform"]
    )
    return matches.withColumn("in_window", coalesce(in_window, lit(False))).drop(
        "tracked", "keyword_tokens"
    )


def get_max_page_size(configs: DataFrame) -> int:
    """Return the largest `max_results`, a constant rank limit Spark can apply before a shuffle."""
    return configs.agg(F.max("max_results")).first()[0] or 0


def _newest_first() -> list[Column]:
    return [desc_nulls_last("published_at"), asc("post_id")]


def select_first_pages(matches: DataFrame, max_page_size: int) -> DataFrame:
    """Return each config's newest in-window matches, up to `max_results`, with their `hit_rank`."""
    in_window = matches.filter("in_window")
    ranked = top_per_group(
        in_window, ["config_id"], _newest_first(), max_page_size, "hit_rank"
    )
    return ranked.filter(col("hit_rank") <= col("max_results"))


def search_archive(configs: DataFrame, archive: DataFrame) -> DataFrame:
    """Return the tagged `text` of each config's matching articles and its videos' newest comments.

    Posts are ranked using only IDs and timestamps. Text is joined back for the selected versions.
    """
    config_cols = ["config_id", "feed", "keyword", "as_of"]
    max_page_size = get_max_page_size(configs)
    hits = materialize(
        select_first_pages(find_window_matches(configs, archive), max_page_size)
    )
    articles = hits.filter(col("kind") == "article")
    videos = hits.filter(col("kind") == "video").select(
        *config_cols, "max_results", col("post_id").alias("parent_id")
    )
    comments = _join_latest_comments(archive, videos, max_page_size)
    selected = articles.select(*config_cols, *VERSION_KEY).unionByName(
        comments.select(*config_cols, *VERSION_KEY)
    )

    text = when(
        col("kind") == "article",
        add_tag(NEWS, "feed", build_article_text("title", "body")),
    ).when(col("body") != "", add_tag(VIDEO, "feed", "body"))
    return (
        archive.join(materialize(selected), list(VERSION_KEY))
        .select("config_id", "post_id", "keyword", "as_of", text.alias("text"))
        .filter(col("text").isNotNull())
        .distinct()
    )


def _join_latest_comments(
    archive: DataFrame, videos: DataFrame, max_page_size: int
) -> DataFrame:
    """Join each video on `parent_id` to the latest versions of its newest `max_results` comments."""
    comments = archive.filter(col("kind") == "comment")
    comments = comments.select(*VERSION_KEY, "parent_id", "published_at")
    parent_ids = videos.select("parent_id").distinct()
    comments = _filter_latest_versions(
        salted_join(comments, parent_ids, ["parent_id"], ["post_id"]), archive
    )
    ranked = top_per_group(
        comments, ["parent_id"], _newest_first(), max_page_size, "place"
    )
    return ranked.join(videos, "parent_id").filter(col("place") <= col("max_results"))
