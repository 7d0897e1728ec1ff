"""Text reports: rising terms, distinctive terms by sentiment, collocations and related keywords."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    arrays_zip,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    get,
    greatest,
    inline,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    unix_date,
)

from chattergauge.functions.numbers import null_to_zero, sortable_ratio, to_decimal
from chattergauge.functions.planning import prevent_inlining
from chattergauge.functions.sentiment import NEGATIVE, POSITIVE, label_counts
from chattergauge.functions.text import digest, tokens
from chattergauge.functions.times import utc_day
from chattergauge.models.term_weights import KEYWORDS, KEYWORDS_PER_TEXT, TermWeights
from chattergauge.operators.graphs import page_rank
from chattergauge.operators.groups import top_per_group
from chattergauge.operators.search import (
    is_subset,
    join_matching_keywords,
    with_tracked_tokens,
)
from chattergauge.operators.word_lists import normalize_stop_words, without_stop_words
from chattergauge.storage import materialize

MIN_TERM_MENTIONS = 3
RISING_TERMS_PER_DAY = 10
TERMS_PER_SENTIMENT = 5
MIN_PHRASE_OCCURRENCES = 5
MIN_PHRASE_LIFT = 10

# Appended once to each mention's terms to count total mentions. Cannot collide with a real token.
ALL_MENTIONS_SENTINEL = " "


def _body_terms() -> Column:
    return array_distinct(tokens("body"))


def find_rising_terms(mentions: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Return each day's top terms by day-over-day growth in mentions."""
    daily_counts = (
        mentions.withColumn("day", utc_day("first_seen"))
        .withColumn("term", explode(_body_terms()))
        .groupBy("day", "term")
        .agg(count("*").alias("mentions"))
    )
    previous_day_window = (
        Window.partitionBy("term").orderBy(unix_date("day")).rangeBetween(-1, -1)
    )
    current = col("mentions") + 1
    previous = col("previous_mentions") + 1
    candidates = (
        without_stop_words(daily_counts, stop_words)
        .withColumn(
            "previous_mentions",
            null_to_zero(F.max("mentions").over(previous_day_window)),
        )
        .filter(col("mentions") >= MIN_TERM_MENTIONS)
    )
    order = [sortable_ratio(current, previous).desc(), desc("mentions"), "term"]
    return top_per_group(
        candidates, ["day"], order, RISING_TERMS_PER_DAY, "trend_rank"
    ).select(
        "day",
        "trend_rank",
        "term",
        "mentions",
        "previous_mentions",
        (current / previous).alias("growth"),
    )


def find_distinctive_terms(
    mentions: DataFrame, stop_words: DataFrame, lexicon: DataFrame
) -> DataFrame:
    """Return the terms with the highest lift in each keyword's positive and negative mentions.

    Lexicon terms are excluded because they express the sentiment rather than its subject.
    """
    terms = array_append(_body_terms(), ALL_MENTIONS_SENTINEL)
    term_counts = materialize(
        mentions.filter(col("sentiment_label").isin(POSITIVE, NEGATIVE))
        .select("keyword", "sentiment_label", explode(terms).alias("term"))
        .groupBy("keyword", "term")
        .agg(*label_counts(POSITIVE, NEGATIVE))
        .filter(greatest(POSITIVE, NEGATIVE) >= MIN_TERM_MENTIONS)
    )
    label_structs = [
        struct(
            lit(label).alias("side"),
            col(label).alias("own"),
            col(opposite).alias("other"),
        )
        for label, opposite in ((POSITIVE, NEGATIVE), (NEGATIVE, POSITIVE))
    ]
    unpivoted = term_counts.select("keyword", "term", inline(array(*label_structs)))
    is_total = col("term") == ALL_MENTIONS_SENTINEL
    totals = (
        unpivoted.filter(is_total)
        .drop("term")
        .toDF("keyword", "side", "all_own", "all_other")
    )

    target_count = col("own") + 1
    other_count = col("other") + 1
    frequent_terms = unpivoted.filter(~is_total & (col("own") >= MIN_TERM_MENTIONS))
    candidates = without_stop_words(frequent_terms, stop_words).join(
        lexicon, "term", "left_anti"
    )
    order = [sortable_ratio(target_count, other_count).desc(), desc("own"), "term"]
    return (
        top_per_group(
            candidates, ["keyword", "side"], order, TERMS_PER_SENTIMENT, "term_rank"
        )
        .join(totals, ["keyword", "side"])
        .select(
            "keyword",
            "side",
            "term_rank",
            "term",
            col("own").alias("side_mentions"),
            col("other").alias("other_mentions"),
            (
                (target_count / (col("all_own") + 2))
                / (other_count / (col("all_other") + 2))
            ).alias("lift"),
        )
    )


def find_collocations(posts: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Find bigrams that occur far more often than expected by chance.

    Every token starts exactly one bigram, with a null second term at the end of a post. Unigram
    counts can therefore be derived from bigram counts, and the posts are tokenised only once.
    """
    bigrams = arrays_zip("tokens", F.slice("tokens", 2, size("tokens")))
    bigram_counts = materialize(
        posts.select(tokens("body").alias("tokens"))
        .select(inline(bigrams).alias("first_term", "second_term"))
        .groupBy("first_term", "second_term")
        .agg(count("*").alias("occurrences"))
    )
    total_tokens = bigram_counts.agg(F.sum("occurrences")).first()[0] or 0
    unigram_counts = (
        bigram_counts.groupBy(col("first_term").alias("term"))
        .agg(F.sum("occurrences").alias("uses"))
        .filter(col("uses") >= MIN_PHRASE_OCCURRENCES)
        .join(normalize_stop_words(stop_words), "term", "left_anti")
    )
    observed = to_decimal(col("occurrences")) * total_tokens
    expected = to_decimal(col("first_uses")) * col("second_uses")
    lift = observed.cast("double") / expected.cast("double")
    return (
        bigram_counts.filter(col("occurrences") >= MIN_PHRASE_OCCURRENCES)
        .join(unigram_counts.toDF("first_term", "first_uses"), "first_term")
        .join(unigram_counts.toDF("second_term", "second_uses"), "second_term")
        .filter(observed >= MIN_PHRASE_LIFT * expected)
        .select("first_term", "second_term", "occurrences", lift.alias("lift"))
    )


def compute_co_mentions(messages: DataFrame, configs: DataFrame) -> DataFrame:
    """Return tracked keyword pairs that co-occur in distinct posts, with their Jaccard similarity.

    Posts are grouped and counted by the set of tracked tokens they contain. Keywords are
    matched and paired once per set, so that cost does not grow with the number of posts.
    """
    keywords = configs.select("keyword").distinct()
    token_sets = (
        with_tracked_tokens(messages.select("body"), "body", keywords)
        .select(
            digest("body").alias("post"),
            prevent_inlining(col("tracked")).alias("tracked"),
        )
        .filter(size("tracked") > 0)
        .groupBy("tracked")
        .agg(count_distinct("post").alias("posts"))
    )
    keyword_sets = materialize(
        join_matching_keywords(token_sets, keywords)
        .groupBy("tracked", "posts")
        .agg(
            sort_array(collect_list(struct("keyword", "keyword_tokens"))).alias("named")
        )
        .select("named", "posts")
    )
    exploded = keyword_sets.select("*", posexplode("named").alias("place", "a"))
    keyword_counts = exploded.groupBy("a.keyword").agg(F.sum("posts"))
    tokens_a = "a.keyword_tokens"
    tokens_b = "b.keyword_tokens"
    union_size = col("posts_a") + col("posts_b") - col("posts_both")
    return (
        exploded.withColumn(
            "b", explode(F.slice("named", col("place") + 2, size("named")))
        )
        .filter(~is_subset(tokens_a, tokens_b) & ~is_subset(tokens_b, tokens_a))
        .groupBy(
            col("a.keyword").alias("keyword_a"), col("b.keyword").alias("keyword_b")
        )
        .agg(F.sum("posts").alias("posts_both"))
        .join(keyword_counts.toDF("keyword_a", "posts_a"), "keyword_a")
        .join(keyword_counts.toDF("keyword_b", "posts_b"), "keyword_b")
        .select("keyword_a", "keyword_b", "posts_a", "posts_b", "posts_both")
        .withColumn("overlap", col("posts_both") / union_size)
    )


def rank_keywords_by_centrality(messages: DataFrame, weights: TermWeights) -> DataFrame:
    """Compute PageRank on the co-occurrence graph of keywords extracted from distinct texts."""
    texts = messages.filter(col("text").isNotNull()).select("text").distinct()
    pairs = [
        struct(get("chosen", i).alias("a"), get("chosen", j).alias("b"))
        for i, j in combinations(range(KEYWORDS_PER_TEXT), 2)
    ]
    edges = (
        weights.apply(texts, [KEYWORDS])
        .select(sort_array("keywords").alias("chosen"))
        .select(inline(array(*pairs)))
        .filter(col("b").isNotNull())
        .groupBy("a", "b")
        .agg(count("*").alias("weight"))
    )
    return page_rank(edges).withColumnRenamed("node", "term")
