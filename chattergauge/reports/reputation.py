"""Reputation reports: mention volume and sentiment per keyword.

Mentions are aggregated by keyword and day or hour before any window function runs, so window size
depends on the date range and the number of keywords, not on a keyword's mention volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    desc,
    explode,
    greatest,
    grouping_id,
    inline,
    lead,
    lit,
    rank,
    sequence,
    sqrt,
    struct,
    try_divide,
    unix_date,
    when,
)

from chattergauge.functions.numbers import null_to_zero, to_decimal
from chattergauge.functions.sentiment import (
    LABELS,
    NEGATIVE,
    POSITIVE,
    label_counts,
    net_sentiment,
)
from chattergauge.functions.tags import NEWS, VIDEO, platform_or_other
from chattergauge.functions.text import lower_case
from chattergauge.functions.times import HOUR, period_number, period_start, utc_day
from chattergauge.operators.groups import top_per_group
from chattergauge.operators.messages import with_body_digest
from chattergauge.sources.schemas import RECORD_KEY
from chattergauge.storage import materialize

TREND_DAYS = 7
SUBTOTAL_MARKER = "*"
MOST_NEGATIVE_POSTS = 3
MAX_LAG_HOURS = 6

# Alert thresholds: minimum negative mentions, and standard deviations above the trailing mean.
MIN_SPIKE_MENTIONS = 3
SPIKE_DEVIATIONS = 3
BASELINE_HOURS = 24


def compute_daily_trend(mentions: DataFrame) -> DataFrame:
    """Compute daily sentiment per keyword, filling gaps between its first and last mention."""
    count_cols = ("mentions", *LABELS)
    keyword_window = Window.partitionBy("keyword").orderBy("day")
    gap_end = coalesce(date_sub(lead("day").over(keyword_window), 1), "day")
    week_window = keyword_window.rowsBetween(1 - TREND_DAYS, 0)
    weekly_net = F.sum(col(POSITIVE) - col(NEGATIVE)).over(week_window)
    return (
        mentions.groupBy("keyword", utc_day("first_seen").alias("day"))
        .agg(count("*").alias("mentions"), *label_counts(*LABELS))
        .withColumn("silent_days", datediff(gap_end, "day"))
        .withColumn("after", explode(sequence(lit(0), "silent_days")))
        .select(
            "keyword",
            date_add("day", "after").alias("day"),
            *(
                when(col("after") == 0, col(name)).otherwise(0).alias(name)
                for name in count_cols
            ),
        )
        .withColumn("net_sentiment", net_sentiment("mentions"))
        .withColumn(
            "net_sentiment_7d",
            try_divide(weekly_net, F.sum("mentions").over(week_window)),
        )
    )


def compute_daily_shares(mentions: DataFrame) -> DataFrame:
    """Compute each keyword's daily share of voice, rank and previous-day share."""
    daily_counts = mentions.groupBy(utc_day("first_seen").alias("day"), "keyword").agg(
        count("*").alias("mentions")
    )
    previous_defaults = daily_counts.select(
        date_add("day", 1).alias("day"), lit(0.0).alias("absent")
    )
    day_window = Window.partitionBy("day")
    previous_day_window = (
        Window.partitionBy("keyword").orderBy(unix_date("day")).rangeBetween(-1, -1)
    )
    return (
        daily_counts.join(previous_defaults.distinct(), "day", "left")
        .withColumn("share", col("mentions") / F.sum("mentions").over(day_window))
        .withColumn("voice_rank", rank().over(day_window.orderBy(desc("mentions"))))
        .withColumn(
            "previous_share",
            coalesce(F.max("share").over(previous_day_window), "absent"),
        )
        .drop("absent")
    )


def build_dashboard_cube(mentions: DataFrame) -> DataFrame:
    """Aggregate sentiment by keyword, platform and category, including all subtotals."""
    dimensions = ("keyword", "platform", "category")
    count_cols = ("mentions", POSITIVE, NEGATIVE)
    return (
        mentions.withColumn("platform", platform_or_other())
        .groupBy(*dimensions)
        .agg(count("*").alias("mentions"), *label_counts(POSITIVE, NEGATIVE))
        .cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("level"),
            *(F.sum(c).alias(c) for c in count_cols),
        )
        .fillna(SUBTOTAL_MARKER, dimensions)
        .select(
            "level",
            *dimensions,
            *count_cols,
            net_sentiment("mentions").alias("net_sentiment"),
        )
    )


def detect_negative_spikes(mentions: DataFrame) -> DataFrame:
    """Detect hours in which a keyword's negative mentions spike above its 24-hour baseline.

    Both sides of the z-score test are scaled to integers, so rounding error never raises an alert
    for a count exactly on the threshold.
    """
    negatives = to_decimal(col("negatives"))
    baseline_window = (
        Window.partitionBy("keyword").orderBy("hour").rangeBetween(-BASELINE_HOURS, -1)
    )
    total = null_to_zero(F.sum(negatives).over(baseline_window))
    sum_squares = null_to_zero(F.sum(negatives * negatives).over(baseline_window))
    deviation = BASELINE_HOURS * negatives - col("total")
    return (
        mentions.filter(col("sentiment_label") == NEGATIVE)
        .groupBy("keyword", period_number("first_seen", HOUR).alias("hour"))
        .agg(count("*").alias("negatives"))
        .withColumns(
            {"total": total, "scatter": BASELINE_HOURS * sum_squares - total * total}
        )
        .filter(col("negatives") >= MIN_SPIKE_MENTIONS)
        .filter(
            (deviation > 0)
            & (deviation * deviation > SPIKE_DEVIATIONS**2 * col("scatter"))
        )
        .select(
            "keyword",
            period_start(col("hour"), HOUR).alias("hour_start"),
            "negatives",
            (col("total").cast("double") / BASELINE_HOURS).alias("baseline_mean"),
            (sqrt("scatter") / BASELINE_HOURS).alias("baseline_sd"),
        )
    )


def find_most_negative_posts(
    messages: DataFrame, remote_scores: DataFrame
) -> DataFrame:
    """Return the top negative posts per keyword and UTC day, by remote scorer confidence."""
    negative_scores = remote_scores.filter(lower_case("sentiment_label") == NEGATIVE)
    posts = (
        with_body_digest(messages)
        .join(negative_scores, list(RECORD_KEY))
        .groupBy("keyword", utc_day("event_time").alias("day"), "body")
        .agg(
            F.max("sentiment_score").alias("sentiment_score"),
            count("*").alias("copies"),
        )
    )
    order = [desc("sentiment_score"), "body"]
    return top_per_group(
        posts, ["keyword", "day"], order, MOST_NEGATIVE_POSTS, "post_rank"
    ).select("keyword", "day", "post_rank", "body", "sentiment_score", "copies")


def compute_comment_lag_correlation(mentions: DataFrame) -> DataFrame:
    """Correlate hourly news volume with later comment volume, per keyword and lag.

    Empty hours add nothing to the sums, so they count toward the sample size without needing rows.
    """
    hourly_counts = materialize(
        mentions.filter(col("platform").isNotNull())
        .groupBy("keyword", period_number("first_seen", HOUR).alias("hour"))
        .agg(
            count_if(col("platform") == NEWS).alias("news"),
            count_if(col("platform") == VIDEO).alias("comments"),
        )
    )
    min_hour, max_hour = (
        bound or 0 for bound in hourly_counts.agg(F.min("hour"), F.max("hour")).first()
    )
    lag = col("lag_hours")

    def build_entry(hour: Column, x: Column, y: Column) -> Column:
        return struct(hour.alias("news_hour"), x.alias("x"), y.alias("y"))

    zero = lit(0).cast("bigint")
    entries = array(
        build_entry(col("hour"), col("news"), zero),
        build_entry(col("hour") - lag, zero, col("comments")),
    )
    is_paired = col("news_hour").between(min_hour, max_hour - lag)
    x = to_decimal(col("x"))
    y = to_decimal(col("y"))
    pair_count = greatest(max_hour - min_hour + 1 - lag, lit(0)).cast("bigint")

    def comoment(left: Column, right: Column) -> Column:
        return (pair_count * F.sum(left * right) - F.sum(left) * F.sum(right)).cast(
            "double"
        )

    correlation = try_divide(comoment(x, y), sqrt(comoment(x, x) * comoment(y, y)))
    return (
        hourly_counts.withColumn(
            "lag_hours", explode(sequence(lit(0), lit(MAX_LAG_HOURS)))
        )
        .select("keyword", lag, inline(entries))
        .groupBy("keyword", lag, "news_hour")
        .agg(
            *(
                F.sum(when(is_paired, col(name)).otherwise(0)).alias(name)
                for name in "xy"
            )
        )
        .groupBy("keyword", lag)
        .agg(pair_count.alias("pairs"), F.round(correlation, 9).alias("correlation"))
    )
