"""Remote sentiment scorer reports: load, failures, latency and agreement with the lexicon."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, percentile_approx, when

from chattergauge.functions.sentiment import BAD_BODY, HTTP_ERROR
from chattergauge.functions.tags import platform_or_other
from chattergauge.functions.text import lower_case
from chattergauge.functions.times import utc_day, utc_hour
from chattergauge.sources.schemas import RECORD_KEY

ESTIMATED_PERCENTILES = (50, 90, 99)

# The rank error of an estimate is at most the number of calls divided by this value.
PERCENTILE_ACCURACY = 2000


def compute_hourly_health(responses: DataFrame) -> DataFrame:
    """Compute call counts, failures and exact nearest-rank latency percentiles per UTC hour.

    Percentiles are derived from a histogram with 1 ms buckets to avoid sorting individual calls.
    """
    count_cols = ("calls", "http_errors", "bad_bodies")
    histogram = responses.groupBy(
        utc_hour("called_at").alias("hour_start"), "latency_ms"
    ).agg(
        count("*").alias("calls"),
        count_if(col("outcome") == HTTP_ERROR).alias("http_errors"),
        count_if(col("outcome") == BAD_BODY).alias("bad_bodies"),
        count("latency_ms").alias("timed"),
    )
    hour_window = Window.partitionBy("hour_start")
    rank_cols = {
        "reached": F.sum("timed").over(hour_window.orderBy("latency_ms")),
        "all_timed": F.sum("timed").over(hour_window),
    }

    def percentile(percent: int) -> Column:
        meets_rank = col("reached") * 100 >= col("all_timed") * percent
        return F.min(when(meets_rank, col("latency_ms"))).alias(f"p{percent}_ms")

    return (
        histogram.withColumns(rank_cols)
        .groupBy("hour_start")
        .agg(
            *(F.sum(name).alias(name) for name in count_cols),
            ((F.sum("http_errors") + F.sum("bad_bodies")) / F.sum("calls")).alias(
                "failure_rate"
            ),
            percentile(50),
            percentile(95),
            F.max("latency_ms").alias("max_ms"),
        )
    )


def estimate_daily_latency(responses: DataFrame) -> DataFrame:
    """Estimate median and tail latency per UTC day and outcome using mergeable sketches."""
    quantiles = [percent / 100 for percent in ESTIMATED_PERCENTILES]
    estimates = percentile_approx("latency_ms", quantiles, PERCENTILE_ACCURACY)
    return (
        responses.filter(col("latency_ms").isNotNull())
        .groupBy(utc_day("called_at").alias("day"), "outcome")
        .agg(
            count("*").alias("calls"),
            *(
                estimates[i].alias(f"p{p}_ms")
                for i, p in enumerate(ESTIMATED_PERCENTILES)
            ),
        )
    )


def compute_label_agreement(
    scored_messages: DataFrame, remote_scores: DataFrame
) -> DataFrame:
    """Compute the distribution of local lexicon labels per platform and remote label."""
    lexicon_labels = scored_messages.select(
        *RECORD_KEY,
        platform_or_other().alias("platform"),
        col("sentiment_label").alias("lexicon_label"),
    )
    remote_label_window = Window.partitionBy("platform", "remote_label")
    return (
        remote_scores.withColumn("remote_label", lower_case("sentiment_label"))
        .join(lexicon_labels, list(RECORD_KEY))
        .groupBy("platform", "remote_label", "lexicon_label")
        .agg(
            count("*").alias("records"),
            (count("*") / F.sum(count("*")).over(remote_label_window)).alias("share"),
            avg("sentiment_score").alias("mean_remote_score"),
        )
    )
