"""Reports on mention volume, sentiment and audience for each keyword."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chattergauge.operators.messages import deduplicate_mentions
from chattergauge.operators.scorer_log import get_latest_sentiments
from chattergauge.queries.inputs import Inputs
from chattergauge.reports import audience, press, reputation
from chattergauge.storage import create_scratch_folder


def reputation_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each keyword's daily sentiment distribution and rolling seven-day net sentiment."""
    return reputation.compute_daily_trend(Inputs(spark, data_dir).scored_mentions())


def share_of_voice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank keywords by their share of each day's mentions."""
    return reputation.compute_daily_shares(
        deduplicate_mentions(Inputs(spark, data_dir).messages())
    )


def sentiment_topic_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sentiment by keyword, platform and topic, including all subtotals."""
    inputs = Inputs(spark, data_dir)
    mentions = deduplicate_mentions(inputs.messages(), ["platform", "text"])
    scored = inputs.lexicon().score(mentions)
    return reputation.build_dashboard_cube(inputs.topic_model().classify(scored))


def negative_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hourly spikes in a keyword's negative mentions against the previous day's baseline."""
    return reputation.detect_negative_spikes(Inputs(spark, data_dir).scored_mentions())


def most_negative_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three negative posts per keyword and day, by remote scorer confidence."""
    inputs = Inputs(spark, data_dir)
    return reputation.find_most_negative_posts(
        inputs.messages(), get_latest_sentiments(inputs.calls())
    )


def news_comment_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lagged correlation between news volume and comment volume for each keyword."""
    mentions = deduplicate_mentions(Inputs(spark, data_dir).messages(), ["platform"])
    return reputation.compute_comment_lag_correlation(mentions)


def outlet_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each outlet's sentiment on a keyword with the keyword's overall news sentiment."""
    inputs = Inputs(spark, data_dir)
    return press.compute_outlet_sentiment(inputs.articles(), inputs.lexicon())


def story_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster articles into stories across outlets and headlines, with their origin and reach."""
    return press.cluster_stories(Inputs(spark, data_dir).articles())


def video_reception(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each video's comment sentiment, weighted by likes."""
    inputs = Inputs(spark, data_dir)
    return audience.compute_video_sentiment(
        inputs.videos(), inputs.comments(), inputs.lexicon()
    )


def commenter_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct commenters and commented videos for each keyword."""
    return audience.estimate_commenter_reach(Inputs(spark, data_dir).comments())


def distinct_posts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct posts for each keyword from stored daily sketches."""
    table_path = f"{create_scratch_folder(spark, 'post-sketches')}/table"
    audience.build_daily_post_sketches(
        Inputs(spark, data_dir).messages()
    ).write.parquet(table_path)
    return audience.estimate_distinct_posts(
        audience.POST_SKETCHES.read(spark, table_path)
    )
