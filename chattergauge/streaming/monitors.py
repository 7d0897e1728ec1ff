"""Dashboard tables updated incrementally from a stream of decoded messages.

State grows with the number of keywords, terms and hours, not with message volume, and each task
pre-aggregates its rows before the shuffle. Late messages are always counted.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, explode, lit
from pyspark.sql.streaming import StreamingQuery

from chattergauge.functions.sentiment import (
    LABELS,
    NEGATIVE,
    POSITIVE,
    label_counts,
    net_sentiment,
)
from chattergauge.functions.times import MINUTE, period_number, add_seconds, utc_hour
from chattergauge.models.scorers import SentimentScorer
from chattergauge.models.term_weights import KEYWORDS, TermWeights
from chattergauge.operators.groups import latest_per_group, top_per_group
from chattergauge.operators.messages import RECORD_ORDER
from chattergauge.sinks.merge_table import MergeTable
from chattergauge.sources.history import compute_time_spans, within
from chattergauge.sources.schemas import MESSAGE_LOG
from chattergauge.sources.tables import Table
from chattergauge.storage import persisted
from chattergauge.streaming.runner import StreamRun

WINDOW_LENGTH = "1 hour"
WINDOW_SLIDE = "15 minutes"
TOP_KEYWORDS_PER_HOUR = 5
BURST_GAP_SECONDS = 5 * MINUTE
MIN_BURST_RECORDS = 5


class SentimentMonitor(ABC):
    """Base class for running aggregates over scored messages with a non-null keyword.

    Each batch is scored as a static DataFrame, so any scorer and lexicon size is supported. Its
    aggregates are then merged into the table exactly once, even if the batch is replayed.
    """

    LAYOUT: Table

    def __init__(self, spark: SparkSession, root: str):
        self._table = MergeTable(spark, root, self.LAYOUT, self._add_up)

    @abstractmethod
    def _totals(self, scored: DataFrame) -> DataFrame:
        """Aggregate one scored batch into rows with the `LAYOUT` columns."""

    @abstractmethod
    def _add_up(self, totals: DataFrame) -> DataFrame:
        """Merge partial aggregates that have the `LAYOUT` columns."""

    def follow(
        self, messages: DataFrame, scorer: SentimentScorer, run: StreamRun
    ) -> StreamingQuery:
        def merge_batch(batch: DataFrame, batch_id: int) -> None:
            self._table.merge(self._totals(scorer.score(batch)), batch_id)

        keyed = messages.filter(col("keyword").isNotNull())
        return run.for_each_batch(
            keyed.select("keyword", *RECORD_ORDER, "text"), merge_batch
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def compact(self) -> None:
        self._table.compact()


def _sums(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


class KeywordScoreboard(SentimentMonitor):
    """One row per keyword, with running sentiment totals and its latest message."""

    COUNTS = ("records", POSITIVE, NEGATIVE)
    LATEST = ("text", "sentiment_label")
    LAYOUT = Table(
        "scoreboard",
        {
            "keyword": "string",
            **dict.fromkeys(COUNTS, "bigint"),
            "event_time": "timestamp",
            **MESSAGE_LOG.key_columns,
            **dict.fromkeys(LATEST, "string"),
        },
        ("keyword",),
    )

    def _totals(self, scored: DataFrame) -> DataFrame:
        counts = [count("*").alias("records"), *label_counts(POSITIVE, NEGATIVE)]
        return latest_per_group(scored, ["keyword"], RECORD_ORDER, self.LATEST, counts)

    def _add_up(self, totals: DataFrame) -> DataFrame:
        return latest_per_group(
            totals, ["keyword"], RECORD_ORDER, self.LATEST, _sums(*self.COUNTS)
        )

    def read(self) -> DataFrame:
        renames = {
            "event_time": "last_time",
            "text": "last_text",
            "sentiment_label": "last_label",
        }
        return super().read().drop(*MESSAGE_LOG.key).withColumnsRenamed(renames)


class SentimentWindows(SentimentMonitor):
    """Sentiment counts per keyword over one-hour windows that slide every 15 minutes."""

    LAYOUT = Table(
        "sentiment_windows",
        {
            "keyword": "string",
            "window_start": "timestamp",
            **dict.fromkeys(("records", *LABELS), "bigint"),
        },
        ("keyword", "window_start"),
    )

    def _totals(self, scored: DataFrame) -> DataFrame:
        return (
            scored.groupBy(
                "keyword", F.window("event_time", WINDOW_LENGTH, WINDOW_SLIDE)
            )
            .agg(count("*").alias("records"), *label_counts(*LABELS))
            .withColumn("window_start", col("window.start"))
        )

    def _add_up(self, totals: DataFrame) -> DataFrame:
        return totals.groupBy(*self.LAYOUT.key).agg(*_sums("records", *LABELS))

    def read(self) -> DataFrame:
        return super().read().withColumn("net_sentiment", net_sentiment("records"))


class TrendingKeywords:
    """Hourly ranking of the most frequently extracted keywords.

    Counts per term and hour are too large for Spark's state store, so they are stored in a table.
    Counts only increase, so each batch re-ranks just the previous top terms and those it updated.
    """

    VOTES = Table(
        "votes",
        {"hour_start": "timestamp", "term": "string", "votes": "bigint"},
        ("hour_start", "term"),
    )
    CHART = Table(
        "chart",
        {
            "hour_start": "timestamp",
            "term_rank": "int",
            "term": "string",
            "votes": "bigint",
        },
        VOTES.key,
    )

    def __init__(self, spark: SparkSession, root: str):
        self._votes = MergeTable(
            spark, f"{root}/{self.VOTES.name}", self.VOTES, self._add_up
        )
        self._chart = MergeTable(
            spark, f"{root}/{self.CHART.name}", self.CHART, self._best
        )

    def _add_up(self, term_counts: DataFrame) -> DataFrame:
        return term_counts.groupBy(*self.VOTES.key).agg(F.sum("votes").alias("votes"))

    def _best(self, candidates: DataFrame) -> DataFrame:
        totals = candidates.groupBy(*self.VOTES.key).agg(F.max("votes").alias("votes"))
        order = [desc("votes"), "term"]
        return top_per_group(
            totals, ["hour_start"], order, TOP_KEYWORDS_PER_HOUR, "term_rank"
        )

    def follow(
        self, messages: DataFrame, weights: TermWeights, run: StreamRun
    ) -> StreamingQuery:
        """Start a query that counts and ranks the keywords `weights` extracts from messages."""

        def merge_batch(batch: DataFrame, batch_id: int) -> None:
            occurrences = weights.apply(batch, [KEYWORDS]).select(
                utc_hour("event_time").alias("hour_start"),
                explode("keywords").alias("term"),
                lit(1).alias("votes"),
            )
            with persisted(self._add_up(occurrences)) as updates:
                self._votes.merge(updates, batch_id)
                time_filter = within(
                    compute_time_spans(updates, "hour_start"), "hour_start"
                )
                totals = self._votes.read(
                    lambda df: df.filter(time_filter).join(
                        updates, list(self.VOTES.key), "semi"
                    )
                )
                self._chart.merge(totals.withColumn("term_rank", lit(None)), batch_id)

        return run.for_each_batch(messages.select("event_time", "text"), merge_batch)

    def read(self) -> DataFrame:
        return self._chart.read()

    def compact(self) -> None:
        self._votes.compact()
        self._chart.compact()


class MentionBursts(SentimentMonitor):
    """Sessionizes each keyword's messages using a five-minute inactivity gap.

    Spark's session windows cannot emit updates for open sessions, and they sort all of a keyword's
    rows in one task. Instead, each batch is pre-aggregated to one span per five-minute bucket,
    whose records always share a session. Spans no further apart than the gap are then merged.
    """

    LAYOUT = Table(
        "bursts",
        {
            "keyword": "string",
            "started_at": "timestamp",
            "ended_at": "timestamp",
            "records": "bigint",
            NEGATIVE: "bigint",
        },
        ("keyword", "started_at"),
    )

    def _totals(self, scored: DataFrame) -> DataFrame:
        return scored.groupBy(
            "keyword", period_number("event_time", BURST_GAP_SECONDS)
        ).agg(
            F.min("event_time").alias("started_at"),
            F.max("event_time").alias("ended_at"),
            count("*").alias("records"),
            *label_counts(NEGATIVE),
        )

    def _add_up(self, totals: DataFrame) -> DataFrame:
        window = Window.partitionBy("keyword").orderBy("started_at", "ended_at")
        prev_max_end = F.max("ended_at").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_new_session = col("started_at") > add_seconds(
            prev_max_end, BURST_GAP_SECONDS
        )
        return (
            totals.withColumn("after_gap", is_new_session)
            .withColumn("burst", count_if("after_gap").over(window))
            .groupBy("keyword", "burst")
            .agg(
                F.min("started_at").alias("started_at"),
                F.max("ended_at").alias("ended_at"),
                *_sums("records", NEGATIVE),
            )
        )

    def read(self) -> DataFrame:
        """Return sessions meeting the burst threshold. Others stay stored, as late data may extend them."""
        return super().read().filter(col("records") >= MIN_BURST_RECORDS)
