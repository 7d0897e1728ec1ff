"""Join the message stream with the scorer reply stream.

A stream-stream outer join needs a watermark, which drops late rows and withholds the latest ones.
Instead, both sides are stored in a table sorted by time. Each batch is joined with events in the
surrounding time range, and a record is reported as unanswered until a reply arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when
from pyspark.sql.streaming import StreamingQuery

from chattergauge.functions.times import MINUTE, millis_between, add_seconds
from chattergauge.operators.groups import salted_join
from chattergauge.operators.scorer_log import SENTIMENT_COLUMNS, is_ok, parse_replies
from chattergauge.session import run_concurrently
from chattergauge.sinks.merge_table import MergeTable
from chattergauge.sources.history import compute_time_spans, within
from chattergauge.sources.schemas import MESSAGE_LOG, RECORD_KEY
from chattergauge.sources.tables import Table
from chattergauge.storage import persisted
from chattergauge.streaming.runner import StreamRun

DEADLINE_SECONDS = 10 * MINUTE

_REPLY_COLUMNS = {
    "call_id": "bigint",
    "sentiment_label": "string",
    "sentiment_score": "double",
}

# Each row is either a sent record (null `call_id`) or a successful reply to one.
EVENTS = Table(
    "events",
    {**MESSAGE_LOG.key_columns, "at": "timestamp", **_REPLY_COLUMNS},
    (*RECORD_KEY, "call_id"),
)
PAIRS = Table(
    "pairs",
    {
        **MESSAGE_LOG.key_columns,
        "sent_at": "timestamp",
        "called_at": "timestamp",
        **_REPLY_COLUMNS,
    },
    RECORD_KEY,
)


def _select_earliest_replies(pairs: DataFrame) -> DataFrame:
    reply = when(col("call_id").isNotNull(), struct("called_at", *_REPLY_COLUMNS))
    earliest = pairs.groupBy(*RECORD_KEY, "sent_at").agg(F.min(reply).alias("answer"))
    return earliest.select("*", "answer.*")


def _filter_sent_events(events: DataFrame) -> DataFrame:
    return events.filter(col("call_id").isNull()).select(
        *RECORD_KEY, col("at").alias("sent_at")
    )


def _filter_reply_events(events: DataFrame) -> DataFrame:
    return events.filter(col("call_id").isNotNull()).withColumnRenamed(
        "at", "called_at"
    )


def _join_within_deadline(sent: DataFrame, replies: DataFrame) -> DataFrame:
    """Join records to replies within the deadline, salting to handle skew from heavily retried records."""
    within_deadline = col("called_at").between(
        col("sent_at"), add_seconds("sent_at", DEADLINE_SECONDS)
    )
    return salted_join(replies, sent, RECORD_KEY, ["call_id"]).filter(within_deadline)


class ReplyMatcher:
    """Matches each record to its earliest successful reply within ten minutes, stored under `root`."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._events = MergeTable(
            spark, f"{root}/{EVENTS.name}", EVENTS, DataFrame.distinct
        )
        self._pairs = MergeTable(
            spark, f"{root}/{PAIRS.name}", PAIRS, _select_earliest_replies
        )

    def follow(
        self, records: DataFrame, calls: DataFrame, run: StreamRun
    ) -> StreamingQuery:
        sent = records.select(*RECORD_KEY, col("record_time").alias("at"))
        replies = (
            parse_replies(calls).filter(is_ok()).withColumnRenamed("called_at", "at")
        )
        events = replies.select(*EVENTS.columns).unionByName(
            sent, allowMissingColumns=True
        )
        return run.for_each_batch(events, self._match)

    def _match(self, batch: DataFrame, batch_id: int) -> None:
        with persisted(batch):
            time_filter = within(
                compute_time_spans(batch, "at", DEADLINE_SECONDS), "at"
            )
            history = self._events.read().filter(time_filter)
            updates = (
                _join_within_deadline(
                    _filter_sent_events(batch),
                    _filter_reply_events(batch.union(history)),
                )
                .union(
                    _join_within_deadline(
                        _filter_sent_events(history), _filter_reply_events(batch)
                    )
                )
                .unionByName(_filter_sent_events(batch), allowMissingColumns=True)
            )
            run_concurrently(
                self._spark,
                lambda: self._pairs.merge(updates, batch_id),
                lambda: self._events.merge(batch, batch_id),
            )

    def read(self) -> DataFrame:
        return self._pairs.read().select(
            *RECORD_KEY,
            col("call_id").isNotNull().alias("answered"),
            "call_id",
            *SENTIMENT_COLUMNS,
            millis_between("sent_at", "called_at").alias("wait_ms"),
        )

    def compact(self) -> None:
        self._events.compact()
        self._pairs.compact()
