"""Repair stored sentiments that defaulted to neutral because the scorer call failed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from chattergauge.functions.sentiment import NEUTRAL, UNSCORED
from chattergauge.operators.groups import earliest_per_group, salted_join
from chattergauge.operators.scorer_log import CALL_ORDER, is_ok
from chattergauge.session import run_concurrently
from chattergauge.sinks.day_table import DayPartitionedTable
from chattergauge.sinks.merge_table import MergeTable
from chattergauge.sources.schemas import MESSAGE_LOG, RECORD_KEY
from chattergauge.sources.tables import Table
from chattergauge.storage import materialize

_REPLY_COLUMNS = {
    "outcome": "string",
    "sentiment_label": "string",
    "sentiment_score": "double",
}
_CALL_COLUMNS = {
    **MESSAGE_LOG.key_columns,
    "called_at": "timestamp",
    "call_id": "bigint",
    **_REPLY_COLUMNS,
}
_UNSCORED_DEFAULTS = {
    "outcome": UNSCORED,
    "sentiment_label": NEUTRAL,
    "sentiment_score": 0.0,
}

# Each row holds the call that supplied a record's sentiment and its first call. Both may be null.
SENTIMENTS = Table(
    "verdicts",
    {**_CALL_COLUMNS, "first_call": "struct<called_at:timestamp,call_id:bigint>"},
    RECORD_KEY,
)
ORPHAN_CALLS = Table("orphan_calls", _CALL_COLUMNS, ("call_id",))


def _select_best_calls(verdicts: DataFrame) -> DataFrame:
    """Select each record's earliest successful call, or its first call if none succeeded."""
    call = struct((~is_ok()).alias("failed"), *CALL_ORDER, *_REPLY_COLUMNS)
    best_call = F.min(when(col("call_id").isNotNull(), call)).alias("best")
    first_call = F.min("first_call").alias("first_call")
    return (
        verdicts.groupBy(*RECORD_KEY).agg(best_call, first_call).select("*", "best.*")
    )


def _to_sentiment_rows(replies: DataFrame) -> DataFrame:
    return replies.withColumn("first_call", struct(*CALL_ORDER))


class SentimentStore:
    """A table of one sentiment per record under `root`, plus a table of calls with no matching record.

    The sentiment table is independent of how records and calls are batched and of batch order.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._verdicts = MergeTable(
            spark, f"{root}/{SENTIMENTS.name}", SENTIMENTS, _select_best_calls
        )
        self.orphans = DayPartitionedTable(
            spark, f"{root}/{ORPHAN_CALLS.name}", ORPHAN_CALLS, "called_at"
        )

    def store_first_verdicts(self, records: DataFrame, replies: DataFrame) -> None:
        """Upsert the result of each record's first call, as the live job would have stored it."""
        first_calls = _to_sentiment_rows(
            earliest_per_group(replies, RECORD_KEY, CALL_ORDER, list(_REPLY_COLUMNS))
        )
        self._verdicts.merge(records.join(first_calls, list(RECORD_KEY), "left"))

    def repair(self, replies: DataFrame) -> None:
        """Update each failed or unscored record with its earliest successful reply, if any."""
        existing_keys = self._verdicts.read().select(*RECORD_KEY)
        updates = _select_best_calls(_to_sentiment_rows(replies)).join(
            existing_keys, list(RECORD_KEY)
        )
        orphans = salted_join(replies, existing_keys, RECORD_KEY, ["call_id"], "anti")
        run_concurrently(
            self._spark,
            lambda: self._verdicts.merge(updates),
            lambda: self.orphans.append_new(orphans),
        )

    def update(self, records: DataFrame, replies: DataFrame) -> None:
        """Merge a batch of records and replies, including earlier orphan calls for those records."""
        keys = records.select(*RECORD_KEY)
        matched_orphans = salted_join(
            self.orphans.read(), keys, RECORD_KEY, ["call_id"], "semi"
        )
        replies = materialize(
            replies.select(*_CALL_COLUMNS).unionByName(matched_orphans)
        )
        self.store_first_verdicts(records, replies)
        self.repair(replies)

    def read(self) -> DataFrame:
        """Return each record's sentiment, flagged as `repaired` if it is not from the first call."""
        is_repaired = ~col("call_id").eqNullSafe(col("first_call.call_id"))
        sentiments = self._verdicts.read().fillna(_UNSCORED_DEFAULTS)
        return sentiments.select(
            *RECORD_KEY, "call_id", *_REPLY_COLUMNS, is_repaired.alias("repaired")
        )
