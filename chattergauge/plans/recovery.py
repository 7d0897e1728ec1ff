"""Recover from a remote scorer outage: retry failed calls from the log, then repair the results.

Both steps process the day partitions that contain failed results and are safe to rerun or interrupt.
Like any other writer to these two tables, they must not run while a batch is being appended.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, struct, unhex, when

from chattergauge.functions.planning import force_shuffle_join
from chattergauge.functions.sentiment import FAILED, OK, request_snippet
from chattergauge.functions.text import digest
from chattergauge.functions.times import utc_day
from chattergauge.models.enrichment import Enricher
from chattergauge.operators.groups import salted_join
from chattergauge.operators.scorer_log import (
    CALL_ORDER,
    SENTIMENT_COLUMNS,
    is_ok,
    parse_replies,
)
from chattergauge.sinks.call_log import calls_behind
from chattergauge.sinks.day_table import DayPartitionedTable, rebalance_by_day
from chattergauge.sources.tables import repartition_across_cores
from chattergauge.storage import materialize


def _has_failed() -> Column:
    return col("sentiment_status") == FAILED


def _binary_id() -> Column:
    """Decode the hex `id` to binary, which halves its shuffle size and preserves sort order."""
    return unhex("id").alias("short_id")


def _collect_days(results: DataFrame) -> list[date]:
    return [
        day for (day,) in results.select(utc_day("event_time")).distinct().collect()
    ]


@dataclass(frozen=True)
class Recovery:
    """Recovery steps for the `results` and `call_log` tables written by processing with `enricher`."""

    enricher: Enricher
    results: DayPartitionedTable
    call_log: DayPartitionedTable

    def _snippet_key(self) -> Column:
        return digest(request_snippet(self.enricher.analysed_text())).alias(
            "snippet_key"
        )

    def _requests(self, days: list[date]) -> DataFrame:
        """Return the snippet key, last attempt and latest sentiment per record with calls in `days`."""
        sentiment = F.max(when(is_ok(), struct(*CALL_ORDER, *SENTIMENT_COLUMNS))).alias(
            "verdict"
        )
        attempts = (
            parse_replies(self.call_log.read_days(days))
            .groupBy(_binary_id())
            .agg(
                F.max("attempt").alias("attempt"),
                bool_or(is_ok()).alias("ok"),
                sentiment,
            )
        )
        records = self.results.read_days(days).select(
            _binary_id(), "event_time", "sentiment_status", self._snippet_key()
        )
        return records.join(force_shuffle_join(attempts), "short_id")

    def retry(self) -> None:
        """Retry each failed snippet once and log the call, unless it was scored for another record."""
        failed = self.results.read().filter(_has_failed())
        retry_candidate = F.min(when(~col("ok"), struct("attempt", "short_id"))).alias(
            "sender"
        )
        pending = (
            self._requests(_collect_days(failed))
            .groupBy("snippet_key")
            .agg(retry_candidate, bool_or("ok").alias("settled"))
            .filter(~col("settled"))
            .select("sender.*")
        )
        text = self.enricher.analysed_text().alias("text")
        retry_records = failed.select(
            "id", _binary_id(), *self.enricher.source.key, "event_time", text
        )
        retry_records = retry_records.join(
            force_shuffle_join(pending), "short_id"
        ).drop("short_id")
        scored = materialize(
            self.enricher.scorer.score(repartition_across_cores(retry_records, ["id"]))
        )
        calls = calls_behind(scored, col("attempt") + 1)
        self.call_log.append(rebalance_by_day(calls, self.call_log.time))

    def _repairs(self) -> DataFrame:
        """Return failed results whose snippet has a logged sentiment, with the latest as `repair`."""
        days = _collect_days(self.results.read().filter(_has_failed()))
        failed_record = when(_has_failed(), struct("short_id", "event_time")).alias(
            "waiting"
        )
        requests = materialize(
            self._requests(days).select("snippet_key", "verdict", failed_record)
        )
        scored = requests.filter(col("verdict").isNotNull())
        latest_sentiments = scored.groupBy("snippet_key").agg(
            F.max("verdict").alias("repair")
        )
        failed = requests.filter(col("waiting").isNotNull()).select(
            "snippet_key", "waiting.*"
        )
        return materialize(
            salted_join(failed, latest_sentiments, ["snippet_key"], ["short_id"])
        )

    def repair(self) -> None:
        """Update failed results with their snippet's latest logged sentiment. Others are unchanged."""
        repairs = self._repairs()
        if not (days := _collect_days(repairs)):
            return
        status = when(col("repair").isNotNull(), OK).otherwise(col("sentiment_status"))
        columns = {name: coalesce(f"repair.{name}", name) for name in SENTIMENT_COLUMNS}
        existing = self.results.read_days(days)
        repaired = (
            existing.filter(_has_failed())
            .select("*", _binary_id())
            .join(repairs.select("short_id", "repair"), "short_id", "left")
            .withColumns({**columns, "sentiment_status": status})
        )
        self.results.replace_days(
            repaired, kept=existing.filter(~_has_failed().eqNullSafe(True))
        )
