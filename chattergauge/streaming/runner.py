"""Helpers for starting streaming queries and handling batch replays."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from chattergauge.session import temporary_settings

BATCH_INTERVAL_SECONDS = 10

# A streaming query captures the session config at start, so this only needs to be set temporarily.
CACHED_PLAN_AQE_SETTINGS = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint and trigger settings for a streaming query.

    `checkpoint` tracks progress and must stay the same across restarts. A `live` query triggers
    every ten seconds until stopped. Otherwise, the query processes the available data and stops.
    """

    checkpoint: str
    live: bool = False

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        writer = writer.option("checkpointLocation", self.checkpoint)
        if self.live:
            return writer.trigger(
                processingTime=f"{BATCH_INTERVAL_SECONDS} seconds"
            ).start()
        return writer.trigger(availableNow=True).start()

    def for_each_batch(
        self, stream: DataFrame, handler: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Run `handler` on each batch. It must be idempotent, as the last batch is replayed after a crash."""
        with temporary_settings(stream.sparkSession, CACHED_PLAN_AQE_SETTINGS):
            return self.start(stream.writeStream.foreachBatch(handler))


class ReplayGuard:
    """Detects batches that may already be written: the first after startup, or any seen before."""

    def __init__(self):
        self._newest_seen: int | None = None

    def is_new(self, batch_id: int) -> bool:
        prev_max_id, self._newest_seen = self._newest_seen, max(
            batch_id, self._newest_seen or 0
        )
        return prev_max_id is not None and batch_id > prev_max_id
