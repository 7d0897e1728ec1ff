"""Deduplicate repeatedly polled posts, emitting each once per keyword and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, concat_ws
from pyspark.sql.streaming import StreamingQuery

from chattergauge.functions.planning import salt_bucket
from chattergauge.functions.text import digest
from chattergauge.functions.times import DAY, period_number, period_start, utc_day
from chattergauge.operators.messages import with_body_digest
from chattergauge.session import temporary_settings
from chattergauge.sinks.day_table import DayPartitionedTable, rebalance_by_day
from chattergauge.sources.schemas import MESSAGE_LOG, RECORD_KEY
from chattergauge.sources.tables import Table
from chattergauge.streaming.runner import ReplayGuard, StreamRun

DAILY_POSTS = Table(
    "daily_posts",
    {
        "post_key": "binary",
        "keyword": "string",
        "body": "string",
        "day_start": "timestamp",
        **MESSAGE_LOG.key_columns,
    },
    ("post_key",),
)

# To limit skew, each post is deduplicated within this many salt buckets first, then globally.
DEDUP_BUCKETS = 32
SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class PostDeduplicator:
    """Appends deduplicated posts to the table under `root`.

    The 32-byte post keys are held in Spark's on-disk state store, where each batch looks up only
    its own keys. Keys never expire, so late data is neither dropped nor emitted twice.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._table = DayPartitionedTable(spark, root, DAILY_POSTS, "day_start")

    def follow(self, messages: DataFrame, run: StreamRun) -> StreamingQuery:
        day = period_number("event_time", DAY)
        key = digest(
            concat("body_digest", concat_ws(" ", day, "keyword").cast("binary"))
        )
        columns = {"post_key": key, "day_start": period_start(day, DAY)}
        posts = (
            with_body_digest(messages).withColumns(columns).select(*DAILY_POSTS.columns)
        )
        salted = posts.withColumn(
            "bucket", salt_bucket(*RECORD_KEY, buckets=DEDUP_BUCKETS)
        )
        deduplicated = salted.dropDuplicates(["post_key", "bucket"]).dropDuplicates(
            ["post_key"]
        )
        guard = ReplayGuard()

        def write_batch(batch: DataFrame, batch_id: int) -> None:
            append = (
                self._table.append
                if guard.is_new(batch_id)
                else self._table.append_missing
            )
            append(rebalance_by_day(batch, self._table.time))

        # Every batch commits every state partition, so cap the partition count at the core count.
        spark = messages.sparkSession
        num_partitions = min(
            int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING)),
            spark.sparkContext.defaultParallelism,
        )
        with temporary_settings(
            spark,
            {**ROCKSDB_STATE_SETTINGS, SHUFFLE_PARTITIONS_SETTING: str(num_partitions)},
        ):
            return run.for_each_batch(deduplicated, write_batch)

    def read(self) -> DataFrame:
        day = utc_day("day_start").alias("day")
        return self._table.read().select("keyword", day, "body", *RECORD_KEY)
