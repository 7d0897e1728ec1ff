"""Tests for table sinks under repeated, failed and interrupted writes."""

import uuid
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    raise_error,
    timestamp_millis,
    timestamp_seconds,
    xxhash64,
)

from chattergauge.sinks import merge_table
from chattergauge.sinks.compaction import compact_days, get_file_stats_by_day
from chattergauge.sinks.day_table import DayPartitionedTable
from chattergauge.sinks.merge_table import MergeTable
from chattergauge.sinks.topic import as_kafka_rows, to_records
from chattergauge.sources.history import compute_time_spans
from chattergauge.sources.kafka import as_message_log
from chattergauge.sources.schemas import MESSAGE_LOG
from chattergauge.sources.tables import Table
from chattergauge.storage import (
    Folder,
    replacing_entries,
    create_scratch_folder,
    shared_root,
)
from tests.faults import fail_after

EVENTS = Table("events", {"id": "bigint", "at": "timestamp"}, ("id",))
COUNTS = Table("counts", {"id": "bigint", "n": "bigint"}, ("id",))


def make_daily_events(spark, start, end):
    return spark.range(start, end).withColumn(
        "at", timestamp_seconds(col("id") * 86400)
    )


def ids(df):
    return sorted(row.id for row in df.collect())


def make_counts_table(spark, root):
    return MergeTable(
        spark, str(root), COUNTS, lambda df: df.groupBy("id").agg(F.sum("n").alias("n"))
    )


def make_unit_counts(spark, num_keys):
    return spark.range(num_keys).withColumn("n", lit(1).cast("bigint"))


def test_day_table_deduplicates_by_key(spark, tmp_path):
    table = DayPartitionedTable(spark, str(tmp_path / "events"), EVENTS, "at")
    assert ids(table.read()) == []
    table.append_new(
        make_daily_events(spark, 0, 3).union(make_daily_events(spark, 1, 2))
    )
    table.append_new(make_daily_events(spark, 2, 4))
    table.append_missing(make_daily_events(spark, 0, 5))
    assert ids(table.read()) == [0, 1, 2, 3, 4]

    second_day_df = table.read_during(
        compute_time_spans(make_daily_events(spark, 1, 2), "at")
    )
    assert ids(second_day_df) == [1]
    assert len(second_day_df.inputFiles()) == 1


def test_day_table_ignores_uncommitted_files(spark, tmp_path):
    uncommitted_dir = (
        tmp_path / "_temporary/0/task_202501010000_0001_m_000000/day=1970-01-01"
    )
    make_daily_events(spark, 0, 1).write.parquet(str(uncommitted_dir))
    table = DayPartitionedTable(spark, str(tmp_path), EVENTS, "at")
    table.append_new(make_daily_events(spark, 0, 2))
    assert ids(table.read()) == [0, 1]


def test_late_row_does_not_extend_read_to_intervening_hours(spark, tmp_path):
    events_df = spark.range(600).withColumn("at", timestamp_seconds(col("id") * 60))
    table = DayPartitionedTable(spark, str(tmp_path), EVENTS, "at")
    table.append(events_df)
    spans = compute_time_spans(
        events_df.filter("id IN (5, 590, 591)"), "at", margin_seconds=60
    )
    assert ids(table.read_during(spans)) == [4, 5, 6, 589, 590, 591, 592]
    sparse_spans = compute_time_spans(events_df.filter("id % 5 = 0"), "at")
    assert (
        set(range(0, 600, 5))
        <= set(ids(table.read_during(sparse_spans)))
        < set(range(600))
    )


@pytest.mark.parametrize(
    "moves", [0, 2, 3], ids=["before commit", "within a day", "between days"]
)
def test_compaction_recovers_from_failed_move(spark, tmp_path, monkeypatch, moves):
    table = DayPartitionedTable(spark, str(tmp_path), EVENTS, "at")
    for num_days in (3, 2):
        table.append(make_daily_events(spark, 0, num_days))
    untouched_files = set(tmp_path.glob("day=1970-01-03/*"))
    expected_ids = ids(table.read())
    with monkeypatch.context() as patched, pytest.raises(
        OSError, match="planned crash"
    ):
        patched.setattr(Folder, "move_to", fail_after(moves, Folder.move_to))
        compact_days(spark, table.root)
    assert ids(table.read()) == expected_ids

    table.append_missing(make_daily_events(spark, 0, 2))
    compact_days(spark, table.root)
    assert ids(table.read()) == expected_ids
    assert [
        stats.files for stats in get_file_stats_by_day(spark, table.root).values()
    ] == [1, 1, 1]
    assert set(tmp_path.glob("day=1970-01-03/*")) == untouched_files


def test_compaction_writes_at_most_one_day_per_task(spark, tmp_path):
    table = DayPartitionedTable(spark, str(tmp_path), EVENTS, "at")
    for _ in range(2):
        table.append(make_daily_events(spark, 0, 12))
    compact_days(spark, table.root)
    # File names identify the job and task, so distinct names imply distinct writer tasks.
    file_names = [file.name for file in tmp_path.glob("day=*/*.parquet")]
    assert len(file_names) == len(set(file_names)) == 12
    assert ids(table.read()) == sorted([*range(12)] * 2)


@pytest.mark.parametrize(("large_files", "tiny_files"), [(7, 0), (12, 80)])
def test_compaction_limits_file_size_to_target_within_tolerance(
    spark, tmp_path, large_files, tiny_files
):
    def append_files(num_files, rows_per_file):
        df = spark.range(0, num_files * rows_per_file, numPartitions=max(num_files, 1))
        table.append(
            df.withColumns({"at": timestamp_millis("id"), "id": xxhash64("id")})
        )

    table = DayPartitionedTable(spark, str(tmp_path), EVENTS, "at")
    append_files(large_files, 5000)
    target_size = 4 * max(
        file.stat().st_size for file in tmp_path.glob("day=*/*.parquet")
    )
    append_files(tiny_files, 1)
    expected_ids = ids(table.read())
    compact_days(spark, table.root, target_size)
    assert (
        max(file.stat().st_size for file in tmp_path.glob("day=*/*.parquet"))
        < 1.3 * target_size
    )
    assert ids(table.read()) == expected_ids


def test_compaction_rewrites_partition_once_even_if_it_shrinks(spark, tmp_path):
    table = DayPartitionedTable(spark, str(tmp_path), EVENTS, "at")
    df = spark.range(0, 8000, numPartitions=8)
    table.append(df.withColumns({"at": timestamp_millis("id"), "id": xxhash64("id")}))
    (before,) = get_file_stats_by_day(spark, table.root).values()
    compact_days(spark, table.root, before.stored_bytes)
    (after,) = get_file_stats_by_day(spark, table.root).values()
    assert after.files == 2 and after.stored_bytes < before.stored_bytes
    assert len(list(tmp_path.glob("_replaced/*"))) == 1


def test_merge_skips_sealed_parts_and_allows_concurrent_compaction(
    spark, tmp_path, monkeypatch
):
    def list_parts():
        return sorted(
            {Path(file).parent.name[:9] for file in table.read().inputFiles()}
        )

    monkeypatch.setattr(merge_table, "SEALED_LOADS", 2)
    table = make_counts_table(spark, tmp_path)
    for _ in range(5):
        table.merge(make_unit_counts(spark, 1))
    assert list_parts() == ["loads-0-1", "loads-2-3", "loads-4-4"]
    make_counts_table(spark, tmp_path).compact()
    table.merge(make_unit_counts(spark, 1))
    assert list_parts() == ["loads-0-3", "loads-4-5"]
    assert table.read().collect() == [(0, 6)]


def test_merge_is_idempotent_per_load_and_consolidates_parts(spark, tmp_path):
    for load_id in (0, 1, 1, 2, 3, 4, 4, 5, 6):
        make_counts_table(spark, tmp_path).merge(
            make_unit_counts(spark, load_id + 1), load_id
        )
    counts_df = make_counts_table(spark, tmp_path).read()
    assert sorted(counts_df.collect()) == [(key, 7 - key) for key in range(7)]
    assert len({Path(file).parent for file in counts_df.inputFiles()}) == 3
    with pytest.raises(ValueError, match="another checkpoint"):
        make_counts_table(spark, tmp_path).merge(make_unit_counts(spark, 1), load=0)


def test_failed_load_leaves_merge_table_unchanged(spark, tmp_path):
    table = make_counts_table(spark, tmp_path)
    table.merge(make_unit_counts(spark, 2))
    with pytest.raises(SparkRuntimeException, match="broken load"):
        table.merge(
            spark.range(2).withColumn("n", raise_error("broken load").cast("bigint"))
        )
    assert sorted(make_counts_table(spark, tmp_path).read().collect()) == [
        (0, 1),
        (1, 1),
    ]
    table.merge(make_unit_counts(spark, 1))
    assert sorted(table.read().collect()) == [(0, 2), (1, 1)]


def test_merge_table_deletes_only_superseded_parts_it_wrote(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(merge_table, "RETAINED_LOADS", 0)
    make_counts_table(spark, tmp_path).merge(make_unit_counts(spark, 1))
    table = make_counts_table(spark, tmp_path)
    for _ in range(3):
        table.merge(make_unit_counts(spark, 1))
    parts = sorted(part.name.rpartition("-")[0] for part in tmp_path.iterdir())
    assert parts == ["loads-0-0", "loads-0-3"]
    assert table.read().collect() == [(0, 4)]


def test_replacing_entries_commits_only_on_success_and_keeps_backup(spark, tmp_path):
    for name in ("model", "other"):
        (tmp_path / name).write_text("old")
    with pytest.raises(OSError), replacing_entries(spark, str(tmp_path)) as staging_dir:
        Path(staging_dir, "model").write_text("half written")
        raise OSError("disk full")
    assert (tmp_path / "model").read_text() == "old"

    with replacing_entries(spark, str(tmp_path)) as staging_dir:
        Path(staging_dir, "model").write_text("new")
    assert [(tmp_path / name).read_text() for name in ("model", "other")] == [
        "new",
        "old",
    ]
    assert [backup.read_text() for backup in tmp_path.glob("_replaced/*/model")] == [
        "old"
    ]


def test_scratch_folders_are_unique_and_on_shared_storage(spark):
    first = create_scratch_folder(spark, "job")
    second = create_scratch_folder(spark, "job")
    assert first != second
    assert first.startswith(shared_root(spark))
    assert spark.conf.get("spark.checkpoint.dir", "") in first


def test_kafka_round_trip_preserves_key_and_value(spark):
    posts_df = spark.createDataFrame(
        [("Café", 7, 1)], "keyword string, response int, place int"
    )
    sent_at = lit(datetime(2025, 3, 1, tzinfo=UTC))
    records_df = to_records(
        posts_df, "NEWS", ("response", "place"), lit("[NEWS a] 😀"), sent_at
    )
    produced_df = as_kafka_rows(records_df)
    origin_headers = {"origin": b"NEWS", "origin_id": b"7", "item_id": b"1"}
    assert dict(produced_df.first().headers) == origin_headers | {
        "record_time": b"1740787200000000"
    }

    broker_metadata = {"partition": lit(3), "offset": lit(2**40), "timestamp": sent_at}
    consumed_df = as_message_log(produced_df.withColumns(broker_metadata))
    assert dict(consumed_df.dtypes) == MESSAGE_LOG.columns | {"relayed_from": "string"}
    assert consumed_df.first()[:5] == (
        3,
        2**40,
        "social-text",
        "Café".encode(),
        "[NEWS a] 😀".encode(),
    )
