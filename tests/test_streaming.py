"""Check that streaming matches batch results despite out-of-order data, restarts and replay."""

from contextlib import nullcontext
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import count_distinct, format_string, lit

from chattergauge.cli.main import main
from chattergauge.functions.text import from_utf8
from chattergauge.models.scorers import Lexicon
from chattergauge.models.term_weights import load_term_weights
from chattergauge.operators.messages import decode_records
from chattergauge.operators.responses import COMMENT_PAGE, NEWS_PAGE, VIDEO_PAGE
from chattergauge.operators.word_lists import MAX_INLINE_WORDS, without_stop_words
from chattergauge.queries.inputs import Inputs
from chattergauge.queries.messages.enrichment import micro_batch_progress
from chattergauge.queries.messages.records import stream_repoll_filter
from chattergauge.sinks.quarantine import quarantine_table
from chattergauge.sinks.topic import response_origin, topic_table
from chattergauge.sources import schemas
from chattergauge.streaming import monitors
from chattergauge.streaming.comments import LiveComments
from chattergauge.streaming.fetchers import Fetcher
from chattergauge.streaming.replies import ReplyMatcher
from chattergauge.streaming.repolls import PostDeduplicator
from chattergauge.streaming.runner import StreamRun
from chattergauge.streaming.vocabulary import LiveVocabulary
from tests.comparison import assert_matches_reference, stated_result


class CrashingRun(StreamRun):
    """Stream runner that fails after writing a micro-batch but before the checkpoint commit."""

    def for_each_batch(self, stream_df, process_batch):
        def process_and_crash(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise RuntimeError("planned crash")

        return super().for_each_batch(stream_df, process_and_crash)


@pytest.fixture
def inputs(spark, awkward_dir):
    return Inputs(spark, awkward_dir)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def deliver(spark, inputs, tmp_path):
    """Run a job once for each third of the unordered input, crashing on the second run."""

    def run_with_restarts(start_query, *tables):
        runner_classes = (StreamRun, CrashingRun, StreamRun)
        for run_index, runner_cls in enumerate(runner_classes):
            for table in tables:
                rows = pq.read_table(inputs.path(table))
                chunk = rows.take(
                    list(range(run_index, len(rows), len(runner_classes)))
                )
                (tmp_path / table.name).mkdir(exist_ok=True)
                pq.write_table(chunk, tmp_path / table.name / f"{run_index}.parquet")
            streams = [
                table.stream(spark, str(tmp_path / table.name)) for table in tables
            ]
            expect_crash = pytest.raises(StreamingQueryException, match="planned crash")
            with expect_crash if runner_cls is CrashingRun else nullcontext():
                start_query(
                    *streams, runner_cls(str(tmp_path / "progress"))
                ).awaitTermination()

    return run_with_restarts


def published(spark, topic):
    decoded_columns = [from_utf8("record_key").alias("keyword"), "record_time"]
    text = from_utf8("record_value").alias("text")
    records_df = topic_table(spark, topic).read()
    return records_df.select(
        *response_origin(), "video_id", *decoded_columns, text
    ).drop("platform")


def assert_quarantined(inputs, quarantine, *sources):
    reference = stated_result("response_quarantine", inputs.root).to_pylist()
    actual_df = (
        quarantine_table(inputs.spark, quarantine)
        .read()
        .select("source", "response_id")
    )
    expected = [
        (row["source"], row["response_id"])
        for row in reference
        if row["source"] in sources
    ]
    assert sorted(actual_df.collect()) == sorted(expected)


def test_news_fetcher(spark, inputs, deliver, output):
    topic = f"{output}/topic"
    quarantine = f"{output}/quarantine"
    deliver(
        lambda news_df, runner: Fetcher(spark, topic, quarantine, runner).follow(
            {NEWS_PAGE: news_df}
        ),
        schemas.NEWS_RESPONSES,
    )
    assert_matches_reference(
        published(spark, topic).drop("video_id"), "ingest_news_stream", inputs.root
    )
    assert_quarantined(inputs, quarantine, "news")


def test_comment_fetcher(spark, inputs, deliver, output):
    topic = f"{output}/topic"
    quarantine = f"{output}/quarantine"

    def start_query(videos_df, comments_df, runner):
        streams = {VIDEO_PAGE: videos_df, COMMENT_PAGE: comments_df}
        return Fetcher(spark, topic, quarantine, runner).follow(streams)

    deliver(start_query, schemas.VIDEO_RESPONSES, schemas.COMMENT_RESPONSES)
    assert_matches_reference(
        published(spark, topic), "ingest_comments_stream", inputs.root
    )
    assert_quarantined(inputs, quarantine, "video", "comment")


def test_live_comments(spark, inputs, deliver, output):
    deliver(
        lambda *args: LiveComments(spark, output).follow(*args),
        schemas.COMMENT_RESPONSES,
    )
    assert_matches_reference(
        LiveComments(spark, output).read(), "stream_comment_upsert", inputs.root
    )


def test_live_vocabulary(spark, inputs, deliver, output):
    deliver(
        lambda *args: LiveVocabulary(spark, output).follow(*args), schemas.CORPUS_FILES
    )
    columns = stated_result("stream_vocabulary_refresh", inputs.root).column_names
    vocabulary_df = (
        LiveVocabulary(spark, output).read(inputs.stop_words()).select(*columns)
    )
    assert_matches_reference(vocabulary_df, "stream_vocabulary_refresh", inputs.root)


def test_reply_matcher(spark, inputs, deliver, output):
    tables = (schemas.MESSAGE_LOG, schemas.SCORER_CALLS)
    deliver(lambda *args: ReplyMatcher(spark, output).follow(*args), *tables)
    assert_matches_reference(
        ReplyMatcher(spark, output).read(), "stream_reply_match", inputs.root
    )


@pytest.mark.parametrize(
    ("monitor_type", "statement"),
    [
        (monitors.KeywordScoreboard, "stream_keyword_scoreboard"),
        (monitors.SentimentWindows, "stream_sentiment_windows"),
        (monitors.MentionBursts, "stream_mention_bursts"),
    ],
)
def test_monitor_with_large_lexicon(
    spark, inputs, deliver, output, monitor_type, statement
):
    padding_df = spark.range(MAX_INLINE_WORDS + 1).select(
        format_string("unused%d", "id"), lit(1)
    )
    scorer = Lexicon.load(inputs.read(schemas.SENTIMENT_LEXICON).union(padding_df))

    def start_query(records_df, runner):
        return monitor_type(spark, output).follow(
            decode_records(records_df), scorer, runner
        )

    deliver(start_query, schemas.MESSAGE_LOG)
    assert_matches_reference(monitor_type(spark, output).read(), statement, inputs.root)


@pytest.mark.parametrize("limit", [5, 10**5], ids=["joined", "broadcast"])
def test_trending_keywords(spark, inputs, deliver, output, limit):
    terms_df = without_stop_words(inputs.model_terms(), inputs.stop_words())
    weights = load_term_weights(terms_df, max_terms=limit)

    def start_query(records_df, runner):
        monitor = monitors.TrendingKeywords(spark, output)
        return monitor.follow(decode_records(records_df), weights, runner)

    deliver(start_query, schemas.MESSAGE_LOG)
    result_df = monitors.TrendingKeywords(spark, output).read()
    assert_matches_reference(result_df, "stream_trending_keywords", inputs.root)


def test_repoll_filter_deduplicates_posts_per_day(spark, inputs, deliver, output):
    deliver(
        lambda df, runner: PostDeduplicator(spark, output).follow(
            decode_records(df), runner
        ),
        schemas.MESSAGE_LOG,
    )
    posts_by_offset = {
        (row["record_partition"], row["record_offset"]): (
            keyword,
            row["event_time"].date(),
            body,
        )
        for row in stated_result("message_decode", inputs.root).to_pylist()
        if (keyword := row["keyword"]) is not None and (body := row["body"]) is not None
    }
    for result_df in (
        PostDeduplicator(spark, output).read(),
        stream_repoll_filter(spark, inputs.root),
    ):
        deduplicated_rows = result_df.collect()
        assert sorted(row[:3] for row in deduplicated_rows) == sorted(
            set(posts_by_offset.values())
        )
        assert all(posts_by_offset[row[3:]] == row[:3] for row in deduplicated_rows)


def test_batch_log_accounts_for_every_record(spark, inputs):
    partition_counts_df = (
        inputs.read(schemas.MESSAGE_LOG).groupBy("record_partition").count()
    )
    backlog = dict(partition_counts_df.collect())
    progress_df = micro_batch_progress(spark, inputs.root)
    assert progress_df.select(count_distinct("batch_id")).first()[0] > 1
    for row in sorted(progress_df.collect(), key=lambda row: row.batch_id):
        backlog[row.record_partition] -= row.records
        assert row.backlog == backlog[row.record_partition]
        assert row.records <= min(
            row.last_offset - row.first_offset + 1, row.batch_records
        )
        assert row.duration_ms > 0
    assert set(backlog.values()) == {0}


def test_late_message_is_counted_in_its_event_time_windows(
    spark, inputs, output, tmp_path
):
    source = str(tmp_path / "source")
    scorer_args = ["--lexicon", inputs.path(schemas.SENTIMENT_LEXICON)]
    for offset, day in enumerate((1, 9, 1)):
        record = (0, offset, "topic", b"Acme", b"splendid", datetime(2025, 3, day))
        batch_df = spark.createDataFrame([record], schemas.MESSAGE_LOG.schema)
        batch_df.write.parquet(source, mode="append")
        main(["windows", source, output, str(tmp_path / "progress"), *scorer_args])
    windows_df = monitors.SentimentWindows(spark, output).read().orderBy("window_start")
    assert (
        windows_df.select("records", "positive").collect()
        == [(2, 2)] * 4 + [(1, 1)] * 4
    )
