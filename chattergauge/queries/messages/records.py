"""Queries over the message topic's records before enrichment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from chattergauge.functions.text import tokens
from chattergauge.operators.messages import deduplicate_mentions, decode_records
from chattergauge.operators.word_lists import WordList, normalize_stop_words
from chattergauge.queries.inputs import Inputs
from chattergauge.reports.feeds import compute_keyword_relevance
from chattergauge.reports.offsets import audit_offsets
from chattergauge.sinks.text_archive import append_to_archive, read_archive
from chattergauge.sources.history import split_into_loads
from chattergauge.sources.schemas import MESSAGE_LOG, RECORD_KEY
from chattergauge.storage import create_scratch_folder
from chattergauge.streaming.repolls import PostDeduplicator
from chattergauge.streaming.runner import StreamRun


def message_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each record's keyword and text, and split the source tag from the body."""
    messages = Inputs(spark, data_dir).messages()
    return messages.select(
        *RECORD_KEY, "event_time", "keyword", "text", "platform", "feed", "body"
    )


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's tokens before and after stop word removal."""
    inputs = Inputs(spark, data_dir)
    tokenized = inputs.messages().select(*RECORD_KEY, tokens("text").alias("tokens"))
    stop_words = WordList.load(normalize_stop_words(inputs.stop_words()))
    return stop_words.drop(tokenized.withColumn("terms", col("tokens")), "terms")


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing offsets and out-of-order timestamps for each topic partition."""
    return audit_offsets(Inputs(spark, data_dir).read(MESSAGE_LOG))


def tracked_keyword_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag unmentioned or retired keywords and count the mentions that contain their keyword."""
    inputs = Inputs(spark, data_dir)
    return compute_keyword_relevance(inputs.messages(), inputs.configs())


def repoll_collapse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate mentions caused by repeated polling."""
    return deduplicate_mentions(
        Inputs(spark, data_dir).messages(), ["platform", "body"]
    )


def stream_repoll_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the message stream, keeping one record per post, keyword and day."""
    folder = create_scratch_folder(spark, "repoll-filter")
    deduplicator = PostDeduplicator(spark, f"{folder}/table")
    messages = Inputs(spark, data_dir).message_stream()
    deduplicator.follow(messages, StreamRun(f"{folder}/progress")).awaitTermination()
    return deduplicator.read()


def text_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all messages to a plain-text archive and count the occurrences of each line."""
    folder = create_scratch_folder(spark, "text-archive")
    records = Inputs(spark, data_dir).read(MESSAGE_LOG)
    for batch in split_into_loads(records, "record_time", loads=2):
        append_to_archive(decode_records(batch), folder)
    return read_archive(spark, folder).groupBy("line").agg(count("*").alias("copies"))
