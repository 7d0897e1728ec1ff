"""Queries that run the corpus operators with production settings on a data folder's tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from chattergauge.llm.decontamination import with_overlaps
from chattergauge.llm.frames import read_table, read_texts, text_or_empty
from chattergauge.llm.katz import fit_katz
from chattergauge.llm.kernels.personal import PATTERN_KINDS
from chattergauge.llm.kernels.tokenizer import TokenizerFile
from chattergauge.llm.main_text import learn_weights, with_main_text
from chattergauge.llm.mixing import cyclic_weights, plan_mix
from chattergauge.llm.near_duplicates import with_components
from chattergauge.llm.quality import learn_quality_rules, with_quality
from chattergauge.llm.repeated_spans import remove_repeated_spans
from chattergauge.llm.sanitising import sanitise
from chattergauge.llm.token_cache import TokenCache
from chattergauge.storage import create_scratch_folder

FOLDS, HELD_OUT_FOLD = 7, 2
SOURCE_WEIGHTS = cyclic_weights(5, 2, 1)
TOKENIZER = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096


def deduplicated_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document after removing passages that occur earlier in the corpus."""
    return remove_repeated_spans(read_texts(spark, sf_dir).select("doc_id", "text"))


def benchmark_overlaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and largest overlap."""
    overlaps = with_overlaps(
        read_texts(spark, sf_dir), read_table(spark, sf_dir, "benchmark")
    )
    return overlaps.select(
        "doc_id",
        "contaminated",
        size("overlaps").cast("long").alias("n_items"),
        coalesce(array_max("overlaps.matched_words"), lit(0)).alias("matched_words"),
        array_join(col("overlaps.item_id").cast("array<string>"), ",").alias(
            "item_ids"
        ),
    )


def quality_filter_results(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the fixed and learned rules."""
    docs = read_texts(spark, sf_dir)
    rules = learn_quality_rules(docs, read_table(spark, sf_dir, "labels"))
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return with_quality(docs, rules).select(
        "doc_id", *count_cols, "base_failed", "kept", "rejected_by"
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document with a Katz language model trained on six of seven folds."""
    fold = crc32(col("doc_id").cast("string")) % FOLDS
    docs = read_texts(spark, sf_dir).withColumn(
        "held_out", fold.eqNullSafe(HELD_OUT_FOLD)
    )
    scored = fit_katz(docs.filter(~col("held_out"))).score(docs)
    metric_cols = (
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "perplexity",
    )
    return scored.select("doc_id", "held_out", *metric_cols)


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mix the size of the corpus."""
    shares = plan_mix(read_texts(spark, sf_dir), SOURCE_WEIGHTS).shares()
    return shares.select("doc_id", "size", "source_size", "target", "taken", "source")


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to a connected component of exact and near duplicates."""
    components = with_components(read_texts(spark, sf_dir))
    return components.select("doc_id", "n_shingles", "component_id", "component_size")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = read_texts(spark, sf_dir, "pages")
    length = F.length("text").cast("long").alias("n_chars")
    return with_main_text(pages, learn_weights(pages)).select(
        "page_id", "url", "text", length
    )


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's spans of personal data and of terms that reveal it."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(formatted, ",")

    return sanitise(read_texts(spark, sf_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(format_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the bytes and tokens in each document, starting from an empty token cache."""
    n_bytes = octet_length(text_or_empty()).cast("long")
    docs = read_texts(spark, sf_dir).withColumn("n_bytes", n_bytes)
    cache = TokenCache(
        spark, create_scratch_folder(spark, "tokens"), TokenizerFile.load(TOKENIZER)
    )
    over_limit = (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return cache.with_counts(docs).select("doc_id", "n_bytes", "n_tokens", over_limit)
