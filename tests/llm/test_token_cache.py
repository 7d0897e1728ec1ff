"""Tests for cached token counts, checked against direct calls to the tokenizer libraries."""

import hashlib

import pytest
from pyspark.sql.functions import trim
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from chattergauge.llm.kernels.tokenizer import TokenizerFile
from chattergauge.llm.queries import TOKENIZER, token_counts
from chattergauge.llm.token_cache import COUNTS, TokenCache
from tests.comparison import run_duckdb_query
from tests.llm.samples import EDGE_CASE_ROWS, collect_and_check_passthrough, documents


@pytest.fixture(scope="module")
def pieces():
    return SentencePieceProcessor(model_proto=TokenizerFile.load(TOKENIZER).content)


@pytest.fixture
def cache(spark, tmp_path):
    return TokenCache(spark, str(tmp_path), TokenizerFile.load(TOKENIZER))


def test_only_distinct_cache_misses_are_encoded_and_stored(spark, cache, pieces):
    cached_entries = [(hashlib.sha256(b"remembered").digest(), -1)]
    spark.createDataFrame(cached_entries, COUNTS.schema).write.parquet(cache.path)
    rows = [
        *EDGE_CASE_ROWS,
        (1, "remembered"),
        *((n, "<s> a  copy </s>") for n in range(2, 9)),
    ]
    for _ in range(2):
        result = collect_and_check_passthrough(
            cache.with_counts(documents(spark, rows))
        )
        assert len(result) == len(rows)
        for row in result:
            expected = -1 if row.doc_id == 1 else len(pieces.encode(row.text or ""))
            assert row.n_tokens == expected
        assert cache.entries().count() == len({text or "" for _, text in rows})


def test_cache_is_keyed_by_tokenizer_and_normalised_text(spark, cache):
    bpe_cache = TokenCache(spark, cache.root, TokenizerFile.load("byte_bpe_50k.json"))
    docs = documents(spark, [(1, "  One<|endoftext|>"), (2, "One<|endoftext|> ")])
    ids = (
        Tokenizer.from_buffer(bpe_cache.tokenizer.content)
        .encode("One<|endoftext|>")
        .ids
    )
    assert [row.n_tokens for row in bpe_cache.with_counts(docs, trim).collect()] == [
        len(ids)
    ] * 2
    assert (bpe_cache.entries().count(), cache.entries().count()) == (1, 0)


def test_query_counts_bytes_and_tokens(spark, medium_dir, pieces):
    expected = []
    for row in run_duckdb_query(
        "FROM documents ORDER BY doc_id", medium_dir
    ).to_pylist():
        n_tokens = len(pieces.encode(row["text"]))
        expected.append(
            (row["doc_id"], len(row["text"].encode()), n_tokens, n_tokens > 4096)
        )
    assert sorted(token_counts(spark, medium_dir).collect()) == expected


def test_empty_table(spark, cache):
    assert collect_and_check_passthrough(cache.with_counts(documents(spark, []))) == []
