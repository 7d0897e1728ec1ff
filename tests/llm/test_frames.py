"""Tests for the helpers that limit sample, broadcast and shuffle sizes."""

import random
import subprocess
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql.functions import col, floor

from chattergauge.llm.frames import bounded_sample, most_frequent
from chattergauge.llm.kernels.arrays import (
    slice_by_weight,
    pack_columns,
    unpack,
    word_keys,
)
from chattergauge.llm.kernels.shingles import link_tile
from tests.llm.samples import split_lowercase_words


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    samples = [
        bounded_sample(spark.range(0, 500, 1, n), 20, ["id"]).collect() for n in (1, 3)
    ]
    assert samples[0] == samples[1] and len(samples[0]) == 20


def test_most_frequent_excludes_ties_that_would_exceed_limit(spark):
    df = spark.range(9).withColumn("count", floor(col("id") / 3))
    assert [most_frequent(df, "count", limit).count() for limit in (2, 8, 9)] == [
        0,
        6,
        9,
    ]


def test_word_keys_are_equal_iff_words_are_equal():
    rng = random.Random(0)
    fragments = [*"aAbé\x00\x08\x0e\x1f \t\r\n", "12345678", "abcdefgh"]
    texts = [
        "",
        *("".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(500)),
    ]
    keys, counts = word_keys(pa.array(texts))
    words = [word for text in texts for word in split_lowercase_words(text)]
    assert counts.tolist() == [len(split_lowercase_words(text)) for text in texts]
    assert len(set(words)) == len(set(keys)) == len(set(zip(words, keys, strict=True)))
    assert word_keys(pa.array([" "]))[1].tolist() == [0]


def test_packed_integers_round_trip():
    columns = np.array([[0, -1, 2**63 - 1], [-(2**63), 255, 256]])
    assert np.array_equal(unpack(pack_columns(*columns)), columns)


def test_slice_by_weight_covers_all_rows_and_splits_after_oversized_row():
    assert list(slice_by_weight(np.array([3, 3, 50, 0, 4]), 5)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
    ]
    assert list(slice_by_weight(np.array([], int), 5)) == []


def test_kernels_unpickle_without_importing_package(tmp_path):
    script = "import pickle, sys; pickle.load(sys.stdin.buffer); print('chattergauge' in sys.modules)"
    pickled = cloudpickle.dumps(link_tile)
    output = subprocess.check_output(
        [sys.executable, "-c", script], input=pickled, cwd=tmp_path
    )
    assert output.strip() == b"False"
