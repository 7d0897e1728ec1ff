"""Detect benchmark contamination in training documents, tolerating word substitutions.

A document overlaps a benchmark item if at least 12 words match in an aligned 16-word window. Items
of 8 to 15 words require three quarters of their words to match. Shorter items could match by chance
and are skipped. Case and punctuation are ignored.
"""

from __future__ import annotations

from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    flatten,
    octet_length,
    size,
    sort_array,
)
from pyspark.sql.pandas.types import from_arrow_type

from chattergauge.functions.planning import prevent_inlining, salt_bucket
from chattergauge.llm.frames import (
    KEY_COLUMNS,
    document_key,
    joined,
    limit_arrow_batches,
    stored,
    restore_input_columns,
    text_or_empty,
    prefix_input_columns,
)
from chattergauge.llm.kernels.arrays import slice_by_weight
from chattergauge.llm.kernels.seeds import build_index, find_overlaps

# A block's index is roughly 20 times the size of its text.
MAX_BLOCK_BYTES = 8 * 2**20
PROBE_BYTES = 2**18
_FIELDS = ("item_id", "first_word", "end_word", "matched_words", "item_words")
_OVERLAPS_TYPE = pa.list_(pa.struct(dict.fromkeys(_FIELDS, pa.int64())))


def with_overlaps(
    docs: DataFrame, benchmark: DataFrame, max_block_bytes: int = MAX_BLOCK_BYTES
) -> DataFrame:
    """Add `overlaps` and `contaminated` columns by matching `benchmark` (`item_id`, `text`).

    Spaced seeds are matched with a map-side hash join against a broadcast index, so no seeds are
    shuffled. A benchmark larger than `max_block_bytes` is joined block by block, with the same
    result. Null or empty text on either side never matches. Benchmark items are deduplicated.
    """
    limit_arrow_batches(docs)
    blocks = _split_benchmark(benchmark, max_block_bytes)
    if len(blocks) == 1:
        probed = prefix_input_columns(
            docs,
            prevent_inlining(_probe_index(_broadcast_index(blocks[0]))).alias("found"),
        )
    else:
        block_matches = reduce(
            DataFrame.union, [_find_block_overlaps(docs, block) for block in blocks]
        )
        doc_matches = block_matches.groupBy(*KEY_COLUMNS).agg(
            flatten(collect_set("found")).alias("found")
        )
        probed = joined(docs, doc_matches, "left")
    overlaps = sort_array(array_distinct(coalesce("found", array())))
    return restore_input_columns(
        probed, overlaps=overlaps, contaminated=size(overlaps) > 0
    )


def decontaminate(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Filter out documents that overlap any benchmark item, leaving the rest unchanged."""
    annotated = with_overlaps(prefix_input_columns(docs, "doc_id", "text"), benchmark)
    return restore_input_columns(annotated.where(~col("contaminated")))


def _split_benchmark(benchmark: DataFrame, max_bytes: int) -> list[DataFrame]:
    """Split distinct items into blocks of at most `max_bytes`, not counting each one's largest item."""
    items = (
        benchmark.select(col("item_id").cast("long"), "text")
        .dropna(subset="text")
        .distinct()
    )
    item_bytes = octet_length("text") + 1
    num_blocks = 1
    while True:
        block_id = salt_bucket("item_id", "text", buckets=num_blocks)
        block_sizes = items.groupBy(block_id).agg(
            (F.sum(item_bytes) - F.max(item_bytes)).alias("load")
        )
        largest_block_bytes = block_sizes.agg(F.max("load")).first()[0] or 0
        if largest_block_bytes <= max_bytes:
            return [items.where(block_id == i) for i in range(num_blocks)]
        num_blocks = num_blocks * largest_block_bytes // max_bytes + 1


def _broadcast_index(block: DataFrame) -> Broadcast:
    items = block.toArrow().to_pydict()
    return block.sparkSession.sparkContext.broadcast(
        build_index(items["item_id"], items["text"])
    )


def _probe_index(index: Broadcast) -> Column:
    @arrow_udf(from_arrow_type(_OVERLAPS_TYPE))
    def seed_overlaps(texts: pa.Array) -> pa.Array:
        chunks = slice_by_weight(pc.binary_length(texts).to_numpy(), PROBE_BYTES)
        results = (
            find_overlaps(texts[chunk].to_pylist(), index.value) for chunk in chunks
        )
        return pa.array(
            [overlaps for result in results for overlaps in result], _OVERLAPS_TYPE
        )

    return seed_overlaps(text_or_empty())


def _find_block_overlaps(docs: DataFrame, block: DataFrame) -> DataFrame:
    index = _broadcast_index(block)
    probed = docs.select(
        *document_key(), prevent_inlining(_probe_index(index)).alias("found")
    )
    matches = stored(probed.where(size("found") > 0))
    index.destroy()
    return matches
