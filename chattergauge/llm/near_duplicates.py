"""Exact near-duplicate clustering using a Jaccard join with multi-ordering prefix filters.

The filter follows Rong et al., "Efficient and Scalable Processing of String Similarity Join"
(2013). It misses no matches and never enumerates all pairs of a large group:

1. Deduplicate documents with identical shingle sets into one set.
2. Count shingles across all sets. Drop those unique to one set, since they cannot be in any
   intersection, and prune every set left with too few shingles to reach the threshold.
3. Bucket sets by each token in their first prefix, and assign each set to a pivot: the most typical
   set in its buckets. Split these clusters into tiles of bounded size and self-join each tile
   within one task. This finds nearly all matches.
4. In buckets whose sets are not all known to be connected, join the tiles that may fall outside the
   dominant component with all other tiles in the bucket. This finds the remaining matches.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    struct,
    to_json,
    when,
    xxhash64,
)

from chattergauge.llm.frames import (
    KEY_COLUMNS,
    document_key,
    input_column,
    joined,
    limit_arrow_batches,
    most_frequent,
    shard_count,
    stored,
    restore_input_columns,
    text_or_empty,
)
from chattergauge.llm.kernels import shingles
from chattergauge.llm.kernels.arrays import Lookup
from chattergauge.llm.kernels.shingles import Similarity
from chattergauge.operators.graphs import connected_components
from chattergauge.operators.groups import salted_join, top_per_group, with_group_totals

DEFAULT_SIMILARITY = Similarity()
SHINGLES_PER_SHARD = 1_500_000
SHINGLES_PER_TILE = 200_000
# Shingles take several times the space of their texts, so they are counted in up to this many
# waves. Each wave rescans the texts and frees its shuffle data before the next begins.
COUNTING_WAVES = 4
# Maximum number of shingles to broadcast as hot keys, too frequent to count in one partition.
MAX_HOT_SHINGLES = 2**18
_PACKED_SCHEMA = "shard long, runs binary, entries binary"
_SETS_SCHEMA = (
    "set_id long, size long, weight long, shingles array<long>, counts array<long>, "
    "prefix array<long>, rarity double"
)
_LABELLED_SCHEMA = "set_id long, weight long, pivot long, was_cut boolean, label long"

# Materializes a DataFrame so it can be reused without recomputation.
Materializer = Callable[[DataFrame], DataFrame]


def with_components(
    docs: DataFrame,
    similarity: Similarity = DEFAULT_SIMILARITY,
    shingles_per_tile: int = SHINGLES_PER_TILE,
) -> DataFrame:
    """Add `n_shingles`, `component_id` and `component_size`.

    Each connected component of matching documents is identified by its minimum id, or null if no
    document has one. Duplicate rows count once towards its size. A text without words has no
    shingles and matches nothing, not even another such text.
    """
    df = joined(docs, _assign_components(docs, similarity, shingles_per_tile))
    return restore_input_columns(
        df,
        n_shingles=col("size"),
        component_id=col("leader.doc_id"),
        component_size=col("members"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = DEFAULT_SIMILARITY
) -> DataFrame:
    """Return each component's row with the lowest id unchanged, breaking ties deterministically."""
    components = _assign_components(docs, similarity, SHINGLES_PER_TILE)
    leaders = components.filter(struct(*KEY_COLUMNS, "doc_id") == col("leader")).select(
        *KEY_COLUMNS
    )
    tiebreaker = to_json(
        struct(*(input_column(name) for name in docs.columns if name != "text"))
    )
    return restore_input_columns(
        top_per_group(
            joined(docs, leaders, "semi"), KEY_COLUMNS, [tiebreaker], 1, "copy"
        )
    )


def _assign_components(
    docs: DataFrame, similarity: Similarity, tile_size: int
) -> DataFrame:
    """Return each distinct document with its `size` and its component's `leader` and `members`."""
    limit_arrow_batches(docs)
    texts = docs.select(
        *document_key(), col("doc_id").cast("long"), text_or_empty().alias("text")
    )
    summaries = stored(
        texts.mapInArrow(
            lambda batches: shingles.summarize_sets(batches, similarity),
            "doc long, version int, doc_id long, set_id long, size long, "
            "common array<struct<shingle: long, count: long>>",
        )
    )
    total = summaries.agg(F.sum("size")).first()[0] or 0
    shards = shard_count(docs.sparkSession, total, SHINGLES_PER_SHARD)

    def materialize(df: DataFrame) -> DataFrame:
        """Coalesce and store `df`, avoiding small files: later tables are smaller than the shingles."""
        return stored(df.coalesce(shards))

    sets = stored(
        _build_candidate_sets(texts.select("text"), summaries, similarity, shards)
    )
    labels = _label_components(sets, similarity, tile_size, materialize)

    singleton_id = when(col("size") == 0, xxhash64(*KEY_COLUMNS))
    members = (
        summaries.drop("common")
        .withColumn("set_id", coalesce(singleton_id, "set_id"))
        .distinct()
    )
    members = salted_join(members, labels, ["set_id"], KEY_COLUMNS, "left")
    return with_group_totals(
        materialize(members.withColumn("label", coalesce("label", "set_id"))),
        "label",
        "doc",
        leader=(F.min(struct(*KEY_COLUMNS, "doc_id")), F.min),
        members=(count("*"), F.sum),
    )


def _build_candidate_sets(
    texts: DataFrame, summaries: DataFrame, similarity: Similarity, shards: int
) -> DataFrame:
    """Return the shared `shingles`, `counts` and first `prefix` of each set that could match."""
    spark = texts.sparkSession
    common = summaries.select(inline("common")).groupBy("shingle")
    common = most_frequent(
        common.agg(F.sum("count").alias("count")), "count", MAX_HOT_SHINGLES
    )
    hot_counts = spark.sparkContext.broadcast(
        [column.to_numpy() for column in common.toArrow().columns]
    )

    def repartition_by_shard(df: DataFrame, num_partitions: int) -> DataFrame:
        return df.repartitionById(num_partitions, col("shard").cast("int"))

    def find_shared_in_wave(wave: range) -> DataFrame:
        packed = texts.mapInArrow(
            lambda batches: shingles.partition_shingles(
                batches, similarity, shards, wave, Lookup(*hot_counts.value)
            ),
            _PACKED_SCHEMA,
        )
        return repartition_by_shard(packed, len(wave)).mapInArrow(
            lambda batches: shingles.find_shared_shingles(
                batches, shards, Lookup(*hot_counts.value)
            ),
            _PACKED_SCHEMA,
        )

    wave_size = max(-(-shards // COUNTING_WAVES), spark.sparkContext.defaultParallelism)
    waves = [
        find_shared_in_wave(range(shards)[start : start + wave_size])
        for start in range(0, shards, wave_size)
    ]
    shared = reduce(DataFrame.union, map(stored, waves)) if len(waves) > 1 else waves[0]
    return repartition_by_shard(shared, shards).mapInArrow(
        lambda batches: shingles.find_candidate_sets(batches, similarity), _SETS_SCHEMA
    )


def _label_components(
    sets: DataFrame, similarity: Similarity, tile_size: int, materialize: Materializer
) -> DataFrame:
    """Label each set that may have matches. Sets share a `label` if and only if connected."""

    def label_tile(tile: pa.Table) -> pa.Table:
        return shingles.label_tile(tile, similarity)

    def link_tile(tile: pa.Table) -> pa.Table:
        return shingles.link_tile(tile, similarity)

    postings = sets.select(
        "set_id", "weight", "rarity", explode("prefix").alias("token")
    )
    contents = sets.drop("prefix", "rarity")
    tiles = _build_tile_members(materialize(_assign_pivots(postings)), tile_size).join(
        contents, "set_id"
    )
    tiles = tiles.withColumn("label", col("set_id")).groupBy("tile")
    labelled = materialize(
        _retile_split_clusters(
            materialize(tiles.applyInArrow(label_tile, _LABELLED_SCHEMA)), tile_size
        )
    )

    pairs = materialize(
        _find_unresolved_tile_pairs(materialize(_bucket_entries(postings, labelled)))
    )
    tile_col = explode(array_distinct(array("a", "b"))).alias("tile")
    pair_tiles = pairs.select(xxhash64("a", "b").alias("meeting"), tile_col)
    candidates = labelled.select("set_id", "tile", "label").join(
        pair_tiles, "tile", "semi"
    )
    pair_members = salted_join(
        pair_tiles, candidates.join(contents, "set_id"), ["tile"], ["meeting"]
    )
    edges = materialize(
        pair_members.groupBy("meeting").applyInArrow(link_tile, "a long, b long")
    )

    # A pivot's id labels the sets connected to it, but the pivot itself may have another label.
    label_ids = labelled.select(col("label").alias("set_id")).distinct()
    aliases = labelled.join(label_ids, "set_id", "semi").select("set_id", "label")
    components = connected_components(
        edges.union(aliases), materialize
    ).withColumnRenamed("node", "label")
    relabelled = salted_join(labelled, components, ["label"], ["set_id"], "left")
    return relabelled.select("set_id", coalesce("component", "label").alias("label"))


def _assign_tile(group_col: str, total: str, tile_size: int) -> Column:
    """Hash-partition a group of sets with `total` weight into tiles of about `tile_size` each."""
    tile_index = pmod(xxhash64("set_id"), ceil(col(total) / tile_size))
    return xxhash64(lit(group_col), group_col, tile_index)


def _assign_pivots(postings: DataFrame) -> DataFrame:
    """Assign each set that shares a bucket a `pivot`: the lowest-rarity set in its buckets."""
    buckets = with_group_totals(
        postings,
        "token",
        "set_id",
        best=(F.min(struct("rarity", "set_id")), F.min),
        sets=(count("*"), F.sum),
    )
    shared = buckets.filter(col("sets") > 1).groupBy("set_id", "weight")
    return shared.agg(F.min("best")["set_id"].alias("pivot"))


def _build_tile_members(clusters: DataFrame, tile_size: int) -> DataFrame:
    """Assign each set to a `tile` of its cluster, and replicate the pivot to tiles that lack it."""
    with_load = with_group_totals(
        clusters, "pivot", "set_id", load=(F.sum("weight"), F.sum)
    )
    assignments = with_load.select(
        _assign_tile("pivot", "load", tile_size).alias("tile"),
        "pivot",
        (col("load") > tile_size).alias("was_cut"),
        posexplode(array("set_id", "pivot")).alias("role", "set_id"),
    )
    is_own = (F.min("role") == 0).alias("is_own")
    return assignments.groupBy("tile", "pivot", "was_cut", "set_id").agg(is_own)


def _retile_split_clusters(labelled: DataFrame, tile_size: int) -> DataFrame:
    """In split clusters, move the sets connected to the pivot into dedicated tiles."""
    is_core = col("was_cut") & (col("label") == col("pivot"))
    grouped = labelled.withColumn("group", xxhash64("pivot", is_core))
    with_load = with_group_totals(
        grouped, "group", "set_id", load=(F.sum("weight"), F.sum)
    )
    return with_load.withColumn("tile", _assign_tile("group", "load", tile_size))


def _bucket_entries(postings: DataFrame, labelled: DataFrame) -> DataFrame:
    """Return a row per token and tile with its sets' common `label`, or null if they differ."""
    return (
        postings.select("set_id", "token")
        .join(labelled, "set_id")
        .groupBy("token", "tile", "load", "was_cut")
        .agg(when(F.min("label") == F.max("label"), F.min("label")).alias("label"))
    )


def _find_unresolved_tile_pairs(entries: DataFrame) -> DataFrame:
    """Find tile pairs (`a`, `b`), including self-pairs, with differing labels in one bucket."""
    dominant_label = F.max(struct("load", "label"))["label"]
    buckets = entries.groupBy("token").agg(dominant_label.alias("largest"))
    unresolved = entries.join(buckets, "token").filter(
        _may_differ(col("label"), col("largest"))
    )
    others = entries.select(
        "token", col("tile").alias("other"), col("label").alias("theirs")
    )
    needs_comparison = (col("tile") != col("other")) | col("was_cut")
    return (
        unresolved.join(others, "token")
        .filter(needs_comparison & _may_differ(col("label"), col("theirs")))
        .select(least("tile", "other").alias("a"), greatest("tile", "other").alias("b"))
        .distinct()
    )


def _may_differ(label: Column, other: Column) -> Column:
    """Return true if the labels differ or either is null, which represents multiple labels."""
    return coalesce(label != other, lit(True))
