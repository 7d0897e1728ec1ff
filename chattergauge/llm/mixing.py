"""Mix sources to target weights using weighted fair queueing.

Each source is a queue of its documents in hash order, repeated for a few epochs. A document's
virtual finish time is its source's cumulative word count divided by the source's target.
The queues are merged by finish time and truncated at the budget, so the target proportions hold
for every contiguous slice of the mix as well as overall.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    regexp_count,
    row_number,
    try_divide,
    when,
    xxhash64,
)

from chattergauge.llm.frames import (
    KEY_COLUMNS,
    WORD_PATTERN,
    document_key,
    stored,
    restore_input_columns,
    text_or_empty,
    prefix_input_columns,
)

MAX_EPOCHS = 3
ROWS_PER_RANGE = 100_000
MIN_RANGES = 1024

# Builds the weight column for a DataFrame with one row per `source`.
Weighting = Callable[[], Column]


def named_weights(weights: Mapping[str | None, float]) -> Weighting:
    """Assign weights by source name. Unlisted sources are excluded from the mix."""

    def weight() -> Column:
        matches = (
            when(col("source").eqNullSafe(name), w) for name, w in weights.items()
        )
        return coalesce(*matches, lit(0.0))

    return weight


def cyclic_weights(*weights: float) -> Weighting:
    """Assign weights round-robin to the sources in code point order, nulls last."""

    def weight() -> Column:
        source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
        return lit(list(weights))[source_index % len(weights)]

    return weight


@dataclass(frozen=True)
class Mix:
    """A mix plan: `queue` holds all documents, `picks` the selected ones and their positions."""

    docs: DataFrame
    queue: DataFrame
    picks: DataFrame

    def _beside(self, results: DataFrame) -> DataFrame:
        return prefix_input_columns(self.docs, *document_key("source")).join(
            results, list(KEY_COLUMNS)
        )

    def shares(self) -> DataFrame:
        """Return every input row with `size`, `source_size`, source `target` and words `taken`."""
        epochs = self.picks.groupBy(*KEY_COLUMNS).agg(count("*").alias("epochs"))
        df = self._beside(self.queue.join(epochs, list(KEY_COLUMNS), "left"))
        selected_words = col("size") * coalesce("epochs", lit(0))
        return restore_input_columns(
            df, "size", "source_size", "target", taken=selected_words
        )

    def documents(self) -> DataFrame:
        """Return one row per selected document and `epoch`, ordered by word `position`."""
        return restore_input_columns(
            self._beside(self.picks), "epoch", "position"
        ).orderBy("position")


def plan_mix(
    docs: DataFrame,
    weighting: Weighting,
    budget: int | None = None,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> Mix:
    """Plan a mix of `budget` words, defaulting to the total word count of `docs`.

    A source's target is its weighted share of the budget, capped at `max_epochs` times its size;
    the excess is redistributed by weight. Null is treated as a regular source. Documents without
    words and sources without a positive weight are never selected. Duplicate rows are scheduled
    together, and finish time ties are broken by hash, so the plan is deterministic for a `seed`.
    """
    size = regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long").alias("size")
    # Wrap the source in an array to get a null-safe join key.
    sized = docs.select(*document_key("source"), array("source").alias("lane"), size)
    word_counts = stored(
        sized.groupBy(*KEY_COLUMNS, "lane", "size").agg(F.sum("size").alias("words"))
    )
    num_rows, total_words = word_counts.agg(count("*"), F.sum("words")).first()
    budget = (total_words or 0) if budget is None else budget
    num_ranges = max(MIN_RANGES, num_rows * max_epochs // ROWS_PER_RANGE)

    shuffled = word_counts.withColumn("draw", xxhash64(lit(seed), *KEY_COLUMNS))
    shuffled = shuffled.withColumn("range", floor(col("draw") / 2.0**64 * num_ranges))
    targets = _compute_source_targets(word_counts, weighting, budget, max_epochs)
    offsets = _range_offsets(shuffled, ["lane"]).join(targets, "lane")
    queue = stored(
        _with_running_total(shuffled, offsets, ["lane"], ["draw", *KEY_COLUMNS])
    )
    return Mix(docs, queue, _select_documents(queue, budget, max_epochs, num_ranges))


def _compute_source_targets(
    word_counts: DataFrame, weighting: Weighting, budget: int, max_epochs: int
) -> DataFrame:
    """Allocate the budget across sources by water-filling, returning one row per source.

    Sources saturate in order of capacity per unit weight. Each source gives a candidate level
    (words per unit weight) assuming all earlier ones are saturated. The true level is the maximum.
    """
    sources = word_counts.groupBy("lane").agg(F.sum("words").alias("source_size"))
    sources = sources.withColumn("source", col("lane")[0]).withColumn(
        "weight", weighting()
    )
    weight = greatest(col("weight").cast("double"), lit(0.0))
    capacity = when(weight > 0, max_epochs * col("source_size")).otherwise(0)
    global_window = Window.partitionBy()
    running_window = Window.orderBy(try_divide(capacity, weight), "lane")
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    remaining_words = budget - (F.sum(capacity).over(running_window) - capacity)
    remaining_weight = (
        F.sum(weight).over(global_window) - F.sum(weight).over(running_window) + weight
    )
    levels = sources.withColumn("level", try_divide(remaining_words, remaining_weight))
    target = least(capacity.cast("double"), weight * F.max("level").over(global_window))
    return levels.select("lane", "source_size", target.alias("target"))


def _select_documents(
    queue: DataFrame, budget: int, max_epochs: int, num_ranges: int
) -> DataFrame:
    finish_time = (col("epoch") * col("source_size") + col("served")) / col("target")
    candidates = (
        queue.filter((col("words") > 0) & (col("target") > 0))
        .withColumn("epoch", explode(lit(list(range(max_epochs)))))
        .select(*KEY_COLUMNS, "draw", "words", "epoch", finish_time.alias("finish"))
        .withColumn("range", floor(-num_ranges / (1 + col("finish"))))
    )
    merged = _with_running_total(
        candidates, _range_offsets(candidates, []), [], ["finish", "draw", *KEY_COLUMNS]
    )
    position = col("served") - col("words")
    return merged.filter(col("served") <= budget).select(
        *KEY_COLUMNS, "epoch", position.alias("position")
    )


def _range_offsets(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return each range's offset: the total words in the preceding ranges of its group."""
    totals = df.groupBy(*group_cols, "range").agg(F.sum("words").alias("words"))
    running_total = F.sum("words").over(
        Window.partitionBy(*group_cols).orderBy("range")
    )
    return totals.select(
        *group_cols, "range", (running_total - col("words")).alias("offset")
    )


def _with_running_total(
    df: DataFrame,
    offsets: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
) -> DataFrame:
    """Add a running word total per group. Sorts only within ranges, so groups can be any size."""
    window = Window.partitionBy(*group_cols, "range").orderBy(*order_cols)
    running_total = F.sum("words").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    with_offsets = df.join(offsets, [*group_cols, "range"])
    return with_offsets.withColumn("served", col("offset") + running_total).drop(
        "range", "offset"
    )
