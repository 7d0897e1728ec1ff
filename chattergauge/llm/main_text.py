"""Extract a web page's main text as its maximum-scoring subsequence (Pasternack and Roth, 2009).

Let p be the probability that tokens of a given kind and zone belong to the main text. A word scores
p and a tag scores log p, so words reward extending the region and tags penalize it, with weights
learned from labelled pages.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, lit

from chattergauge.functions.planning import prevent_inlining
from chattergauge.llm.frames import (
    bounded_sample,
    limit_arrow_batches,
    restore_input_columns,
    prefix_input_columns,
)
from chattergauge.llm.kernels.markup import Page, find_best_region

MAX_TRAINING_PAGES = 2_000
# Prior probabilities that a token is main text, and the pseudocount used for smoothing.
ZONE_PRIORS = {"marked": 0.99, "beside": 0.01, "furniture": 0.001}
PLAIN_PRIORS = {
    "title word": 0.9,
    "prose word": 0.9,
    "item word": 0.4,
    "bare word": 0.4,
    "link word": 0.05,
    "prose tag": 0.9,
    "inline tag": 0.9,
    "link tag": 0.5,
    "item tag": 0.4,
    "block tag": 0.1,
}
PRIOR_TOKENS = 50
MAX_TAG_PENALTY = 4.0

# The score of one word or tag, keyed by (zone, kind).
Weights = Mapping[tuple[str, str], float]


def learn_weights(
    pages: DataFrame, label: str | None = None, max_pages: int = MAX_TRAINING_PAGES
) -> Weights:
    """Fit weights on a deterministic sample of at most `max_pages` rows with `page_id` and `html`.

    `label` names a column with the ground-truth main text. An unlabelled page is labelled from its
    semantic markup, such as `<article>`, or skipped if it has none. Each page is also counted with
    that markup ignored, so the weights generalize to pages without it.
    """

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total_counts, main_counts = Counter(), Counter()
        for row in (row for batch in batches for row in batch.to_pylist()):
            page = Page(row["html"] or "")
            region = (
                page.region_of(row["label"]) if row["label"] else page.marked_region()
            )
            for i, token in enumerate(page.tokens if region else ()):
                for zone in {page.zones[i], "plain"}:
                    total_counts[zone, token.kind] += page.sizes[i]
                    main_counts[zone, token.kind] += page.sizes[i] * (i in region)
        for (zone, kind), count in total_counts.items():
            counts = {
                "zone": zone,
                "kind": kind,
                "seen": count,
                "inside": main_counts[zone, kind],
            }
            yield pa.RecordBatch.from_pylist([counts])

    label_col = col(label) if label else lit(None).cast("string")
    labelled = pages.select("page_id", "html", label_col.alias("label"))
    partial_counts = bounded_sample(labelled, max_pages, ["page_id"]).mapInArrow(
        count_tokens, "zone string, kind string, seen long, inside long"
    )
    totals = partial_counts.groupBy("zone", "kind").sum("seen", "inside").collect()
    return weights_from_counts({(zone, kind): counts for zone, kind, *counts in totals})


def weights_from_counts(counts: Mapping[tuple[str, str], tuple[int, int]]) -> Weights:
    """Compute smoothed weights from the (total, main text) token counts of each zone and kind."""
    weights = {}
    for zone in (*ZONE_PRIORS, "plain"):
        for kind, plain_prior in PLAIN_PRIORS.items():
            total_count, main_count = counts.get((zone, kind), (0, 0))
            prior = ZONE_PRIORS.get(zone, plain_prior)
            probability = (main_count + PRIOR_TOKENS * prior) / (
                total_count + PRIOR_TOKENS
            )
            penalty = min(-math.log(probability), MAX_TAG_PENALTY)
            weights[zone, kind] = probability if kind.endswith("word") else -penalty
    return weights


def with_main_text(pages: DataFrame, weights: Weights) -> DataFrame:
    """Add the main `text` extracted from each full `html` page, in one pass without a shuffle.

    Character references are decoded, and whitespace and block boundaries collapse to single
    spaces. Scripts, styles and any boilerplate inside the region, such as ads, are dropped.
    Malformed markup is parsed on a best-effort basis. A null page, or one without content, yields
    an empty string. Ties between regions go to the first.
    """

    def extract(html: str) -> str:
        page = Page(html)
        tokens = zip(page.tokens, page.zones, page.sizes, strict=True)
        return page.text(
            find_best_region(weights[zone, token.kind] * n for token, zone, n in tokens)
        )

    @arrow_udf("string")
    def extract_main_text(documents: pa.Array) -> pa.Array:
        return pa.array(
            [extract(html.as_py() or "") for html in documents], pa.string()
        )

    limit_arrow_batches(pages)
    return restore_input_columns(
        prefix_input_columns(
            pages, prevent_inlining(extract_main_text("html")).alias("text")
        ),
        "text",
    )
