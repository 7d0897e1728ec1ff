"""Model health reports: how well the deployed model fits the corpus and live traffic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_distinct,
    array_except,
    col,
    concat_ws,
    count_if,
    explode,
    expr,
    inline,
    lit,
    posexplode_outer,
    sha2,
    size,
    spark_partition_id,
    try_divide,
    when,
)

from chattergauge.functions.numbers import null_to_zero, to_decimal
from chattergauge.functions.tags import platform_or_other
from chattergauge.functions.text import tokens
from chattergauge.functions.times import utc_day
from chattergauge.models.term_weights import FEATURES, TERMS, load_term_weights
from chattergauge.models.topics import TopicModel
from chattergauge.operators.groups import top_per_group
from chattergauge.operators.word_lists import with_terms, without_stop_words
from chattergauge.sources.schemas import RECORD_KEY

SIGNATURE_TERMS_PER_LABEL = 20
SAMPLE_ROWS = 10

# With this many counters, the sketch error is below 0.00025 of all occurrences. A threshold of
# 0.00075 therefore reports every term with a share of at least 0.001, and none below 0.0005.
SKETCH_COUNTERS = 12_000
MIN_REPORTED_SHARE = 0.00075
SKETCH_GROUPS = 256


def _distinct_tokens(text_col: str) -> Column:
    return explode(array_distinct(tokens(text_col))).alias("term")


def compare_vocabularies(
    deployed: DataFrame, fitted: DataFrame, messages: DataFrame, stop_words: DataFrame
) -> DataFrame:
    """Label each term in either vocabulary as dropped, added or kept, with its message count."""
    message_counts = messages.select(_distinct_tokens("text")).groupBy("term").count()
    change = (
        when(col("new_idf").isNull(), "dropped")
        .when(col("old_idf").isNull(), "added")
        .otherwise("kept")
    )
    return (
        deployed.select("term", col("idf").alias("old_idf"))
        .join(fitted.select("term", col("idf").alias("new_idf")), "term", "full")
        .join(without_stop_words(message_counts, stop_words), "term", "left")
        .select(
            "term",
            change.alias("change"),
            "old_idf",
            "new_idf",
            null_to_zero("count").alias("records"),
        )
    )


def compute_daily_coverage(
    messages: DataFrame, vocabulary: DataFrame, stop_words: DataFrame
) -> DataFrame:
    """Compute vocabulary coverage per UTC day and platform.

    Message-level and term-level counts share one pass. To avoid double counting after the explode,
    a message's metrics are counted only on the row of its first distinct term.
    """
    weights = load_term_weights(without_stop_words(vocabulary, stop_words))
    known_term_count = aggregate("term_counts", lit(0), lambda acc, count: acc + count)
    metrics = {
        "records": lit(1),
        "terms": size("terms"),
        "known_terms": known_term_count,
        "blind_records": (size("term_counts") == 0).cast("int"),
    }
    is_first_term = null_to_zero("position") == 0
    is_oov = col("term").isNotNull() & col("term_idx").isNull()
    return (
        with_terms(weights.apply(messages, [FEATURES]), "text", stop_words)
        .select(
            utc_day("event_time").alias("day"),
            platform_or_other().alias("platform"),
            *(metric.alias(name) for name, metric in metrics.items()),
            array_distinct("terms").alias("distinct_terms"),
        )
        .select("*", posexplode_outer("distinct_terms").alias("position", "term"))
        .groupBy("day", "platform", "term")
        .agg(*(F.sum(when(is_first_term, col(name))).alias(name) for name in metrics))
        .join(vocabulary, "term", "left")
        .groupBy("day", "platform")
        .agg(
            *(F.sum(name).alias(name) for name in ("records", "terms", "known_terms")),
            count_if(is_oov).alias("distinct_unknown"),
            F.sum("blind_records").alias("blind_records"),
        )
        .withColumn("coverage", try_divide("known_terms", "terms"))
    )


def find_frequent_oov_terms(
    messages: DataFrame, vocabulary: DataFrame, stop_words: DataFrame
) -> DataFrame:
    """Find frequent out-of-vocabulary (OOV) terms in message bodies, with estimated `occurrences`.

    Fixed-size frequent-items sketches avoid keeping a count for every rare term. Each task builds
    one sketch, and they are merged in groups first so that no single task has to merge them all.
    """
    unweighted_vocab = vocabulary.withColumns({"term_idx": lit(0), "idf": lit(0.0)})
    bodies = load_term_weights(unweighted_vocab).apply(
        messages.select("body"), [TERMS], "body"
    )
    oov_array = F.filter("terms", lambda term: ~array_contains("known", term))
    oov_terms = with_terms(bodies, "body", stop_words).select(
        explode(oov_array).alias("term")
    )
    top_k = int(1 / MIN_REPORTED_SHARE) * 2
    partial_sketch = expr(f"approx_top_k_accumulate(term, {SKETCH_COUNTERS})")
    merged_sketch = expr(f"approx_top_k_combine(sketch, {SKETCH_COUNTERS})")
    frequent_terms = expr(f"approx_top_k_estimate(sketch, {top_k})")
    return (
        oov_terms.withColumn("group", spark_partition_id() % SKETCH_GROUPS)
        .groupBy("group")
        .agg(partial_sketch.alias("sketch"), F.count("*").alias("seen"))
        # Group by a constant so that input without OOV terms yields no row to estimate from.
        .groupBy(lit(True))
        .agg(merged_sketch.alias("sketch"), F.sum("seen").alias("total_unknown"))
        .select(inline(frequent_terms).alias("term", "occurrences"), "total_unknown")
        .filter(col("occurrences") >= MIN_REPORTED_SHARE * col("total_unknown"))
    )


def find_signature_terms(documents: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return the vocabulary terms most positively associated with each label, by chi-square."""
    label_sizes = documents.groupBy("label").agg(
        F.count("*").alias("label_size"),
        F.sum(F.count("*")).over(Window.partitionBy()).alias("corpus_size"),
    )
    label_docs = to_decimal(col("label_docs"))
    doc_freq = to_decimal(col("doc_freq"))
    label_size = to_decimal(col("label_size"))
    corpus_size = to_decimal(col("corpus_size"))
    # The determinant ad - bc of the 2x2 contingency table, expressed using its marginal totals.
    determinant = (label_docs * corpus_size - doc_freq * label_size).cast("double")
    term_marginals = (doc_freq * (corpus_size - doc_freq)).cast("double")
    label_marginals = (label_size * (corpus_size - label_size)).cast("double")
    chi_square = (
        col("corpus_size")
        * determinant
        * determinant
        / (term_marginals * label_marginals)
    )
    scored = (
        documents.select("label", _distinct_tokens("text"))
        .groupBy("label", "term")
        .agg(F.count("*").alias("label_docs"))
        .join(vocabulary, "term")
        .join(label_sizes, "label")
        .filter(determinant > 0)
        .withColumn("other_docs", col("doc_freq") - col("label_docs"))
        .withColumn("chi_square", chi_square)
    )
    order = [F.round("chi_square", 6).desc(), "term"]
    return top_per_group(
        scored, ["label"], order, SIGNATURE_TERMS_PER_LABEL, "term_rank"
    ).select("label", "term_rank", "term", "label_docs", "other_docs", "chi_square")


def measure_tag_effects(messages: DataFrame, model: TopicModel) -> DataFrame:
    """Count the records per feed whose topic or keywords change when the source tag is removed."""
    tagged_predictions = model.annotate(messages.filter(col("platform").isNotNull()))
    bodies = tagged_predictions.select(
        "platform",
        "feed",
        col("category").alias("tagged_category"),
        col("keywords").alias("tagged_keywords"),
        col("body").alias("text"),
    )
    has_tag_keyword = size(array_except("tagged_keywords", tokens("text"))) > 0
    return (
        model.annotate(bodies)
        .groupBy("platform", "feed")
        .agg(
            F.count("*").alias("records"),
            count_if(col("category") != col("tagged_category")).alias("other_category"),
            count_if(col("keywords") != col("tagged_keywords")).alias("other_keywords"),
            count_if(has_tag_keyword).alias("tag_as_keyword"),
        )
    )


def sample_for_review(results: DataFrame) -> DataFrame:
    """Sample up to ten full-text results per topic and sentiment, by hash for reproducibility."""
    strata = ["category", "sentiment_label"]
    sample_hash = sha2(concat_ws(":", *RECORD_KEY), 256).alias("lot")
    hashed = results.select(*strata, *RECORD_KEY, "text", sample_hash)
    sampled = top_per_group(hashed, strata, ["lot"], SAMPLE_ROWS, "sample_rank")
    return sampled.select(*strata, "sample_rank", *RECORD_KEY, "text")
