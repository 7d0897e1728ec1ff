"""Masking of personal data and of terms that could re-identify it after masking.

Implements the disclosure model of Sánchez and Batet ("C-sanitized", 2016), with probabilities
estimated from document frequencies in the corpus. A term t discloses the fraction
PMI(c; t) / IC(c) of the information in an entity c, where IC(c) = -log p(c). A disclosure of 1
means the term only occurs together with the entity.

Entities are the e-mail addresses, IP addresses, card numbers and phone numbers in the texts, and
any terms that the policy protects.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Container, Iterator, Mapping
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    log,
    octet_length,
    size,
    transform,
    try_divide,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from chattergauge.functions.planning import prevent_inlining
from chattergauge.llm.frames import (
    KEY_COLUMNS,
    document_key,
    input_column,
    joined,
    limit_arrow_batches,
    stored,
    restore_input_columns,
    text_or_empty,
    prefix_input_columns,
)
from chattergauge.llm.kernels.arrays import iter_text_blocks
from chattergauge.llm.kernels.personal import (
    Mentions,
    distinct_terms,
    sort_spans,
    replace_spans,
)
from chattergauge.operators.groups import salted_join

MAX_BROADCAST_BYTES = 8 * 2**20
_CONTENTS_TYPE = pa.struct(
    dict.fromkeys(("entities", "terms", "enclosed"), pa.list_(pa.string()))
)
_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
_MASKED_TYPE = pa.struct({"spans": pa.list_(_SPAN_TYPE), "text": pa.string()})


@dataclass(frozen=True)
class SanitisationPolicy:
    """Protected terms and disclosure thresholds. All terms must be lowercase.

    A term is revealing if it discloses at least `max_disclosure` of some entity and co-occurs with
    it, at any distance, in at least `min_texts` distinct texts; fewer are insufficient evidence.
    A revealing term is replaced by its nearest non-revealing ancestor in the `broader` hierarchy,
    or redacted if there is none. This applies to documents that mention an entity, or to all
    documents if `everywhere` is set.
    """

    max_disclosure: float = 0.9
    min_texts: int = 3
    protected: frozenset[str] = frozenset()
    broader: Mapping[str, str] = field(default_factory=dict)
    everywhere: bool = False

    def generalisations(self) -> dict[str, list[str]]:
        """Map each term to its broader terms, nearest first, excluding protected terms."""
        chains = {}
        for term in self.broader:
            chain = [term]
            while (
                parent := self.broader.get(chain[-1])
            ) is not None and parent not in chain:
                chain.append(parent)
            chains[term] = [
                ancestor for ancestor in chain[1:] if ancestor not in self.protected
            ]
        return chains


DEFAULT_POLICY = SanitisationPolicy()


def _disclosure(cooccurrences: Column, entity_doc_count: Column, n_docs: int) -> Column:
    """Compute PMI / IC for a term in `with_term` documents. It increases with `cooccurrences`."""
    information_content = -log(entity_doc_count / n_docs)
    return try_divide(
        log(cooccurrences / col("with_term")) + information_content, information_content
    )


def _texts_with_entities(texts: DataFrame, protected: frozenset[str]) -> DataFrame:
    """For each text with an entity, hash its `entities`, `terms` and terms `enclosed` in mentions."""

    def parse_text(text: str) -> dict | None:
        mentions = Mentions(text, protected)
        if not mentions.spans:
            return None
        terms = distinct_terms(text)
        enclosed = terms - {term[0].lower() for term in mentions.other_terms()}
        return {"entities": mentions.entities(), "terms": terms, "enclosed": enclosed}

    @arrow_udf(from_arrow_type(_CONTENTS_TYPE))
    def parse_texts(texts: pa.Array) -> pa.Array:
        return pa.array([parse_text(text.as_py()) for text in texts], _CONTENTS_TYPE)

    def hash_field(name: str) -> Column:
        return transform(f"found.{name}", lambda value: xxhash64(value)).alias(name)

    return (
        texts.withColumn("found", prevent_inlining(parse_texts("text")))
        .where(size("found.entities") > 0)
        .select(
            xxhash64("text").alias("version"), *map(hash_field, _CONTENTS_TYPE.names)
        )
    )


def _term_counts(texts: DataFrame, entity_texts: DataFrame) -> DataFrame:
    """Return each `term` with its hash (`word`) and document frequency (`with_term`).

    Terms that only occur inside entity mentions are excluded.
    """

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            counts = Counter()
            for text in block["text"]:
                counts.update(distinct_terms(text.as_py()))
            if counts:
                yield pa.record_batch(
                    {"term": list(counts), "docs": list(counts.values())}
                )

    enclosed_counts = (
        entity_texts.select(explode("enclosed").alias("word")).groupBy("word").count()
    )
    return (
        texts.mapInArrow(count_terms, "term string, docs long")
        .groupBy("term")
        .agg(F.sum("docs").alias("with_term"))
        .withColumn("word", xxhash64("term"))
        .join(enclosed_counts, "word", "left")
        .where(col("with_term") > coalesce("count", lit(0)))
        .drop("count")
    )


def find_revealing_terms(
    docs: DataFrame, policy: SanitisationPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return each revealing `term` with its maximum `disclosure`, using all rows and full texts.

    Each entity is paired with every term in its texts. A pair is pruned early if either side
    occurs in too few texts, or if the term is so common that it would stay below the threshold
    even if it occurred in every document that contains the entity.

    Entities are stored and shuffled only as hashes. An entity that occurs in every document has
    zero information content, so no term reveals it.
    """
    limit_arrow_batches(docs)
    texts = docs.select(text_or_empty().alias("text"))
    n_docs = max(docs.count(), 1)
    entity_doc_count = col("with_entity")
    has_min_support = col("texts") >= policy.min_texts

    def can_reach_threshold(doc_count: Column) -> Column:
        return _disclosure(doc_count, doc_count, n_docs) >= policy.max_disclosure

    entity_texts = stored(_texts_with_entities(texts, policy.protected))
    # Pair each distinct text once, weighted by its number of copies.
    occurrences = entity_texts.select("version", explode("entities").alias("entity"))
    occurrences = occurrences.groupBy("version", "entity").agg(
        count("*").alias("copies")
    )
    entities = (
        occurrences.groupBy("entity")
        .agg(F.sum("copies").alias("with_entity"), count("*").alias("texts"))
        .where(has_min_support & (entity_doc_count < n_docs))
    )
    occurrences = stored(
        salted_join(occurrences, entities.drop("texts"), ["entity"], ["version"])
    )

    max_entity_docs = lit(occurrences.agg(F.max(entity_doc_count)).first()[0] or 1)
    terms = _term_counts(texts, entity_texts)
    terms = stored(
        terms.where(
            (col("with_term") >= policy.min_texts)
            & can_reach_threshold(max_entity_docs)
        )
    )
    term_hashes = entity_texts.dropDuplicates(["version"]).join(
        occurrences, "version", "semi"
    )
    term_hashes = term_hashes.select("version", explode("terms").alias("word"))
    pairs = (
        salted_join(term_hashes, terms, ["word"], ["version"])
        .join(occurrences, "version")
        .where(can_reach_threshold(entity_doc_count))
        .groupBy("entity", "with_entity", "term", "with_term")
        .agg(F.sum("copies").alias("with_both"), count("*").alias("texts"))
        .where(has_min_support)
    )
    disclosure = _disclosure(col("with_both"), entity_doc_count, n_docs)
    scored = pairs.groupBy("term").agg(F.max(disclosure).alias("disclosure"))
    return stored(scored.where(col("disclosure") >= policy.max_disclosure))


def sanitise(
    docs: DataFrame,
    policy: SanitisationPolicy = DEFAULT_POLICY,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Mask each `text` and add the masked `spans` (`kind`, `start`, `end`) of the original.

    Personal data is replaced by a placeholder for its kind, such as `[EMAIL]`, and redacted terms
    by `[TERM]`. Spans use code point offsets, are sorted by start and then kind, and may overlap.
    Texts with no spans, including null texts, are unchanged.

    The revealing terms are broadcast if they fit in `max_broadcast_bytes`, and are joined to the
    documents otherwise.
    """
    protected = policy.protected
    everywhere = policy.everywhere
    ancestors = policy.generalisations()
    revealing_terms = find_revealing_terms(docs, policy).select("term")
    estimated_bytes = (
        revealing_terms.agg(F.sum(octet_length("term") + 8)).first()[0] or 0
    )
    if estimated_bytes <= max_broadcast_bytes:
        terms = frozenset(revealing_terms.toArrow()["term"].to_pylist())
        docs_with_terms = prefix_input_columns(
            docs, lit(None).cast("array<string>").alias("terms")
        )
    else:
        terms = frozenset()
        docs_with_terms = joined(
            docs, _revealing_by_document(docs, revealing_terms, policy), "left"
        )
    broadcast_terms = docs.sparkSession.sparkContext.broadcast(terms)

    def mask_text(text: str, terms_to_mask: Container[str]) -> dict:
        mentions = Mentions(text, protected)
        spans = mentions.spans
        if terms_to_mask and (spans or everywhere):
            spans = sort_spans([*spans, *mentions.places_of(terms_to_mask, "term")])
        replacements = []
        for kind, start, end in spans:
            safe_terms = (
                term
                for term in ancestors.get(text[start:end].lower(), ())
                if term not in terms_to_mask
            )
            replacements.append(next(safe_terms, f"[{kind.upper()}]"))
        return {
            "spans": spans,
            "text": replace_spans(text, spans, replacements) if spans else None,
        }

    @arrow_udf(from_arrow_type(_MASKED_TYPE))
    def mask_texts(texts: pa.Array, terms_by_doc: pa.Array) -> pa.Array:
        term_sets = (
            frozenset(values) if values else broadcast_terms.value
            for values in terms_by_doc.to_pylist()
        )
        return pa.array(
            list(map(mask_text, (text.as_py() or "" for text in texts), term_sets)),
            _MASKED_TYPE,
        )

    masked = docs_with_terms.withColumn(
        "masked", prevent_inlining(mask_texts(input_column("text"), "terms"))
    )
    text = coalesce("masked.text", input_column("text"))
    return restore_input_columns(masked, text=text, spans=col("masked.spans"))


def _revealing_by_document(
    docs: DataFrame, revealing_terms: DataFrame, policy: SanitisationPolicy
) -> DataFrame:
    """Collect the revealing `terms` among each document's terms and their generalisations."""
    protected = policy.protected
    everywhere = policy.everywhere
    ancestors = policy.generalisations()

    def get_candidate_terms(text: str) -> list[str]:
        terms = (
            distinct_terms(text)
            if everywhere or Mentions(text, protected).spans
            else set()
        )
        return list(
            terms.union(*(ancestors[term] for term in terms & ancestors.keys()))
        )

    @arrow_udf("array<string>")
    def list_terms(texts: pa.Array) -> pa.Array:
        return pa.array(
            [get_candidate_terms(text.as_py()) for text in texts], pa.list_(pa.string())
        )

    candidates = stored(
        docs.select(*document_key(), list_terms(text_or_empty()).alias("terms"))
    )
    matches = salted_join(
        candidates.withColumn("term", explode("terms")),
        revealing_terms,
        ["term"],
        KEY_COLUMNS,
    )
    return matches.groupBy(*KEY_COLUMNS).agg(collect_set("term").alias("terms"))
