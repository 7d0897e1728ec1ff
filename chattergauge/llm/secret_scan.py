"""Secret detection: a high-recall regex extracts candidates and a random forest classifies them.

A finding is a candidate `value` with the text `before` and `after` it and the `path` of its
document. The whole scan, including model inference, runs as native Spark expressions.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    desc,
    explode,
    expr,
    greatest,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    right,
    sha2,
    size,
    split,
    struct,
    substr,
)

from chattergauge.functions.planning import prevent_inlining
from chattergauge.llm.frames import (
    KEY_COLUMNS,
    bounded_sample,
    document_key,
    stored,
    text_or_empty,
)

MAX_FINDINGS = 10_000
DICTIONARY_WORDS = 4_000
MIN_WORD, MAX_WORD = 3, 8
CONTEXT_CHARS = 48
TREES, MAX_DEPTH = 15, 8
MIN_PROBABILITY = 0.5

# Keyword patterns for credentials, harmless identifiers, placeholders and file paths.
SECRET_WORDS = "auth|bearer|credential|key|pass|pwd|secret|token"
HARMLESS_WORDS = (
    "build|checksum|commit|digest|etag|hash|md5|request|revision|sha|trace|uuid|version"
)
PLACEHOLDER_WORDS = (
    r"changeme|dummy|example|placeholder|redacted|sample|your|xxxx|\*\*\*\*|^[$<{%]"
    "|^(true|false|null|none|0|1)$"
)
SAMPLE_PATHS = "doc|example|fixture|lock|readme|sample|test"
SETTINGS_PATHS = "conf|credential|env|properties|secret|settings"

_ASSIGNMENT = r"""[=:] {0,3}["']?"""
_VALUE_CHAR = r"""[^\s"'`,;=:]"""
_SECRET_NAME = rf"""(?i:{SECRET_WORDS})[\w.-]{{0,{CONTEXT_CHARS}}}["']? {{0,3}}"""
# Matches an assigned value of at least 8 characters, a value of any length assigned to a
# credential-like name, or a run of at least 16 characters that could be an encoded key.
CANDIDATE_PATTERN = (
    rf"{_ASSIGNMENT}{_VALUE_CHAR}{{8,}}+"
    rf"|(?=[=:])(?<={_SECRET_NAME}){_ASSIGNMENT}{_VALUE_CHAR}++"
    r"|(?<![\w+/-])[\w+/-]{16,}+(?:\.[\w-]{16,}+){0,2}+(?!\p{L})"
)
# A match has at least two characters, so each side's context spans at most this many matches.
_NEIGHBOURS = CONTEXT_CHARS // 2


def find_candidates(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Return all findings with their `doc_id` and code point offsets `start` and `end` (exclusive).

    `before` and `after` hold the context around the value, which may include other candidates.
    """
    text = col("text")
    matches = col("matches")
    gaps = col("gaps")
    path_col = col(path) if path else lit(None)
    doc_exprs = [*document_key(), "doc_id", path_col.cast("string").alias("path")]
    doc_cols = [*KEY_COLUMNS, "doc_id", "path"]
    segments = arrays_zip(
        matches.alias("match"),
        F.slice(gaps, 1, size(matches)).alias("gap"),
        F.slice(gaps, 2, size(matches)).alias("rest"),
    )
    match = col("piece.match")
    gap = col("piece.gap")
    assignment_prefix = regexp_extract(match, f"^{_ASSIGNMENT}", 0)
    findings = (
        docs.select(*doc_exprs, text_or_empty().alias("text"))
        .withColumn(
            "matches",
            prevent_inlining(regexp_extract_all(text, lit(CANDIDATE_PATTERN), 0)),
        )
        .filter(size(matches) > 0)
        .select(
            *doc_cols,
            matches,
            prevent_inlining(split(text, CANDIDATE_PATTERN)).alias("gaps"),
        )
        .select(*doc_cols, posexplode(segments).alias("number", "piece"))
        .select(
            *doc_cols,
            "number",
            (F.length(gap) + F.length(match)).alias("advance"),
            right(concat(gap, assignment_prefix), lit(CONTEXT_CHARS)).alias("before"),
            assignment_prefix.alias("lead"),
            substr(match, F.length(assignment_prefix) + 1).alias("value"),
            F.left("piece.rest", lit(CONTEXT_CHARS)).alias("after"),
        )
        .distinct()
    )
    doc_window = Window.partitionBy(*doc_cols).orderBy("number")
    context_width = lit(CONTEXT_CHARS)
    suffixes = collect_list(right(concat("before", "value"), context_width))
    prefixes = collect_list(F.left(concat("lead", "value", "after"), context_width))
    left_context = suffixes.over(doc_window.rowsBetween(-_NEIGHBOURS, -1))
    right_context = prefixes.over(doc_window.rowsBetween(1, _NEIGHBOURS))
    end = F.sum("advance").over(doc_window)
    return findings.select(
        "doc_id",
        "path",
        (end - F.length("value")).alias("start"),
        end.alias("end"),
        right(concat_ws("", left_context, "before"), context_width).alias("before"),
        "value",
        F.left(concat_ws("", "after", right_context), context_width).alias("after"),
    )


def _dictionary_coverage(dictionary: Sequence[str]) -> Column:
    """Count the characters of `value` that are covered by a dictionary word."""
    words = ", ".join(f"'{word}'" for word in ("", *dictionary))
    return expr(f"""
        aggregate(
          regexp_extract_all(lower(value), '[a-z]{{{MIN_WORD},64}}', 0), 0,
          (covered, run) -> covered + size(array_distinct(flatten(transform(
            sequence(1, length(run) - {MIN_WORD - 1}),
            at -> flatten(transform(
              filter(
                sequence({MIN_WORD}, least({MAX_WORD}, length(run) - at + 1)),
                n -> substr(run, at, n) IN ({words})),
              n -> sequence(at, at + n - 1))))))))
    """)


def _feature_columns(dictionary: Sequence[str]) -> dict[str, Column]:
    value = col("value")
    length = greatest(F.length("value"), lit(1))
    before, after, path = (
        lower(coalesce(name, lit(""))) for name in ("before", "after", "path")
    )
    preceding_words = regexp_extract(before, r"(\w+\W+)?\w+\W*$", 0)

    def match_ratio(pattern: str) -> Column:
        return regexp_count(value, lit(pattern)) / length

    features = {
        "length": length,
        "transitions": match_ratio("[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+"),
        "digits": match_ratio("[0-9]"),
        "capitals": match_ratio("[A-Z]"),
        "separators": match_ratio("[-_./]"),
        "coverage": _dictionary_coverage(dictionary) / length,
        "placeholder": lower(value).rlike(PLACEHOLDER_WORDS),
        "assigned": before.rlike(f"{_ASSIGNMENT}$"),
        "is_name": after.rlike(rf"""^["']? {{0,3}}{_ASSIGNMENT}{_VALUE_CHAR}"""),
        "secret_before": preceding_words.rlike(SECRET_WORDS),
        "harmless_before": preceding_words.rlike(
            f"(?<![a-z])({HARMLESS_WORDS})(?![a-z])"
        ),
        "secret_after": after.rlike(SECRET_WORDS),
        "sample_path": path.rlike(SAMPLE_PATHS),
        "settings_path": path.rlike(SETTINGS_PATHS),
    }
    return {name: feature.cast("double") for name, feature in features.items()}


def _with_features(findings: DataFrame, dictionary: Sequence[str]) -> DataFrame:
    features = struct(
        *(value.alias(name) for name, value in _feature_columns(dictionary).items())
    )
    return findings.withColumn("features", prevent_inlining(features))


def _tree_to_sql(lines: Iterator[str], feature_names: Sequence[str]) -> str:
    """Convert the lines of an MLlib tree's debug string to a nested SQL IF expression."""
    line = next(lines).strip()
    if line.startswith("Predict: "):
        return f"{line.removeprefix('Predict: ')}D"
    feature, threshold = re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    left = _tree_to_sql(lines, feature_names)
    next(lines)
    return f"IF(features.{feature_names[int(feature)]} <= {threshold}D, {left}, {_tree_to_sql(lines, feature_names)})"


@dataclass(frozen=True)
class SecretForest:
    """A random forest for secret detection, compiled to SQL.

    `dictionary` holds lowercase words. Each expression in `trees` returns the probability that a
    finding is a secret.
    """

    dictionary: tuple[str, ...]
    trees: tuple[str, ...]

    def judge(self, findings: DataFrame) -> DataFrame:
        """Add each finding's `probability` of being a secret."""
        probability = expr(" + ".join(self.trees)) / len(self.trees)
        features = _with_features(findings, self.dictionary)
        return features.withColumn("probability", prevent_inlining(probability)).drop(
            "features"
        )


def fit_secret_forest(
    findings: DataFrame, max_findings: int = MAX_FINDINGS
) -> SecretForest:
    """Fit on a deterministic sample of at most `max_findings` findings labelled by `is_secret`.

    The dictionary holds the most frequent words in their context. Findings with a null value or
    label are ignored. If none remain, the returned forest reports every candidate as a secret.
    """
    columns = ["path", "before", "value", "after", "is_secret"]
    labelled = findings.select(*columns).dropna(subset=["value", "is_secret"])
    sample = stored(bounded_sample(labelled, max_findings, columns))
    if sample.isEmpty():
        return SecretForest((), ("1D",))

    word_pattern = lit(rf"(?<!\p{{L}})[a-z]{{{MIN_WORD},{MAX_WORD}}}(?!\p{{L}})")
    words = regexp_extract_all(
        lower(concat_ws(" ", "before", "after")), word_pattern, 0
    )
    counts = sample.select(explode(words).alias("word")).groupBy("word").count()
    top_words = counts.orderBy(desc("count"), "word").limit(DICTIONARY_WORDS)
    dictionary = tuple(row.word for row in top_words.collect())

    label = col("is_secret").cast("double").alias("label")
    examples = stored(_with_features(sample, dictionary).select("features.*", label))
    feature_names = examples.columns[:-1]
    # With 0/1 labels, minimising variance minimises Gini impurity and leaves predict probabilities.
    regressor = RandomForestRegressor(
        numTrees=TREES, maxDepth=MAX_DEPTH, featureSubsetStrategy="0.5", seed=0
    )
    forest = regressor.fit(
        VectorAssembler(inputCols=feature_names, outputCol="features").transform(
            examples
        )
    )
    tree_dumps = (iter(tree.toDebugString.splitlines()[1:]) for tree in forest.trees)
    return SecretForest(
        dictionary, tuple(_tree_to_sql(lines, feature_names) for lines in tree_dumps)
    )


def scan_secrets(
    docs: DataFrame,
    forest: SecretForest,
    path: str | None = None,
    min_probability: float = MIN_PROBABILITY,
) -> DataFrame:
    """Return one row per secret: `doc_id`, `path`, `start`, `end`, `probability`, `fingerprint`.

    `path` names the column that holds each document's source path. The fingerprint is the SHA-256
    of the secret; the secret itself is never returned. Null and empty texts produce no rows, and
    secrets in duplicate rows are reported once.
    """
    scored = forest.judge(find_candidates(docs, path))
    return scored.filter(col("probability") >= min_probability).select(
        "doc_id",
        "path",
        "start",
        "end",
        "probability",
        sha2("value", 256).alias("fingerprint"),
    )
