"""Tests for text statistics and learned quality rules. All low-quality samples are synthetic."""

import numpy as np
from pyspark.sql.functions import lit

from chattergauge.llm.decision_list import (
    Condition,
    DecisionList,
    Rule,
    learn_decision_list,
)
from chattergauge.llm.frames import read_table
from chattergauge.llm.quality import drop_low_quality, learn_quality_rules, with_quality
from chattergauge.llm.queries import quality_filter_results
from tests.comparison import assert_same_rows, run_duckdb_query
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    collect_and_check_passthrough,
    documents,
    prose,
    statement,
)

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
RULES = DecisionList(
    (
        Rule(
            (
                Condition("symbols_per_word", True, 0.5),
                Condition("digit_share", False, 0.1),
            )
        ),
        Rule((Condition("capital_share", True, 0.5),)),
    )
)


def test_statistics_and_filter_results_match_expected_values(spark):
    repeated = prose("half", 25)
    expected_counts = {
        "a b c x a b c": (7, 7, 0, 0, 6),
        "a a a a": (4, 4, 0, 0, 4),
        "a b c A b c": (6, 6, 0, 0, 0),
        "😀<b> é | #": (3, 8, 4, 0, 0),
        "x\n\n \nx\nx \n \nx": (4, 4, 0, 2, 4),
        "go " * 30_000: (30_000, 60_000, 0, 0, 30_000),
        None: (0, 0, 0, 0, 0),
    }
    expected_outcomes = {
        prose(1, 49): (True, False, None),
        prose(1, 50): (False, True, None),
        f"{repeated} {prose(2, 50)} {repeated}": (False, True, None),
        f"{repeated} {prose(2, 49)} {repeated}": (True, False, None),
        prose(3, 60).upper(): (False, False, "capital_share > 0.5"),
        prose(3, 60).upper().replace(" ", "# "): (False, False, str(RULES.rules[0])),
    }
    rows = [*enumerate([*expected_counts, *expected_outcomes]), *EDGE_CASE_ROWS]
    result = collect_and_check_passthrough(
        with_quality(documents(spark, rows).withColumn("KEPT", lit(7)), RULES)
    )
    by_text = {row.text: row for row in result}
    assert len(result) == len(rows)
    assert {
        text: tuple(by_text[text][name] for name in COUNTS) for text in expected_counts
    } == expected_counts
    for text, expected in expected_outcomes.items():
        row = by_text[text]
        assert (row.base_failed, row.kept, row.rejected_by) == expected


def test_sequential_covering_recovers_true_rules_despite_label_noise():
    rng = np.random.default_rng(1)
    train, held_out = ({name: rng.random(4000) for name in "xyz"} for _ in range(2))

    def true_labels(features):
        return (features["x"] > 0.7) & (features["y"] <= 0.4) | (features["z"] > 0.9)

    model = learn_decision_list(train, true_labels(train) ^ (rng.random(4000) < 0.03))
    predicted = np.any([rule.holds(held_out) for rule in model.rules], axis=0)
    assert np.mean(predicted == true_labels(held_out)) > 0.98
    assert len(model.rules) <= 4


def test_single_class_or_constant_features_produce_no_rules():
    features = {"x": np.arange(10.0)}
    assert learn_decision_list(features, np.ones(10, bool)) == DecisionList()
    assert learn_decision_list(features, np.zeros(10, bool)) == DecisionList()
    assert learn_decision_list({"x": np.zeros(10)}, np.arange(10) < 5) == DecisionList()


def test_query_matches_reference_sql_and_uses_no_python_udfs(spark, medium_dir, capsys):
    result = quality_filter_results(spark, medium_dir)
    expected = run_duckdb_query(statement("text_statistics"), medium_dir)
    assert_same_rows(result.select(*expected.column_names).toArrow(), expected)
    result.explain()
    assert "Python" not in capsys.readouterr().out


def test_rules_generalise_to_held_out_labels(spark, medium_dir):
    docs, labels = (
        read_table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    rules = learn_quality_rules(docs, labels.filter("doc_id % 3 > 0"))
    predictions = with_quality(
        docs.join(labels.filter("doc_id % 3 = 0"), "doc_id"), rules
    ).collect()
    assert (
        np.mean([(row.rejected_by is None) == row.quality for row in predictions])
        >= 0.95
    )


def test_empty_table_and_unusable_labels(spark):
    docs = documents(spark, [])
    labels = spark.createDataFrame(
        [(None, 0), (1, None), (2, 0)], "doc_id long, quality int"
    )
    assert (
        collect_and_check_passthrough(
            drop_low_quality(docs, learn_quality_rules(docs, labels))
        )
        == []
    )
