"""End-to-end tests for the corpus pipeline, with rows targeting each stage. All PII is synthetic."""

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from chattergauge.llm.frames import stored
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    collect_and_check_passthrough,
    documents,
    prose,
    replace_words,
)

BENCHMARK_ITEM = prose("item", 30)
CLEAN_ROWS = [(n, prose(n, 120), "ab"[n % 2]) for n in range(20)]
LOW_QUALITY_ROWS = [(n, prose(n, 120).replace(" ", "### "), "a") for n in range(20, 30)]
DUPLICATE_ROWS = [
    (30, CLEAN_ROWS[3][1], "b"),
    (31, replace_words(CLEAN_ROWS[4][1], {60}), None),
]
CONTAMINATED_ROW = (
    40,
    f"{prose(40, 60)} {replace_words(BENCHMARK_ITEM, {9, 19})}",
    "a",
)
PII_ROW = (50, f"{prose(50, 60)} someone@example.org", "b")


def corpus(spark, rows):
    return documents(spark, rows).withColumn("n_chars", length("text").cast("long"))


@pytest.fixture
def folder(spark, tmp_path):
    labels = [(n, int(n < 20)) for n in range(5, 28)]
    tables = {
        "labels": spark.createDataFrame(labels, "doc_id long, quality int"),
        "benchmark": spark.createDataFrame(
            [(0, BENCHMARK_ITEM)], "item_id long, text string"
        ),
        "documents": corpus(spark, []),
    }
    for name, df in tables.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, folder):
    docs = corpus(
        spark,
        [
            *CLEAN_ROWS,
            *LOW_QUALITY_ROWS,
            *DUPLICATE_ROWS,
            CONTAMINATED_ROW,
            PII_ROW,
            *EDGE_CASE_ROWS,
        ],
    )
    input_schema, outputs = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_schema
        docs = stored(stage(spark, docs, folder))
        outputs.append(collect_and_check_passthrough(docs))

    filtered, deduplicated, decontaminated, masked, mixed = outputs
    retained_ids = [*range(20), 50, 905, 906, 907, 907, None]
    for rows, extra_ids in (
        (filtered, [30, 31, 40, 906]),
        (deduplicated, [40]),
        (decontaminated, []),
        (masked, []),
    ):
        assert sorted((row.doc_id for row in rows), key=str) == sorted(
            retained_ids + extra_ids, key=str
        )
    (changed,) = set(masked) - set(decontaminated)
    assert (changed.text, changed.n_chars) == (
        f"{prose(50, 60)} [EMAIL]",
        len(changed.text),
    )
    assert mixed and {row[: len(input_schema)] for row in mixed} <= set(masked)


def test_empty_corpus(spark, folder):
    assert collect_and_check_passthrough(corpus_pipeline.run(spark, folder)) == []
