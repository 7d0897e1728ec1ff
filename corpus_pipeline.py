"""From raw documents to a training mix.

Each stage takes (spark, docs, sf_dir), processes the previous stage's full output, and is written
to Parquet before the next one starts. `sf_dir` also holds the `labels` and `benchmark` tables.
Every stage accepts empty input and nulls in any column, and passes extra columns through.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import size, when

from chattergauge.llm.decontamination import decontaminate
from chattergauge.llm.frames import (
    input_column,
    read_table,
    read_texts,
    stored,
    restore_input_columns,
    prefix_input_columns,
)
from chattergauge.llm.mixing import plan_mix
from chattergauge.llm.near_duplicates import drop_near_duplicates
from chattergauge.llm.quality import drop_low_quality, learn_quality_rules
from chattergauge.llm.queries import SOURCE_WEIGHTS
from chattergauge.llm.sanitising import sanitise
from chattergauge.session import build_session


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null, empty and very short texts."""
    return drop_low_quality(
        docs, learn_quality_rules(docs, read_table(spark, sf_dir, "labels"))
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates, exact duplicates and repeated rows, keeping the lowest ID per group."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop the documents that overlap a benchmark item."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and sensitive terms, and recompute `n_chars` for modified texts."""
    masked = sanitise(prefix_input_columns(docs, "doc_id", "text"))
    length = when(size("spans") > 0, F.length("text")).otherwise(
        input_column("n_chars")
    )
    return restore_input_columns(masked, "text", n_chars=length)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the mix in training order: one row per document occurrence, with `epoch` and `position`."""
    return plan_mix(docs, SOURCE_WEIGHTS).documents()


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, writing the result to `output` if given."""
    docs = read_texts(spark, sf_dir)
    for stage_number, (_, stage) in enumerate(STAGES, 1):
        docs = stored(
            stage(spark, docs, sf_dir), output if stage_number == len(STAGES) else None
        )
    return docs


def main() -> None:
    parser = ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "data", help="folder with the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="new folder for the mix")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.data, args.output)


if __name__ == "__main__":
    main()
