"""Tests for the physical plan properties that determine how jobs scale to large tables."""

import re

import pytest
from pyspark.sql.functions import col, expr, spark_partition_id

from chattergauge.operators import scorer_log
from chattergauge.operators.groups import salted_join, top_per_group
from chattergauge.operators.messages import deduplicate_mentions, decode_records
from chattergauge.operators.responses import (
    COMMENT_PAGE,
    extract_comments,
    parse_pages,
    rejected_responses,
)
from chattergauge.operators.scorer_log import get_latest_sentiments
from chattergauge.operators.search import find_keyword_matches, find_window_matches
from chattergauge.queries.inputs import Inputs
from chattergauge.queries.topics.deployed import unknown_terms_approx
from chattergauge.queries.topics.fitting import corpus_tfidf
from chattergauge.reports.audience import estimate_commenter_reach
from chattergauge.reports.offsets import audit_offsets
from chattergauge.reports.reputation import compute_daily_shares
from chattergauge.reports.scorer import compute_label_agreement
from chattergauge.session import temporary_settings
from chattergauge.sources import schemas
from chattergauge.storage import materialize


@pytest.fixture
def inputs(spark, awkward_dir):
    return Inputs(spark, awkward_dir)


@pytest.fixture
def final_plan(capsys):
    def run_and_explain(df):
        df.collect()
        df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return run_and_explain


def test_enrichment_is_single_pass_without_shuffle(inputs, final_plan):
    plan = final_plan(inputs.enricher().enrich(inputs.read(schemas.MESSAGE_LOG)))
    assert "Exchange" not in plan
    assert "BatchEvalPython" not in plan
    assert plan.count("ArrowEvalPython") == plan.count("weigh_terms") == 1
    assert plan.count("regexp_extract_all") == 1


def test_search_uses_equi_join(inputs, final_plan):
    plan = final_plan(
        find_keyword_matches(inputs.configs(), inputs.read(schemas.POST_ARCHIVE))
    )
    assert not re.search("NestedLoop|Cartesian", plan)


def test_response_bodies_are_parsed_once(inputs, final_plan):
    reach = estimate_commenter_reach(
        extract_comments(inputs.read(schemas.COMMENT_RESPONSES))
    )
    assert final_plan(reach).count("from_json") == 1
    assert (
        final_plan(get_latest_sentiments(inputs.read(schemas.SCORER_CALLS))).count(
            "parseJson"
        )
        == 1
    )


def test_publishing_and_quarantine_reuse_parsed_pages(inputs, final_plan):
    pages = materialize(
        parse_pages(inputs.read(schemas.COMMENT_RESPONSES), COMMENT_PAGE)
    )
    assert pages.filter("items IS NOT NULL AND body IS NOT NULL").isEmpty()
    assert "json" not in final_plan(extract_comments(pages)).lower()
    assert "isnull(items" in final_plan(rejected_responses({COMMENT_PAGE: pages}))


def test_search_pushes_down_kind_and_date_filters_to_body_scan(
    spark, inputs, final_plan
):
    with temporary_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = final_plan(
            find_window_matches(inputs.configs(), inputs.read(schemas.POST_ARCHIVE))
        )
    (scan,) = (line for line in plan.splitlines() if "body:string" in line)
    for predicate in (
        "In(kind",
        "GreaterThanOrEqual(published_at",
        "LessThan(published_at",
    ):
        assert predicate in scan


@pytest.mark.parametrize("query", [corpus_tfidf, unknown_terms_approx])
def test_tokens_are_not_joined_by_term(inputs, final_plan, query):
    assert "Join" not in final_plan(query(inputs.spark, inputs.root))


@pytest.mark.parametrize("how", ["left", "semi"])
def test_salted_join_distributes_skewed_key_without_aqe_or_broadcast(spark, how):
    conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    skewed_df = spark.range(9000).withColumn("key", expr("IF(id % 3 > 0, id, 0)"))
    with temporary_settings(spark, conf):
        joined_df = salted_join(
            skewed_df, spark.range(9000).toDF("key"), ["key"], ["id"], how
        )
        partition_sizes = [
            n for _, n in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 9000 and max(partition_sizes) < 1500


def test_mention_counts_use_single_scan_without_sort_aggregate(inputs, final_plan):
    mentions = deduplicate_mentions(decode_records(inputs.read(schemas.MESSAGE_LOG)))
    plan = final_plan(compute_daily_shares(mentions))
    assert plan.count("FileScan") == 1
    assert "SortAggregate" not in plan


def test_offset_audit_prunes_record_value_column(inputs, final_plan):
    assert "record_value" not in final_plan(
        audit_offsets(inputs.read(schemas.MESSAGE_LOG))
    )


def test_top_per_group_applies_limit_before_shuffle(spark, final_plan):
    df = spark.range(100).withColumn("hot", col("id") > 0)
    plan = final_plan(top_per_group(df, ["hot"], ["id"], 3, "place"))
    assert re.search(r"Exchange.*WindowGroupLimit[^\n]*Partial", plan, re.DOTALL)


def test_logged_sentiment_avoids_broadcast_join(inputs, final_plan):
    plan = final_plan(
        scorer_log.with_logged_sentiment(inputs.messages(), inputs.calls())
    )
    assert "Join" in plan and "Broadcast" not in plan


def test_snippet_sentiments_avoid_broadcast_join(inputs, final_plan):
    plan = final_plan(
        scorer_log.get_snippet_sentiments(inputs.messages(), inputs.calls())
    )
    assert "Join" in plan and "Broadcast" not in plan


def test_retry_plan_avoids_broadcast_join(inputs, final_plan):
    plan = final_plan(scorer_log.build_retry_plan(inputs.messages(), inputs.calls()))
    assert "Join" in plan and "Broadcast" not in plan


def test_retry_queue_avoids_broadcast_join(inputs, final_plan):
    plan = final_plan(scorer_log.build_retry_queue(inputs.messages(), inputs.calls()))
    assert "Join" in plan and "Broadcast" not in plan


def test_label_agreement_avoids_broadcast_join(inputs, final_plan):
    plan = final_plan(
        compute_label_agreement(
            inputs.scored_messages(), get_latest_sentiments(inputs.calls())
        )
    )
    assert "Join" in plan and "Broadcast" not in plan
