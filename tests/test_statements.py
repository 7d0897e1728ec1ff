"""Check that each query with a DuckDB reference statement returns exactly the same rows."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from chattergauge.queries.catalog import discover_queries
from chattergauge.queries.statements import load_statements
from tests.comparison import assert_matches_reference, stated_result


@pytest.mark.parametrize(
    "name", sorted(discover_queries().keys() & load_statements().keys())
)
def test_query_matches_reference_sql(spark, awkward_dir, name):
    assert len(stated_result(name, awkward_dir)) > 0
    assert_matches_reference(
        discover_queries()[name](spark, awkward_dir), name, awkward_dir
    )


@pytest.fixture(scope="module")
def idle_dir(awkward_dir, tmp_path_factory):
    """Create an input directory with model and config tables but no posts or documents."""
    data_dir = tmp_path_factory.mktemp("idle")
    static_tables = (
        "feed_configs",
        "model_terms",
        "model_classes",
        "sentiment_lexicon",
        "stop_words",
    )
    for file in Path(awkward_dir).iterdir():
        table = pq.read_table(file)
        pq.write_table(
            table if file.stem in static_tables else table.slice(0, 0),
            data_dir / file.name,
        )
    return str(data_dir)


@pytest.mark.parametrize(
    "name",
    [
        "ingest_feeds",
        "enrich_message_stream",
        "news_comment_lag",
        "story_spread",
        "vocabulary_fit",
        "label_index_fit",
        "message_clusters",
        "latent_themes",
    ],
)
def test_empty_input_returns_no_rows(spark, idle_dir, name):
    assert discover_queries()[name](spark, idle_dir).collect() == []
