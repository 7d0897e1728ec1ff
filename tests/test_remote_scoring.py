"""Tests for processing with a remote scorer that can fail. Endpoints and responses are stubbed."""

import json
import random
import time
from dataclasses import replace
from datetime import UTC, datetime
from types import SimpleNamespace

import pytest

from chattergauge.models.enrichment import Enricher
from chattergauge.models.scorers import EndpointScorer
from chattergauge.models.topics import TopicModel
from chattergauge.operators.scorer_log import get_failed_calls
from chattergauge.queries.inputs import Inputs
from chattergauge.sources.schemas import MESSAGE_LOG, MODEL_CLASSES, SCORER_CALLS
from tests.comparison import stated_result

SENT_AT = datetime(2025, 3, 1, tzinfo=UTC)
SUCCESS_RESPONSE = (200, '[{"label":"negative","score":0.5}]')


@pytest.fixture
def inputs(spark, awkward_dir):
    return Inputs(spark, awkward_dir)


@pytest.fixture
def remote(tmp_path):
    """Provide a factory for stub scorers that fail on given snippets, and a shared call counter."""
    counter_path = tmp_path / "tally"
    counter_path.touch()

    def make_scorer(**failures):
        def stub_endpoint(payload):
            with counter_path.open("a") as counter_file:
                counter_file.write(".")
            time.sleep(random.random() / 200)
            return failures.get(json.loads(payload)["inputs"], SUCCESS_RESPONSE)

        return EndpointScorer(stub_endpoint)

    return SimpleNamespace(
        scorer=make_scorer, calls=lambda: counter_path.stat().st_size
    )


def test_join_based_model_matches_reference_with_one_scorer_call_per_record(
    inputs, remote
):
    join_model = TopicModel.from_tables(
        inputs.model_terms(),
        inputs.read(MODEL_CLASSES),
        inputs.stop_words(),
        max_broadcast_terms=9,
    )
    expected_calls = (
        stated_result("sentiment_requests", inputs.root)["skipped"]
        .to_pylist()
        .count(False)
    )
    reference_rows = stated_result("enrich_message_stream", inputs.root).to_pylist()
    columns = ("record_partition", "record_offset", "category", "keywords")
    expected = sorted(tuple(row[name] for name in columns) for row in reference_rows)

    scored_last = Enricher(join_model, remote.scorer()).enrich(inputs.read(MESSAGE_LOG))
    assert (
        sorted(tuple(row[name] for name in columns) for row in scored_last.collect())
        == expected
    )
    assert remote.calls() == expected_calls
    scored_first = join_model.annotate(remote.scorer().score(inputs.messages()))
    assert sorted(scored_first.select(*columns).collect()) == expected
    assert remote.calls() == 2 * expected_calls
