"""Tests for the sentiment scorers. All endpoints, responses and credentials are fake."""

import http.client
import json
import logging
import subprocess
import sys
from dataclasses import replace
from datetime import datetime
from types import SimpleNamespace

from pyspark import cloudpickle

from chattergauge.functions.sentiment import LABELS
from chattergauge.models.bundle import load_topic_model
from chattergauge.models.scorers import ClassifierScorer, EndpointScorer, Lexicon
from chattergauge.plans.train import train_sentiment
from chattergauge.queries.inputs import Inputs
from chattergauge.sources.http import JsonService, SearchService
from chattergauge.sources.schemas import MESSAGE_LOG, SENTIMENT_LEXICON
from tests.comparison import assert_matches_reference, first_hash_byte, stated_result


def texts(spark, values):
    return spark.createDataFrame([(value,) for value in values], "text string")


def test_lexicon_above_inline_limit_matches_reference(spark, awkward_dir):
    inputs = Inputs(spark, awkward_dir)
    scored_df = Lexicon.load(inputs.read(SENTIMENT_LEXICON), limit=5).score(
        inputs.messages()
    )
    columns = stated_result("lexicon_sentiment", awkward_dir).column_names
    assert_matches_reference(
        scored_df.select(*columns), "lexicon_sentiment", awkward_dir
    )


def test_empty_lexicon_scores_text_as_neutral(spark):
    scored_df = Lexicon.load(SENTIMENT_LEXICON.empty(spark)).score(
        texts(spark, ["anything"])
    )
    assert scored_df.first() == ("anything", 0, 0, "neutral", 0.0)


def test_endpoint_scorer_preserves_rows_when_requests_fail(spark):
    responses = {
        "fine": (200, '[[{"label":"POSITIVE","score":0.75}]]'),
        "busy": (503, '[[{"label":"positive","score":0.9}]]'),
        "garbled": (200, "<html>"),
    }
    scorer = EndpointScorer(lambda payload: responses[json.loads(payload)["inputs"]])
    scored_df = scorer.score(
        texts(spark, [" fine\n", "busy", "garbled", "raises", " ", None])
    )
    rows_by_text = {row.text: row for row in scored_df.collect()}
    assert {text: row[1:4] for text, row in rows_by_text.items()} == {
        " fine\n": ("ok", "POSITIVE", 0.75),
        "busy": ("http_error", "neutral", 0.0),
        "garbled": ("bad_body", "neutral", 0.0),
        "raises": ("http_error", "neutral", 0.0),
        " ": ("blank", "neutral", 0.0),
        None: ("blank", "neutral", 0.0),
    }
    assert rows_by_text[None].latency_ms == 0


def test_source_tag_is_analysed_unless_stripped(spark, awkward_dir):
    record = (
        0,
        0,
        "topic",
        b"key",
        b"[YTB dreadful tailword] rocket",
        datetime(2025, 3, 1),
    )
    records_df = spark.createDataFrame([record], MESSAGE_LOG.schema)
    enricher = Inputs(spark, awkward_dir).enricher()
    tagged = enricher.enrich(records_df).first()
    stripped = replace(enricher, strip_tag=True).enrich(records_df).first()
    assert (tagged.sentiment_label, tagged.keywords[0]) == ("negative", "tailword")
    assert (stripped.sentiment_label, stripped.keywords) == ("neutral", ["rocket"])
    assert (stripped.id, stripped.text) == (tagged.id, tagged.text)


def test_services_send_credentials_and_reuse_connections(monkeypatch):
    connected_hosts, requests = [], []

    def fake_connection(host, timeout):
        connected_hosts.append(host)
        return SimpleNamespace(
            sock=None,
            request=lambda *args, **kwargs: requests.append((*args, kwargs)),
            getresponse=lambda: SimpleNamespace(status=429, read=lambda: b"later"),
        )

    monkeypatch.setattr(http.client, "HTTPSConnection", fake_connection)
    scorer = JsonService("https://scorer.example/model", "made-up")
    search = SearchService("https://search.example/", "key", "made-up&more")
    for _ in range(3):
        assert scorer('{"inputs":"é"}') == search("/v2/find?q=a") == (429, "later")
    assert connected_hosts == ["scorer.example", "search.example"]
    assert (*requests[0][:2], requests[0][2]["body"]) == (
        "POST",
        "/model",
        '{"inputs":"é"}'.encode(),
    )
    assert requests[0][2]["headers"]["Authorization"] == "Bearer made-up"
    assert requests[1][:2] == ("GET", "/v2/find?q=a&key=made-up%26more")
    assert "made-up" not in repr([scorer, search])


def test_service_unpickles_without_importing_package(tmp_path):
    pickled = cloudpickle.dumps(JsonService("https://scorer.example", "made-up"))
    script = "import pickle, sys; pickle.load(sys.stdin.buffer); print('chattergauge' in sys.modules)"
    output = subprocess.check_output(
        [sys.executable, "-c", script], input=pickled, cwd=tmp_path
    )
    assert output.strip() == b"False"


def test_local_classifier_learns_logged_sentiment_labels(spark, medium_dir, tmp_path):
    inputs = Inputs(spark, medium_dir)
    model_dir = str(tmp_path)
    holdout_df = train_sentiment(
        inputs.messages(), inputs.calls(), inputs.stop_words(), model_dir
    )
    rows = holdout_df.collect()
    cache = stated_result("sentiment_reply_cache", medium_dir).to_pylist()
    assert sorted(row[:2] for row in rows) == sorted(
        (entry["snippet"], label)
        for entry in cache
        if (label := (entry["sentiment_label"] or "").lower()) in LABELS
        and first_hash_byte(entry["snippet"]) % 5 == 0
    )
    assert sum(row.label == row.predicted_label for row in rows) >= 0.5 * len(rows)

    scorer = ClassifierScorer(load_topic_model(spark, model_dir))
    blank_row, holdout_row = scorer.score(
        texts(spark, ["\n", rows[0].snippet])
    ).collect()
    assert blank_row[1:] == ("neutral", 0.0)
    assert holdout_row.sentiment_label == rows[0].predicted_label
