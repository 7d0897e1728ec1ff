"""Tests for the batch jobs, with a focus on idempotent reruns."""

import json
from datetime import UTC, date, datetime

import numpy as np
import pytest
from pyspark.sql.functions import col

from chattergauge.cli.main import main
from chattergauge.functions.planning import salt_bucket
from chattergauge.functions.times import utc_day
from chattergauge.models.bundle import load_topic_model
from chattergauge.operators.scorer_log import parse_replies
from chattergauge.plans.articles import ArticleStore
from chattergauge.plans.ingest import ResponsePaths
from chattergauge.plans.poll import Providers, start_polling
from chattergauge.plans.repair import SentimentStore
from chattergauge.queries.inputs import Inputs
from chattergauge.queries.messages.enrichment import feeds_to_results
from chattergauge.queries.topics.fitting import topic_retrain_rescore
from chattergauge.sources import schemas
from chattergauge.sources.corpus import read_corpus
from chattergauge.sources.history import split_into_loads
from chattergauge.streaming.runner import StreamRun
from tests.comparison import assert_matches_reference, reference_tokenize, stated_result

CORPUS_TREE = {
    "c++ news/1.txt": "\ufeffcompiler\r\n\r\ntemplate compiler",
    "c++ news/2.txt": "template compiler",
    "c++ news/empty.txt": "",
    "sport/1.txt": "goal team é",
    "sport/2.txt": "team goal",
}
IGNORED_PATHS = ("stray.txt", "sport/.hidden.txt", "sport/3.txt.bak", "sport/old/4.txt")


@pytest.fixture
def inputs(spark, awkward_dir):
    return Inputs(spark, awkward_dir)


@pytest.fixture
def corpus(tmp_path):
    root = tmp_path / "corpus [1]"
    for name, text in (CORPUS_TREE | dict.fromkeys(IGNORED_PATHS, "goal")).items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(text.encode())
    return str(root)


def get_top_terms(terms, vocabulary):
    def sort_key(term):
        return (
            -terms.count(term) * vocabulary[term]["idf"],
            vocabulary[term]["term_idx"],
        )

    return sorted(vocabulary.keys() & set(terms), key=sort_key)[:3]


def test_read_corpus_returns_whole_files_labeled_by_directory(spark, corpus):
    expected = [(name, name.split("/")[0], text) for name, text in CORPUS_TREE.items()]
    assert sorted(read_corpus(spark, corpus).collect()) == expected


def test_train_command_saves_loadable_model(spark, corpus, tmp_path):
    model_dir = tmp_path / "model"
    main(["train", corpus, str(model_dir)])
    assert {path.name for path in model_dir.glob("[!_]*")} == {"vec", "lr", "indexer"}
    post = spark.createDataFrame([("What a goal!",)], "text string")
    assert (
        load_topic_model(spark, str(model_dir)).annotate(post).first().category
        == "sport"
    )


def test_ingestion_and_processing_are_idempotent(spark, inputs, tmp_path):
    topic, quarantine, results, checkpoint = (str(tmp_path / name) for name in "abcd")
    scorer_args = ["--lexicon", inputs.path(schemas.SENTIMENT_LEXICON)]
    follow_args = ["follow", inputs.root, topic, quarantine, str(tmp_path / "followed")]
    for publish_args in (follow_args, ["ingest", inputs.root, topic, quarantine]):
        main(publish_args)
        main(
            [
                "search",
                *map(inputs.path, (schemas.FEED_CONFIGS, schemas.POST_ARCHIVE)),
                topic,
            ]
        )
        main(
            [
                "process",
                inputs.root,
                topic,
                results,
                checkpoint,
                "--published",
                *scorer_args,
            ]
        )

    poll_count, search_count, rejected_count = (
        len(stated_result(name, inputs.root))
        for name in ("ingest_feeds", "archive_search_ingest", "response_quarantine")
    )
    row_counts = [
        spark.read.parquet(table).count() for table in (topic, results, quarantine)
    ]
    assert row_counts == [
        poll_count + search_count,
        poll_count + search_count,
        rejected_count,
    ]


def test_shifting_search_window_does_not_republish_posts(spark, tmp_path):
    archive = str(tmp_path / "archive")
    topic = str(tmp_path / "topic")
    published_at = datetime(2025, 3, 10, tzinfo=UTC)
    post = (1, "NEWS", "article", None, published_at, published_at, "Acme", None)
    spark.createDataFrame([post], schemas.POST_ARCHIVE.schema).write.parquet(archive)
    for day in (11, 12):
        config = (1, "NEWS", "a", "acme", date(2025, 3, day), 5, 0, 3)
        configs_path = str(tmp_path / f"configs-{day}")
        spark.createDataFrame([config], schemas.FEED_CONFIGS.schema).write.parquet(
            configs_path
        )
        main(["search", configs_path, archive, topic])
    assert spark.read.parquet(topic).count() == 1


def test_backfill_overwrites_only_affected_day_partitions(spark, inputs, tmp_path):
    output = str(tmp_path / "results")
    corrected_path = str(tmp_path / "corrected")
    is_backfill_day = utc_day("record_time") == date(2025, 3, 20)
    records = inputs.read(schemas.MESSAGE_LOG)
    records.filter(is_backfill_day).limit(2).write.parquet(corrected_path)
    for source in (inputs.path(schemas.MESSAGE_LOG), corrected_path):
        main(
            ["backfill", inputs.root, source, inputs.path(schemas.SCORER_CALLS), output]
        )

    expected = dict(records.groupBy(utc_day("record_time")).count().collect())
    actual = dict(spark.read.parquet(output).groupBy("day").count().collect())
    assert actual == expected | {date(2025, 3, 20): 2}


def test_article_upsert_handles_out_of_order_and_duplicate_batches(
    spark, inputs, tmp_path
):
    older_df, newer_df = split_into_loads(
        inputs.read(schemas.NEWS_RESPONSES), "polled_at", 2
    )
    for batch_df in (newer_df, older_df, older_df):
        ArticleStore(spark, str(tmp_path)).merge(batch_df)
    store = ArticleStore(spark, str(tmp_path))
    assert_matches_reference(store.read(), "article_upsert", inputs.root)
    urls = stated_result("news_articles", inputs.root)["url"].to_pylist()
    assert store.without_url.read().count() == sum(not url for url in urls)


def test_repair_is_idempotent(spark, inputs, tmp_path):
    records = inputs.read(schemas.MESSAGE_LOG)
    replies = parse_replies(inputs.calls())
    store = SentimentStore(spark, str(tmp_path))
    store.store_first_verdicts(records, replies)
    for _ in range(2):
        store.repair(replies)
    assert_matches_reference(store.read(), "sentiment_repair_merge", inputs.root)
    orphans = (
        replies.join(records, list(schemas.RECORD_KEY), "anti")
        .select("call_id")
        .distinct()
    )
    assert sorted(store.orphans.read().select("call_id").collect()) == sorted(
        orphans.collect()
    )


def test_incremental_repair_preserves_successful_results(spark, inputs, tmp_path):
    output = str(tmp_path / "verdicts")
    ok_keys = set()
    for batch in range(2):
        records, calls = (
            str(tmp_path / f"{name}-{batch}") for name in ("records", "calls")
        )
        for table, path in (
            (schemas.MESSAGE_LOG, records),
            (schemas.SCORER_CALLS, calls),
        ):
            inputs.read(table).filter(
                salt_bucket(*table.key, buckets=2) == batch
            ).write.parquet(path)
        main(["repair", records, calls, output])
        previous_ok_keys, stored_df = ok_keys, SentimentStore(spark, output).read()
        ok_keys = {row[:2] for row in stored_df.filter("outcome = 'ok'").collect()}
        assert ok_keys > previous_ok_keys
    assert_matches_reference(stored_df, "sentiment_repair_merge", inputs.root)


def test_rescoring_returns_old_and_new_predictions(spark, inputs):
    rescored = topic_retrain_rescore(spark, inputs.root)
    old_keywords = rescored.select(
        *schemas.RECORD_KEY, col("old_keywords").alias("keywords")
    )
    assert_matches_reference(old_keywords, "message_keywords", inputs.root)

    def build_lookup(name, column):
        rows = stated_result(name, inputs.root).to_pylist()
        return {
            (row["record_partition"], row["record_offset"]): row[column] for row in rows
        }

    terms = build_lookup("tokenize", "terms")
    old_categories = build_lookup("topic_predict", "category")
    vocab = {
        row["term"]: row
        for row in stated_result("vocabulary_fit", inputs.root).to_pylist()
    }
    labels = stated_result("label_index_fit", inputs.root)["label"].to_pylist()
    for row in rescored.collect():
        assert row.old_category == old_categories[row[:2]]
        assert row.keywords == get_top_terms(terms[row[:2]], vocab)
        assert row.category in labels
        assert row.changed == (row.category != row.old_category)


def test_end_to_end_pipeline_produces_one_result_per_published_message(spark, inputs):
    results = feeds_to_results(spark, inputs.root)
    columns = stated_result("ingest_feeds", inputs.root).column_names
    assert_matches_reference(results.select(*columns), "ingest_feeds", inputs.root)
    labels = stated_result("label_index_fit", inputs.root)["label"].to_pylist()
    predictions = results.select("text", "category").distinct().collect()
    assert len(predictions) == len(dict(predictions))
    assert {row.category for row in predictions} <= set(labels)

    vocab = {
        row["term"]: row
        for row in stated_result("vocabulary_fit", inputs.root).to_pylist()
    }
    polarity = dict(inputs.read(schemas.SENTIMENT_LEXICON).collect())
    for row in results.collect():
        assert row.keywords == get_top_terms(reference_tokenize(row.text), vocab)
        signs = np.sign(
            [polarity.get(token, 0) for token in reference_tokenize(row.text[:512])]
        )
        assert (
            row.sentiment_label
            == ("neutral", "positive", "negative")[np.sign(signs.sum())]
        )
        assert row.sentiment_score == abs(signs.sum()) / max(np.count_nonzero(signs), 1)


def test_polling_searches_and_then_fetches_each_video_once(spark, tmp_path):
    # Both providers are stubbed and return synthetic responses.
    def stub_provider(query):
        videos = [{"id": {"kind": "youtube#video", "videoId": "v/1"}}] * 2
        return 200, json.dumps(
            {"asked": query, "items": videos * ("/search?" in query)}
        )

    configs = [
        (1, "NEWS", "a", "Café & Co", date(2025, 3, 17), 40, 30, 3),
        (2, "YTB", "b", "Acme", date(2025, 3, 17), 10, 1, 2),
    ]
    start_time = datetime.now(UTC)
    output = ResponsePaths.under(str(tmp_path))
    for _ in range(2):
        start_polling(
            spark.createDataFrame(configs, schemas.FEED_CONFIGS.schema),
            Providers(stub_provider, stub_provider),
            output,
            StreamRun(str(tmp_path / "progress")),
        ).awaitTermination()

    responses = [table.toArrow().to_pydict() for table in output.read(spark).values()]
    news, videos, comments = responses
    request_urls = [
        json.loads(body)["asked"] for columns in responses for body in columns["body"]
    ]
    assert request_urls[::2] == request_urls[1::2]
    assert request_urls[::2] == [
        "/v2/everything?q=Caf%C3%A9+%26+Co&from=2025-02-05T00%3A00%3A00Z"
        "&to=2025-02-15T00%3A00%3A00Z&pageSize=3",
        "/youtube/v3/search?part=snippet&q=Acme&maxResults=2"
        "&publishedBefore=2025-03-16T00%3A00%3A00Z&publishedAfter=2025-03-07T00%3A00%3A00Z",
        "/youtube/v3/commentThreads?part=snippet&videoId=v%2F1&maxResults=2",
    ]
    assert sorted(comments["polled_at"]) == sorted(videos["polled_at"])
    assert min(news["polled_at"]) > start_time
    assert len(set(news["response_id"])) == 2
