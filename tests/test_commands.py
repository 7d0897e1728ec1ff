"""Tests that each CLI command passes its paths to the correct job."""

import pytest

from chattergauge.cli.main import main
from chattergauge.plans.articles import ArticleStore
from chattergauge.plans.repair import SentimentStore
from chattergauge.plans.rescore import TopicStore
from chattergauge.sinks.text_archive import read_archive
from chattergauge.sources.schemas import RECORD_KEY, STOP_WORDS
from chattergauge.streaming import monitors
from chattergauge.streaming.comments import LiveComments
from chattergauge.streaming.replies import ReplyMatcher
from chattergauge.streaming.repolls import PostDeduplicator
from chattergauge.streaming.vocabulary import LiveVocabulary
from tests.comparison import assert_matches_reference, stated_result

SCORED_STREAM_ARGS = (
    "{records} {out} {progress} --lexicon {data}/sentiment_lexicon.parquet"
)

TABLES = {
    "article_upsert": (
        "merge-articles {data}/news_responses.parquet {out}",
        ArticleStore,
    ),
    "sentiment_repair_merge": ("repair {records} {calls} {out}", SentimentStore),
    "stream_keyword_scoreboard": (
        f"scoreboard {SCORED_STREAM_ARGS}",
        monitors.KeywordScoreboard,
    ),
    "stream_mention_bursts": (f"bursts {SCORED_STREAM_ARGS}", monitors.MentionBursts),
    "stream_reply_match": (
        "match-replies {records} {calls} {out} {progress}",
        ReplyMatcher,
    ),
    "stream_trending_keywords": (
        "trending {data} {records} {out} {progress}",
        monitors.TrendingKeywords,
    ),
    "stream_comment_upsert": (
        "track-comments {data}/comment_responses.parquet {out} {progress}",
        LiveComments,
    ),
}


@pytest.fixture
def run(spark, awkward_dir, tmp_path):
    """Run a CLI command and return its output directory."""
    paths = {
        "data": awkward_dir,
        "records": f"{awkward_dir}/message_log.parquet",
        "calls": f"{awkward_dir}/scorer_calls.parquet",
        "out": str(tmp_path / "out"),
        "progress": str(tmp_path / "progress"),
    }

    def run_command(command):
        main([arg.format(**paths) for arg in command.split()])
        return paths["out"]

    return run_command


@pytest.mark.parametrize("statement", TABLES)
def test_command_output_matches_reference(spark, awkward_dir, run, statement):
    command, table_cls = TABLES[statement]
    assert_matches_reference(
        table_cls(spark, run(command)).read(), statement, awkward_dir
    )


def test_named_query(spark, awkward_dir, run):
    output = run("query share_of_voice {data} --output {out}")
    assert_matches_reference(spark.read.parquet(output), "share_of_voice", awkward_dir)


def test_text_archive(spark, awkward_dir, run):
    lines = (
        read_archive(spark, run("archive-text {records} {out}")).groupBy("line").count()
    )
    assert_matches_reference(lines.toDF("line", "copies"), "text_archive", awkward_dir)


def test_repoll_filter(spark, awkward_dir, run):
    deduped_df = PostDeduplicator(
        spark, run("filter-repolls {records} {out} {progress}")
    ).read()
    mentions = deduped_df.select("keyword", "body").distinct()
    assert mentions.count() == len(stated_result("repoll_collapse", awkward_dir))


def test_vocabulary_tracking(spark, awkward_dir, run):
    output = run("track-vocabulary {data}/corpus_files.parquet {out} {progress}")
    stop_words = STOP_WORDS.read(spark, STOP_WORDS.path_in(awkward_dir))
    vocabulary = LiveVocabulary(spark, output).read(stop_words)
    assert vocabulary.count() == len(stated_result("vocabulary_fit", awkward_dir))


def test_rescoring_with_same_model_leaves_results_unchanged(spark, awkward_dir, run):
    run("score-topics {data} {records} {out}")
    stored_df = TopicStore(spark, run("rescore {data} {out}")).read()
    unchanged_df = stored_df.filter("NOT changed").select(*RECORD_KEY, "keywords")
    assert_matches_reference(unchanged_df, "message_keywords", awkward_dir)


def test_recovery_and_compaction_skip_missing_tables(run, tmp_path, monkeypatch):
    # A dummy token is enough: with no failed results, the endpoint is never called.
    monkeypatch.setenv("CHATTERGAUGE_SCORER_TOKEN", "made-up")
    run("recover {data} {out} {progress} https://scorer.example")
    run("compact {out} --file-mb 16")
    run("compact-live trending {out}")
    assert not list(tmp_path.rglob("*.parquet"))


@pytest.mark.parametrize("line", ["train", "train corpus", "train corpus model more"])
def test_train_requires_exactly_two_paths(run, line):
    with pytest.raises(SystemExit):
        run(line)


def test_error_messages_identify_missing_token_and_unknown_query(run, monkeypatch):
    monkeypatch.delenv("CHATTERGAUGE_SCORER_TOKEN", raising=False)
    with pytest.raises(SystemExit, match="CHATTERGAUGE_SCORER_TOKEN"):
        run("bursts {records} {out} {progress} --endpoint https://scorer.example")
    with pytest.raises(SystemExit, match="no query nonsense"):
        run("query nonsense {data}")
