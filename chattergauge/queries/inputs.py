"""Shared loaders for the input tables and models in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from chattergauge.models.bundle import load_topic_model
from chattergauge.models.enrichment import Enricher
from chattergauge.models.scorers import Lexicon
from chattergauge.models.term_weights import TermWeights, load_term_weights
from chattergauge.models.topics import TopicModel
from chattergauge.operators.messages import deduplicate_mentions, decode_records
from chattergauge.operators.responses import (
    extract_articles,
    extract_comments,
    extract_videos,
)
from chattergauge.operators.word_lists import without_stop_words
from chattergauge.sources import schemas
from chattergauge.sources.corpus import read_corpus
from chattergauge.sources.tables import DataFolder


class Inputs(DataFolder):
    def articles(self) -> DataFrame:
        return extract_articles(self.read_spread(schemas.NEWS_RESPONSES))

    def videos(self) -> DataFrame:
        return extract_videos(self.read_spread(schemas.VIDEO_RESPONSES))

    def comments(self) -> DataFrame:
        return extract_comments(self.read_spread(schemas.COMMENT_RESPONSES))

    def configs(self) -> DataFrame:
        return self.read(schemas.FEED_CONFIGS)

    def archive(self) -> DataFrame:
        return self.read_spread(schemas.POST_ARCHIVE)

    def messages(self) -> DataFrame:
        return decode_records(self.read_spread(schemas.MESSAGE_LOG))

    def message_stream(self) -> DataFrame:
        return decode_records(self.stream(schemas.MESSAGE_LOG))

    def scored_messages(self) -> DataFrame:
        return self.lexicon().score(self.messages())

    def scored_mentions(self, *extra_cols: str) -> DataFrame:
        """Return deduplicated mentions with their lexicon sentiment label.

        Scoring runs before deduplication to keep the text out of the shuffle.
        """
        return deduplicate_mentions(
            self.scored_messages(), ["sentiment_label", *extra_cols]
        )

    def calls(self) -> DataFrame:
        return self.read_spread(schemas.SCORER_CALLS)

    def corpus(self) -> DataFrame:
        return read_corpus(self.spark, self.path(schemas.CORPUS_FILES))

    def stop_words(self) -> DataFrame:
        return self.read(schemas.STOP_WORDS)

    def lexicon(self) -> Lexicon:
        return Lexicon.load(self.read(schemas.SENTIMENT_LEXICON))

    def model_terms(self) -> DataFrame:
        return self.read(schemas.MODEL_TERMS)

    def term_weights(self) -> TermWeights:
        return load_term_weights(
            without_stop_words(self.model_terms(), self.stop_words())
        )

    def topic_model(self) -> TopicModel:
        return load_topic_model(self.spark, self.root)

    def enricher(self) -> Enricher:
        return Enricher(self.topic_model(), self.lexicon())
