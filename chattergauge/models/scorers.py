"""Interchangeable sentiment scorers backed by a lexicon, a remote model or a local classifier."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, size, when

from chattergauge.functions.sentiment import (
    BLANK,
    NEGATIVE,
    NEUTRAL,
    POSITIVE,
    request_payload,
    request_snippet,
    prepare_scorer_input,
)
from chattergauge.functions.text import tokens
from chattergauge.models.topics import TopicModel
from chattergauge.operators.scorer_log import SENTIMENT_COLUMNS, with_parsed_reply
from chattergauge.operators.word_lists import (
    MAX_INLINE_WORDS,
    WordList,
    collect_if_small,
)
from chattergauge.sources.http import CALLS_PER_TASK, Endpoint, reply_from


class SentimentScorer(Protocol):
    def score(self, messages: DataFrame) -> DataFrame:
        """Add `sentiment_label` and `sentiment_score` for the `text` of each row.

        Blank text is neutral with score 0.
        """


@dataclass(frozen=True)
class Lexicon:
    """Lexicon-based substitute for the remote model, using the same input preprocessing."""

    charged: WordList
    positive: WordList

    @classmethod
    def load(cls, lexicon: DataFrame, limit: int = MAX_INLINE_WORDS) -> Lexicon:
        """Build a scorer from `term` and `polarity` columns, using only the polarity's sign."""
        non_neutral = lexicon.filter(col("polarity") != 0)
        rows = collect_if_small(non_neutral, limit)
        return cls(
            WordList(non_neutral.select("term"), rows and [row.term for row in rows]),
            WordList(
                non_neutral.filter(col("polarity") > 0).select("term"),
                rows and [row.term for row in rows if row.polarity > 0],
            ),
        )

    def score(self, messages: DataFrame) -> DataFrame:
        """Add positive and negative hit counts, `sentiment_label` and `sentiment_score`."""
        hits_df = messages.withColumn("hits", tokens(prepare_scorer_input("text")))
        hits_df = self.charged.keep(hits_df, "hits").withColumn("praise", col("hits"))
        hits_df = self.positive.keep(hits_df, "praise")
        positive = size("praise")
        negative = size("hits") - positive
        label = when(positive > negative, POSITIVE).when(positive < negative, NEGATIVE)
        score = F.abs(positive - negative) / greatest(size("hits"), lit(1))
        columns = {
            "positive_hits": positive,
            "negative_hits": negative,
            "sentiment_label": label.otherwise(NEUTRAL),
            "sentiment_score": score,
        }
        return hits_df.withColumns(columns).drop("hits", "praise")


@dataclass(frozen=True)
class EndpointScorer:
    """Scorer that calls a remote model from all tasks, with concurrent requests in each task."""

    endpoint: Endpoint
    calls_per_task: int = CALLS_PER_TASK

    def score(self, messages: DataFrame) -> DataFrame:
        """Add sentiment columns for `text`, plus the request's `outcome`, `latency_ms` and `reply`.

        No request is sent for blank text or for rows with a `logged_reply` from an earlier attempt.
        Rows whose request fails are retained.
        """
        snippet, reply = col("snippet"), col("reply")
        logged_reply = (
            col("logged_reply") if "logged_reply" in messages.columns else lit(None)
        )
        request = when(logged_reply.isNull(), request_payload(snippet))
        # Flatten the struct because Spark's nested column pruning fails below multiple generators.
        fields = {
            f"reply_{name}": reply[name]
            for name in ("http_status", "body", "elapsed_ns")
        }
        responses = (
            messages.withColumn("snippet", request_snippet("text"))
            .withColumn(
                "reply", reply_from(self.endpoint, request, self.calls_per_task)
            )
            .withColumn("reply", coalesce(logged_reply, reply))
            .withColumns(fields)
        )
        return (
            with_parsed_reply(responses, *map(col, fields))
            .withColumn(
                "outcome", when(snippet.isNull(), BLANK).otherwise(col("outcome"))
            )
            .select(
                *messages.columns, "outcome", *SENTIMENT_COLUMNS, "latency_ms", "reply"
            )
        )


@dataclass(frozen=True)
class ClassifierScorer:
    """Scorer backed by a local classifier trained on the remote model's predictions."""

    model: TopicModel

    def score(self, messages: DataFrame) -> DataFrame:
        """Add the most likely label for each `text`, with its probability as the score."""
        snippets = messages.withColumn("snippet", request_snippet("text"))
        is_blank = col("snippet").isNull()
        return self.model.classify(snippets, text="snippet").select(
            *messages.columns,
            when(is_blank, NEUTRAL).otherwise(col("category")).alias("sentiment_label"),
            when(is_blank, 0.0).otherwise(col("probability")).alias("sentiment_score"),
        )
