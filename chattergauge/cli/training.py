"""Commands that train and evaluate models."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import SparkSession

from chattergauge.cli.arguments import command, read_messages
from chattergauge.models.evaluation import confusion_counts, label_metrics
from chattergauge.plans.train import (
    evaluate_topics,
    train_sentiment,
    train_topics,
    tune_topics,
)
from chattergauge.sources.corpus import read_corpus, read_stop_words
from chattergauge.sources.schemas import SCORER_CALLS


@command("corpus", "model", "--stop-words")
def train(spark: SparkSession, args: Namespace) -> None:
    """Fit the topic model on a labelled corpus and save it."""
    train_topics(spark, args.corpus, args.model, args.stop_words)


@command("corpus", "output", "--stop-words")
def evaluate(spark: SparkSession, args: Namespace) -> None:
    """Evaluate the topic model on held-out documents and write a report."""
    stop_words = read_stop_words(spark, args.stop_words)
    evaluate_topics(read_corpus(spark, args.corpus), stop_words, args.output)


@command("corpus", "model", "--stop-words")
def tune(spark: SparkSession, args: Namespace) -> None:
    """Tune the topic model's regularisation by cross-validation and save the best model."""
    stop_words = read_stop_words(spark, args.stop_words)
    tune_topics(read_corpus(spark, args.corpus), stop_words, args.model).show()


@command("records", "calls", "output", "--stop-words")
def learn_sentiment(spark: SparkSession, args: Namespace) -> None:
    """Fit a local sentiment model on the remote scorer's logged predictions and save it."""
    calls = SCORER_CALLS.read_spread(spark, args.calls)
    stop_words = read_stop_words(spark, args.stop_words)
    holdout_predictions = train_sentiment(
        read_messages(spark, args), calls, stop_words, args.output
    )
    label_metrics(confusion_counts(holdout_predictions)).show()


COMMANDS = (train, evaluate, tune, learn_sentiment)
