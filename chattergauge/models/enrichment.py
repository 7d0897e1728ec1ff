"""Message enrichment with sentiment, topic and keywords, producing one row per input row."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, sha2, when

from chattergauge.functions.sentiment import BLANK, FAILED, OK
from chattergauge.functions.tags import parse_tag
from chattergauge.models.scorers import EndpointScorer, SentimentScorer
from chattergauge.models.topics import TopicModel
from chattergauge.operators.messages import decode_records
from chattergauge.sources.kafka import RELAYED_FROM
from chattergauge.sources.schemas import MESSAGE_LOG
from chattergauge.sources.tables import Table

RESULT_COLUMNS = {
    "event_time": "timestamp",
    "text": "string",
    "sentiment_label": "string",
    "sentiment_score": "double",
    "category": "string",
    "keywords": "array<string>",
    "keyword": "string",
}
# Remote scoring can fail, so these columns record whether the sentiment is a real prediction.
STATUS_COLUMNS = {"first_outcome": "string", "sentiment_status": "string"}


@dataclass(frozen=True)
class Enricher:
    """Enriches records that follow the `source` schema.

    The full text is analysed unless `strip_tag` is set, which prevents platform and feed names
    from becoming keywords. The stored text always retains its tag.
    """

    model: TopicModel
    scorer: SentimentScorer
    source: Table = MESSAGE_LOG
    strip_tag: bool = False

    @property
    def is_remote(self) -> bool:
        return isinstance(self.scorer, EndpointScorer)

    @property
    def layout(self) -> Table:
        status_cols = STATUS_COLUMNS if self.is_remote else {}
        columns = {
            **self.source.key_columns,
            "id": "string",
            **RESULT_COLUMNS,
            **status_cols,
        }
        return Table("results", columns, ("id",))

    def analysed_text(self) -> Column:
        return parse_tag("text")["body"] if self.strip_tag else col("text")

    def identify(self, records: DataFrame) -> DataFrame:
        """Decode records and add a deterministic `id`.

        Records relayed through Kafka use their original key, so redeliveries get the same `id`.
        """
        source_key = concat_ws(":", *self.source.key)
        if RELAYED_FROM in records.columns:
            source_key = coalesce(RELAYED_FROM, source_key)
        record_id = sha2(concat_ws(":", "topic", source_key), 256)
        return decode_records(records).withColumn("id", record_id)

    def analyse(self, messages: DataFrame) -> DataFrame:
        """Enrich messages that already have an `id`, including the `reply` if the scorer is remote.

        Scoring runs last so that the topic model's query plan cannot repeat a remote call.
        """
        text_cols = {"tagged_text": col("text"), "text": self.analysed_text()}
        results = self.scorer.score(
            self.model.annotate(messages.withColumns(text_cols))
        )
        results = results.withColumn("text", col("tagged_text"))
        if not self.is_remote:
            return results.select(*self.layout.columns)
        outcome = col("outcome")
        status = when(outcome.isin(OK, BLANK), outcome).otherwise(FAILED)
        results = results.withColumns(
            {"first_outcome": outcome, "sentiment_status": status}
        )
        return results.select(*self.layout.columns, "reply")

    def enrich(self, records: DataFrame) -> DataFrame:
        return self.analyse(self.identify(records)).select(*self.layout.columns)
