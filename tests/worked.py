"""Helpers that build small synthetic tables for tests with hand-computed results."""

from __future__ import annotations

import json
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from chattergauge.queries.catalog import discover_queries
from chattergauge.sources import schemas
from chattergauge.sources.tables import Table
from tests.comparison import assert_same_rows

DEFAULT_TABLE_ROWS = {
    "sentiment_lexicon": [("good", 1), ("bad", -1)],
    "stop_words": [("the",)],
    "model_terms": [("goal", 0, 1.0, [0.0, 2.0]), ("news", 1, 2.0, [0.0, 1.0])],
    "model_classes": [(0, "general", 0.5), (1, "sport", 0.0)],
}


def day(day_of_month: int) -> date:
    return date(2025, 3, day_of_month)


def at(day_of_month: int, **offset: float) -> datetime:
    return datetime(2025, 3, day_of_month, tzinfo=UTC) + timedelta(**offset)


def records(*messages: tuple[str | None, str | None, datetime]) -> list[tuple]:
    """Convert (keyword, text, timestamp) tuples to log records in partition 0, from offset 0."""
    return [(0, offset, "topic", *message) for offset, message in enumerate(messages)]


def call(
    call_id: int, offset: int, called_at: datetime, body=None, status=200, ns=0
) -> tuple:
    """Build a scorer call row. `body` is a (label, score) tuple or the raw response body."""
    if isinstance(body, tuple):
        body = json.dumps([dict(zip(("label", "score"), body, strict=True))])
    return call_id, 0, offset, called_at, ns, status, body


def response(
    response_id: int, fetched_at: datetime, body: object, *video_id: str
) -> tuple:
    body = body if body is None or isinstance(body, str) else json.dumps(body)
    return response_id, "f", "k", fetched_at, 200, body, *video_id


def video(video_id: str, kind: str = "youtube#video", **snippet: str) -> dict:
    return {"id": {"kind": kind, "videoId": video_id}, "snippet": snippet}


def comment(comment_id: str | None, text: str, likes: int | None = None) -> dict:
    snippet = {"textOriginal": text, "likeCount": likes}
    return {"id": comment_id, "snippet": {"topLevelComment": {"snippet": snippet}}}


class Scenario:
    """A test data directory of given rows, with default word lists and model; others are empty."""

    def __init__(self, spark: SparkSession, folder: Path, **rows_by_table: list[tuple]):
        self.spark, self.folder = spark, str(folder)
        for table in (
            value for value in vars(schemas).values() if isinstance(value, Table)
        ):
            schema = to_arrow_schema(table.empty(spark).schema)
            arrow_table = _table(
                (DEFAULT_TABLE_ROWS | rows_by_table).get(table.name, []), schema
            )
            pq.write_table(arrow_table, table.path_in(self.folder))

    def expect(self, query_name: str, *expected_rows: tuple) -> None:
        actual = discover_queries()[query_name](self.spark, self.folder).toArrow()
        assert_same_rows(actual, _table(expected_rows, actual.schema))


def _table(rows, schema: pa.Schema) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
