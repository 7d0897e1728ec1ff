"""Sample data and helpers for the corpus tests. All texts are synthetic."""

from __future__ import annotations

import random
import re
import string
from importlib.resources import files

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that collide with the operators' intermediate columns or need quoting.
CONFLICTING_COLUMNS = (
    "doc",
    "version",
    "words",
    "label",
    "tile",
    "found",
    "terms",
    "given_text",
    "a.b",
)
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def prose(seed: object, n_words: int, vocabulary: int = 5000) -> str:
    """Generate deterministic random text with eight words per sentence."""
    rng = random.Random(str(seed))
    word_rngs = (random.Random(rng.randrange(vocabulary)) for _ in range(n_words))
    words = (
        "".join(r.choices(string.ascii_lowercase, k=r.randint(3, 8))) for r in word_rngs
    )
    return " ".join(word + "." * (n % 8 == 7) for n, word in enumerate(words))


def replace_words(text: str, positions, tag: object = "") -> str:
    """Replace the words at `positions` with placeholder words."""
    return " ".join(
        f"other{tag}x{n}" if n in positions else w for n, w in enumerate(text.split())
    )


def split_lowercase_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))


LONG_TEXT = prose("long", 40_000)
EDGE_CASE_ROWS = [
    (901, None),
    (902, ""),
    (903, " \n\t\r "),
    (904, "ÄÖ Straße nbsp 😀 漢字 İstanbul \x00 end"),
    (905, LONG_TEXT),
    (906, prose("twice", 64)),
    (906, prose("twice", 64)),
    (907, prose("one text", 64)),
    (907, prose("another text under the same id", 64)),
    (None, prose("nameless", 64)),
    (None, None),
]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame from (doc_id, text[, source]) rows and add `CONFLICTING_COLUMNS`."""
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    )
    records = [dict(zip(schema.names, row, strict=False)) for row in rows]
    df = spark.createDataFrame(pa.Table.from_pylist(records, schema))
    return df.withColumns({name: lit("mine") for name in CONFLICTING_COLUMNS})


def collect_and_check_passthrough(df: DataFrame) -> list:
    """Collect the rows and assert that `CONFLICTING_COLUMNS` passed through unchanged."""
    rows = df.collect()
    assert set(CONFLICTING_COLUMNS) <= set(df.columns)
    assert all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS)
    return rows


def statement(name: str) -> str:
    return files("chattergauge.llm").joinpath(f"{name}.sql").read_text("utf-8")
