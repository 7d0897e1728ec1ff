"""A persistent cache of token counts, computed once per distinct text and tokenizer."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, first, sha2, unhex

from chattergauge.llm.frames import (
    KEY_COLUMNS,
    document_key,
    joined,
    limit_arrow_batches,
    stored,
    restore_input_columns,
    text_or_empty,
)
from chattergauge.llm.kernels.tokenizer import TokenizerFile
from chattergauge.operators.groups import salted_join
from chattergauge.sources.tables import Table
from chattergauge.storage import Folder

COUNTS = Table("token_counts", {"digest": "binary", "n_tokens": "bigint"}, ("digest",))


@dataclass(frozen=True)
class TokenCache:
    """A Parquet table of token counts, keyed by content SHA-256 and partitioned by tokenizer version.

    Any number of tokenizers and corpora may share one `root`. Entries are immutable, so duplicate
    writes are harmless.
    """

    spark: SparkSession
    root: str
    tokenizer: TokenizerFile

    @property
    def path(self) -> str:
        return f"{self.root}/tokenizer={self.tokenizer.version}"

    def entries(self) -> DataFrame:
        is_empty = Folder(self.spark, self.path).is_empty()
        return (
            COUNTS.empty(self.spark) if is_empty else COUNTS.read(self.spark, self.path)
        )

    def with_counts(
        self, docs: DataFrame, normalise: Callable[[Column], Column] | None = None
    ) -> DataFrame:
        """Add `n_tokens`, first computing and caching counts for distinct texts not in the cache.

        Content is normalised before hashing and tokenizing. Null always becomes the empty string,
        which has no tokens. Further normalisation changes the counts, so it is left to `normalise`.
        """
        content = normalise(text_or_empty()) if normalise else text_or_empty()
        digest = unhex(sha2(content, 256)).alias("digest")
        digests = stored(docs.select(*document_key(), digest).distinct())
        misses = stored(
            digests.select("digest").distinct().join(self.entries(), "digest", "anti")
        )
        if not misses.isEmpty():
            # Partial aggregation deduplicates per task. Spark pushes a small join below the shuffle.
            texts = docs.groupBy(digest).agg(first(content).alias("text"))
            self._encode(texts.join(misses, "digest", "semi")).write.parquet(
                self.path, "append"
            )
        counts = (
            self.entries().groupBy("digest").agg(F.min("n_tokens").alias("n_tokens"))
        )
        return restore_input_columns(
            joined(docs, salted_join(digests, counts, ["digest"], KEY_COLUMNS)),
            "n_tokens",
        )

    def _encode(self, texts: DataFrame) -> DataFrame:
        limit_arrow_batches(texts)
        tokenizer = self.tokenizer

        @arrow_udf("long")
        def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            count = tokenizer.counter()
            for batch in batches:
                yield pa.array([count(text.as_py()) for text in batch], pa.int64())

        return texts.select("digest", count_tokens("text").alias("n_tokens"))
