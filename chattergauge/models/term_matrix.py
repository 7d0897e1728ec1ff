"""Sparse TF-IDF operations on a single Arrow batch of texts. Runs on the executors."""

from __future__ import annotations

import re
import sys
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from chattergauge.functions.text import TOKEN_PATTERN

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Translation table that maps every non-token byte to a space.
_TOKEN_BYTE_TABLE = re.sub(
    f"(?s)(?!{TOKEN_PATTERN}).".encode(), b" ", bytes(range(256))
)


def split_tokens(texts: pa.StringArray) -> pa.ListArray:
    """Tokenise texts. Tokens are ASCII, so the batch's bytes can be translated in a single pass."""
    validity, offsets, data = texts.buffers()
    buffers = [
        validity,
        offsets,
        pa.py_buffer(data.to_pybytes().translate(_TOKEN_BYTE_TABLE)),
    ]
    normalized = pa.Array.from_buffers(
        texts.type, len(texts), buffers, offset=texts.offset
    )
    return pc.ascii_split_whitespace(normalized)


class TermMatrix:
    """Sparse TF-IDF matrix for lower-cased texts.

    There is one entry per row and in-vocabulary term, sorted by row and then by term.
    `vocabulary` holds the arrays `term`, `term_idx` and `idf`, ordered by `term_idx`.
    """

    def __init__(self, texts: pa.StringArray, vocabulary: Mapping):
        tokens = split_tokens(texts)
        self.vocabulary = vocabulary
        self.height = len(tokens)
        width = max(len(vocabulary["term"]), 1)
        cols = (
            pc.index_in(tokens.flatten(), vocabulary["term"]).fill_null(-1).to_numpy()
        )
        rows = np.repeat(np.arange(self.height), tokens.value_lengths().to_numpy())
        flat_indices, self.counts = np.unique(
            (rows * width + cols)[cols >= 0], return_counts=True
        )
        self.rows, self.terms = np.divmod(flat_indices, width)
        self.weights = self.counts * vocabulary["idf"][self.terms]

    def _lists(self, rows: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
        offsets = np.searchsorted(rows, np.arange(self.height + 1))
        return pa.ListArray.from_arrays(offsets.astype(np.int32), values)

    def features(self) -> list[pa.Array]:
        """Return each row's term indices, counts and TF-IDF weights."""
        indices = self.vocabulary["term_idx"][self.terms]
        columns = (indices, self.counts.astype(np.int32), self.weights)
        return [self._lists(self.rows, values) for values in columns]

    def known_terms(self) -> pa.Array:
        return self._lists(self.rows, self.vocabulary["term"].take(self.terms))

    def top_terms(self, limit: int) -> pa.Array:
        """Return each row's top terms by weight. The stable sort breaks ties by lowest index."""
        sort_order = np.lexsort((-self.weights, self.rows))
        top_mask = (
            np.arange(len(self.rows)) - np.searchsorted(self.rows, self.rows) < limit
        )
        terms = self.vocabulary["term"].take(self.terms[sort_order[top_mask]])
        return self._lists(self.rows[top_mask], terms)

    def times(self, coefficients: np.ndarray) -> pa.Array:
        """Multiply each row by the transpose of `coefficients`, an output-by-term matrix."""
        products = np.zeros((self.height, len(coefficients)))
        for output_idx, coefficient_row in enumerate(coefficients):
            contributions = self.weights * coefficient_row[self.terms]
            products[:, output_idx] = np.bincount(self.rows, contributions, self.height)
        return self._lists(
            np.repeat(np.arange(self.height), len(coefficients)), products.ravel()
        )
