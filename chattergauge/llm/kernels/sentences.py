"""Split a text into sentences and hash spans of consecutive sentences."""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np

from chattergauge.llm.kernels.arrays import hash_values

_SENTENCE_END = re.compile(r"""[.!?\n。！？](?:(?<=[\n。！？])|["'”’)\]]*+(?=\s))\s*""")


def split_sentences(text: str) -> list[str]:
    """Split after sentence-ending punctuation or newlines. The parts concatenate to the text."""
    content_start = len(text) - len(text.lstrip())
    boundaries = [
        0,
        *(match.end() for match in _SENTENCE_END.finditer(text, content_start)),
        len(text),
    ]
    return [
        text[start:end]
        for start, end in pairwise(boundaries)
        if end > max(start, content_start)
    ]


@dataclass(frozen=True)
class SpanRule:
    """Minimum size for a repeated span to count as a duplicate rather than a chance match.

    A span needs either `sentences` sentences totalling `words` words, or `long_words` words.
    """

    sentences: int = 2
    words: int = 20
    long_words: int = 40

    def bounds(self, word_counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return bounds of the shortest valid spans starting or ending at each sentence, in order.

        Using both directions covers every sentence of any longer duplicate span.
        """
        boundaries = np.arange(len(word_counts) + 1)
        offsets = np.append(0, np.cumsum(word_counts))
        thresholds = (self.words, self.long_words)
        short_bounds, long_bounds = (
            np.searchsorted(offsets, offsets + n) for n in thresholds
        )
        ends = np.minimum(
            np.maximum(boundaries + self.sentences, short_bounds), long_bounds
        )
        short_bounds, long_bounds = (
            np.searchsorted(offsets, offsets - n, "right") - 1 for n in thresholds
        )
        starts = np.maximum(
            np.minimum(boundaries - self.sentences, short_bounds), long_bounds
        )
        starts = np.append(boundaries, starts)
        ends = np.append(ends, boundaries)
        valid = (starts >= 0) & (ends < len(boundaries))
        return np.divmod(
            np.unique(starts[valid] * len(boundaries) + ends[valid]), len(boundaries)
        )


class Spans:
    """The sentence spans of a text, hashed after normalizing case and whitespace."""

    def __init__(self, text: str, rule: SpanRule):
        self.sentences = split_sentences(text)
        words = [sentence.lower().split() for sentence in self.sentences]
        self.starts, self.ends = rule.bounds(np.fromiter(map(len, words), np.int64))
        normalized = [f"{' '.join(sentence)} ".encode() for sentence in words]
        offsets = [0, *accumulate(map(len, normalized))]
        buffer = b"".join(normalized)
        bounds = zip(self.starts.tolist(), self.ends.tolist(), strict=True)
        self.hashes = hash_values(
            [buffer[offsets[start] : offsets[end]] for start, end in bounds]
        )

    def repeated_sentences(self, owned_hashes: np.ndarray) -> np.ndarray:
        """Flag sentences in any span that is not the first occurrence of one of `owned_hashes`."""
        if len(owned_hashes) == len(self.hashes) and np.array_equal(
            np.sort(owned_hashes), np.sort(self.hashes)
        ):
            return np.zeros(len(self.sentences), bool)
        distinct, first_indices = np.unique(self.hashes, return_index=True)
        is_duplicate = np.ones(len(self.hashes), bool)
        is_duplicate[
            first_indices[np.isin(distinct, owned_hashes, assume_unique=True)]
        ] = False
        start_counts, end_counts = (
            np.bincount(boundaries[is_duplicate], minlength=len(self.sentences) + 1)
            for boundaries in (self.starts, self.ends)
        )
        return np.cumsum(start_counts - end_counts)[:-1] > 0

    def text_without(self, drop_mask: np.ndarray) -> str:
        """Return the text without the flagged sentences, keeping separate lines from merging."""
        parts: list[str] = []
        for sentence, is_dropped in zip(self.sentences, drop_mask, strict=True):
            if not is_dropped:
                parts.append(sentence)
            elif parts and "\n" in sentence and "\n" not in parts[-1].lstrip():
                parts[-1] = parts[-1].rstrip() + "\n"
        return "".join(parts).rstrip() if drop_mask[-1] else "".join(parts)
