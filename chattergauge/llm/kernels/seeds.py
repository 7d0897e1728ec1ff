"""Spaced-seed matching on words: index a block of benchmark items and probe it with texts."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np

from chattergauge.llm.kernels.arrays import (
    TERM_PATTERN,
    combine,
    slice_by_weight,
    hash_values,
    ranges,
)

WINDOW = 16
MIN_ITEM_WORDS = 8
MIN_AGREEMENT = 0.75
# A seed hashes the words at a mask's 1 bits. If up to a quarter of the words in an 8- to 16-word
# window are replaced, at least one mask covers only unchanged words, so no such overlap is missed.
MASKS = ("101111", "110111", "111101", "1110011", "10011011", "11000111", "11101001")
HITS_PER_STEP = 2**16

_MAX_MASK_LENGTH = max(map(len, MASKS))
_ITEM_GAP, _TEXT_GAP = 0, 1


def _hash_and_pad_texts(
    texts: Sequence[str], pad_value: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return word hashes with `WINDOW` padding around each text, plus text offsets and lengths."""
    hashes = [hash_values(TERM_PATTERN.findall(text.casefold())) for text in texts]
    lengths = np.fromiter(map(len, hashes), np.int64, len(hashes))
    padding = np.full(WINDOW, pad_value)
    words = np.concatenate(
        [padding, *(part for text in hashes for part in (text, padding))]
    )
    return words, np.cumsum(lengths + WINDOW) - lengths, lengths


def _compute_seeds(words: np.ndarray) -> Iterator[np.ndarray]:
    """Yield one array per mask with the seed hash at every position."""
    factors = combine(np.arange(_MAX_MASK_LENGTH), 1) | 1
    terms = [
        words[i : len(words) - _MAX_MASK_LENGTH + i] * factors[i]
        for i in range(_MAX_MASK_LENGTH)
    ]
    for mask in MASKS:
        yield sum(term for term, bit in zip(terms, mask, strict=False) if bit == "1")


def _hash_slots(seeds: np.ndarray, table: np.ndarray) -> np.ndarray:
    return (seeds >> 24) & (len(table) - 1)


def build_index(item_ids: Sequence[int | None], texts: Sequence[str]) -> dict:
    """Index the items' word hashes and sorted seeds, with a bitmap to prefilter seed lookups."""
    words, starts, lengths = _hash_and_pad_texts(texts, _ITEM_GAP)
    usable = lengths >= MIN_ITEM_WORDS
    positions = [
        ranges(starts[usable], lengths[usable] - len(mask) + 1) for mask in MASKS
    ]
    seeds = np.concatenate(
        [
            seeds[pos]
            for seeds, pos in zip(_compute_seeds(words), positions, strict=True)
        ]
    )
    order = np.argsort(seeds)
    bitmap = np.zeros(2 ** max((4 * len(seeds)).bit_length(), 22), bool)
    bitmap[_hash_slots(seeds, bitmap)] = True
    return {
        "item_ids": list(item_ids),
        "words": words,
        "starts": starts,
        "lengths": lengths,
        "seeds": seeds[order],
        "places": np.concatenate(positions)[order].astype(np.int32),
        "present": bitmap,
    }


def _find_seed_hits(
    words: np.ndarray, index: Mapping
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Join texts to items on seeds, yielding (text positions, item positions) in bounded chunks."""
    for seeds in _compute_seeds(words):
        positions = np.flatnonzero(
            index["present"][_hash_slots(seeds, index["present"])]
        )
        match_starts = np.searchsorted(index["seeds"], seeds[positions])
        match_counts = (
            np.searchsorted(index["seeds"], seeds[positions], "right") - match_starts
        )
        for chunk in slice_by_weight(match_counts, HITS_PER_STEP):
            match_indices = ranges(match_starts[chunk], match_counts[chunk])
            yield np.repeat(positions[chunk], match_counts[chunk]), index["places"][
                match_indices
            ]


def _score_best_window(
    words: np.ndarray, text_pos: np.ndarray, index: Mapping, item_pos: np.ndarray
):
    """Return the maximum number of matching words in any window around each hit."""
    offsets = np.arange(-WINDOW, WINDOW)
    is_match = (
        words[text_pos[:, None] + offsets]
        == index["words"][item_pos[:, None] + offsets]
    )
    prefix_sums = np.cumsum(is_match, axis=1, dtype=np.int8)
    return (prefix_sums[:, WINDOW:] - prefix_sums[:, :WINDOW]).max(axis=1)


def find_overlaps(texts: Sequence[str], index: Mapping) -> list[list[dict]]:
    """Return each text's best verified alignment with every item it overlaps."""
    words, starts, lengths = _hash_and_pad_texts(texts, _TEXT_GAP)
    alignments = set()
    for text_pos, item_pos in _find_seed_hits(words, index):
        items = np.searchsorted(index["starts"], item_pos, "right") - 1
        min_matches = MIN_AGREEMENT * np.minimum(index["lengths"][items], WINDOW)
        candidates = np.stack(
            [np.searchsorted(starts, text_pos, "right") - 1, items, text_pos - item_pos]
        )
        verified = candidates[
            :, _score_best_window(words, text_pos, index, item_pos) >= min_matches
        ]
        alignments.update(zip(*verified.tolist(), strict=True))

    best: list[dict] = [{} for _ in texts]
    for text, item, shift in sorted(alignments):
        positions = index["starts"][item] + np.arange(index["lengths"][item]) + shift
        positions = positions[
            (positions >= starts[text]) & (positions < starts[text] + lengths[text])
        ]
        matched = (
            positions[words[positions] == index["words"][positions - shift]]
            - starts[text]
        )
        if item not in best[text] or len(matched) > best[text][item]["matched_words"]:
            best[text][item] = {
                "item_id": index["item_ids"][item],
                "first_word": matched[0],
                "end_word": matched[-1] + 1,
                "matched_words": len(matched),
                "item_words": index["lengths"][item],
            }
    return [list(overlaps.values()) for overlaps in best]
