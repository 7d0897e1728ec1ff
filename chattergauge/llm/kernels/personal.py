"""Detect personal data (PII) in a text, extract its entities and terms, and mask spans."""

from __future__ import annotations

import re
from collections.abc import Container, Iterable, Iterator
from typing import NamedTuple

from chattergauge.llm.kernels.arrays import TERM_PATTERN

KINDS = ("email", "ip", "card", "phone", "entity", "term")
PATTERN_KINDS = KINDS[:4]


class Span(NamedTuple):
    """A range of code points from `start` (inclusive) to `end` (exclusive)."""

    kind: str
    start: int
    end: int


def sort_spans(spans: Iterable[Span]) -> list[Span]:
    return sorted(spans, key=lambda span: (span.start, KINDS.index(span.kind)))


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _is_ip_address(value: str) -> bool:
    octets = [octet.lstrip("0") for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card_number(value: str) -> bool:
    digits = [int(digit) for digit in reversed(_extract_digits(value))]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


# Maps each kind to a regex and a validator for group 1. Where present, the second alternative
# consumes runs in which no match can start; retrying at each character would take quadratic time.
_DETECTORS = {
    "email": (
        r"([A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+)|[A-Za-z0-9._%+-]+",
        bool,
    ),
    "ip": (r"([0-9]++(?:\.[0-9]++){3})|[0-9]+", _is_ip_address),
    "card": (r"([0-9](?:[\x20-]?[0-9])++)", _is_card_number),
    "phone": (
        r"(\+[0-9][\x20().0-9-]+[0-9])",
        lambda value: 9 <= len(_extract_digits(value)) <= 15,
    ),
}
# Prefilter: every IP address, card number and phone number lies within a match of this pattern.
_NUMERIC = re.compile(r"[+0-9][\x20().+0-9-]{6,}")


def find_pattern_spans(text: str) -> Iterator[Span]:
    """Yield the leftmost, non-overlapping matches of each kind that pass validation."""
    numeric_ranges = [match.span() for match in _NUMERIC.finditer(text)]
    for kind, (pattern, is_valid) in _DETECTORS.items():
        search_ranges = (
            numeric_ranges
            if kind != "email"
            else [(0, len(text))] if "@" in text else []
        )
        for search_range in search_ranges:
            for match in re.compile(pattern).finditer(text, *search_range):
                if match[1] and is_valid(match[1]):
                    yield Span(kind, *match.span())


def distinct_terms(text: str) -> set[str]:
    return set(map(str.lower, TERM_PATTERN.findall(text)))


class Mentions:
    """The `spans` of PII and `protected` terms found in a text."""

    def __init__(self, text: str, protected: frozenset[str]):
        self.text = text
        self.spans = sort_spans(find_pattern_spans(text))
        if protected and not protected.isdisjoint(distinct_terms(text)):
            self.spans = sort_spans([*self.spans, *self.places_of(protected, "entity")])

    def other_terms(self) -> Iterator[re.Match]:
        """Yield the term matches that do not overlap any detected span."""
        covered = bytearray(len(self.text))
        for _, start, end in self.spans:
            covered[start:end] = b"\1" * (end - start)
        return (
            term
            for term in TERM_PATTERN.finditer(self.text)
            if covered.find(1, *term.span()) < 0
        )

    def places_of(self, terms: Container[str], kind: str) -> list[Span]:
        return [
            Span(kind, *term.span())
            for term in self.other_terms()
            if term[0].lower() in terms
        ]

    def entities(self) -> set[str]:
        """Return the distinct entities as normalized `kind:value` strings."""
        values = (
            (kind, self.text[start:end].lower()) for kind, start, end in self.spans
        )
        return {
            f"{kind}:{_extract_digits(value) if kind in ('card', 'phone') else value}"
            for kind, value in values
        }


def replace_spans(text: str, spans: Iterable[Span], replacements: Iterable[str]) -> str:
    """Replace sorted `spans` in `text`. Overlapping spans merge and use the first replacement."""
    parts, pos = [], 0
    for span, replacement in zip(spans, replacements, strict=True):
        if span.start >= pos:
            parts += [text[pos : span.start], replacement]
        pos = max(pos, span.end)
    return "".join([*parts, text[pos:]])
