"""Text decoding, tokenisation and hashing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    collate,
    conv,
    lit,
    lower,
    make_valid_utf8,
    regexp_extract_all,
    sha2,
    substring,
    unhex,
)

# Java's \w is ASCII only, so accented letters and apostrophes separate tokens.
TOKEN_PATTERN = r"\w+"

# Control characters and space: U+0000 to U+0020.
EDGE_CHARACTERS = "".join(map(chr, range(0x21)))


def from_utf8(data: Column | str) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    column = col(data) if isinstance(data, str) else data
    return make_valid_utf8(column.cast("string"))


def lower_case(text: Column | str) -> Column:
    """Lower-case text using Unicode rules. Plain `lower` depends on the executor's locale."""
    return collate(lower(collate(text, "UNICODE")), "UTF8_BINARY")


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def tokens(text: Column | str) -> Column:
    """Extract lower-case tokens of ASCII letters, digits and underscores. Null yields no tokens."""
    return regexp_extract_all(lower_case(null_to_empty(text)), lit(TOKEN_PATTERN), 0)


def strip_edges(text: Column | str) -> Column:
    """Trim leading and trailing spaces and control characters."""
    return btrim(text, lit(EDGE_CHARACTERS))


def is_blank(text: Column | str) -> Column:
    """Check whether text is null, empty or all whitespace. Non-breaking spaces count as content."""
    return null_to_empty(text).rlike(r"\A\p{javaWhitespace}*+\z")


def digest(text: Column | str) -> Column:
    """Return the 32-byte SHA-256 digest, a cheaper shuffle key than the full text."""
    return unhex(sha2(text, 256))


def assign_fold(text: Column | str, num_folds: int) -> Column:
    """Assign a fold from the first byte of the text's SHA-256, so duplicates share a fold."""
    return conv(substring(sha2(text, 256), 1, 2), 16, 10).cast("int") % num_folds
