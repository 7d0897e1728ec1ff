"""Tests for repeated span removal, checked against known cases and a brute-force reference."""

import random

import pytest

from chattergauge.llm.kernels.sentences import SpanRule, split_sentences
from chattergauge.llm.repeated_spans import remove_repeated_spans
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    collect_and_check_passthrough,
    documents,
    prose,
)

PASSAGE = f"So. {prose('passage', 56)} Yes. No."
ONE_LONG_SENTENCE = prose("sentence", 55).replace(".", "")


@pytest.mark.parametrize(
    ("text", "sentences"),
    [
        ("", []),
        (" \n ", []),
        (
            "\n One. Two!\nno mark\n\nv1.2 end",
            ["\n One. ", "Two!\n", "no mark\n\n", "v1.2 end"],
        ),
        ('"Really?" 好。对', ['"Really?" ', "好。", "对"]),
    ],
)
def test_splits_sentences_on_punctuation_and_line_breaks(text, sentences):
    assert split_sentences(text) == sentences


def test_keeps_only_first_occurrence_of_span(spark):
    a, b, c, d, e = (prose(name, 32) for name in "abcde")
    cases = {
        1: (f"{a} {PASSAGE}\n{ONE_LONG_SENTENCE}", None),
        2: (f"{b} {PASSAGE.upper()}\n{c}", f"{b}\n{c}"),
        3: (PASSAGE.replace(" ", " \t"), ""),
        4: (f"{d} Between. {d}", f"{d} Between."),
        5: (f"So. Yes. No. {e} So. Yes. No.", None),
        6: (f"Heading\n{ONE_LONG_SENTENCE}\nLast line", "Heading\nLast line"),
    }
    rows = [
        *((doc_id, text) for doc_id, (text, _) in reversed(cases.items())),
        *EDGE_CASE_ROWS,
    ]
    result = collect_and_check_passthrough(
        remove_repeated_spans(documents(spark, rows))
    )
    expected = [
        (n, text if cleaned is None else cleaned)
        for n, (text, cleaned) in cases.items()
    ]
    assert sorted((row[:2] for row in result), key=str) == sorted(
        [*expected, *EDGE_CASE_ROWS], key=str
    )
    (second_doc,) = (row for row in result if row.doc_id == 2)
    assert (second_doc.n_sentences, second_doc.n_removed_sentences) == (18, 10)
    assert second_doc.n_removed_chars == len(PASSAGE) + 1


def test_removes_only_complete_sentences_of_repeated_span(spark):
    start, first, second, end = (prose(n, 15).replace(".", "") for n in range(4))
    passage = f"{start}. {first}. {second}. {end}"
    docs = documents(
        spark, [(1, f"Here {passage} today."), (2, f"There {passage} again.")]
    )
    result = {row.doc_id: row.text for row in remove_repeated_spans(docs).collect()}
    assert result == {1: f"Here {passage} today.", 2: f"There {start}. {end} again."}


def test_span_removal_matches_brute_force(spark):
    rng = random.Random(1)
    rule = SpanRule(sentences=3, words=7, long_words=12)
    pool = [
        " ".join([letter] * size) + "."
        for letter, size in zip("abcdef", (1, 1, 2, 3, 6, 7))
    ]
    texts = [rng.choices(pool, k=rng.randrange(9)) for _ in range(60)]
    seen, expected = set(), {}
    for doc_id, text in enumerate(texts):
        removed = set()
        for start, end in (
            (s, e) for s in range(len(text)) for e in range(s + 1, len(text) + 1)
        ):
            span = " ".join(text[start:end])
            n_words = len(span.split())
            if span in seen and (n_words >= 12 or n_words >= 7 and end - start >= 3):
                removed.update(range(start, end))
            seen.add(span)
        expected[doc_id] = " ".join(
            sentence for n, sentence in enumerate(text) if n not in removed
        )
    docs = documents(spark, [(n, " ".join(text)) for n, text in enumerate(texts)])
    assert {
        row.doc_id: row.text for row in remove_repeated_spans(docs, rule).collect()
    } == expected


def test_empty_table(spark):
    assert (
        collect_and_check_passthrough(remove_repeated_spans(documents(spark, []))) == []
    )
