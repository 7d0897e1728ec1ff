"""Tests for masking PII and revealing terms. All addresses, numbers and names are synthetic."""

import hashlib
import math
import random
import re
import time

import pytest

from chattergauge.llm.kernels.personal import (
    PATTERN_KINDS,
    sort_spans,
    find_pattern_spans,
)
from chattergauge.llm.queries import personal_data_spans
from chattergauge.llm.sanitising import (
    SanitisationPolicy,
    find_revealing_terms,
    sanitise,
)
from tests.comparison import run_duckdb_query
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    collect_and_check_passthrough,
    documents,
    prose,
)

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
POLICY = SanitisationPolicy(
    protected=frozenset({"gout"}),
    broader={"colchicine": "alkaloid", "alkaloid": "medicine", "gout": "illness"},
)
MASKING_CASES = {
    "Ask Quillon at q@example.org": "Ask [TERM] at [EMAIL]",
    "😀 Q@EXAMPLE.ORG is QUILLON.": "😀 [EMAIL] is [TERM].",
    "ask quillon (q@example.org)": "ask [TERM] ([EMAIL])",
    "alkaloid colchicine is for gout": "medicine medicine is for illness",
    "Gout? Ask for colchicine alkaloid": "illness? Ask for medicine medicine",
    "gout: alkaloid, colchicine": "illness: medicine, medicine",
    "Once at 10.0.0.1 and +1 (555) 010-0199": "Once at [IP] and [PHONE]",
}
ROWS = [
    *enumerate([*MASKING_CASES, *["Once at 10.0.0.1 and +1 (555) 010-0199"] * 3]),
    *((100 + n, f"ask what it is for at number {n}") for n in range(30)),
    *EDGE_CASE_ROWS,
]


def find_reference_spans(text):
    def is_valid(kind, value):
        digits = [int(digit) for digit in re.findall("[0-9]", value)][::-1]
        luhn_sum = sum(
            sum(map(int, str(digit << n % 2))) for n, digit in enumerate(digits)
        )
        if kind == "ip":
            return max(map(int, value.split("."))) <= 255
        if kind == "card":
            return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    spans = [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_detectors_match_reference_patterns_on_random_input():
    rng, kinds = random.Random(6), set()
    fragments = [
        *"0018..- +@()_aé\n",
        "255.",
        "256",
        "1.2.",
        "4242 4242",
        "0000",
        "a@b.c",
        "+44",
    ]
    for _ in range(5000):
        text = "".join(rng.choices(fragments, k=rng.randrange(25)))
        assert sort_spans(find_pattern_spans(text)) == find_reference_spans(text), text
        kinds.update(span.kind for span in find_pattern_spans(text))
    assert kinds == set(PATTERN_KINDS)


def test_long_character_runs_are_scanned_in_linear_time():
    text = f"{'7' * 200_000}.1.1.1 {'a' * 200_000} @"
    start_time = time.process_time()
    assert list(find_pattern_spans(text)) == []
    assert time.process_time() - start_time < 10


def test_disclosure_is_mutual_information_over_information_content(spark):
    rows = [*ROWS, (200, "quillon alone")]
    terms = find_revealing_terms(
        documents(spark, rows), SanitisationPolicy(max_disclosure=0.8)
    )
    information_content = math.log(len(rows) / 3)
    expected = (math.log(3 / 4) + information_content) / information_content
    assert dict(terms.collect()) == {"quillon": pytest.approx(expected)}


@pytest.mark.parametrize("limit", [0, 10**6], ids=["joined", "broadcast"])
def test_masks_only_entities_and_revealing_terms(spark, limit):
    result = collect_and_check_passthrough(
        sanitise(documents(spark, ROWS), POLICY, limit)
    )
    expected = [(doc_id, MASKING_CASES.get(text, text)) for doc_id, text in ROWS]
    assert sorted((row[:2] for row in result), key=str) == sorted(expected, key=str)
    assert {row.doc_id: row.spans for row in result}[1] == [
        ("email", 2, 15),
        ("term", 19, 26),
    ]


@pytest.mark.parametrize("limit", [0, 10**6], ids=["joined", "broadcast"])
def test_masks_term_far_from_its_entity(spark, limit):
    bodies = [prose(n, 200, vocabulary=40) for n in range(30)]
    pii_texts = [f"Quillon\n{body}\nq@example.org" for body in bodies[:3]]
    result = sanitise(
        documents(spark, list(enumerate(pii_texts + bodies))),
        SanitisationPolicy(),
        limit,
    )
    expected = [f"[TERM]\n{body}\n[EMAIL]" for body in bodies[:3]] + bodies
    assert [
        row.text for row in sorted(collect_and_check_passthrough(result))
    ] == expected


def test_name_inside_email_address_counts_as_cooccurrence(spark):
    texts = [f"Write to quillon@example.org on day {n}" for n in range(9)]
    texts += ["Quillon: write to quillon@example.org", *["Write to us on any day"] * 50]
    terms = find_revealing_terms(documents(spark, list(enumerate(texts))))
    assert dict(terms.collect()) == {"quillon": pytest.approx(1)}


@pytest.mark.parametrize("threshold", [0.3, 0.7, 1.0])
def test_disclosure_scores_match_brute_force(spark, threshold):
    rng, rows = random.Random(3), []
    for _ in range(150):
        person_ids = rng.sample(range(25), rng.randrange(3))
        words = [f"name{n}" for n in person_ids if rng.random() < 0.8] + [
            f"name{rng.randrange(15)}"
        ]
        words += [f"w{rng.randrange(200)}" for _ in range(30)]
        rows += [(words, [f"p{n}@example.org" for n in person_ids])] * rng.choice(
            [1, 1, 3]
        )
    expected = {}
    for entity, term in {
        (e, t) for words, entities in rows for e in entities for t in words
    }:
        cooccurrences = [
            str(row) for row in rows if entity in row[1] and term in row[0]
        ]
        if len(set(cooccurrences)) >= 3:
            information_content = math.log(
                len(rows) / sum(entity in row[1] for row in rows)
            )
            disclosure = (
                1
                + math.log(len(cooccurrences) / sum(term in row[0] for row in rows))
                / information_content
            )
            if disclosure >= threshold:
                expected[term] = max(disclosure, expected.get(term, 0))
    docs = documents(
        spark, [(n, " ".join(row[0] + row[1])) for n, row in enumerate(rows)]
    )
    terms = find_revealing_terms(docs, SanitisationPolicy(max_disclosure=threshold))
    assert expected and dict(terms.collect()) == pytest.approx(expected)


def test_query_includes_all_reference_spans(spark, medium_dir):
    texts = run_duckdb_query(
        "SELECT doc_id, text FROM documents", medium_dir
    ).to_pydict()
    rows = {row.doc_id: row for row in personal_data_spans(spark, medium_dir).collect()}
    for doc_id, text in zip(*texts.values(), strict=True):
        row, spans = rows[doc_id], [
            ":".join(map(str, span)) for span in find_reference_spans(text)
        ]
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert row[1:5] == tuple(str(spans).count(kind) for kind in PATTERN_KINDS)
        assert set(spans) <= set(row.spans.split(","))


def test_empty_table(spark):
    assert collect_and_check_passthrough(sanitise(documents(spark, []))) == []
