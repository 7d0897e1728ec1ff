"""Tests for main text extraction. All pages are synthetic."""

import html
import random
import re

import pytest

from chattergauge.llm.kernels.markup import find_best_region
from chattergauge.llm.main_text import (
    learn_weights,
    weights_from_counts,
    with_main_text,
)
from chattergauge.llm.queries import page_texts
from tests.comparison import run_duckdb_query
from tests.llm.samples import LONG_TEXT, collect_and_check_passthrough, documents, prose

FIRST, SECOND, NOISE = (prose(name, 40) for name in ("first", "second", "noise"))
LINKS = "".join(f'<div><a href="/{n}">Section {n}</a></div>' for n in range(6))
EXPECTED_TEXT_BY_HTML = {
    None: "",
    "": "",
    "just 1 < 2 words": "just 1 < 2 words",
    f"<nav>{NOISE}</nav><script>'<p>{NOISE}'": "",
    "<article><h1>A&amp;B&#33;</h1><p>un<b>bro</b>ken\n  line<br>next<p title='a>b'>&lt;p&gt;": (
        "A&B! unbroken line next <p>"
    ),
    f"""<body class="has-sidebar"><header><h1>Site</h1></header><div id="cookie-bar">{NOISE}</div>
    <form><main><article><header><h1>Title</h1>Share this</header><p>{FIRST}<!-- <p>no -->
    <div class="ad">{NOISE}</div><p hidden>no<p>{SECOND}</p><ul><li>one<li>two</ul>
    <section class="comments"><article><p>{NOISE} {NOISE} {NOISE}</article></section></article>
    <article><p>{NOISE}</article></main></form><aside>{NOISE}</aside><footer>Imprint</footer>""": (
        f"Title {FIRST} {SECOND} one two"
    ),
    f"{LINKS}<div><h1>Title</h1><p>{FIRST} <a href=x>link</a></p><p>{SECOND}</p></div>{LINKS}": (
        f"Title {FIRST} link {SECOND}"
    ),
    f"{'<div>' * 5000}<p>{LONG_TEXT}</p></span>{'<i' * 5000}": LONG_TEXT,
}


def pages(spark, rows):
    column_mapping = {"doc_id": "page_id", "text": "html", "source": "text"}
    docs = documents(spark, rows)
    return docs.toDF(*(column_mapping.get(name, name) for name in docs.columns))


def test_best_region_is_maximum_sum_subarray():
    rng = random.Random(0)
    for _ in range(200):
        scores = [rng.randint(-5, 4) for _ in range(rng.randrange(12))]
        sums = [sum(scores[a:b]) for b in range(len(scores) + 1) for a in range(b + 1)]
        assert sum(scores[n] for n in find_best_region(scores)) == max(sums)
    assert find_best_region([2, -3, 2]) == range(1)


def test_removes_boilerplate_and_markup_and_preserves_article(spark, medium_dir):
    learned_weights = learn_weights(spark.read.parquet(f"{medium_dir}/pages.parquet"))
    rows = [*enumerate(EXPECTED_TEXT_BY_HTML), (1, ""), (None, None)]
    for weights in (learned_weights, weights_from_counts({})):
        result = collect_and_check_passthrough(
            with_main_text(pages(spark, rows), weights)
        )
        assert len(result) == len(rows)
        assert {row.html: row.text for row in result} == EXPECTED_TEXT_BY_HTML


def test_learned_weights_handle_layout_misclassified_by_priors(spark):
    def make_page(page_id):
        cells = [prose((page_id, cell), 6) for cell in range(5)]
        table = "".join(f"<tr><td>{cell}</td></tr>" for cell in cells)
        return (
            page_id,
            f"<table>{table}</table><div><p>{prose(page_id, 25)}</div>",
            " ".join(cells),
        )

    learned_weights = learn_weights(
        pages(spark, [make_page(n) for n in range(30)]), label="text"
    )
    held_out = [make_page(n) for n in range(30, 40)]
    expected = sorted(text for *_, text in held_out)
    for weights, should_match in (
        (learned_weights, True),
        (weights_from_counts({}), False),
    ):
        texts = sorted(
            row.text
            for row in with_main_text(pages(spark, held_out), weights).collect()
        )
        assert (texts == expected) == should_match
    assert all(
        (score > 0) == kind.endswith("word")
        for (_, kind), score in learned_weights.items()
    )


def test_query_extracts_article_from_every_page(spark, medium_dir):
    expected = {}
    for page in run_duckdb_query("FROM pages", medium_dir).to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected[page["page_id"]] = (page["url"], text, len(text))
    assert {
        row.page_id: row[1:] for row in page_texts(spark, medium_dir).collect()
    } == expected


def test_empty_table(spark):
    weights = learn_weights(pages(spark, []))
    assert weights == pytest.approx(weights_from_counts({}))
    assert (
        collect_and_check_passthrough(with_main_text(pages(spark, []), weights)) == []
    )
