"""Mention, scorer and model report tests with hand-computed results. Posts are synthetic."""

import math

from tests.worked import at, call, day, records


def test_trend_fills_missing_days_and_uses_seven_day_rolling_window(given):
    log = records(
        *(("k", "good", at(2, microseconds=-1)), ("k", "[YTB bad] good", at(3))),
        *(
            ("k", "bad", at(8)),
            ("k", "", at(8)),
            (None, "bad", at(9)),
            ("k", None, at(9)),
        ),
    )
    gap_rows = [("k", day(n), 0, 0, 0, 0, None, 1.0) for n in range(2, 8)]
    first_row = ("k", day(1), 1, 1, 0, 0, 1.0, 1.0)
    last_row = ("k", day(8), 2, 0, 1, 1, -0.5, -0.5)
    given(message_log=log).expect("reputation_trend", first_row, *gap_rows, last_row)


def test_spike_must_strictly_exceed_threshold(given):
    # Twelve hourly counts of 2 and twelve of 0 give a mean and stddev of 1, so the threshold is 4.
    baseline = dict.fromkeys(range(12), 2)
    counts = {
        "on": baseline | {24: 4},
        "above": baseline | {24: 5},
        "new": {0: 3},
        "few": {0: 2},
    }
    log = [
        (keyword, f"bad {hour} {n}", at(1, hours=hour))
        for keyword, hourly_counts in counts.items()
        for hour, count in hourly_counts.items()
        for n in range(count)
    ]
    given(message_log=records(*log)).expect(
        "negative_spike_alerts",
        ("above", at(2), 5, 1.0, 1.0),
        ("new", at(1), 3, 0.0, 0.0),
    )


def test_cube_distinguishes_asterisk_keyword_from_subtotal(given):
    log = records(
        *(("*", text, at(1)) for text in ("[YTB f] good goal", "bad", "[YTB f] bad"))
    )
    positive = (1, 1, 0, 1.0)
    negative = (1, 0, 1, -1.0)
    total = (2, 1, 1, 0.0)
    groups = [
        *((0, "YTB", "sport", *positive), (0, "OTHER", "general", *negative)),
        *((1, "YTB", "*", *positive), (1, "OTHER", "*", *negative)),
        *(
            (2, "*", "sport", *positive),
            (2, "*", "general", *negative),
            (3, "*", "*", *total),
        ),
    ]
    cube = [
        (grouping_id + keyword_bit, "*", *rest)
        for grouping_id, *rest in groups
        for keyword_bit in (0, 4)
    ]
    given(message_log=log).expect("sentiment_topic_cube", *cube)


def test_predictions_come_from_latest_successful_call(given):
    texts = ["b", "[YTB f] b", "a", "B bad", "c", "good", "b", "lost", " lost ", " "]
    scenario = given(
        message_log=records(
            *(("k", text, at(1, minutes=n)) for n, text in enumerate(texts))
        ),
        scorer_calls=[
            *(
                call(1, 0, at(2), ("NEGATIVE", 0.25)),
                call(2, 0, at(3), "later", status=503),
            ),
            call(3, 1, at(2), ("negative", 0.75)),
            *(call(4 + n, 2 + n, at(2), ("negative", 0.5)) for n in range(3)),
            *(
                call(7, 5, at(2), ("negative", 1.0)),
                call(8, 5, at(2), ("positive", 0.5)),
            ),
            *[call(10, 7, at(2), "[]")] * 2,
            *(call(9, 7, at(3), status=None), call(11, 99, at(2), "😀" * 121)),
        ],
    )
    most_negative = [(1, "b", 0.75, 2), (2, "B bad", 0.5, 1), (3, "a", 0.5, 1)]
    scenario.expect(
        "most_negative_posts", *(("k", day(1), *row) for row in most_negative)
    )
    scenario.expect(
        "scorer_agreement",
        ("OTHER", "negative", "neutral", 3, 0.75, 1.25 / 3),
        ("OTHER", "negative", "negative", 1, 0.25, 0.5),
        ("OTHER", "positive", "positive", 1, 1.0, 0.5),
        ("YTB", "negative", "neutral", 1, 1.0, 0.75),
    )
    scenario.expect(
        "sentiment_retry_queue",
        (0, 6, 0, None, None, None, "b"),
        (0, 7, 2, at(3), "http_error", None, "lost"),
        (0, 8, 0, None, None, None, "lost"),
    )
    scenario.expect(
        "sentiment_retry_plan",
        ("b", 1, at(1, minutes=6), "reuse", "NEGATIVE", 0.25),
        ("lost", 2, at(1, minutes=7), "call", None, None),
    )
    scenario.expect(
        "scorer_failure_trace",
        (2, 0, 0, at(3), 503, "refused", "later"),
        (9, 0, 7, at(3), None, "no_answer", None),
        (10, 0, 7, at(2), 200, "unknown_payload", "[]"),
        (11, 0, 99, at(2), 200, "malformed", "😀" * 120),
    )


def test_latency_percentiles_are_not_interpolated(given):
    calls = [
        call(n, n, at(1, minutes=n), ("x", 1), ns=n * 10**6 + 999_999)
        for n in range(1, 21)
    ]
    calls += [
        calls[0],
        call(21, 0, at(1), status=500, ns=10**9),
        call(22, 0, at(1), "{}", ns=None),
    ]
    given(scorer_calls=[*calls, call(23, 0, at(1, hours=1), ns=None)]).expect(
        "scorer_health",
        (at(1), 22, 1, 1, 2 / 22, 11, 20, 1000),
        (at(1, hours=1), 1, 0, 1, 1.0, None, None, None),
    )


def test_trending_terms_compare_against_previous_calendar_day(given):
    text_by_day = {1: "old", 2: "the old new new also", 4: "OLD"}
    log = [
        ("k", f"[YTB f] {text} {n}", at(day_of_month))
        for day_of_month, text in text_by_day.items()
        for n in range(3)
    ]
    given(message_log=records(*log)).expect(
        "trending_terms",
        (day(1), 1, "old", 3, 0, 4.0),
        (day(2), 1, "also", 3, 0, 4.0),
        (day(2), 2, "new", 3, 0, 4.0),
        (day(2), 3, "old", 3, 3, 1.0),
        (day(4), 1, "old", 3, 0, 4.0),
    )


def test_sentiment_driver_terms_exclude_lexicon_words(given):
    texts = [
        *(f"bad battery battery price {n}" for n in range(3)),
        "good price",
        "battery",
    ]
    given(message_log=records(*(("k", text, at(1)) for text in texts))).expect(
        "sentiment_driver_terms",
        ("k", "negative", 1, "battery", 3, 0, (4 / 5) / (1 / 3)),
        ("k", "negative", 2, "price", 3, 1, (4 / 5) / (2 / 3)),
    )


def test_key_phrases_use_inclusive_thresholds_and_split_on_stop_words(given):
    texts = [
        *["Ice-cream the " * 5] * 2,
        "hot the dog the " * 5,
        "rare pair the " * 4,
        "the " * 3,
    ]
    log = records(*(("k", text, at(1)) for text in texts))
    given(message_log=log).expect("key_phrases", ("ice", "cream", 5, 5 * 50 / (5 * 5)))


def test_co_mentions_exclude_pairs_where_one_keyword_contains_the_other(given):
    keywords = ["Acme", "acme rocket", "Zeta", "岚"]
    texts = ["rocket zeta ACME 岚", "[YTB f] rocket zeta ACME 岚", "acme", "zeta, acme"]
    given(
        feed_configs=[
            (n, "NEWS", "f", keyword, day(1), 1, 0, 1)
            for n, keyword in enumerate(keywords)
        ],
        message_log=records(*((None, text, at(1)) for text in texts)),
    ).expect(
        "keyword_co_mentions",
        ("Acme", "Zeta", 3, 2, 2, 2 / 3),
        ("Zeta", "acme rocket", 2, 1, 1, 0.5),
    )


def test_model_reports_against_corpus_and_message_log(given):
    corpus = {
        "a/1.txt": "goal goal rain",
        "a/2.txt": "goal",
        "b/1.txt": "rain once",
        "b/2.txt": "",
    }
    texts = ["[NEWS f] the rain", "[NEWS f] the rain", "goal goal", None]
    scenario = given(
        corpus_files=[
            (path, text, at(1)) for path, text in [*corpus.items(), ("x.txt", "once")]
        ],
        message_log=records(
            *(("k", text, at(1)) for text in texts), ("k", "the", at(2))
        ),
    )
    scenario.expect(
        "vocabulary_drift",
        ("goal", "kept", 1.0, math.log(5 / 3), 1),
        ("news", "dropped", 2.0, None, 2),
        ("rain", "added", None, math.log(5 / 3), 2),
    )
    scenario.expect(
        "vocabulary_coverage",
        (day(1), "NEWS", 2, 6, 2, 2, 0, 1 / 3),
        (day(1), "OTHER", 2, 2, 2, 0, 1, 1.0),
        (day(2), "OTHER", 1, 0, 0, 0, 1, None),
    )
    scenario.expect("topic_signature_terms", ("a", 1, "goal", 2, 0, 4.0))
    scenario.expect("source_tag_effects", ("NEWS", "f", 2, 2, 2, 2))
