"""Search and feed report tests with hand-computed results. Response bodies are synthetic."""

from tests.worked import at, comment, day, records, response, video


def post(
    post_id,
    published,
    title="Acme rocket",
    kind="article",
    fetched=at(20),
    platform="NEWS",
):
    return post_id, platform, kind, None, published, fetched, title, None


def test_search_uses_half_open_windows_and_latest_post_version(given):
    scenario = given(
        feed_configs=[
            (1, "NEWS", "f", "rocket ACME", day(10), 5, 0, 2),
            (2, "NEWS", "f", "rocket ACME", day(6), 1, 0, 0),
            (3, "NEWS", "f", "rocket ACME", day(10), 0, 5, 9),
            (4, "NEWS", "f", "岚", day(10), 5, 0, 9),
        ],
        post_archive=[
            *[post(1, at(5))] * 2,
            post(2, at(10)),
            post(3, at(5), kind="channel"),
            post(4, at(10, microseconds=-1)),
            *(post(5, at(7)), post(5, at(11), fetched=at(21))),
            *(post(6, at(7)), post(6, at(7), title="Acme", fetched=at(21))),
            post(7, None),
            post(8, at(7), kind="comment"),
            post(9, at(7), platform="YTB"),
        ],
    )
    scenario.expect(
        "keyword_window_search",
        (1, 1, "rocket ACME", at(5), at(10), "article", at(5)),
        (1, 3, "rocket ACME", at(5), at(10), "channel", at(5)),
        (1, 4, "rocket ACME", at(5), at(10), "article", at(10, microseconds=-1)),
        (2, 1, "rocket ACME", at(5), at(6), "article", at(5)),
        (2, 3, "rocket ACME", at(5), at(6), "channel", at(5)),
    )
    scenario.expect(
        "per_feed_limit",
        (1, 1, 4, "article", at(10, microseconds=-1)),
        (1, 2, 1, "article", at(5)),
    )
    scenario.expect(
        "search_recall",
        ("NEWS", "rocket ACME", 6, 3, 2, 2, 1 / 3),
        ("NEWS", "岚", 0, 0, 0, 0, None),
    )


def test_reports_idle_polls_and_feed_outages(given):
    def make_page(*urls):
        return {"articles": [{"url": url} for url in urls]}

    bodies = [
        make_page("a", "a", ""),
        None,
        make_page("a"),
        "{",
        {},
        make_page(),
        make_page("b", "a"),
        "",
        "<html>",
    ]
    polls = [response(n, at(1, hours=min(n, 7)), body) for n, body in enumerate(bodies)]
    scenario = given(news_responses=[*polls, polls[1]])
    scenario.expect("feed_poll_yield", ("NEWS", "f", "k", 9, 5, 5, 2, 2, 0.6))
    scenario.expect(
        "feed_outages",
        ("NEWS", 3, "f", "k", at(1, hours=3), at(1, hours=4), 2, at(1, hours=5)),
        ("NEWS", 7, "f", "k", at(1, hours=7), at(1, hours=7), 2, None),
    )


def test_video_fetch_reconciliation_and_comment_sentiment(given):
    hits = [video("v", title="old"), video("v", title="new"), video("w"), video("x")]
    initial_comments = [
        comment("a", "bad", 9),
        comment("b", "bad", -4),
        comment(None, "x"),
        comment("c", ""),
    ]
    scenario = given(
        video_responses=[
            response(1, at(1), {"items": [*hits, video("y", "youtube#channel")]})
        ]
        * 2,
        comment_responses=[
            *[response(1, at(1), {"items": initial_comments}, "v")] * 2,
            response(2, at(1), "<html>", "w"),
            response(3, at(2), {"items": [comment("a", "good", 2)]}, "v"),
        ],
    )
    scenario.expect(
        "video_fetch_reconcile",
        ("f", "k", at(1), "v", 2, 1, 3, "ok"),
        ("f", "k", at(1), "w", 1, 1, 0, "no_comments"),
        ("f", "k", at(1), "x", 1, 0, 0, "not_fetched"),
        ("f", "k", at(2), "v", 0, 1, 1, "orphan"),
    )
    no_comment_rows = [(video_id, None, 0, 0, 0, None) for video_id in "wx"]
    scenario.expect(
        "video_reception", ("v", "new", 2, 1, 1, (3 - 1) / 4), *no_comment_rows
    )


def test_article_is_attributed_to_outlet_from_latest_fetch(given):
    def make_page(*articles):
        return {
            "articles": [
                {"url": u, "source": {"name": o}, "title": t} for u, o, t in articles
            ]
        }

    earlier_page = make_page(
        ("1", "A", "bad"), ("2", "A", "good"), ("3", "B", "bad"), ("", "B", "good")
    )
    later_page = make_page(
        ("1", "A", "good"), ("2", None, "good"), ("4", "B", "bad"), ("5", "B", None)
    )
    scenario = given(
        news_responses=[
            response(2, at(1), earlier_page),
            response(1, at(2), later_page),
        ]
    )
    scenario.expect(
        "outlet_sentiment",
        ("k", "A", 1, 1, 0, 1.0, -0.25),
        ("k", "B", 3, 0, 2, -2 / 3, -0.25),
    )


def test_json_parsing_rejects_trailing_data_and_allows_duplicate_keys(given):
    malformed_body = '{"items":[{"id":{}}]}],"x":[1'
    error_body = '{"a":1,"a":2,"error":{"message":"rate"}}'
    scenario = given(
        news_responses=[
            response(1, at(1), '{"articles":[{"title":"a"}]}],"x":[1'),
            response(2, at(1), '{"status":"error","status":"error","message":"rate"}'),
            response(3, at(1), '{"status":"ok","status":"ok","articles":[]}'),
        ],
        video_responses=[
            response(1, at(1), malformed_body),
            response(2, at(1), error_body),
        ],
        comment_responses=[
            response(1, at(1), malformed_body, "v"),
            response(2, at(1), error_body, "v"),
        ],
    )
    reasons = [(1, "k", 200, "malformed", None), (2, "k", 200, "no_list", "rate")]
    rejected = [
        (source, *row) for source in ("news", "video", "comment") for row in reasons
    ]
    scenario.expect("response_quarantine", *rejected)
    scenario.expect("news_articles")


def test_responses_are_audited_against_request_from_first_config(given):
    dates = ["2025-03-05T00:00:00Z", "2025-03-10T00:00:00Z", "2025-03-07", None]
    scenario = given(
        feed_configs=[
            (2, "NEWS", "f", "k", day(10), 5, 0, 3),
            (3, "NEWS", "f", "k", day(20), 50, 0, 9),
            (4, "YTB", "f", "k", day(10), 5, 0, 2),
        ],
        news_responses=[
            *[
                response(
                    1,
                    at(1),
                    {
                        "articles": [
                            {"publishedAt": published_at} for published_at in dates
                        ]
                    },
                )
            ]
            * 2,
            response(2, at(1), "{"),
            (3, "f", "K", at(1), 200, '{"articles":[null]}'),
        ],
        video_responses=[
            response(1, at(1), {"items": [video("", publishedAt=dates[0])]})
        ],
        comment_responses=[response(1, at(1), {"items": [{}] * 3}, "v&1")],
    )
    news_request = (
        2,
        "/v2/everything",
        ["q=k", f"from={dates[0]}", f"to={dates[1]}", "pageSize=3"],
    )
    window_params = [f"publishedBefore={dates[1]}", f"publishedAfter={dates[0]}"]
    video_request = (
        4,
        "/youtube/v3/search",
        ["part=snippet", "q=k", "maxResults=2", *window_params],
    )
    comment_request = (
        4,
        "/youtube/v3/commentThreads",
        ["part=snippet", "videoId=v&1", "maxResults=2"],
    )
    scenario.expect(
        "poll_request_audit",
        ("news", 1, *news_request, 4, 1, 1),
        ("news", 2, *news_request, None, None, None),
        ("news", 3, None, None, None, 1, None, None),
        ("video", 1, *video_request, 1, 0, 1),
        ("comment", 1, *comment_request, 3, 1, None),
    )


def test_classifies_keywords_as_active_silent_or_retired(given):
    scenario = given(
        feed_configs=[
            (n, "NEWS", "f", keyword, day(1), 1, 0, 1)
            for n, keyword in enumerate("aab岚")
        ],
        message_log=records(
            *(("a", "A!", at(1)), ("a", "A!", at(3)), ("a", "[YTB a] ab", at(2))),
            *(("岚", "山岚", at(1)), ("c", "d", at(1))),
        ),
    )
    scenario.expect(
        "tracked_keyword_audit",
        ("a", 2, 2, 1, at(3), 0.5, "active"),
        ("b", 1, 0, 0, None, None, "silent"),
        ("岚", 1, 1, 1, at(1), 1.0, "active"),
        ("c", 0, 1, 0, at(1), 0.0, "retired"),
    )
