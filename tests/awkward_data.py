"""Edge-case rows for every table. All data, including the malformed bodies, is synthetic."""

from __future__ import annotations

import json
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

MIDNIGHT = datetime(2025, 3, 20, tzinfo=UTC)
HOT_PARTITION_ID = 40
KEYWORDS = ["Acme", "ACME", "Acme Rocket", "Zeta-9", "", "*", "岚", "\uffee", "😀"]

DATES = [
    "2025-03-01T09:30:00Z",
    "2025-02-30T09:30:00Z",
    "2025-03-01",
    "2025-3-1T9:30:00Z",
    None,
]

TEXTS = [
    None,
    "",
    " \t\r\n",
    "\u2003",
    "\u00a0",
    "\x01",
    "[YTB a] ",
    "[NEWS a] ",
    "[NEWS ] no feed",
    "[news a] lower tag",
    "[YTB a]no space",
    "[YTB two\nlines] [NEWS b] second tag stays",
    "[YTB a] Acme sells DREADFUL rocket fuel",
    "[NEWS b] Acme sells DREADFUL rocket fuel",
    "[NEWS b] Zeta 9 and acme: splendid, splendid, dreadful \n rocket",
    'quote " backslash \\ \\u001F \x1f \x0b \x08 \x7f \u2028 end',
    "Didn't café_x £4.5m 情感 😀 \u212aelvin İstanbul",
    "line one\r\nline two\n\n\ufeffline three\n",
    "😀" * 503 + " splendidly",
    " " * 600 + "splendid",
    "rocket " * 3000 + "dreadful tailword",
    "everywhere",
    "tieb tiea fuel fuel the THE",
    "echo echo echo echo echo echo echo",
]

REPLIES = [
    '[[{"label":"negative","score":0.1},{"label":"positive","score":0.9}]]',
    '[{"label":"NEGATIVE","score":1}]',
    ' [ { "score" : 2.5e-1 , "label" : "positive" } ] ',
    '[{"label":"positive"}]',
    '[{"label":7,"score":"0.5"}]',
    '[{"label":null,"score":true}]',
    '[[{"label":{"a":1},"score":[1]}],3]',
    "[{}]",
    '[null,{"label":"positive"}]',
    '[[[{"label":"positive"}]]]',
    '{"label":"positive","score":0.5}',
    '[{"label":"positive","score":0.5}] trailing',
    '[{"label":"positive","score":0.5}],[1]',
    '[{"label":"positive","score":0.5},{"lab',
    "[{'label':'positive'}]",
    "[]",
    "[[]]",
    "null",
    "",
    None,
]

MALFORMED_PAGES = [
    None,
    "",
    " ",
    "<html>down</html>",
    "null",
    "7",
    '"text"',
    '[{"articles":[{}],"items":[{}]}]',
    '{"articles":null,"items":null}',
    '{"articles":{"title":"x"},"items":"none","message":"odd","error":{"message":"odd"}}',
    '{"articles":[{"title":"whole"},{"ti',
    '{"items":[],"articles":[]} <html>',
    '{"items":[],"articles":[]}{"items":[],"articles":[]}',
    '{"items":[],"articles":[]},{"items":[],"articles":[]}',
    "{'items':[],'articles':[]}",
    '{"message":"Slow down \\u00e9","error":{"code":403,"message":"Quota"}}',
]


def _timestamp_at(seconds: float) -> datetime:
    return MIDNIGHT + timedelta(seconds=seconds)


def _generate_messages(rng: random.Random) -> list[dict]:
    """Generate edge-case messages at day, window and burst boundaries, plus a negative-sentiment spike."""
    boundary_seconds = [-0.001, 0, 300, 600.001, 900, 3599.999, 3600, 86400, 3 * 86400]
    posts = [
        (
            rng.choice([*KEYWORDS, "Acme", "Acme", None]),
            text,
            rng.choice(boundary_seconds),
        )
        for text in TEXTS * 8
    ]
    posts += [
        ("Acme", f"[YTB a] dreadful battery {n}", 7200 + 300 * n) for n in range(8)
    ]
    return [
        {
            "record_partition": HOT_PARTITION_ID + (index % 4 == 0),
            "record_offset": 2**32 - 100 + index * (1 if index < 150 else 1000),
            "topic": "social-text",
            "record_key": None if key is None else key.encode(),
            "record_value": None if text is None else text.encode(),
            "record_time": _timestamp_at(seconds),
            "time_type": 0,
        }
        for index, (key, text, seconds) in enumerate(posts)
    ]


def _generate_calls(rng: random.Random, messages: list[dict]) -> list[dict]:
    unmatched_record = {
        "record_partition": 99,
        "record_offset": 1,
        "record_time": MIDNIGHT,
    }
    calls = []
    for call_id, body in enumerate(REPLIES * 20):
        record = rng.choice([*messages, *[messages[12], unmatched_record] * 20])
        delay = timedelta(seconds=rng.choice([-1, 0, 0, 0.0015, 600, 600.000001, 9000]))
        calls.append(
            {
                "call_id": call_id,
                "record_partition": record["record_partition"],
                "record_offset": record["record_offset"],
                "called_at": record["record_time"] + delay,
                "elapsed_ns": rng.choice([None, 0, 999_999, 5_000_000, 2**53 + 1]),
                "http_status": rng.choice([200, 200, 200, 200, 299, 199, 300, None]),
                "body": body,
            }
        )
    return calls + calls[:40]


def _generate_article(rng: random.Random) -> dict | None:
    """Generate an article. Adjacent URLs can share a headline, transitively linking them into one story."""
    number = rng.randrange(12)
    headline = f"Chain {number + rng.randrange(2)} splendid"
    article = {
        "source": rng.choice(
            [None, {}, {"name": "Daily"}, {"name": "daily"}, {"name": "Wire"}]
        ),
        "title": rng.choice([headline, f" {headline.upper()}\n", headline, None, " "]),
        "description": rng.choice(TEXTS[:20]),
        "url": rng.choice([*[f"https://odd.example/{number}"] * 5, "", None]),
        "publishedAt": rng.choice(DATES),
    }
    return rng.choice([*[article] * 8, {}, None])


def _generate_video(rng: random.Random) -> dict | None:
    kind = rng.choice(
        [*["youtube#video"] * 4, "youtube#channel", "YouTube#video", None]
    )
    video = {
        "id": {"kind": kind, "videoId": rng.choice(["v1", "v1", "v2", "V1", "", None])},
        "snippet": rng.choice(
            [None, {"title": "Launch", "channelId": "c"}, {"title": "Retitled"}]
        ),
    }
    return rng.choice([*[video] * 8, {}, None])


def _generate_comment(rng: random.Random) -> dict | None:
    fields = {
        "textOriginal": rng.choice(
            ["splendid", "splendid", "Splendid", "dreadful", " ", "", None]
        ),
        "authorChannelId": rng.choice([None, {"value": ""}, {"value": "u1"}]),
        "likeCount": rng.choice([None, -3, 0, 12, 2**63 - 1]),
    }
    comment = {
        "id": rng.choice(["hot", "hot", "Hot", "", None]),
        "snippet": {"topLevelComment": {"snippet": fields}},
        "replies": {"comments": [{"snippet": {"textOriginal": "ignored"}}]},
    }
    return rng.choice([*[comment] * 8, {}, None])


def _generate_responses(
    rng: random.Random, list_field: str, item_factory
) -> list[dict]:
    pages = [
        json.dumps({list_field: [item_factory(rng) for _ in range(n % 6)]})
        for n in range(48)
    ]
    bodies = rng.sample(
        pages + MALFORMED_PAGES * 2, len(pages) + 2 * len(MALFORMED_PAGES)
    )
    responses = [
        {
            "response_id": response_id,
            "feed": "odd",
            "keyword": rng.choice(["Acme", "Acme", "\uffee", "😀"]),
            "polled_at": _timestamp_at(
                rng.choice([-1, 0, 10, 59.999999, 60, 130, 4000, 86400])
            ),
            "video_id": rng.choice(["v1", "v1", "v2", "v3", ""]),
            "http_status": rng.choice([200, 500, None]),
            "body": body,
        }
        for response_id, body in enumerate(bodies)
    ]
    return responses + responses[:20]


def _generate_posts(rng: random.Random) -> list[dict]:
    """Generate versioned posts. Any non-key field can change between versions, even kind and parent."""
    kinds = [
        "article",
        "video",
        "video",
        "channel",
        "comment",
        "comment",
        "comment",
        "reply",
    ]
    posts = [
        {
            "post_id": post_id,
            "platform": rng.choice(["NEWS", "YTB"]),
            "kind": "video" if post_id < 8 else rng.choice(kinds),
            "parent_id": rng.choice([None, *range(9)]),
            "published_at": rng.choice(
                [None, *(_timestamp_at(-86400 * d) for d in (0, 0.5, 1, 1, 2, 3))]
            ),
            "fetched_at": _timestamp_at(version),
            "title": rng.choice([None, "", "acme", "ROCKET", "Acmes", "acme"]),
            "body": rng.choice([None, "", " ", "rocket, Acme!", "9 zeta"]),
        }
        for post_id in range(160)
        for version in range(1 + post_id % 3)
    ]
    return posts + posts[:30]


def _generate_configs(rng: random.Random) -> list[dict]:
    windows = [(3, 1), (1, 0), (2, 0), (2, 2), (1, 3)]
    searches = [(p, k, w) for p in ("NEWS", "YTB") for k in KEYWORDS for w in windows]
    return [
        {
            "config_id": -index,
            "platform": platform,
            "feed": "odd",
            "keyword": keyword,
            "as_of": date(2025, 3, 20),
            "from_days": from_days,
            "to_days": to_days,
            "max_results": rng.choice([-1, 0, 2, 5, 5000]),
        }
        for index, (platform, keyword, (from_days, to_days)) in enumerate(searches)
    ]


def _build_corpus() -> list[dict]:
    files = {
        "c++ & café/1.txt": "\ufeffRocket fuel\r\n\r\nrocket tiea tieb",
        "c++ & café/50% a:b.txt": "Rocket fuel tiea tieb",
        "c++ & café/empty.txt": "",
        "_private/[1].txt": "the label may start with an underscore",
        "games/_hidden.txt": "hidden",
        "games/.txt": "no name",
        "games/upper.TXT": "wrong case",
        "games/deep/er.txt": "nested",
        "games/folder.txt/inner.txt": "nested",
        "games/unreadable.txt": None,
        "stray.txt": "stray",
    }
    return [
        {"file_path": p, "file_text": t, "modified_at": MIDNIGHT}
        for p, t in files.items()
    ]


def _build_model_terms() -> list[dict]:
    terms = [
        ("rocket", 2.0, [0.5, -0.5, 0.0, 0.0, 0.0, 0.75]),
        ("fuel", 1.0, [None, 3.0]),
        ("tieb", 2.0, []),
        ("tiea", 2.0, [0.0] * 9),
        ("everywhere", 0.0, [9.0]),
        ("tailword", 8.0, [0.0, 0.0, 1.0]),
        ("the", 9.0, [0.0, 0.0, 0.0, 9.0]),
    ]
    return [
        {"term": term, "term_idx": 2**33 + 5 * index, "idf": idf, "weights": weights}
        for index, (term, idf, weights) in enumerate(terms)
    ]


def write_edge_case_dataset(source_dir: Path, output_dir: Path) -> None:
    """Copy the tables from `source_dir` to `output_dir`, adding edge-case rows and shuffling."""
    rng = random.Random(5)
    messages = _generate_messages(rng)
    lexicon = {"splendid": 2, "dreadful": -1, "fuel": 0, "it's": 1}
    edge_case_rows = {
        "message_log": messages,
        "scorer_calls": _generate_calls(rng, messages),
        "news_responses": _generate_responses(rng, "articles", _generate_article),
        "video_responses": _generate_responses(rng, "items", _generate_video),
        "comment_responses": _generate_responses(rng, "items", _generate_comment),
        "post_archive": _generate_posts(rng),
        "feed_configs": _generate_configs(rng),
        "corpus_files": _build_corpus(),
        "documents": [{"doc_id": -1 - n, "text": text} for n, text in enumerate(TEXTS)],
        "model_terms": _build_model_terms(),
        "model_classes": [
            {"class_idx": 11, "class_label": "weightless", "intercept": 0.5}
        ],
        "sentiment_lexicon": [
            {"term": term, "polarity": polarity} for term, polarity in lexicon.items()
        ],
        "stop_words": [{"term": "SELLS"}, {"term": "back\\slash"}],
    }
    for name, rows in edge_case_rows.items():
        table = pq.read_table(source_dir / f"{name}.parquet")
        rows = table.to_pylist() + rows
        if "term" in table.column_names:
            rows = list({row["term"]: row for row in rows}.values())
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), output_dir / f"{name}.parquet"
        )
