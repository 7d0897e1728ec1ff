"""Schemas of all input tables."""

from chattergauge.sources.tables import Table

_RECORD_COLUMNS = {
    "topic": "string",
    "record_key": "binary",
    "record_value": "binary",
    "record_time": "timestamp",
}
_RESPONSE_COLUMNS = {
    "response_id": "bigint",
    "feed": "string",
    "keyword": "string",
    "polled_at": "timestamp",
    "http_status": "int",
    "body": "string",
}

# The Kafka partition and offset that identify a record.
RECORD_KEY = ("record_partition", "record_offset")

# Message topic records as stored in Kafka: key = keyword, value = tagged text.
MESSAGE_LOG = Table(
    "message_log",
    {"record_partition": "bigint", "record_offset": "bigint", **_RECORD_COLUMNS},
    RECORD_KEY,
)

# The same records as published to a folder by the ingestion jobs. They are identified by origin
# instead of offset: a response and an item position, or a feed config and an archived post.
# Polled comments also carry their video ID.
PUBLISHED_RECORDS = Table(
    "published_records",
    {
        "origin": "string",
        "origin_id": "bigint",
        "item_id": "bigint",
        "video_id": "string",
        **_RECORD_COLUMNS,
    },
    ("origin", "origin_id", "item_id"),
)

# Log of calls to the remote sentiment scorer, including raw responses.
SCORER_CALLS = Table(
    "scorer_calls",
    {
        "call_id": "bigint",
        "record_partition": "bigint",
        "record_offset": "bigint",
        "called_at": "timestamp",
        "elapsed_ns": "bigint",
        "http_status": "int",
        "body": "string",
    },
    ("call_id",),
)

# Provider responses to each poll, including the raw JSON.
NEWS_RESPONSES = Table("news_responses", _RESPONSE_COLUMNS, ("response_id",))
VIDEO_RESPONSES = Table("video_responses", _RESPONSE_COLUMNS, ("response_id",))
COMMENT_RESPONSES = Table(
    "comment_responses", {**_RESPONSE_COLUMNS, "video_id": "string"}, ("response_id",)
)

# Every stored version of the providers' posts, before search filters are applied.
POST_ARCHIVE = Table(
    "post_archive",
    {
        "post_id": "bigint",
        "platform": "string",
        "kind": "string",
        "parent_id": "bigint",
        "published_at": "timestamp",
        "fetched_at": "timestamp",
        "title": "string",
        "body": "string",
    },
    ("post_id", "fetched_at"),
)

# The searches to run: a keyword, a lookback window in days from `as_of`, and a page size.
FEED_CONFIGS = Table(
    "feed_configs",
    {
        "config_id": "bigint",
        "platform": "string",
        "feed": "string",
        "keyword": "string",
        "as_of": "date",
        "from_days": "int",
        "to_days": "int",
        "max_results": "int",
    },
    ("config_id",),
)

# Training corpus files, keyed by path relative to the corpus root.
CORPUS_FILES = Table(
    "corpus_files",
    {"file_path": "string", "file_text": "string", "modified_at": "timestamp"},
    ("file_path",),
)

# Unlabelled long-form documents.
DOCUMENTS = Table("documents", {"doc_id": "bigint", "text": "string"}, ("doc_id",))

# Topic model tables: terms with their IDF and per-class coefficients, and the classes.
MODEL_TERMS = Table(
    "model_terms",
    {
        "term": "string",
        "term_idx": "bigint",
        "idf": "double",
        "weights": "array<double>",
    },
    ("term",),
)
MODEL_CLASSES = Table(
    "model_classes",
    {"class_idx": "bigint", "class_label": "string", "intercept": "double"},
    ("class_idx",),
)

SENTIMENT_LEXICON = Table(
    "sentiment_lexicon", {"term": "string", "polarity": "int"}, ("term",)
)
STOP_WORDS = Table("stop_words", {"term": "string"}, ("term",))
