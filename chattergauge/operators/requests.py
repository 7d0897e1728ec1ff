"""Build API requests from feed configs. Credentials are only added when a request is sent."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    date_sub,
    lit,
    url_encode,
)

from chattergauge.operators.responses import (
    COMMENT_PAGE,
    NEWS_PAGE,
    VIDEO_PAGE,
    PageFormat,
)


class Request(NamedTuple):
    path: str
    parameters: dict[str, Column]

    def pairs(self, escaped: bool = False) -> Column:
        """Return the query parameters as an array of `name=value` strings."""
        values = {name: value.cast("string") for name, value in self.parameters.items()}
        return array(
            *(
                concat(lit(f"{name}="), url_encode(value) if escaped else value)
                for name, value in values.items()
            )
        )

    def target(self) -> Column:
        return concat(lit(f"{self.path}?"), array_join(self.pairs(escaped=True), "&"))


def build_request(page_format: PageFormat) -> Request:
    """Build the request for `page_format` from feed config columns, and `video_id` for comments."""
    start_time, end_time = (
        concat(date_sub("as_of", days_col).cast("string"), lit("T00:00:00Z"))
        for days_col in ("from_days", "to_days")
    )
    keyword = col("keyword")
    limit = col("max_results")
    part = lit("snippet")
    # Paths and parameter names are defined by the provider APIs.
    date_range = {"publishedBefore": end_time, "publishedAfter": start_time}
    return {
        NEWS_PAGE: Request(
            "/v2/everything",
            {"q": keyword, "from": start_time, "to": end_time, "pageSize": limit},
        ),
        VIDEO_PAGE: Request(
            "/youtube/v3/search",
            {"part": part, "q": keyword, "maxResults": limit, **date_range},
        ),
        COMMENT_PAGE: Request(
            "/youtube/v3/commentThreads",
            {"part": part, "videoId": col("video_id"), "maxResults": limit},
        ),
    }[page_format]
