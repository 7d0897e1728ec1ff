"""Calling a remote service from inside tasks, once for each row."""

import http.client
import logging
import select
import sys
import time
import urllib.parse
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import partial

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

# Tasks receive this module's code with the job, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Sends one request, and returns the status and body of the reply. It holds any credentials itself,
# so that they never appear in a column or a plan.
Endpoint = Callable[[str], tuple[int, str]]

REPLY_TYPE = pa.struct(
    {
        "called_at": pa.timestamp("us", "UTC"),
        "elapsed_ns": pa.int64(),
        "http_status": pa.int32(),
        "body": pa.string(),
    }
)
TIMEOUT_SECONDS = 30
CALLS_PER_TASK = 8


class PooledHttpClient:
    """Keeps connections to one host open between calls: as many as are in flight at once.

    A copy that is sent to a task starts without any. No call is ever repeated.
    """

    def __init__(self):
        self._idle: list[http.client.HTTPConnection] = []

    def __reduce__(self):
        return PooledHttpClient, ()

    def _connection(self, url: urllib.parse.SplitResult) -> http.client.HTTPConnection:
        try:
            connection = self._idle.pop()
        except IndexError:
            is_plain = url.scheme == "http"
            kind = (
                http.client.HTTPConnection if is_plain else http.client.HTTPSConnection
            )
            return kind(url.netloc, timeout=TIMEOUT_SECONDS)
        # An idle socket is readable only if the host hung up. A closed connection opens anew.
        if connection.sock and select.select([connection.sock], [], [], 0)[0]:
            connection.close()
        return connection

    def send(self, method: str, address: str, **content) -> tuple[int, str]:
        url = urllib.parse.urlsplit(address)
        connection = self._connection(url)
        try:
            connection.request(
                method, url._replace(scheme="", netloc="").geturl(), **content
            )
            reply = connection.getresponse()
            return reply.status, reply.read().decode(errors="replace")
        except Exception:
            connection.close()
            raise
        finally:
            self._idle.append(connection)


@dataclass(frozen=True)
class JsonService:
    """Takes a JSON body by POST, with a bearer token."""

    url: str
    token: str = field(repr=False)
    client: PooledHttpClient = field(default_factory=PooledHttpClient, repr=False)

    def __call__(self, payload: str) -> tuple[int, str]:
        headers = {
            "Content-Type": "application/json",
            "Accept": "application/json",
            "Authorization": f"Bearer {self.token}",
        }
        return self.client.send(
            "POST", self.url, body=payload.encode(), headers=headers
        )


@dataclass(frozen=True)
class SearchService:
    """Takes a path with a query string by GET, with the key as one more parameter."""

    base_url: str
    key_parameter: str
    key: str = field(repr=False)
    client: PooledHttpClient = field(default_factory=PooledHttpClient, repr=False)

    def __call__(self, query: str) -> tuple[int, str]:
        credentials = urllib.parse.urlencode({self.key_parameter: self.key})
        address = f"{self.base_url.rstrip('/')}{query}&{credentials}"
        return self.client.send("GET", address, headers={"User-Agent": "chattergauge"})


def _timed_call(endpoint: Endpoint, request: str | None) -> tuple:
    if request is None:
        return None, 0, None, None
    called_at = time.time_ns() // 1000
    started = time.perf_counter_ns()
    try:
        status, body = endpoint(request)
    except Exception as error:
        logging.getLogger(__name__).warning(
            "no answer from %r: %s", endpoint, type(error).__name__
        )
        status, body = None, None
    return called_at, time.perf_counter_ns() - started, status, body


def reply_from(
    endpoint: Endpoint, request: Column, calls_per_task: int = CALLS_PER_TASK
) -> Column:
    """The `called_at`, `elapsed_ns`, `http_status` and `body` of sending each row's `request`.

    A null request makes no call. A call that raises gives a null status and does not fail the job.
    Every action on the result calls the endpoint anew, so store or cache it before a second use.
    """

    @arrow_udf(from_arrow_type(REPLY_TYPE))
    def call_endpoint(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with ThreadPoolExecutor(calls_per_task) as pool:
            send = pool.map if calls_per_task > 1 else map
            for requests in batches:
                replies = send(partial(_timed_call, endpoint), requests.to_pylist())
                yield pa.array(list(replies), REPLY_TYPE)

    return call_endpoint.asNondeterministic()(request)
