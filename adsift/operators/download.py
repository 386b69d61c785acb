"""Distributed URL downloads. This is the only module that makes network requests."""

import time
import urllib.request
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import UTC, datetime
from http.client import HTTPException
from itertools import batched, chain, groupby, islice, repeat
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftleft,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from adsift.functions.robots import DEFAULT_AGENT
from adsift.functions.urls import extract_host
from adsift.operators.numbering import top_n_per_group
from adsift.operators.pages import MAX_RETRIES, RETRYABLE_STATUSES, with_url_key

MAX_CONCURRENT_REQUESTS = 2048
MAX_REQUESTS_PER_HOST = 8

# Takes a URL and returns the status, body, redirect target and, optionally, elapsed milliseconds that override the
# measured time. Raises OSError if there is no response.
Transport = Callable[[str], tuple]
RESPONSE_FIELDS = ("status", "html", "location", "elapsed_ms")

ATTEMPT_SCHEMA = "html string, status int, location string, elapsed_ms int, fetched_at timestamp, error string"

_ROWS_PER_CHUNK = 1_000


@dataclass(frozen=True)
class HttpTransport:
    """Send a single GET request. Redirects are returned, not followed, since the target must be validated first."""

    agent: str = DEFAULT_AGENT
    timeout_seconds: float = 30.0

    def __call__(self, url: str) -> tuple[int, str | None, str | None]:
        try:
            response = urllib.request.build_opener(_NoRedirectHandler).open(
                urllib.request.Request(url, headers={"User-Agent": self.agent}),
                timeout=self.timeout_seconds,
            )
        except urllib.error.HTTPError as error_response:
            response = error_response
        with response:
            content = response.read()
            headers = response.headers
        try:
            body = content.decode(headers.get_content_charset("utf-8"), "replace")
        except LookupError:
            body = content.decode("utf-8", "replace")
        return response.status, body or None, headers["Location"]


class _NoRedirectHandler(urllib.request.HTTPRedirectHandler):
    def redirect_request(self, *args: object) -> None:
        return None


def get_replay_responses(responses: DataFrame) -> DataFrame:
    """Return ``url_key`` and an ``answer`` struct for each URL's recorded responses, up to the retry limit.

    Sorting by ``answer`` gives the recorded order.
    """
    replayable = top_n_per_group(
        with_url_key(responses), ["url_key"], [col("response_id")], MAX_RETRIES + 1
    )
    return replayable.select(
        "url_key", struct("response_id", "error", *RESPONSE_FIELDS).alias("answer")
    )


def make_replay_transport(responses: Sequence[dict]) -> Transport:
    """Create a transport that replays one URL's recorded responses in order, then repeats the last one."""
    response_iter = chain(
        responses,
        repeat(
            responses[-1] if responses else {"status": None, "error": "not recorded"}
        ),
    )

    def transport(url: str) -> tuple:
        if (response := next(response_iter))["status"] is None:
            raise ConnectionError(response["error"])
        return itemgetter(*RESPONSE_FIELDS)(response)

    return transport


def fetch_with_retries(url: str, transport: Transport) -> list[dict]:
    """Fetch a URL, retrying transient failures, and return one ``ATTEMPT_SCHEMA`` record per attempt.

    An attempt that gets no response has an ``error`` instead of a ``status``.
    """
    attempts = []
    while not attempts or (
        len(attempts) <= MAX_RETRIES
        and attempts[-1].get("status") in (None, *RETRYABLE_STATUSES)
    ):
        fetched_at = datetime.now(UTC)
        start_time = time.monotonic()
        try:
            result = dict(zip(RESPONSE_FIELDS, transport(url)))
        except (OSError, HTTPException, ValueError) as error:
            result = {"error": f"{type(error).__name__}: {error}"}
        attempts.append(
            {
                "fetched_at": fetched_at,
                "elapsed_ms": int((time.monotonic() - start_time) * 1000),
            }
            | result
        )
    return attempts


def map_with_host_concurrency(
    df: DataFrame,
    func: Callable[[Iterable[dict]], Iterable[dict]],
    output_ddl: str,
    max_concurrent: int = MAX_CONCURRENT_REQUESTS,
    per_host: int = MAX_REQUESTS_PER_HOST,
    order: Sequence[str] = (),
) -> DataFrame:
    """Group rows by ``unit`` (a URL key), sort each group by ``order`` and apply ``func`` to it.

    ``func`` must make one request at a time. Each host's units are hashed into ``per_host`` buckets (``lane``),
    each processed by one thread at a time, and the total thread count across tasks never exceeds
    ``max_concurrent``. Both concurrency limits therefore hold without any coordination between executors.

    The result has the columns in ``output_ddl`` plus a unique ``row_no`` that increases within a unit. Evaluating
    it sends the requests, so materialize it before using it more than once.
    """
    num_tasks = min(df.sparkSession.sparkContext.defaultParallelism, max_concurrent)
    schema = StructType.fromDDL(output_ddl)
    arrow_schema = to_arrow_schema(schema)
    num_threads = max_concurrent // num_tasks

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(num_threads) as pool:
            input_rows = (row for batch in batches for row in batch.to_pylist())
            for results in batched(
                _process_partition(
                    input_rows, func, pool.map if num_threads > 1 else map
                ),
                _ROWS_PER_CHUNK,
            ):
                yield pa.RecordBatch.from_pylist(list(results), arrow_schema)

    host_bucket = concat_ws(
        " ", extract_host("unit"), pmod(xxhash64("unit"), lit(per_host))
    )
    partitioned_df = df.withColumn("lane", host_bucket).repartition(num_tasks, "lane")
    sorted_df = partitioned_df.sortWithinPartitions(F.hash("unit"), "unit", *order)
    row_offset = monotonically_increasing_id() - shiftleft(
        spark_partition_id().cast("bigint"), 33
    )
    return sorted_df.mapInArrow(process_batches, schema).withColumn(
        "row_no", row_offset * num_tasks + spark_partition_id()
    )


def _process_partition(
    rows: Iterator[dict], func: Callable, map_buckets: Callable
) -> Iterator[dict]:
    """Yield the results of ``func`` for each unit, buffering about ``_ROWS_PER_CHUNK`` rows at a time.

    Small units are buffered and their buckets processed concurrently. A large unit is streamed on its own.
    """

    def process_buffered() -> Iterator[dict]:
        results = map_buckets(
            lambda units: [result for unit in units for result in func(unit)],
            buckets.values(),
        )
        return chain.from_iterable(results)

    buckets, buffered_count = defaultdict(list), 0
    for (bucket_key, _), unit in groupby(rows, itemgetter("lane", "unit")):
        if len(head := list(islice(unit, _ROWS_PER_CHUNK))) == _ROWS_PER_CHUNK:
            yield from func(chain(head, unit))
            continue
        buckets[bucket_key].append(head)
        if (buffered_count := buffered_count + len(head)) >= _ROWS_PER_CHUNK:
            yield from process_buffered()
            buckets, buffered_count = defaultdict(list), 0
    yield from process_buffered()
