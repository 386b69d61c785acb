"""Streaming jobs over queued crawl requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    isnotnull,
    isnull,
    struct,
    unix_micros,
    when,
)

from adsift.functions.robots import DEFAULT_AGENT
from adsift.functions.times import HOUR, to_micros, micros_between
from adsift.operators.joins import lookup_join
from adsift.operators.pages import with_url_key
from adsift.operators.policy import (
    AllowedDomains,
    get_current_robots_rules,
    with_refusal_reason,
)
from adsift.operators.robots_index import RobotsIndex
from adsift.operators.versions import as_of_join
from adsift.sources.storage import materialize, resolve_output_folder, release
from adsift.sources.stored_table import StoredTable
from adsift.sources.tables import (
    UNLIMITED_FILES_PER_TRIGGER,
    UNLIMITED_FILE_AGE,
    CRAWL_REQUESTS_SCHEMA,
    PAGE_FETCHES_SCHEMA,
    validate_table_schema,
    read_table,
)
from adsift.streaming.runner import first_arrivals, for_each_batch

__all__ = ["stream_admit_requests", "stream_request_fetch_match"]

# Maximum delay between a request and its matching fetch.
MAX_WAIT = HOUR


def stream_admit_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
    agent: str = DEFAULT_AGENT,
) -> DataFrame:
    """Append the first request per URL and role to the ``queue`` table, if domain and robots rules allow it.

    Seen keys are kept in streaming state. There is no watermark, since they must never expire.
    """
    output_folder = resolve_output_folder(spark, output_dir, "stream_admit_requests")
    allowed_domains = AllowedDomains(read_table(spark, data_dir, "allowed_domains"))
    fetches = read_table(spark, data_dir, "page_fetches")
    robots_index = RobotsIndex(materialize(get_current_robots_rules(fetches, agent)))
    validate_table_schema(spark, data_dir, "crawl_requests")
    requests = (
        spark.readStream.schema(CRAWL_REQUESTS_SCHEMA)
        .options(
            maxFileAge=UNLIMITED_FILE_AGE,
            maxFilesPerTrigger=files_per_batch or UNLIMITED_FILES_PER_TRIGGER,
        )
        .parquet(f"{data_dir}/{{crawl_requests.parquet}}")
    )
    requests = with_url_key(requests)
    requests = requests.select("page_role", "url_key", "request_id")
    deduplicated_requests = first_arrivals(requests, ["page_role", "url_key"])
    queue_table = StoredTable(spark, output_folder / "queue", requests.schema)

    def enqueue_allowed_requests(batch: DataFrame, batch_id: int) -> None:
        allowed_requests = with_refusal_reason(
            batch, allowed_domains, robots_index
        ).filter(isnull("refusal"))
        queue_table.upsert(allowed_requests.select(batch.columns), batch_id)

    for_each_batch(
        deduplicated_requests, enqueue_allowed_requests, output_folder, poll_seconds
    )
    return queue_table.read()


def stream_request_fetch_match(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain the ``matches`` table: each request's first fetch within an hour, and its wait time.

    A stream-stream join would drop late rows and produce every request-fetch pair for hot keys such as pinned
    ads. Instead, both streams are appended to the ``events`` table, and each micro-batch is matched with an
    as-of join against nearby stored events. A request stays unmatched until its fetch arrives, and a
    late-arriving earlier fetch can still replace the match.
    """
    output_folder = resolve_output_folder(
        spark, output_dir, "stream_request_fetch_match"
    )
    validate_table_schema(spark, data_dir, "crawl_requests")
    requests = (
        spark.readStream.schema(CRAWL_REQUESTS_SCHEMA)
        .options(
            maxFileAge=UNLIMITED_FILE_AGE,
            maxFilesPerTrigger=files_per_batch or UNLIMITED_FILES_PER_TRIGGER,
        )
        .parquet(f"{data_dir}/{{crawl_requests.parquet}}")
    )
    requests = with_url_key(requests)
    validate_table_schema(spark, data_dir, "page_fetches")
    fetches = (
        spark.readStream.schema(PAGE_FETCHES_SCHEMA)
        .options(
            maxFileAge=UNLIMITED_FILE_AGE,
            maxFilesPerTrigger=files_per_batch or UNLIMITED_FILES_PER_TRIGGER,
        )
        .parquet(f"{data_dir}/{{page_fetches.parquet}}")
    )
    fetches = with_url_key(fetches)
    event_stream = requests.select(
        "url_key", col("queued_at").alias("at"), "request_id"
    ).unionByName(
        fetches.select("url_key", col("fetched_at").alias("at"), "fetch_id", "status"),
        allowMissingColumns=True,
    )
    event_stream = event_stream.withColumn(
        "slot", floor(unix_micros("at") / to_micros(MAX_WAIT))
    )
    events_table = StoredTable(spark, output_folder / "events", event_stream.schema)
    match_schema = "request_id bigint, match struct<wait_micros: bigint, fetch_id: bigint, status: int>"
    matches_table = StoredTable(
        spark, output_folder / "matches", match_schema, _get_earliest_matches
    )

    def match_batch(batch: DataFrame, batch_id: int) -> None:
        # Read before the upsert, since the batch's rows are unioned in below. A replay reads them twice, harmlessly.
        stored_events = materialize(_around(batch, events_table.read()))
        events_table.upsert(batch.sortWithinPartitions("slot"), batch_id)
        matches_table.upsert(_first_fetches(batch.unionByName(stored_events)), batch_id)
        release(stored_events)

    for_each_batch(
        event_stream, match_batch, output_folder, poll_seconds, distinct=True
    )
    wait_ms = floor(col("match.wait_micros") / 1000).alias("wait_ms")
    return matches_table.read().select(
        "request_id", "match.fetch_id", "match.status", wait_ms
    )


def _around(batch: DataFrame, events: DataFrame) -> DataFrame:
    """Return the candidate events for a batch: those with its URL keys, in the same or adjacent time slots.

    Events are stored sorted by slot, so the slot filter prunes the scan, and a late row adds at most three slots.
    """
    slots = {
        row.slot + offset
        for row in batch.select("slot").distinct().collect()
        for offset in (-1, 0, 1)
    }
    nearby_events = events.filter(col("slot").isin(sorted(slots)))
    return lookup_join(
        nearby_events, batch.select("url_key").distinct(), "url_key", "left_semi"
    )


def _first_fetches(events: DataFrame) -> DataFrame:
    requests = events.filter(isnotnull("request_id")).select(
        "url_key", "at", "request_id"
    )
    fetches = events.filter(isnotnull("fetch_id")).select(
        "url_key", "at", "fetch_id", "status"
    )
    wait_micros = micros_between("at", "match.at")
    match_col = when(
        wait_micros <= to_micros(MAX_WAIT),
        struct(wait_micros.alias("wait_micros"), "match.fetch_id", "match.status"),
    )
    return as_of_join(requests, fetches, "url_key", "at", forward=True).select(
        "request_id", match_col.alias("match")
    )


def _get_earliest_matches(matches: DataFrame) -> DataFrame:
    return matches.groupBy("request_id").agg(F.min("match").alias("match"))
