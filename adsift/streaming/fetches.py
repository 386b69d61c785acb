"""Streaming jobs over the page fetches written by the downloader."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lit, when

from adsift.functions.times import HOUR, to_micros, micros_between, time_bucket_start
from adsift.operators.pages import extract_records, is_success
from adsift.operators.records import explode_phone_pieces
from adsift.profiles import AD_BOARD, SiteProfile
from adsift.sources.feeds import JSON_OPTIONS
from adsift.sources.storage import resolve_output_folder
from adsift.sources.stored_table import StoredTable
from adsift.sources.tables import (
    UNLIMITED_FILES_PER_TRIGGER,
    UNLIMITED_FILE_AGE,
    PAGE_FETCHES_SCHEMA,
    validate_table_schema,
)
from adsift.streaming.runner import first_arrivals, for_each_batch, run_stream

__all__ = ["stream_pages_to_phones", "stream_fetch_health", "stream_crawl_sessions"]


def stream_pages_to_phones(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
    profile: SiteProfile = AD_BOARD,
) -> DataFrame:
    """Scrape ad pages as they are stored, and append one row per phone to the JSON Lines ``feed``.

    Deduplication state never expires, so each fetch is processed once even if it arrives late or repeatedly.
    """
    output_folder = resolve_output_folder(spark, output_dir, "stream_pages_to_phones")
    validate_table_schema(spark, data_dir, "page_fetches")
    fetches = (
        spark.readStream.schema(PAGE_FETCHES_SCHEMA)
        .options(
            maxFileAge=UNLIMITED_FILE_AGE,
            maxFilesPerTrigger=files_per_batch or UNLIMITED_FILES_PER_TRIGGER,
        )
        .parquet(f"{data_dir}/{{page_fetches.parquet}}")
    )
    ad_pages = fetches.filter(is_success() & col("url").rlike(profile.ad_url_pattern))
    phones = explode_phone_pieces(
        first_arrivals(
            extract_records(ad_pages, profile.fields, "fetch_id"), ["fetch_id"]
        )
    )
    feed_path = str(output_folder / "feed")
    run_stream(
        spark,
        phones.writeStream.format("json").options(path=feed_path, **JSON_OPTIONS),
        output_folder,
        poll_seconds,
    )
    return spark.read.schema(phones.schema).json(feed_path)


def stream_fetch_health(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain the ``health`` table: fetch, error and throttle counts and maximum latency per host and hour.

    Fetches stored more than an hour after ``fetched_at`` are routed to the ``late`` table instead. Files may
    arrive out of order and a watermark would drop rows, so deduplication state never expires.
    """
    output_folder = resolve_output_folder(spark, output_dir, "stream_fetch_health")
    validate_table_schema(spark, data_dir, "page_fetches")
    fetches = (
        spark.readStream.schema(PAGE_FETCHES_SCHEMA)
        .options(
            maxFileAge=UNLIMITED_FILE_AGE,
            maxFilesPerTrigger=files_per_batch or UNLIMITED_FILES_PER_TRIGGER,
        )
        .parquet(f"{data_dir}/{{page_fetches.parquet}}")
        .select("fetch_id", "host", "status", "elapsed_ms", "fetched_at", "stored_at")
        .transform(first_arrivals, ["fetch_id"])
    )
    health_table = StoredTable(
        spark,
        output_folder / "health",
        _to_hourly_stats(fetches).schema,
        _merge_hourly_stats,
    )
    late_table = StoredTable(spark, output_folder / "late", fetches.schema)
    is_late = micros_between("fetched_at", "stored_at") > to_micros(HOUR)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        late_table.upsert(batch_df.filter(is_late), batch_id)
        health_table.upsert(_to_hourly_stats(batch_df.filter(~is_late)), batch_id)

    for_each_batch(fetches, write_batch, output_folder, poll_seconds)
    return health_table.read()


def _to_hourly_stats(fetches: DataFrame) -> DataFrame:
    return fetches.select(
        "host",
        time_bucket_start("fetched_at", HOUR).alias("window_start"),
        lit(1).cast("bigint").alias("fetches"),
        (col("status") >= 400).cast("bigint").alias("errors"),
        (col("status") == 429).cast("bigint").alias("throttled"),
        col("elapsed_ms").alias("max_elapsed_ms"),
    )


def _merge_hourly_stats(hours: DataFrame) -> DataFrame:
    sum_exprs = [
        F.sum(col_name).alias(col_name)
        for col_name in ("fetches", "errors", "throttled")
    ]
    return hours.groupBy("host", "window_start").agg(
        *sum_exprs, F.max("max_elapsed_ms").alias("max_elapsed_ms")
    )


def stream_crawl_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
    gap_minutes: int = 30,
) -> DataFrame:
    """Sessionize each host's fetches, starting a new session after more than ``gap_minutes`` of inactivity.

    Fetches within one gap-length time slot always belong to the same session. The stream therefore stores only
    per-slot aggregates in the ``activity`` table, and sessions are built by merging consecutive slots. Late
    fetches are always counted and may merge two sessions. Even the busiest host needs at most one row per slot.
    """
    output_folder = resolve_output_folder(spark, output_dir, "stream_crawl_sessions")
    gap = timedelta(minutes=gap_minutes)
    validate_table_schema(spark, data_dir, "page_fetches")
    slots = (
        spark.readStream.schema(PAGE_FETCHES_SCHEMA)
        .options(
            maxFileAge=UNLIMITED_FILE_AGE,
            maxFilesPerTrigger=files_per_batch or UNLIMITED_FILES_PER_TRIGGER,
        )
        .parquet(f"{data_dir}/{{page_fetches.parquet}}")
        .select("fetch_id", "host", "status", "fetched_at")
        .transform(first_arrivals, ["fetch_id"])
        .select(
            "host",
            time_bucket_start("fetched_at", gap).alias("slot"),
            col("fetched_at").alias("started_at"),
            col("fetched_at").alias("ended_at"),
            lit(1).cast("bigint").alias("fetches"),
            is_success().cast("bigint").alias("successes"),
        )
    )
    activity_table = StoredTable(
        spark, output_folder / "activity", slots.schema, _merge_slots
    )
    for_each_batch(slots, activity_table.upsert, output_folder, poll_seconds)

    host_window = Window.partitionBy("host").orderBy("slot")
    is_same_session = micros_between(
        lag("ended_at").over(host_window), "started_at"
    ) <= to_micros(gap)
    flagged_slots = activity_table.read().withColumn(
        "opening_slot", when(is_same_session, None).otherwise(col("slot"))
    )
    return _merge_slots(
        flagged_slots.withColumn("slot", F.max("opening_slot").over(host_window))
    ).drop("slot")


def _merge_slots(slots: DataFrame) -> DataFrame:
    return slots.groupBy("host", "slot").agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("fetches").alias("fetches"),
        F.sum("successes").alias("successes"),
    )
