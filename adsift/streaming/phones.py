"""Streaming job that maintains a phone registry from incoming ad records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, struct, when

from adsift.operators.records import RECORD_ORDER, explode_phone_keys
from adsift.sources.storage import resolve_output_folder
from adsift.sources.stored_table import StoredTable
from adsift.sources.tables import (
    AD_RECORDS_SCHEMA,
    UNLIMITED_FILES_PER_TRIGGER,
    UNLIMITED_FILE_AGE,
    validate_table_schema,
)
from adsift.streaming.runner import for_each_batch

__all__ = ["stream_phone_registry"]


def stream_phone_registry(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain the ``registry`` table: each phone's first and last occurrence, and its latest name.

    The min and max aggregates are idempotent and order-independent, so late and duplicate records are safe
    and the stream needs no state beyond the table itself.
    """
    output_folder = resolve_output_folder(spark, output_dir, "stream_phone_registry")
    validate_table_schema(spark, data_dir, "ad_records")
    records = (
        spark.readStream.schema(AD_RECORDS_SCHEMA)
        .options(
            maxFileAge=UNLIMITED_FILE_AGE,
            maxFilesPerTrigger=files_per_batch or UNLIMITED_FILES_PER_TRIGGER,
        )
        .parquet(f"{data_dir}/{{ad_records.parquet}}")
    )
    sightings = explode_phone_keys(records).select(
        "phone_key",
        struct(*RECORD_ORDER, "link").alias("first"),
        struct(*RECORD_ORDER, "link").alias("last"),
        when(isnotnull("name"), struct(*RECORD_ORDER, "name")).alias("last_named"),
    )
    registry_table = StoredTable(
        spark, output_folder / "registry", sightings.schema, _merge_sightings
    )
    for_each_batch(sightings, registry_table.upsert, output_folder, poll_seconds)
    return registry_table.read().select(
        "phone_key",
        col("first.scraped_at").alias("first_seen_at"),
        col("first.link").alias("first_link"),
        col("last.scraped_at").alias("last_seen_at"),
        col("last.link").alias("last_link"),
        col("last_named.name").alias("latest_name"),
    )


def _merge_sightings(sightings: DataFrame) -> DataFrame:
    return sightings.groupBy("phone_key").agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.max("last_named").alias("last_named"),
    )
