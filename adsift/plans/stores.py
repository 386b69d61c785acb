"""Jobs that maintain persistent tables: the page store, the ads master table, and opt-out erasure."""

import sys
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    max_by,
    octet_length,
    sha2,
    size,
    struct,
    unix_micros,
    when,
)

from adsift.functions.phones import phone_keys
from adsift.functions.times import is_in_time_range
from adsift.functions.urls import url_key
from adsift.operators.joins import lookup_join
from adsift.operators.pages import FETCH_ORDER, is_success, with_url_key
from adsift.operators.records import CONTACT_FIELDS, RECORD_ORDER, explode_phone_keys
from adsift.operators.versions import get_latest_per_key
from adsift.plans.crawls import open_crawl, get_start_urls
from adsift.profiles import AD_FIELDS
from adsift.sources.fetch_log import FetchLog
from adsift.sources.host_store import HostStore, check_buckets
from adsift.sources.storage import (
    Export,
    Folder,
    materialize,
    resolve_output_folder,
    publish_table,
)
from adsift.sources.stored_table import StoredTable
from adsift.sources.tables import PAGE_FETCHES_SCHEMA, validate_table_schema, read_table
from adsift.sources.url_index import UrlIndex

__all__ = [
    "compact_page_store",
    "restore_fetch_log",
    "update_url_index",
    "page_store_merge",
    "ad_records_upsert",
    "recrawl_and_merge",
    "erase_opt_outs",
]

_PAGE_STORE_SCHEMA = """
    url_key string,
    latest struct<fetched_at: timestamp, fetch_id: bigint, status: int>,
    good struct<fetched_at: timestamp, fetch_id: bigint, html_bytes: bigint>,
    good_html string,
    first_fetched_at timestamp"""


class IncompleteErasureError(RuntimeError):
    """Raised when erased records are gone from the table but remain in folders written by earlier runs."""


def split_by_arrival_time(
    df: DataFrame, arrival_col: str, batches: int
) -> Iterator[DataFrame]:
    """Split a log into consecutive time ranges of equal length, each a filter that is pushed down to the scan."""
    min_micros, max_micros = df.agg(
        unix_micros(F.min(arrival_col)), unix_micros(F.max(arrival_col))
    ).first()
    if min_micros is None:
        return
    interval_micros = (max_micros - min_micros) // batches + 1
    for start in range(min_micros, max_micros + 1, interval_micros):
        yield df.filter(
            is_in_time_range(arrival_col, start, start + interval_micros - 1)
        )


def compact_page_store(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    buckets: int | None = None,
    incremental: bool = False,
) -> DataFrame:
    """Compact the fetch log into ``store``, partitioned by host, and return the stored page versions.

    Consecutive fetches of a URL with the same status, location and body form a version; only the last one is kept.
    Crawls that use the store as ``store_dir`` read only the current pages of their allowed hosts, plus any log files
    added since compaction. Fetches without a URL key are written to ``rejected``. A rerun overwrites the whole
    store, and the log is never modified.

    An ``incremental`` run reads only new log files and merges them into the store, with the same result. The log's
    owner can therefore expire files that the store has ingested; ``restore_fetch_log`` reconstructs their rows.
    """
    check_buckets(buckets)
    # List the files first, so that a file arriving concurrently is at worst read again.
    log = FetchLog(spark, f"{data_dir}/page_fetches.parquet")
    output = resolve_output_folder(spark, output_dir, "compact_page_store")
    store = HostStore(spark, output / "store")
    rejected_folder = output / "rejected"
    # The store tracks ingested files, so it is committed last: after a crash they still count as new.
    if not (incremental and store.has_ledger()):
        fetches = read_table(spark, data_dir, "page_fetches")
        store.replace(
            fetches, log.files, buckets, lambda df: publish_table(df, rejected_folder)
        )
    elif fetches := log.read(new_files := log.files_beyond(store.log_files())):
        existing_rejects = spark.read.schema(PAGE_FETCHES_SCHEMA).parquet(
            *Export(rejected_folder).files()
        )
        store.extend(
            fetches,
            new_files,
            buckets,
            lambda df: publish_table(
                existing_rejects.union(df).distinct(), rejected_folder
            ),
        )
    digest = sha2("html", 256).alias("html_sha256")
    columns = [
        "fetch_id",
        "url_key",
        "url_host",
        "status",
        digest,
        "first_fetched_at",
        "fetched_at",
        "fetches",
    ]
    return store.versions().select(columns)


def restore_fetch_log(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Reconstruct all fetches ingested by a page store, deduplicated and with every column, without reading the log.

    Intended for jobs that need the full history after old log files have expired. Without ``store_dir``, the log is
    first compacted into a new store to show that the round trip is lossless. Fetches without a URL key are not stored.
    """
    if store_dir is None:
        output = resolve_output_folder(spark, None, "restore_fetch_log")
        compact_page_store(spark, data_dir, str(output))
        store_dir = str(output / "store")
    store = HostStore(spark, Folder(spark.sparkContext, store_dir))
    return store.restore(store.ledger())


def update_url_index(
    spark: SparkSession,
    data_dir: str,
    index_dir: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Ingest new fetch log files into the URL index, and return the current page for every indexed URL key.

    When run after each download, it shuffles only the new fetches. ``follow_links`` and ``next_fetch_batches`` can
    then use the same ``index_dir`` to avoid shuffling stored pages. Only robots.txt bodies are retained, returned as
    ``robots_text``. ``buckets`` sets the bucket count of a new index.
    """
    validate_table_schema(spark, data_dir, "page_fetches")
    index = UrlIndex(
        spark, resolve_output_folder(spark, index_dir, "update_url_index"), buckets
    )
    index.update(f"{data_dir}/page_fetches.parquet")
    return index.pages().withColumnRenamed("html", "robots_text")


def page_store_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Upsert fetches in batches into the ``pages`` table, keeping each URL's latest fetch and last good copy.

    A late-arriving fetch never overwrites a newer one, and an error never removes the good copy, so the load is
    idempotent and independent of batch boundaries. Fetches without a URL key are written to ``rejected``.
    """
    output = resolve_output_folder(spark, output_dir, "page_store_merge")
    fetches = read_table(spark, data_dir, "page_fetches")
    publish_table(
        fetches.filter(isnull(url_key("url"))).select("fetch_id", "url").distinct(),
        output / "rejected",
    )
    table = open_page_store(spark, str(output))
    for batch in split_by_arrival_time(fetches, "stored_at", batches):
        table.upsert(_to_page_store_rows(batch))
    return table.read().select(
        "url_key",
        "latest.fetch_id",
        "latest.status",
        col("good.fetch_id").alias("good_fetch_id"),
        col("good.html_bytes").alias("good_html_bytes"),
        "first_fetched_at",
    )


def open_page_store(spark: SparkSession, output_dir: str) -> StoredTable:
    """Open the table that ``page_store_merge`` maintains in ``output_dir``, including each page's ``good_html``."""
    return StoredTable(
        spark,
        Folder(spark.sparkContext, output_dir) / "pages",
        _PAGE_STORE_SCHEMA,
        _merge_pages,
    )


def _to_page_store_rows(fetches: DataFrame) -> DataFrame:
    is_good = is_success() & isnotnull("html")
    html_bytes = octet_length("html").cast("bigint").alias("html_bytes")
    return with_url_key(fetches).select(
        "url_key",
        struct(*FETCH_ORDER, "status").alias("latest"),
        when(is_good, struct(*FETCH_ORDER, html_bytes)).alias("good"),
        when(is_good, col("html")).alias("good_html"),
        col("fetched_at").alias("first_fetched_at"),
    )


def _merge_pages(pages: DataFrame) -> DataFrame:
    """Merge rows by URL key. The body is aggregated separately so that column pruning can skip it."""
    return pages.groupBy("url_key").agg(
        F.max("latest").alias("latest"),
        F.max("good").alias("good"),
        max_by("good_html", "good").alias("good_html"),
        F.min("first_fetched_at").alias("first_fetched_at"),
    )


def ad_records_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Upsert records in batches into the ``ads`` master table, keeping each link's latest values and run date range.

    The load is idempotent and independent of batch boundaries. Ads seen in the latest run are marked ``active``.
    """
    records = read_table(spark, data_dir, "ad_records")
    run_date_cols = [
        col("run_date").alias("first_run_date"),
        col("run_date").alias("last_run_date"),
    ]
    columns = ["link", *RECORD_ORDER, *CONTACT_FIELDS, *run_date_cols]
    folder = resolve_output_folder(spark, output_dir, "ad_records_upsert") / "ads"
    table = StoredTable(spark, folder, records.select(columns).schema, _merge_ads)
    for batch in split_by_arrival_time(records, "received_at", batches):
        table.upsert(batch.select(columns))
    ads = table.read()
    latest_run_date = ads.select(F.max("last_run_date")).scalar()
    return ads.drop("scraped_at").withColumn(
        "active", col("last_run_date") == latest_run_date
    )


def _merge_ads(ads: DataFrame) -> DataFrame:
    run_date_aggs = {
        "first_run_date": F.min("first_run_date"),
        "last_run_date": F.max("last_run_date"),
    }
    return get_latest_per_key(ads, ["link"], RECORD_ORDER, run_date_aggs)


def recrawl_and_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    spider: str = "main",
) -> DataFrame:
    """Run the full crawl and merge the results into the ``ads`` table, which is seeded from the existing records.

    Each ad is marked ``new``, ``changed``, ``unchanged`` or ``not_seen``; ``not_seen`` ads keep their previous values.
    """
    records = read_table(spark, data_dir, "ad_records")
    records = with_url_key(records, "link").select("url_key", *RECORD_ORDER, *AD_FIELDS)
    existing_ads = get_latest_per_key(records, ["url_key"], RECORD_ORDER).select(
        "url_key", *AD_FIELDS, lit("not_seen").alias("change_kind")
    )
    table = StoredTable(
        spark,
        resolve_output_folder(spark, output_dir, "recrawl_and_merge") / "ads",
        existing_ads.schema,
    )
    start_urls = get_start_urls(spark, data_dir, spider)
    crawled_ads = open_crawl(spark, data_dir, start_urls).ads(start_urls)
    if table.version < 0:
        table.replace(existing_ads)

    def nest_ad_fields(ads: DataFrame, alias: str) -> DataFrame:
        return ads.select(
            "url_key",
            struct("link", struct(*CONTACT_FIELDS).alias("contact")).alias(alias),
        )

    change_kind = (
        when(isnull("known"), "new")
        .when(isnull("fresh"), "not_seen")
        .when(col("known.contact") == col("fresh.contact"), "unchanged")
        .otherwise("changed")
    )
    table.replace(
        nest_ad_fields(table.read(), "known")
        .join(nest_ad_fields(crawled_ads, "fresh"), "url_key", "full")
        .withColumn("ad", coalesce("fresh", "known"))
        .select("url_key", "ad.link", "ad.contact.*", change_kind.alias("change_kind"))
    )
    return table.read()


def erase_opt_outs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Erase every ad that has ever listed an opted-out phone number from the ``records`` table.

    New scraped records are inserted unless they are subject to erasure. Requests without a valid phone number
    are written to ``unusable_requests``. Files that this run wrote before the erasure are deleted. The job does
    not delete files from earlier runs: it raises ``IncompleteErasureError``, listing their folders, until they
    are removed.
    """
    output = resolve_output_folder(spark, output_dir, "erase_opt_outs")
    records = read_table(spark, data_dir, "ad_records").distinct()
    opt_outs = read_table(spark, data_dir, "opt_outs")
    # Disable compaction, which would leave obsolete folders behind even when nothing was erased.
    table = StoredTable(
        spark, output / "records", records.schema, compact_after=sys.maxsize
    )
    if table.version < 0:
        table.replace(records)
    publish_table(
        opt_outs.filter(size(phone_keys("phone")) == 0), output / "unusable_requests"
    )

    opted_out_phones = opt_outs.select(
        explode(phone_keys("phone")).alias("phone_key")
    ).distinct()
    new_records = records.join(
        table.read().select("record_id"), "record_id", "left_anti"
    )
    link_phones = (
        explode_phone_keys(table.read().union(new_records))
        .select("link", "phone_key")
        .distinct()
    )
    opted_out_links = materialize(
        lookup_join(link_phones, opted_out_phones, "phone_key", "left_semi")
        .select("link")
        .distinct()
    )
    if not lookup_join(table.read(), opted_out_links, "link", "left_semi").isEmpty():
        table.replace(
            lookup_join(
                table.read().union(new_records), opted_out_links, "link", "left_anti"
            )
        )
    elif not (
        records_to_insert := lookup_join(
            new_records, opted_out_links, "link", "left_anti"
        )
    ).isEmpty():
        table.upsert(records_to_insert)
    if obsolete_folders := table.obsolete_folders():
        raise IncompleteErasureError(
            f"Delete these folders to complete the erasure: {', '.join(obsolete_folders)}"
        )
    return table.read().select("record_id", "run_date", *AD_FIELDS)
