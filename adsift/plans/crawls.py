"""End-to-end crawls over stored pages, from start URLs to a feed or workbooks.

The ``start_urls`` and ``domains`` lists override the ``start_urls`` and ``allowed_domains`` tables.
``store_dir`` is the ``store`` directory written by ``compact_page_store``; it is read instead of the ``page_fetches``
files it was built from. When ``cache_dir`` is reused across runs, a crawl parses only response bodies that are not
already cached. ``as_of`` replays a crawl using only the fetches made up to that timestamp.
"""

from collections.abc import Sequence
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from adsift.functions.robots import DEFAULT_AGENT
from adsift.functions.urls import extract_host
from adsift.operators.crawl import Crawl, scrape_fetches
from adsift.operators.graphs import compute_shortest_depths
from adsift.operators.pages import linked_key, with_url_key
from adsift.operators.parse_cache import ParseCache
from adsift.operators.policy import AllowedDomains
from adsift.operators.records import explode_phone_pieces, find_new_contacts
from adsift.operators.scope import fetches_in_scope, pages_in_scope, workload_by_host
from adsift.operators.site import StoredSites
from adsift.profiles import AD_BOARD, AD_FIELDS, SiteProfile
from adsift.sources.feeds import check_feed_format, write_feed
from adsift.sources.host_store import HostStore
from adsift.sources.storage import (
    Folder,
    materialize,
    resolve_output_folder,
    publish_table,
)
from adsift.sources.tables import read_table
from adsift.sources.workbook_sink import MAX_DATA_ROWS
from adsift.sources.workbooks import write_workbooks

__all__ = [
    "crawl_ads",
    "crawl_links",
    "crawl_workload",
    "scrape_content",
    "scrape_harvested_links",
    "crawl_to_phone_workbooks",
    "deliver_new_contacts",
    "follow_pagination",
    "crawl_similar_ads",
]

# Spiders whose start URLs are listing pages.
LISTING_SPIDERS = ("main", "links")


def open_crawl(
    spark: SparkSession,
    data_dir: str,
    start_urls: DataFrame | None,
    profile: SiteProfile = AD_BOARD,
    agent: str = DEFAULT_AGENT,
    domains: Sequence[str] | None = None,
    store_dir: str | None = None,
    cache_dir: str | None = None,
    as_of: datetime | None = None,
) -> Crawl:
    """Build a ``Crawl`` by parsing the current pages in scope for ``start_urls``, or for all hosts if it is None."""
    if store_dir and as_of:
        raise ValueError(
            "A crawl as of an earlier instant reads the fetch log, not a store; see restore_fetch_log"
        )
    allowed_domains = AllowedDomains(get_allowed_domains(spark, data_dir, domains))
    if store_dir:
        store = HostStore(spark, Folder(spark.sparkContext, store_dir))
        pages = pages_in_scope(
            store, f"{data_dir}/page_fetches.parquet", allowed_domains, start_urls
        )
    else:
        fetches = read_table(spark, data_dir, "page_fetches")
        pages = fetches_in_scope(
            fetches.filter(col("fetched_at") <= as_of) if as_of else fetches,
            allowed_domains,
            start_urls,
        )
    if cache_dir:
        pages = ParseCache(
            spark, Folder(spark.sparkContext, cache_dir), profile
        ).read_pages(pages)
    return Crawl(pages, allowed_domains, profile, agent, already_read=bool(cache_dir))


def open_crawls(
    spark: SparkSession,
    data_dir: str,
    start_urls: DataFrame | None,
    timestamps: Sequence[datetime | None],
    cache_dir: str,
    profile: SiteProfile = AD_BOARD,
    domains: Sequence[str] | None = None,
) -> list[Crawl]:
    """Like ``open_crawl``, but build one crawl per timestamp (None means now). Shared fetches are processed once."""
    allowed_domains = AllowedDomains(get_allowed_domains(spark, data_dir, domains))
    pages = fetches_in_scope(
        read_table(spark, data_dir, "page_fetches"),
        allowed_domains,
        start_urls,
        timestamps,
    )
    parsed_pages = ParseCache(
        spark, Folder(spark.sparkContext, cache_dir), profile
    ).read_pages(pages)
    return Crawl.at_instants(parsed_pages, timestamps, allowed_domains, profile)


def get_start_urls(
    spark: SparkSession, data_dir: str, *spiders: str, urls: Sequence[str] | None = None
) -> DataFrame:
    """Return ``urls`` as a DataFrame if given, otherwise the ``start_urls`` table filtered to ``spiders``."""
    if urls is not None:
        return spark.createDataFrame(pa.table({"url": pa.array(urls, pa.string())}))
    start_urls = read_table(spark, data_dir, "start_urls")
    return start_urls.filter(col("spider").isin(*spiders))


def get_allowed_domains(
    spark: SparkSession, data_dir: str, domains: Sequence[str] | None = None
) -> DataFrame:
    """Return ``domains`` as a DataFrame if given, otherwise the ``allowed_domains`` table."""
    if domains is not None:
        return spark.createDataFrame(
            pa.table({"domain_name": pa.array(domains, pa.string())})
        )
    return read_table(spark, data_dir, "allowed_domains")


def crawl_ads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    spider: str = "main",
    feed_format: str = "jsonlines",
    profile: SiteProfile = AD_BOARD,
    agent: str = DEFAULT_AGENT,
    start_urls: Sequence[str] | None = None,
    domains: Sequence[str] | None = None,
    store_dir: str | None = None,
    cache_dir: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Run the full crawl through pagination and ad links, and write one record per ad page to ``feed``.

    A failed link is skipped without affecting the others. Ads reached through multiple links or redirects
    are deduplicated. Superseded fetches and offsite pages are never parsed.
    """
    check_feed_format(feed_format)
    start_urls_df = get_start_urls(spark, data_dir, spider, urls=start_urls)
    ads = open_crawl(
        spark,
        data_dir,
        start_urls_df,
        profile,
        agent,
        domains,
        store_dir,
        cache_dir,
        as_of,
    ).ads(start_urls_df)
    return _export_feed(
        ads.drop("url_key"),
        resolve_output_folder(spark, output_dir, "crawl_ads"),
        feed_format,
    )


def crawl_links(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    spider: str = "links",
    feed_format: str = "jsonlines",
    profile: SiteProfile = AD_BOARD,
    agent: str = DEFAULT_AGENT,
    start_urls: Sequence[str] | None = None,
    domains: Sequence[str] | None = None,
    store_dir: str | None = None,
    cache_dir: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Follow pagination and write every raw ad href to ``feed``, without resolving, filtering or deduplicating."""
    check_feed_format(feed_format)
    start_urls_df = get_start_urls(spark, data_dir, spider, urls=start_urls)
    crawl = open_crawl(
        spark,
        data_dir,
        start_urls_df,
        profile.without_fields(),
        agent,
        domains,
        store_dir,
        cache_dir,
        as_of,
    )
    hrefs = crawl.ad_links(crawl.listings(crawl.start_pages(start_urls_df))).select(
        "href"
    )
    return _export_feed(
        hrefs, resolve_output_folder(spark, output_dir, "crawl_links"), feed_format
    )


def crawl_workload(
    spark: SparkSession,
    data_dir: str,
    spider: str = "main",
    profile: SiteProfile = AD_BOARD,
    start_urls: Sequence[str] | None = None,
    domains: Sequence[str] | None = None,
) -> DataFrame:
    """Report per host how much of the fetch log a crawl would parse, to size the job without parsing anything.

    ``fetches`` and ``html_bytes`` cover all stored fetches, and ``in_scope`` counts the current pages that the crawl
    may visit. Of those, ``crawl_links`` parses ``parsed_for_links`` pages and ``crawl_ads`` parses ``parsed_for_ads``
    pages totaling ``parsed_bytes``. Duplicate rows are counted because they are also read. A low in-scope ratio
    means that compaction is worthwhile.
    """
    fetches = read_table(spark, data_dir, "page_fetches")
    allowed_domains = AllowedDomains(get_allowed_domains(spark, data_dir, domains))
    return workload_by_host(
        fetches,
        allowed_domains,
        get_start_urls(spark, data_dir, spider, urls=start_urls),
        profile,
    )


def scrape_content(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    spider: str = "content",
    feed_format: str = "jsonlines",
    profile: SiteProfile = AD_BOARD,
    agent: str = DEFAULT_AGENT,
    start_urls: Sequence[str] | None = None,
    domains: Sequence[str] | None = None,
) -> DataFrame:
    """Scrape the ads at the start URLs without following links, and write their fields to ``feed``."""
    check_feed_format(feed_format)
    fetches = read_table(spark, data_dir, "page_fetches")
    sites = StoredSites.of_log(
        fetches,
        AllowedDomains(get_allowed_domains(spark, data_dir, domains)),
        agent=agent,
    )
    requests = (
        with_url_key(get_start_urls(spark, data_dir, spider, urls=start_urls))
        .select("url_key")
        .distinct()
    )
    ad_pages = sites.lookup(requests, is_start=lit(True), distinct=True).filter(
        col("outcome") == "ok"
    )
    records = scrape_fetches(
        fetches, ad_pages.select("fetch_id").distinct(), profile
    ).select(*profile.fields)
    return _export_feed(
        records, resolve_output_folder(spark, output_dir, "scrape_content"), feed_format
    )


def scrape_harvested_links(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed_format: str = "jsonlines",
    profile: SiteProfile = AD_BOARD,
    agent: str = DEFAULT_AGENT,
) -> DataFrame:
    """Scrape the ads that harvested hrefs point to and write them to ``feed``, without recrawling the listings.

    Each record includes the number of hrefs that resolve to it and their earliest harvest time. Hrefs that
    do not resolve to a page are written to ``rejected``.
    """
    check_feed_format(feed_format)
    output_folder = resolve_output_folder(spark, output_dir, "scrape_harvested_links")
    fetches = read_table(spark, data_dir, "page_fetches")
    sites = StoredSites.of_log(
        fetches, AllowedDomains(get_allowed_domains(spark, data_dir)), agent=agent
    )
    links = (
        read_table(spark, data_dir, "link_records")
        .distinct()
        .withColumn("url_key", linked_key("href", "page_url"))
    )
    links = materialize(sites.lookup(links))
    publish_table(
        links.filter(col("outcome") != "ok").select(
            "link_id", "page_url", "href", "outcome"
        ),
        output_folder / "rejected",
    )
    ad_pages = (
        links.filter(col("outcome") == "ok")
        .groupBy("fetch_id")
        .agg(
            count("*").alias("times_linked"),
            F.min("harvested_at").alias("first_harvested_at"),
        )
    )
    return _export_feed(
        scrape_fetches(fetches, ad_pages, profile).drop("fetch_id"),
        output_folder,
        feed_format,
    )


def crawl_to_phone_workbooks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    spider: str = "main",
    max_rows: int = MAX_DATA_ROWS,
    profile: SiteProfile = AD_BOARD,
    agent: str = DEFAULT_AGENT,
    start_urls: Sequence[str] | None = None,
    domains: Sequence[str] | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Run the full crawl and write every advertiser's phone numbers to ``workbooks``, one per row.

    An ad without a phone number still gets one row, so every crawled ad appears in the output.
    """
    start_urls_df = get_start_urls(spark, data_dir, spider, urls=start_urls)
    ads = open_crawl(
        spark, data_dir, start_urls_df, profile, agent, domains, store_dir
    ).ads(start_urls_df)
    ads = materialize(ads.drop("url_key"))
    phones = explode_phone_pieces(ads)
    workbook_folder = (
        resolve_output_folder(spark, output_dir, "crawl_to_phone_workbooks")
        / "workbooks"
    )
    write_workbooks(
        phones,
        workbook_folder,
        [*ads.columns, "phone"],
        ["link", "piece_no"],
        max_rows=max_rows,
    )
    return phones


def deliver_new_contacts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    spider: str = "main",
    max_rows: int = MAX_DATA_ROWS,
    start_urls: Sequence[str] | None = None,
    domains: Sequence[str] | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Run the full crawl and write the phone numbers not found by any previous crawl to ``workbooks``.

    An ad containing any number from the ``opt_outs`` table is excluded entirely. New numbers are deduplicated,
    keeping the formatting from the ad whose link sorts first. ``ads`` counts the ads that contain the number.
    """
    previous_ads = read_table(spark, data_dir, "ad_records")
    opt_outs = read_table(spark, data_dir, "opt_outs")
    start_urls_df = get_start_urls(spark, data_dir, spider, urls=start_urls)
    ads = open_crawl(
        spark, data_dir, start_urls_df, domains=domains, store_dir=store_dir
    ).ads(start_urls_df)
    contacts = materialize(
        find_new_contacts(ads.select(*AD_FIELDS), previous_ads, opt_outs)
    )
    workbook_folder = (
        resolve_output_folder(spark, output_dir, "deliver_new_contacts") / "workbooks"
    )
    write_workbooks(
        contacts, workbook_folder, contacts.columns, ["phone_key"], max_rows=max_rows
    )
    return contacts


def follow_pagination(
    spark: SparkSession, data_dir: str, profile: SiteProfile = AD_BOARD
) -> DataFrame:
    """Find every listing page that each spider reaches, with its minimum depth in next-page links."""
    start_urls = get_start_urls(spark, data_dir, *LISTING_SPIDERS)
    crawl = open_crawl(spark, data_dir, start_urls, profile.without_fields())
    listings = crawl.listings(crawl.start_pages(start_urls, ["spider"]), ["spider"])
    return listings.withColumn("depth", col("depth").cast("int"))


def crawl_similar_ads(
    spark: SparkSession,
    data_dir: str,
    spider: str = "main",
    profile: SiteProfile = AD_BOARD,
) -> DataFrame:
    """Extend the full crawl by also following ad links on ad pages, until no new pages are found.

    ``distance`` is the minimum number of hops from an ad that appears on a listing page.
    """
    start_urls = get_start_urls(spark, data_dir, spider)
    crawl = open_crawl(spark, data_dir, start_urls, profile)
    listings = crawl.listings(crawl.start_pages(start_urls))
    resolved_links = crawl.sites.lookup(crawl.ad_links()).filter(col("outcome") == "ok")
    edges = materialize(
        resolved_links.select("page_key", "final_key").toDF("source", "target")
    )
    listing_edges = edges.join(
        listings.select(col("url_key").alias("source")), "source", "left_semi"
    )
    depths = compute_shortest_depths(
        listing_edges.select(col("target").alias("node")).distinct(),
        edges,
        extract_host("node"),
    )
    pages = depths.select(
        col("node").alias("url_key"), col("depth").cast("int").alias("distance")
    )
    return crawl.records(pages).drop("url_key")


def _export_feed(
    records: DataFrame, output_folder: Folder, feed_format: str
) -> DataFrame:
    records = materialize(records)
    write_feed(records, output_folder / "feed", feed_format)
    return records
