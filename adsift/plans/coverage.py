"""Crawl coverage reports and link-based page rankings."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    row_number,
    zeroifnull,
)

from adsift.functions.expressions import required
from adsift.functions.urls import (
    extract_host,
    parameter_name,
    extract_query_pairs,
    url_key,
    remove_query_parameter,
)
from adsift.operators.graphs import page_rank
from adsift.operators.joins import lookup_join
from adsift.operators.numbering import find_missing_ranges
from adsift.operators.pages import (
    current_pages,
    extract_columns,
    is_success,
    linked_key,
    linked_keys,
    prepare_for_parsing,
)
from adsift.plans.crawls import open_crawl, get_start_urls
from adsift.plans.frontier import resolve_redirects
from adsift.profiles import AD_BOARD, ALL_LINKS, SiteProfile
from adsift.sources.storage import materialize
from adsift.sources.tables import read_table

__all__ = [
    "broken_ad_links",
    "orphan_ad_pages",
    "pagination_ends",
    "search_page_gaps",
    "most_linked_ads",
    "page_link_rank",
    "crawl_stats",
    "redirect_sinks",
]


def broken_ad_links(
    spark: SparkSession,
    data_dir: str,
    spider: str = "main",
    profile: SiteProfile = AD_BOARD,
) -> DataFrame:
    """List every ad link that the full crawl fails to follow, with its listing page and the failure reason."""
    start_urls = get_start_urls(spark, data_dir, spider)
    crawl = open_crawl(spark, data_dir, start_urls, profile.without_fields())
    listings = crawl.listings(crawl.start_pages(start_urls))
    broken_links = crawl.sites.lookup(crawl.ad_links(listings)).filter(
        col("outcome") != "ok"
    )
    return broken_links.select(
        col("page_key").alias("listing_key"), "link_no", "href", "outcome"
    )


def orphan_ad_pages(
    spark: SparkSession,
    data_dir: str,
    spider: str = "main",
    profile: SiteProfile = AD_BOARD,
) -> DataFrame:
    """Find the stored ads that the full crawl does not reach.

    ``reason`` is ``offsite`` or ``robots`` for blocked ads, ``unreached`` if another stored page has a direct
    ad link to the ad, and ``unlinked`` otherwise.
    """
    crawl = open_crawl(spark, data_dir, None, profile)
    crawled_ads = crawl.ad_pages(
        crawl.listings(crawl.start_pages(get_start_urls(spark, data_dir, spider)))
    )
    stored_ads = crawl.sites.pages.dropna(how="all", subset=crawl.fields).select(
        "url_key"
    )
    linked_ads = (
        crawl.ad_links()
        .filter(col("url_key") != col("page_key"))
        .select("url_key", lit("unreached").alias("reason"))
    )
    return (
        crawl.sites.screen(stored_ads)
        .join(crawled_ads, "url_key", "left_anti")
        .join(linked_ads.distinct(), "url_key", "left")
        .select(
            "url_key", coalesce("refusal", "reason", lit("unlinked")).alias("reason")
        )
    )


def pagination_ends(
    spark: SparkSession,
    data_dir: str,
    spider: str = "main",
    profile: SiteProfile = AD_BOARD,
) -> DataFrame:
    """Report the number of listing pages visited, the last page and the stop reason for each start page."""
    start_urls = get_start_urls(spark, data_dir, spider)
    crawl = open_crawl(spark, data_dir, start_urls, profile.without_fields())
    return crawl.pagination_ends(crawl.start_pages(start_urls))


def search_page_gaps(
    spark: SparkSession, data_dir: str, parameter: str = "page"
) -> DataFrame:
    """Find the missing page number ranges of each stored search, so those pages can be fetched directly.

    A search is identified by its URL with the page ``parameter`` removed. The parameter must occur exactly
    once and be a positive integer.
    """
    fetches = read_table(spark, data_dir, "page_fetches")
    fetches = fetches.filter(col("url").contains(f"{parameter}="))
    page_pairs = F.filter(
        extract_query_pairs("url_key"), lambda pair: parameter_name(pair) == parameter
    )
    page_no = regexp_extract(
        array_join(page_pairs, "&"), "^[^=]*=([0-9]{1,9})$", 1
    ).try_cast("int")
    search_pages = (
        current_pages(fetches)
        .filter(is_success())
        .select(
            remove_query_parameter("url_key", lit(parameter)).alias("search_key"),
            page_no.alias("page_no"),
        )
    )
    return find_missing_ranges(
        search_pages.filter(col("page_no") >= 1), "search_key", "page_no"
    )


def most_linked_ads(spark: SparkSession, data_dir: str, top: int = 100) -> DataFrame:
    """Rank harvested link targets by the number of listing pages linking to them, to find pinned and promoted ads."""
    sort_order = [desc("listings"), desc("anchors"), "url_key"]
    return (
        read_table(spark, data_dir, "link_records")
        .select("link_id", "page_url", "base_href", "href")
        .distinct()
        .withColumn("page_key", required(url_key("page_url")))
        .withColumn("url_key", required(linked_key("href", "page_url")))
        .groupBy("url_key")
        .agg(count_distinct("page_key").alias("listings"), count("*").alias("anchors"))
        .orderBy(sort_order)
        .limit(top)
        .select(row_number().over(Window.orderBy(sort_order)).alias("place"), "*")
    )


def page_link_rank(
    spark: SparkSession, data_dir: str, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank over all links between successfully fetched pages, to prioritize recrawls."""
    fetches = read_table(spark, data_dir, "page_fetches")
    fetches = prepare_for_parsing(fetches)
    parsed_fetches = extract_columns(
        fetches, every={"hrefs": ALL_LINKS}, with_base=True
    )
    pages = current_pages(parsed_fetches, "url", "base_href", "hrefs").filter(
        is_success()
    )
    pages = pages.withColumn("hrefs", array_distinct("hrefs"))
    targets = array_compact(linked_keys("hrefs")).alias("targets")
    # Numeric IDs are much cheaper than URLs to shuffle on every iteration. Materialize them to keep them stable.
    pages = materialize(
        pages.select("url_key", targets, monotonically_increasing_id().alias("id"))
    )
    nodes = pages.select("url_key", "id")
    links = pages.select(col("id").alias("source"), explode("targets").alias("url_key"))
    edges = lookup_join(links, nodes.toDF("url_key", "target"), "url_key", "inner")
    edges = edges.filter(col("source") != col("target"))
    edges = materialize(edges.select("source", "target").distinct())
    in_degrees = edges.groupBy(col("target").alias("id")).agg(
        count("*").alias("in_links")
    )
    scores = page_rank(nodes, edges, iterations, damping).join(in_degrees, "id", "left")
    return scores.select("url_key", zeroifnull("in_links").alias("in_links"), "score")


def crawl_stats(
    spark: SparkSession,
    data_dir: str,
    spider: str = "main",
    profile: SiteProfile = AD_BOARD,
) -> DataFrame:
    """Summarize the outcomes of the full crawl's ``start``, ``next`` and ``ad`` requests.

    For each kind and outcome, ``requests`` counts all links, ``urls`` counts their distinct URL keys, and
    ``pages`` counts the distinct stored pages they resolve to.
    """
    start_urls = get_start_urls(spark, data_dir, spider)
    crawl = open_crawl(spark, data_dir, start_urls, profile.without_fields())
    listings = crawl.listings(crawl.start_pages(start_urls))
    requests = (
        start_urls.select(lit("start").alias("kind"), url_key("url").alias("url_key"))
        .union(crawl.pagers(listings).select(lit("next"), "url_key"))
        .union(crawl.ad_links(listings).select(lit("ad"), "url_key"))
    )
    return (
        crawl.sites.lookup(
            requests.groupBy("kind", "url_key").count(), is_start=col("kind") == "start"
        )
        .groupBy("kind", "outcome")
        .agg(
            F.sum("count").alias("requests"),
            count("url_key").alias("urls"),
            count_distinct("fetch_id").alias("pages"),
        )
    )


def redirect_sinks(
    spark: SparkSession, data_dir: str, min_redirects: int = 3
) -> DataFrame:
    """Find pages that many URLs redirect to, such as an "ad removed" notice.

    A crawl treats such a page as an ad, so the ads that redirect to it are silently dropped.
    """
    return (
        resolve_redirects(spark, data_dir)
        .filter(col("outcome") == "landed")
        .groupBy("final_key", "final_status")
        .agg(
            count("*").alias("redirects"),
            count_distinct(extract_host("url_key")).alias("hosts"),
        )
        .filter(col("redirects") >= min_redirects)
    )
