"""Jobs that populate a page store from live sites.

Both jobs download over HTTP. If the input directory contains a ``recorded_responses`` table, responses are replayed
from it instead and no network requests are made.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, when

from adsift.functions.robots import DEFAULT_AGENT, is_robots_file
from adsift.functions.urls import strip_fragment
from adsift.operators.download import MAX_CONCURRENT_REQUESTS, HttpTransport, Transport
from adsift.operators.joins import lookup_join
from adsift.operators.live_crawl import (
    AD,
    LISTING,
    PAGE,
    LiveCrawl,
    is_transient_failure,
)
from adsift.operators.pages import MAX_RETRIES, is_success, with_url_key
from adsift.plans.crawls import get_allowed_domains, get_start_urls
from adsift.profiles import AD_BOARD, SiteProfile
from adsift.sources.feeds import check_feed_format, write_feed
from adsift.sources.page_store import PageStore
from adsift.sources.storage import Folder, materialize, resolve_output_folder
from adsift.sources.tables import read_table

__all__ = ["fetch_live_pages", "crawl_live_site"]


def fetch_live_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    agent: str = DEFAULT_AGENT,
    max_concurrent: int = MAX_CONCURRENT_REQUESTS,
    wait_for_robots: bool = True,
    transport: Transport | None = None,
) -> DataFrame:
    """Download the queued URLs and their redirect targets into ``page_fetches.parquet``, and return that table.

    Only allowed domains are contacted, and an origin's robots file is fetched before anything else. An
    origin whose file cannot be had is left for a later run, as are requests without a response, which are
    listed in ``failures``. Pages that the store already holds are skipped unless they failed for a passing
    reason, so a stopped run can simply be started again. Robots files are fetched anew by every run.
    """
    store = PageStore(
        spark, resolve_output_folder(spark, output_dir, "fetch_live_pages")
    )
    response_source = transport or _get_response_source(spark, data_dir, agent)
    allowed_domains = get_allowed_domains(spark, data_dir)
    is_finished = ~is_transient_failure() & ~is_robots_file("url_key")
    crawl = LiveCrawl(
        store,
        response_source,
        allowed_domains,
        is_finished,
        wait_for_robots,
        None,
        agent,
        max_concurrent,
    )
    crawl_requests = read_table(spark, data_dir, "crawl_requests")
    queued_keys = with_url_key(crawl_requests).select("url_key")
    requests = queued_keys.union(crawl.pages.select("redirect_key").dropna())
    crawl.run(
        lookup_join(requests, crawl.pages.select("url_key"), "url_key", "left_anti"),
        PAGE,
        check_domain=True,
    )
    return store.fetches()


def crawl_live_site(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    spider: str = "main",
    feed_format: str = "jsonlines",
    profile: SiteProfile = AD_BOARD,
    agent: str = DEFAULT_AGENT,
    max_concurrent: int = MAX_CONCURRENT_REQUESTS,
    wait_for_robots: bool = False,
    start_urls: Sequence[str] | None = None,
    domains: Sequence[str] | None = None,
    transport: Transport | None = None,
) -> DataFrame:
    """Crawl from nothing but start URLs: fill ``page_fetches.parquet``, and write one record per ad to ``feed``.

    The rules are those of ``crawl_ads``, so an origin whose robots file cannot be had is open unless
    ``wait_for_robots`` is set. There is one row per URL key tried, robots files, redirects and failures
    included, with what it turned out to be. Run again with the same ``output_dir``, the crawl downloads only
    the URLs that have neither a final answer nor used up their retries.
    """
    check_feed_format(feed_format)
    output_folder = resolve_output_folder(spark, output_dir, "crawl_live_site")
    response_source = transport or _get_response_source(spark, data_dir, agent)
    allowed_domains = get_allowed_domains(spark, data_dir, domains)
    is_finished = ~is_transient_failure() | (col("tries") > MAX_RETRIES)
    store = PageStore(spark, output_folder)
    crawl = LiveCrawl(
        store,
        response_source,
        allowed_domains,
        is_finished,
        wait_for_robots,
        profile,
        agent,
        max_concurrent,
    )
    crawl.run(
        with_url_key(get_start_urls(spark, data_dir, spider, urls=start_urls)),
        LISTING,
        check_domain=False,
    )

    role_flags = [
        count_if(is_success() & (col("role") == role)) > 0 for role in (LISTING, AD)
    ]
    roles = (
        crawl.visits.groupBy("url_key")
        .agg(*role_flags)
        .toDF("url_key", "is_listing", "is_ad")
    )
    fields = [when(col("is_ad"), col(name)).alias(name) for name in profile.fields]
    attempted_urls = crawl.pages.join(roles, "url_key").select(
        "url_key", "url", "tries", "status", *roles.columns[1:], *fields
    )
    attempted_urls = materialize(attempted_urls)
    ads = attempted_urls.filter(col("is_ad")).select(
        strip_fragment("url").alias("link"), *profile.fields
    )
    write_feed(ads, output_folder / "feed", feed_format)
    return attempted_urls.drop("url")


def _get_response_source(
    spark: SparkSession, data_dir: str, agent: str
) -> Transport | DataFrame:
    if Folder(spark.sparkContext, f"{data_dir}/recorded_responses.parquet").exists():
        return read_table(spark, data_dir, "recorded_responses")
    return HttpTransport(agent)
