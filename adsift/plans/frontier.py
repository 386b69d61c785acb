"""Crawl frontier jobs: URL resolution, canonicalization, filtering, page lookup and fetch scheduling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    inline,
    isnotnull,
    isnull,
    lit,
    max_by,
    octet_length,
    struct,
    when,
    zeroifnull,
)

from adsift.functions.expressions import required
from adsift.functions.robots import DEFAULT_AGENT
from adsift.functions.urls import (
    extract_host,
    extract_origin,
    resolve_base_url,
    resolve_href,
    url_key,
)
from adsift.operators.download import MAX_CONCURRENT_REQUESTS
from adsift.operators.joins import lookup_join
from adsift.operators.numbering import with_index_in_group, with_row_index
from adsift.operators.pages import (
    FETCH_ORDER,
    MAX_RETRIES,
    RETRYABLE_STATUSES,
    current_pages,
    is_success,
    with_url_key,
)
from adsift.operators.policy import AllowedDomains, get_current_robots_rules
from adsift.operators.robots_index import RobotsIndex
from adsift.operators.site import IndexedSites, StoredSites, resolve_redirect_chains
from adsift.sources.host_store import HostStore
from adsift.sources.storage import (
    Folder,
    materialize,
    resolve_output_folder,
    publish_table,
)
from adsift.sources.tables import read_table
from adsift.sources.url_index import UrlIndex

__all__ = [
    "seed_urls",
    "page_scan",
    "filter_http_success",
    "resolve_url",
    "canonical_url",
    "dedup_urls",
    "filter_allowed_domains",
    "parse_robots",
    "filter_robots",
    "robots_rule_hits",
    "resolve_redirects",
    "follow_links",
    "next_fetch_batches",
    "retry_candidates",
]


def seed_urls(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load each spider's start URLs, deduplicated by URL key, with a row count per key.

    Invalid URLs, such as blank or relative ones, are written to ``rejected``.
    """
    start_urls = read_table(spark, data_dir, "start_urls")
    publish_table(
        start_urls.filter(isnull(url_key("url"))),
        resolve_output_folder(spark, output_dir, "seed_urls") / "rejected",
    )
    return (
        with_url_key(start_urls)
        .groupBy("spider", "url_key")
        .agg(F.min("url").alias("url"), count("*").alias("copies"))
    )


def page_scan(
    spark: SparkSession,
    data_dir: str,
    hosts: Sequence[str] | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Return the latest fetch of each URL, optionally filtered to ``hosts``. A later error supersedes a success.

    If ``store_dir`` (the ``store`` output of ``compact_page_store``) is set, only those hosts' partitions and the
    log files added since compaction are read. If there are no new files, the scan needs no shuffle.
    """
    html_bytes = octet_length("html").cast("bigint").alias("html_bytes")
    host_filter = (
        lit(True)
        if hosts is None
        else col("url_host").isin([host.lower() for host in hosts])
    )

    def get_latest_pages(fetches: DataFrame) -> DataFrame:
        return current_pages(fetches, "url", "location", html_bytes).withColumn(
            "url_host", extract_host("url_key")
        )

    if store_dir:
        store = HostStore(spark, Folder(spark.sparkContext, store_dir))
        stored_pages = store.current_pages(
            None if hosts is None else store.hosts().filter(host_filter)
        )
        new_fetches = store.later_fetches(f"{data_dir}/page_fetches.parquet")
        pages = (
            get_latest_pages(
                stored_pages.unionByName(new_fetches, allowMissingColumns=True)
            )
            if new_fetches
            else stored_pages.select("*", html_bytes)
        )
    else:
        pages = get_latest_pages(read_table(spark, data_dir, "page_fetches"))
    return pages.filter(host_filter).select(
        "url_key", "fetch_id", "url", "status", "location", "fetched_at", "html_bytes"
    )


def filter_http_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct fetches with a 2xx status, which are the input to extraction."""
    fetches = read_table(spark, data_dir, "page_fetches")
    return fetches.select("fetch_id", "url", "status").distinct().filter(is_success())


def resolve_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve extracted hrefs to absolute URLs, honouring their page's ``<base href>``."""
    links = read_table(spark, data_dir, "link_records")
    links = links.select("link_id", "page_url", "base_href", "href").distinct()
    return links.select(
        "link_id",
        resolve_href(resolve_base_url("page_url", "base_href"), "href").alias("url"),
    )


def canonical_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each request's canonical URL key, which all jobs use as the URL join key; null for invalid URLs."""
    requests = read_table(spark, data_dir, "crawl_requests")
    return requests.select("request_id", url_key("url").alias("url_key")).distinct()


def dedup_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the request log by page role and URL key, counting requests and distinct URL variants."""
    requests = read_table(spark, data_dir, "crawl_requests")
    requests = requests.select("request_id", "page_role", "url", "queued_at").distinct()
    url_variants = requests.groupBy("page_role", "url").agg(
        count("*").alias("requests"), F.min("queued_at").alias("queued_at")
    )
    return (
        with_url_key(url_variants)
        .groupBy("page_role", "url_key")
        .agg(
            F.min("url").alias("url"),
            F.sum("requests").alias("requests"),
            count("*").alias("spellings"),
            F.min("queued_at").alias("first_queued_at"),
        )
    )


def filter_allowed_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the requests for an allowed domain or one of its subdomains."""
    domains = AllowedDomains(read_table(spark, data_dir, "allowed_domains"))
    requests = read_table(spark, data_dir, "crawl_requests")
    requests = domains.mark(with_url_key(requests))
    return (
        requests.filter(col("onsite"))
        .select("request_id", "url", extract_host("url_key").alias("host"))
        .distinct()
    )


def parse_robots(
    spark: SparkSession, data_dir: str, agent: str = DEFAULT_AGENT
) -> DataFrame:
    """Return the Allow and Disallow rules for ``agent`` from each origin's current robots.txt."""
    fetches = read_table(spark, data_dir, "page_fetches")
    rules = get_current_robots_rules(fetches, agent)
    return rules.select("origin", inline("rules")).select("origin", "pattern", "allow")


def filter_robots(
    spark: SparkSession, data_dir: str, agent: str = DEFAULT_AGENT
) -> DataFrame:
    """Keep the requests permitted by their origin's current robots.txt, without filtering by allowed domain."""
    robots = RobotsIndex(
        materialize(
            get_current_robots_rules(read_table(spark, data_dir, "page_fetches"), agent)
        )
    )
    requests = with_url_key(read_table(spark, data_dir, "crawl_requests")).select(
        "request_id", "url_key"
    )
    return robots.mark(requests.distinct()).filter(col("permitted")).drop("permitted")


def robots_rule_hits(
    spark: SparkSession, data_dir: str, agent: str = DEFAULT_AGENT
) -> DataFrame:
    """Count the requests and URLs matched by each robots.txt rule, to show which rules restrict the crawl most.

    A URL counts only towards its highest-precedence rule. Rules with no hits are included with a null ``example_key``.
    """
    rules = materialize(
        get_current_robots_rules(read_table(spark, data_dir, "page_fetches"), agent)
    )
    request_counts = canonical_url(spark, data_dir).groupBy("url_key").count()
    decisions = (
        RobotsIndex(rules)
        .decide(request_counts)
        .withColumn("rule", required(col("deciding")))
    )
    hits = decisions.select(
        extract_origin("url_key").alias("origin"), "rule", "url_key", "count"
    )
    all_rules = rules.select("origin", explode("rules").alias("rule"))
    return (
        all_rules.unionByName(hits, allowMissingColumns=True)
        .groupBy("origin", "rule.pattern", "rule.allow")
        .agg(
            zeroifnull(F.sum("count")).alias("requests"),
            count("url_key").alias("urls"),
            F.min("url_key").alias("example_key"),
        )
    )


def resolve_redirects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each redirecting URL to its final target within 20 hops, flagging loops and broken redirects."""
    fetches = read_table(spark, data_dir, "page_fetches")
    pages = materialize(current_pages(fetches, "url", "location"))
    return resolve_redirect_chains(pages).drop("fetch_id")


def follow_links(
    spark: SparkSession,
    data_dir: str,
    agent: str = DEFAULT_AGENT,
    index_dir: str | None = None,
) -> DataFrame:
    """Resolve each request to a stored page, or report why a crawler would not reach one.

    If ``index_dir`` is set, the current pages are persisted there between runs and only new log files are read.
    """
    lookup_results = _open_stored_sites(spark, data_dir, agent, index_dir).lookup(
        canonical_url(spark, data_dir)
    )
    page_key = when(isnotnull("fetch_id"), col("final_key"))
    return lookup_results.select(
        "request_id", "outcome", page_key.alias("final_key"), "fetch_id"
    )


def next_fetch_batches(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_size: int = MAX_CONCURRENT_REQUESTS,
    agent: str = DEFAULT_AGENT,
    index_dir: str | None = None,
) -> DataFrame:
    """Assign crawlable URLs that have no stored page to download batches and write them to ``fetch_list``.

    URLs are scheduled round-robin across hosts, earliest queued first within each host, to avoid concentrating a
    batch on one host. See ``follow_links`` for ``index_dir``.
    """
    requests = read_table(spark, data_dir, "crawl_requests")
    queued_urls = (
        with_url_key(requests)
        .groupBy("url_key")
        .agg(F.min("queued_at").alias("queued_at"))
    )
    missing_urls = (
        _open_stored_sites(spark, data_dir, agent, index_dir)
        .lookup(queued_urls)
        .filter(col("outcome") == "missing")
        .groupBy(col("final_key").alias("url_key"))
        .agg(F.min("queued_at").alias("first_queued_at"))
        .withColumn("host", extract_host("url_key"))
    )
    ranked_urls = with_index_in_group(
        missing_urls, "host", ["first_queued_at", "url_key"], "host_turn"
    )
    fetch_list = with_row_index(ranked_urls, ["host_turn", "host"], "fetch_no").select(
        "url_key",
        "host",
        "first_queued_at",
        "host_turn",
        "fetch_no",
        floor(col("fetch_no") / batch_size).alias("batch_no"),
    )
    return publish_table(
        fetch_list,
        resolve_output_folder(spark, output_dir, "next_fetch_batches") / "fetch_list",
    )


def retry_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pages whose latest fetch failed with a transient error, and whether their retries are exhausted.

    Only failures after a page's last non-retryable fetch are counted, which avoids sorting each page's fetches.
    """
    fetches = read_table(spark, data_dir, "page_fetches")
    fetches = with_url_key(fetches).select("url_key", "status", *FETCH_ORDER)
    is_retryable = col("status").isin(*RETRYABLE_STATUSES)
    order_key = struct(*FETCH_ORDER)
    last_non_retryable = (
        fetches.filter(~is_retryable)
        .groupBy("url_key")
        .agg(
            F.max(order_key).alias("last_settled"),
            F.max(when(is_success(), col("fetched_at"))).alias("last_success_at"),
        )
    )
    return (
        lookup_join(
            fetches.filter(is_retryable).distinct(), last_non_retryable, "url_key"
        )
        .filter(isnull("last_settled") | (order_key > col("last_settled")))
        .groupBy("url_key")
        .agg(
            max_by("status", order_key).alias("last_status"),
            count("*").alias("failures"),
            F.min("fetched_at").alias("failing_since"),
            (count("*") > MAX_RETRIES).alias("exhausted"),
            F.max("last_success_at").alias("last_success_at"),
        )
    )


def _open_stored_sites(
    spark: SparkSession, data_dir: str, agent: str, index_dir: str | None
) -> StoredSites:
    domains = AllowedDomains(read_table(spark, data_dir, "allowed_domains"))
    if not index_dir:
        return StoredSites.of_log(
            read_table(spark, data_dir, "page_fetches"), domains, agent=agent
        )
    index = UrlIndex(spark, Folder(spark.sparkContext, index_dir))
    index.update(f"{data_dir}/page_fetches.parquet")
    return IndexedSites(index, domains, agent)
