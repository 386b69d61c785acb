"""Resumable crawl over a page store that is still being populated.

Each run checkpoints the listings it processed, the records it scraped and the URLs whose pages were missing.
The next run resumes from those pending URLs only. It skips listings and ads that were already processed,
and parses only the response bodies added to the fetch log since the previous run.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from adsift.functions.robots import ROBOTS_PATH
from adsift.operators.crawl import Crawl, read_pages
from adsift.operators.joins import anti_join_keys, lookup_join
from adsift.operators.pages import with_url_key
from adsift.operators.policy import AllowedDomains
from adsift.operators.site import get_reached_pages
from adsift.plans.crawls import get_start_urls
from adsift.profiles import AD_FIELDS
from adsift.sources.feeds import check_feed_format, write_feed
from adsift.sources.storage import Folder, materialize, resolve_output_folder
from adsift.sources.stored_table import StoredTable
from adsift.sources.tables import read_table

__all__ = ["crawl_ads_resume", "continue_crawl"]

# Default cutoff for the first run of ``crawl_ads_resume``.
FIRST_RUN_CUTOFF = datetime(2025, 4, 15, tzinfo=UTC)

# `kind` is "listing" or "record" for a processed page, and "start", "next" or "ad" for a pending URL.
_STATE_SCHEMA = "kind string, url_key string, link string, name string, category string, number string, run_no int"
_PENDING_KINDS = ("start", "next", "ad")


def crawl_ads_resume(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stop_at: datetime = FIRST_RUN_CUTOFF,
    spider: str = "main",
    feed_format: str = "jsonlines",
) -> DataFrame:
    """Crawl the pages stored before ``stop_at``, then resume over all pages; return the ads from both runs."""
    output_dir = str(resolve_output_folder(spark, output_dir, "crawl_ads_resume"))
    continue_crawl(spark, data_dir, output_dir, 1, stop_at, spider, feed_format)
    return continue_crawl(spark, data_dir, output_dir, 2, None, spider, feed_format)


def continue_crawl(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    run_no: int,
    stored_before: datetime | None = None,
    spider: str = "main",
    feed_format: str = "jsonlines",
) -> DataFrame:
    """Resume the crawl from ``state`` for one run, append its ads to ``feed``, and return the ads from all runs.

    A run whose state is already committed is skipped, except that its feed partition is backfilled if missing.
    """
    check_feed_format(feed_format)
    output = resolve_output_folder(spark, output_dir, "continue_crawl")
    state_table = StoredTable(spark, output / "state", _STATE_SCHEMA)
    last_run = state_table.version
    if run_no > last_run:
        fetches = read_table(spark, data_dir, "page_fetches")
        domains = AllowedDomains(read_table(spark, data_dir, "allowed_domains"))
        if stored_before:
            fetches = fetches.filter(col("stored_at") < lit(stored_before))
        saved_state = state_table.read()
        if last_run < 0:
            pending_urls = with_url_key(
                get_start_urls(spark, data_dir, spider)
            ).withColumn("kind", lit("start"))
        else:
            pending_urls = saved_state.filter(
                col("kind").isin(*_PENDING_KINDS) & (col("run_no") == last_run)
            )
        parsed_pages = _read_pages_cached(fetches, output / "readings")
        crawl = Crawl(parsed_pages, domains, already_read=True)
        state_table.upsert(
            _resume_crawl(crawl, pending_urls, saved_state).withColumn(
                "run_no", lit(run_no)
            ),
            run_no,
        )
    records = (
        state_table.read().filter(col("kind") == "record").select(*AD_FIELDS, "run_no")
    )
    feed_partition = output / f"feed/run_no={run_no}"
    if not feed_partition.exists():
        write_feed(
            records.filter(col("run_no") == run_no).drop("run_no"),
            feed_partition,
            feed_format,
        )
    return records


def _read_pages_cached(fetches: DataFrame, folder: Folder) -> DataFrame:
    """Return the output of ``read_pages``, cached in a table so that each fetch is parsed in only one run."""

    def parse_fetches(raw_fetches: DataFrame) -> DataFrame:
        return read_pages(raw_fetches).withColumn(
            "html", when(col("url").contains(ROBOTS_PATH), col("html"))
        )

    table = StoredTable(fetches.sparkSession, folder, parse_fetches(fetches).schema)
    if table.version >= 0:
        fetches = anti_join_keys(
            fetches, materialize(table.read().select("fetch_id").distinct())
        )
    table.upsert(parse_fetches(fetches))
    return table.read()


def _resume_crawl(
    crawl: Crawl, pending_urls: DataFrame, saved_state: DataFrame
) -> DataFrame:
    """Return the new state rows for one run: its listings, its records and the URLs still pending."""
    visited_listings = saved_state.filter(col("kind") == "listing").select("url_key")
    scraped_ads = saved_state.filter(col("kind") == "record").select("url_key")

    resumed_requests = materialize(
        crawl.sites.lookup(
            pending_urls.select("kind", "url_key").distinct(),
            col("kind") == "start",
            distinct=True,
        )
    )
    entry_pages = get_reached_pages(resumed_requests.filter(col("kind") != "ad")).join(
        visited_listings, "url_key", "left_anti"
    )
    next_links = materialize(
        lookup_join(
            crawl.next_links(),
            visited_listings.toDF("final_key"),
            "final_key",
            "left_anti",
        )
    )
    listings = crawl.listings(entry_pages, next_links=next_links).select("url_key")

    next_requests = next_links.join(listings.toDF("page_key"), "page_key", "left_semi")
    ad_requests = crawl.sites.lookup(
        crawl.ad_links(listings).select("url_key").distinct(), distinct=True
    )
    all_requests = materialize(
        resumed_requests.unionByName(
            next_requests.withColumn("kind", lit("next")), allowMissingColumns=True
        )
        .unionByName(
            ad_requests.withColumn("kind", lit("ad")), allowMissingColumns=True
        )
        .select("kind", "url_key", "outcome", "final_key")
    )
    ad_pages = get_reached_pages(all_requests.filter(col("kind") == "ad")).join(
        scraped_ads, "url_key", "left_anti"
    )
    return (
        all_requests.filter(col("outcome") == "missing")
        .select("kind", "url_key")
        .distinct()
        .unionByName(
            listings.withColumn("kind", lit("listing")), allowMissingColumns=True
        )
        .unionByName(
            crawl.records(ad_pages).withColumn("kind", lit("record")),
            allowMissingColumns=True,
        )
    )
