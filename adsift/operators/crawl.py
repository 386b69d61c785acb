"""Crawl stages: follow pagination from the start URLs, then follow links from listing pages to their ads."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    posexplode,
    size,
    when,
    zeroifnull,
)

from adsift.functions.robots import DEFAULT_AGENT
from adsift.functions.urls import extract_host, strip_fragment
from adsift.operators.chains import compute_chain_depths, find_chain_ends
from adsift.operators.joins import semi_join_keys, lookup_join
from adsift.operators.pages import (
    extract_columns,
    extract_records,
    linked_keys,
    prepare_for_parsing,
    with_url_key,
)
from adsift.operators.policy import AllowedDomains
from adsift.operators.site import StoredSites, get_reached_pages
from adsift.operators.sizing import repartition_if_small
from adsift.profiles import AD_BOARD, SiteProfile
from adsift.sources.storage import materialize

_LINK_COLUMNS = ("next_href", "ad_hrefs", "next_key", "ad_keys")


def read_pages(fetches: DataFrame, profile: SiteProfile = AD_BOARD) -> DataFrame:
    """Parse successful fetches with ``with_page_content``. Other fetches get no extracted values."""
    return with_page_content(prepare_for_parsing(fetches), profile)


def with_page_content(pages: DataFrame, profile: SiteProfile = AD_BOARD) -> DataFrame:
    """Add the profile's fields, ``next_href``, ``ad_hrefs`` and ``base_href``, extracted from each page body."""
    first_match_selectors = {**profile.fields, "next_href": profile.next_link}
    return extract_columns(
        pages, first_match_selectors, {"ad_hrefs": profile.ad_links}, with_base=True
    )


def with_link_targets(read: DataFrame) -> DataFrame:
    """Add ``next_key`` and ``ad_keys`` by resolving the hrefs from ``read_pages`` to URL keys."""
    with_hrefs = read.withColumn("_hrefs", array_prepend("ad_hrefs", col("next_href")))
    with_keys = with_hrefs.withColumn("_keys", linked_keys("_hrefs"))
    target_columns = {
        "next_key": col("_keys")[0],
        "ad_keys": F.slice("_keys", 2, size("_keys")),
    }
    return with_keys.withColumns(target_columns).drop("_hrefs", "_keys")


def scrape_fetches(
    fetches: DataFrame, wanted: DataFrame, profile: SiteProfile = AD_BOARD
) -> DataFrame:
    """Add ``link`` and the profile's fields to ``wanted``, parsing only the matching fetches.

    ``wanted`` must be unique on ``fetch_id``.
    """
    wanted = materialize(wanted)
    matched_fetches = semi_join_keys(
        repartition_if_small(fetches, "fetch_id"), wanted.select("fetch_id")
    )
    return (
        extract_records(matched_fetches, profile.fields, "fetch_id")
        .distinct()
        .join(wanted, "fetch_id")
    )


class Crawl:
    """A crawl over stored pages. Each stage takes and returns DataFrames of pages keyed by ``url_key``.

    ``fetches`` is the fetch log or, if ``already_read`` is set, the output of ``read_pages``. Every body in the log
    is parsed, so filter it first with ``operators.scope``. A prebuilt ``StoredSites`` instance is used as is.
    """

    def __init__(
        self,
        fetches: DataFrame | StoredSites,
        domains: AllowedDomains,
        profile: SiteProfile = AD_BOARD,
        agent: str = DEFAULT_AGENT,
        already_read: bool = False,
    ):
        self.fields = list(profile.fields)
        if isinstance(fetches, StoredSites):
            self.sites = fetches
        else:
            parsed = fetches if already_read else read_pages(fetches, profile)
            self.sites = StoredSites.of_log(
                with_link_targets(parsed),
                domains,
                [*self.fields, *_LINK_COLUMNS],
                agent,
            )

    @classmethod
    def at_instants(
        cls,
        read: DataFrame,
        instants: Sequence[datetime | None],
        domains: AllowedDomains,
        profile: SiteProfile = AD_BOARD,
        agent: str = DEFAULT_AGENT,
    ) -> list["Crawl"]:
        """Build one point-in-time crawl per instant from the parsed fetches in ``read``, resolving links only once."""
        snapshots = StoredSites.at_instants(
            with_link_targets(read),
            instants,
            domains,
            [*profile.fields, *_LINK_COLUMNS],
            agent,
        )
        return [cls(snapshot, domains, profile) for snapshot in snapshots]

    def start_pages(
        self, start_urls: DataFrame, groups: Sequence[str] = ()
    ) -> DataFrame:
        """Resolve each group's start ``url`` values to pages."""
        start_keys = with_url_key(start_urls).select(*groups, "url_key").distinct()
        return get_reached_pages(
            self.sites.lookup(start_keys, is_start=lit(True), distinct=True), *groups
        )

    def pagers(self, pages: DataFrame | None = None) -> DataFrame:
        """Return ``page_key`` and target ``url_key`` for each non-empty next-page link on ``pages`` (default: all)."""
        pages_with_next = self._stored(pages).filter(col("next_href") != "")
        return pages_with_next.select("url_key", "next_key").toDF("page_key", "url_key")

    def next_links(self) -> DataFrame:
        """Look up the target of every next-page link returned by ``pagers``."""
        return self.sites.lookup(self.pagers())

    def listings(
        self,
        start_pages: DataFrame,
        groups: Sequence[str] = (),
        next_links: DataFrame | None = None,
    ) -> DataFrame:
        """Return every page reachable by pagination from each group's start pages, with its minimum ``depth``."""
        next_links = (
            materialize(self.next_links()) if next_links is None else next_links
        )
        links = (
            next_links.filter(col("outcome") == "ok")
            .select("page_key", "final_key")
            .toDF("node", "next")
        )
        starts = start_pages.select(
            *groups, col("url_key").alias("node"), lit(0).alias("depth")
        )
        return compute_chain_depths(
            starts, links, extract_host("node"), groups
        ).withColumnRenamed("node", "url_key")

    def ad_links(self, pages: DataFrame | None = None) -> DataFrame:
        """Return ``page_key``, ``link_no``, ``href`` and target ``url_key`` per ad link on ``pages`` (default: all)."""
        anchors = self._stored(pages).select(
            "url_key", posexplode(arrays_zip("ad_hrefs", "ad_keys"))
        )
        return anchors.select("url_key", "pos", "col.*").toDF(
            "page_key", "link_no", "href", "url_key"
        )

    def ad_pages(self, listings: DataFrame) -> DataFrame:
        """Return the distinct ad pages linked from the listings. A pinned ad is looked up only once."""
        ad_keys = self.ad_links(listings).select("url_key").distinct()
        return get_reached_pages(self.sites.lookup(ad_keys, distinct=True))

    def records(self, pages: DataFrame) -> DataFrame:
        """Add each page's ``link`` and extracted fields to ``pages``, which must be unique on ``url_key``."""
        scraped = self.sites.pages.select(
            "url_key", strip_fragment("url").alias("link"), *self.fields
        )
        return scraped.join(pages, "url_key")

    def ads(self, start_urls: DataFrame) -> DataFrame:
        """Run the full crawl and return one record per distinct ad page reachable from the start URLs."""
        return self.records(self.ad_pages(self.listings(self.start_pages(start_urls))))

    def pagination_ends(self, start_pages: DataFrame) -> DataFrame:
        """Return the ``listing_pages`` count, ``last_key`` and ``end_reason`` for each start page independently."""
        is_followed = col("outcome") == "ok"
        links = materialize(
            self.next_links().select(
                col("page_key").alias("node"),
                when(is_followed, col("final_key")).alias("next"),
                is_followed.cast("bigint").alias("steps"),
                col("page_key").alias("least"),
                when(is_followed, col("final_key"))
                .otherwise(col("page_key"))
                .alias("last_key"),
                when(is_followed, "no_next")
                .otherwise(col("outcome"))
                .alias("end_reason"),
            )
        )
        chain_ends = find_chain_ends(links, extract_host("node"))
        cyclic_chains = chain_ends.filter(isnotnull("next"))
        if not cyclic_chains.isEmpty():
            cycle_links = materialize(_collapse_cycles(links, cyclic_chains))
            prefix_links = (
                links.join(cyclic_chains, "node", "left_semi")
                .join(cycle_links, "node", "left_anti")
                .drop("least")
            )
            cyclic_chain_ends = find_chain_ends(
                prefix_links.unionByName(cycle_links), extract_host("node")
            )
            chain_ends = (
                chain_ends.filter(isnull("next"))
                .drop("least")
                .unionByName(cyclic_chain_ends)
            )
        return (
            start_pages.select(col("url_key").alias("node"))
            .join(chain_ends, "node", "left")
            .select(
                col("node").alias("start_key"),
                (zeroifnull("steps") + 1).alias("listing_pages"),
                coalesce("last_key", "node").alias("last_key"),
                coalesce("end_reason", lit("no_next")).alias("end_reason"),
            )
        )

    def _stored(self, pages: DataFrame | None) -> DataFrame:
        return (
            self.sites.pages
            if pages is None
            else self.sites.pages.join(pages, "url_key", "left_semi")
        )


def _collapse_cycles(links: DataFrame, cyclic_chains: DataFrame) -> DataFrame:
    """Return one terminal link per page on a cycle, representing the path from that page to its predecessor.

    A cyclic chain's ``next`` is a page on its cycle. That page's ``least`` is the cycle's minimum page key, from
    which the cycle is traversed once to list and count its pages.
    """
    nodes_on_cycles = cyclic_chains.select(col("next").alias("node")).distinct()
    cycle_ids = (
        cyclic_chains.join(nodes_on_cycles, "node", "left_semi")
        .select("least")
        .distinct()
    )
    starts = cycle_ids.select(
        col("least").alias("cycle"), col("least").alias("node"), lit(0).alias("depth")
    )
    cycle_members = compute_chain_depths(starts, links, extract_host("node"), ["cycle"])
    cycle_lengths = cycle_members.groupBy("cycle").agg(count("*").alias("length"))
    return lookup_join(
        cycle_members.join(links, "node"), cycle_lengths, "cycle"
    ).select(
        col("next").alias("node"),
        lit(None).cast("string").alias("next"),
        (col("length") - 1).alias("steps"),
        col("node").alias("last_key"),
        lit("cycle").alias("end_reason"),
    )
