"""Simulate requests to live sites by joining the requested URLs to stored pages."""

from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, nvl2, struct, when

from adsift.functions.expressions import ColumnOrName
from adsift.functions.robots import DEFAULT_AGENT
from adsift.functions.urls import extract_host, extract_origin, resolve_href, url_key
from adsift.operators.chains import find_chain_ends
from adsift.operators.joins import NO_HOT_KEYS, find_hot_keys, indexed_join, lookup_join
from adsift.operators.pages import (
    current_pages,
    is_redirect,
    is_success,
    build_page_history,
    pages_as_of,
)
from adsift.operators.policy import (
    AllowedDomains,
    with_refusal_reason,
    get_rules_by_origin,
    rules_of_fetch,
)
from adsift.operators.robots_index import RobotsIndex
from adsift.operators.sizing import fits_broadcast
from adsift.sources.storage import materialize, materialize_bucketed
from adsift.sources.url_index import UrlIndex

MAX_REDIRECTS = 20


class StoredSites:
    """A snapshot of site ``pages``, including their robots.txt ``rules``, queried under a crawl policy."""

    def __init__(self, pages: DataFrame, domains: AllowedDomains):
        self.pages, self._domains = pages, domains
        self._robots = RobotsIndex(get_rules_by_origin(pages))
        # Requests are skewed like the pages, so detect hot origins once instead of on every lookup.
        needs_salt = not fits_broadcast(self._robots.origins)
        self._hot_origins = (
            find_hot_keys(pages, extract_origin("url_key")) if needs_salt else None
        )

    @classmethod
    def of_log(
        cls,
        fetches: DataFrame,
        domains: AllowedDomains,
        content_cols: Sequence[ColumnOrName] = (),
        agent: str = DEFAULT_AGENT,
    ) -> "StoredSites":
        """Build a snapshot from one scan of a fetch log. ``pages`` drops the response bodies and keeps only the
        ``content_cols`` derived from them, so downstream steps process a small fraction of the data.
        """
        return cls(
            materialize(
                current_pages(
                    fetches, "url", "location", rules_of_fetch(agent), *content_cols
                )
            ),
            domains,
        )

    @classmethod
    def at_instants(
        cls,
        fetches: DataFrame,
        timestamps: Sequence[datetime | None],
        domains: AllowedDomains,
        content_cols: Sequence[ColumnOrName] = (),
        agent: str = DEFAULT_AGENT,
    ) -> list["StoredSites"]:
        """Like ``of_log``, as of each timestamp, for a log prefiltered to them. Snapshots share one scan and table."""
        history = materialize(
            build_page_history(
                fetches, "url", "location", rules_of_fetch(agent), *content_cols
            )
        )
        return [
            cls(pages_as_of(history, timestamp), domains) for timestamp in timestamps
        ]

    def screen(self, requests: DataFrame, is_start: Column | None = None) -> DataFrame:
        """Check each ``url_key`` against the policy and add ``refusal``: ``invalid``, ``offsite``, ``robots`` or null."""
        return with_refusal_reason(
            requests, self._domains, self._robots, is_start, self._hot_origins
        )

    def lookup(
        self,
        requests: DataFrame,
        is_start: Column | None = None,
        distinct: bool = False,
    ) -> DataFrame:
        """Simulate a request for each row's ``url_key``, adding ``outcome``, ``final_key`` and ``fetch_id``.

        The outcome is a refusal reason, ``missing``, ``too_many_redirects``, ``http_error`` or ``ok``. Every redirect
        target is also checked against the policy. ``final_key`` is the key of the final page, or the missing key.
        Set ``distinct`` to skip hot key detection when the requests are already deduplicated.
        """
        checked = self.screen(
            self._with_destinations(requests, NO_HOT_KEYS if distinct else None),
            is_start,
        )
        is_allowed = isnull("refusal")
        return checked.withColumns(
            {
                "outcome": coalesce("refusal", "outcome", lit("missing")),
                "final_key": when(is_allowed, nvl2("outcome", "final_key", "url_key")),
                "fetch_id": when(is_allowed, col("fetch_id")),
            }
        ).drop("refusal")

    def _with_destinations(
        self, requests: DataFrame, hot_keys: Mapping[int, int] | None
    ) -> DataFrame:
        return lookup_join(requests, self._destinations, "url_key", hot_keys=hot_keys)

    @cached_property
    def _destinations(self) -> DataFrame:
        """The result of an allowed request for each stored key. If large, it is bucketed once for all lookups."""
        redirected = _get_redirect_outcomes(
            resolve_redirect_chains(self.pages, self.screen)
        )
        destinations = _get_direct_outcomes(self.pages).unionByName(redirected)
        return (
            destinations
            if fits_broadcast(destinations)
            else materialize_bucketed(destinations, "url_key")
        )


class IndexedSites(StoredSites):
    """Sites backed by a bucketed ``UrlIndex``. Only requests, redirects and robots.txt rules are shuffled."""

    def __init__(
        self, index: UrlIndex, domains: AllowedDomains, agent: str = DEFAULT_AGENT
    ):
        super().__init__(
            index.pages().withColumn("rules", rules_of_fetch(agent)).drop("html"),
            domains,
        )

    def _with_destinations(
        self, requests: DataFrame, hot_keys: Mapping[int, int] | None
    ) -> DataFrame:
        requests = materialize(requests)
        hot_keys = find_hot_keys(requests, "url_key") if hot_keys is None else hot_keys
        dest = struct("outcome", "final_key", "fetch_id")
        direct = _get_direct_outcomes(self.pages)
        redirects = self._redirects.select("url_key", dest.alias("redirected"))
        joined = lookup_join(requests, redirects, "url_key", hot_keys=hot_keys)
        joined = indexed_join(
            joined,
            direct.select("url_key", dest.alias("direct")),
            "url_key",
            hot_keys=hot_keys,
        )
        return joined.withColumn("end", coalesce("redirected", "direct")).select(
            *requests.columns, "end.*"
        )

    @cached_property
    def _redirects(self) -> DataFrame:
        return materialize(
            _get_redirect_outcomes(
                resolve_redirect_chains(self.pages, self.screen, indexed_join)
            )
        )


def _get_direct_outcomes(pages: DataFrame) -> DataFrame:
    """Return ``outcome``, ``final_key`` and ``fetch_id`` for the ``url_key`` of each non-redirect page."""
    outcome = when(is_success(), "ok").otherwise("http_error").alias("outcome")
    return pages.filter(~is_redirect()).select(
        "url_key", outcome, col("url_key").alias("final_key"), "fetch_id"
    )


def _get_redirect_outcomes(destinations: DataFrame) -> DataFrame:
    """Return ``outcome``, ``final_key`` and ``fetch_id`` for each ``url_key`` from ``resolve_redirect_chains``."""
    outcome = (
        when(col("outcome") != "landed", col("outcome"))
        .when(is_success(), "ok")
        .otherwise("http_error")
    )
    with_status = destinations.withColumnRenamed("final_status", "status")
    return with_status.select(
        "url_key", outcome.alias("outcome"), "final_key", "fetch_id"
    )


def get_reached_pages(lookups: DataFrame, *group_cols: str) -> DataFrame:
    """Return the distinct ``url_key`` of the final pages of successful lookups, per group."""
    return (
        lookups.filter(col("outcome") == "ok")
        .select(*group_cols, col("final_key").alias("url_key"))
        .distinct()
    )


def _mark_invalid_urls(targets: DataFrame) -> DataFrame:
    return targets.withColumn("refusal", when(isnull("url_key"), "invalid"))


def resolve_redirect_chains(
    pages: DataFrame,
    check_policy: Callable[[DataFrame], DataFrame] = _mark_invalid_urls,
    join: Callable[[DataFrame, DataFrame, str], DataFrame] = lookup_join,
) -> DataFrame:
    """Return one row per redirect in the current ``pages``, with the final destination of its chain.

    ``outcome`` is ``landed``, ``missing``, ``too_many_redirects`` or the ``refusal`` that ``check_policy`` assigns to
    a target's ``url_key``. ``final_key`` is the key of the final page or the missing key, ``fetch_id`` and
    ``final_status`` describe the final page, and ``hops`` counts the redirects followed.
    """
    targets = pages.filter(is_redirect()).select(
        col("url_key").alias("node"),
        url_key(resolve_href("url", "location")).alias("url_key"),
    )
    stored_pages = pages.select(
        "url_key", "fetch_id", "status", is_redirect().alias("redirects")
    )
    is_allowed = isnull("refusal")
    edges = check_policy(join(targets, stored_pages, "url_key")).select(
        "node",
        when(is_allowed & col("redirects"), col("url_key")).alias("next"),
        lit(1).cast("bigint").alias("steps"),
        coalesce(
            "refusal", when(isnull("fetch_id"), "missing").otherwise("landed")
        ).alias("outcome"),
        when(is_allowed, struct("url_key", "fetch_id", "status")).alias("target"),
    )
    is_resolved = isnull("next") & (col("steps") <= MAX_REDIRECTS)
    target = when(is_resolved, col("target"))
    return find_chain_ends(edges, extract_host("node"), MAX_REDIRECTS).select(
        col("node").alias("url_key"),
        when(is_resolved, col("outcome"))
        .otherwise("too_many_redirects")
        .alias("outcome"),
        when(is_resolved, col("steps").cast("int")).alias("hops"),
        target.url_key.alias("final_key"),
        target.status.alias("final_status"),
        target.fetch_id.alias("fetch_id"),
    )
