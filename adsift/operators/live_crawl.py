"""Live crawler that downloads pages as it discovers them.

The crawl runs in rounds. Spark removes visited requests from the frontier and filters the rest by crawl policy, tasks
download them, and the new pages' links become the next frontier. Sequences such as paginated search results advance by
whole prefetch chains (see ``legs``), so they take few rounds. Each round shuffles only the data for its own requests;
earlier pages and visits are filtered at scan time.

A *visit* is a request for a URL key in a ``role``, after a number of redirect ``hops``. A key is downloaded only on its
first visit; later visits reuse the stored page. Listings are followed to their next page and their ads, while ads and
plain pages only follow redirects. For a robots.txt request, the role is the origin that the file applies to.
"""

import math
from functools import partial, reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat,
    first,
    inline,
    isnotnull,
    isnull,
    lit,
    nullif,
    pmod,
    struct,
    transform,
    when,
)

from adsift.functions.robots import (
    DEFAULT_AGENT,
    ROBOTS_PATH,
    disallow_all_rules,
    parse_robots_rules,
)
from adsift.functions.urls import extract_host, extract_origin
from adsift.operators.crawl import with_link_targets, with_page_content
from adsift.operators.download import (
    MAX_CONCURRENT_REQUESTS,
    Transport,
    get_replay_responses,
)
from adsift.operators.joins import lookup_join, thin_by_filter, thin_to_keys
from adsift.operators.legs import assign_stops, download_legs, plan_prefetch_visits
from adsift.operators.pages import (
    RETRYABLE_STATUSES,
    is_redirect,
    is_success,
    with_url_key,
)
from adsift.operators.policy import AllowedDomains
from adsift.operators.robots_index import RobotsIndex
from adsift.operators.site import MAX_REDIRECTS
from adsift.operators.sizing import fits_broadcast
from adsift.operators.versions import get_latest_per_key
from adsift.profiles import AD_BOARD, SiteProfile
from adsift.sources.page_store import PageStore
from adsift.sources.storage import (
    AppendOnlyTable,
    materialize,
    materialize_with_cleanup,
    release,
)
from adsift.sources.tables import RECORDED_RESPONSES_SCHEMA

LISTING, AD, PAGE = "listing", "ad", "page"

# Downloads are persisted after roughly this many requests, which limits the work lost if the crawl is interrupted.
REQUESTS_PER_BATCH = 200_000

_VISIT_COLUMNS = ("url_key", "role", "hops", "step")

# Page columns stored with each visit.
_OUTCOME_COLUMNS = ("status", "rules", "redirect_key", "next_key", "ad_keys")


def is_transient_failure() -> Column:
    """Return whether a fetch attempt's ``status`` is null or retryable."""
    return isnull("status") | col("status").isin(*RETRYABLE_STATUSES)


class LiveCrawl:
    """Crawler that downloads into a page ``store``, using a transport or a DataFrame of recorded responses.

    Stored pages that match ``finished`` are not downloaded again. If a robots.txt fetch does not succeed, all URLs are
    allowed; with ``wait_for_robots``, a transient failure instead blocks the origin for this run. Without a
    ``profile``, HTML is not parsed and only redirects are followed.
    """

    def __init__(
        self,
        store: PageStore,
        source: Transport | DataFrame,
        domains: DataFrame,
        finished: Column,
        wait_for_robots: bool,
        profile: SiteProfile | None = AD_BOARD,
        agent: str = DEFAULT_AGENT,
        max_concurrent: int = MAX_CONCURRENT_REQUESTS,
    ):
        self._store = store
        self._domains = AllowedDomains(domains)
        self._wait_for_robots = wait_for_robots
        self._profile = profile
        self._max_concurrent = max_concurrent
        self._rules = parse_robots_rules("html", agent)
        if isinstance(source, DataFrame):
            self._transport = None
            self._recording = materialize(get_replay_responses(source))
        else:
            empty_responses = domains.sparkSession.createDataFrame(
                [], RECORDED_RESPONSES_SCHEMA
            ).limit(0)
            self._transport = source
            self._recording = get_replay_responses(empty_responses)
        stored = with_url_key(
            store.tries() if store.next_id else store.tries().limit(0)
        ).withColumn("tries", lit(1))
        stored = get_latest_per_key(
            self._described(stored),
            ["url_key"],
            ["fetch_id"],
            {"tries": F.count("*").cast("int")},
        )
        self._pages = AppendOnlyTable(stored.filter(finished))
        counter_columns = [lit(0).alias(name) for name in ("hops", "step", "round_no")]
        empty_visits = self.pages.limit(0).select(
            "url_key", lit("").alias("role"), *counter_columns, *_OUTCOME_COLUMNS
        )
        self._visits = AppendOnlyTable(empty_visits)

    @property
    def pages(self) -> DataFrame:
        """One row per fetched ``url_key``: ``tries`` and the last attempt's ``url``, ``status``, fields and links."""
        return self._pages.rows

    @property
    def visits(self) -> DataFrame:
        """Visits with ``url_key``, ``role``, ``hops`` and the page's ``status``. A key may repeat within a role."""
        return self._visits.rows

    def run(self, requests: DataFrame, role: str, check_domain: bool) -> None:
        """Crawl from each ``url_key`` in ``requests`` until the frontier is empty."""
        frontier = requests.select(
            inline(array(_build_request(col("url_key"), lit(role))))
        )
        unseen = self._unseen(self._onsite(frontier) if check_domain else frontier)
        for round_no in count():
            if unseen.isEmpty():
                return
            origins = materialize(self._origins(unseen))
            planned_visits = materialize_with_cleanup(
                partial(_get_allowed_visits, unseen, origins)
            )
            if num_batches := math.ceil(planned_visits.count() / REQUESTS_PER_BATCH):
                self._visit(planned_visits, num_batches, round_no)
            follow_ups = self._onsite(
                _get_follow_up_requests(self.visits.filter(col("round_no") == round_no))
            )
            unseen, previous_unseen = (
                self._unseen(
                    _get_requests_awaiting_robots(unseen, origins).unionByName(
                        follow_ups
                    )
                ),
                unseen,
            )
            release(previous_unseen, origins, planned_visits)

    def _onsite(self, requests: DataFrame) -> DataFrame:
        return self._domains.mark(requests).filter(col("onsite")).drop("onsite")

    def _unseen(self, frontier: DataFrame) -> DataFrame:
        """Deduplicate the frontier, drop visited requests and materialize the result.

        A request with fewer hops than earlier visits counts as new, because it can follow more redirects.
        """
        seen = self.visits.select("url_key", "role", col("hops").alias("seen"))
        if not fits_broadcast(seen):
            frontier = materialize(frontier)
            seen = thin_to_keys(seen, frontier.select("url_key"))
        grouped = frontier.unionByName(seen, allowMissingColumns=True).groupBy(
            "url_key", "role"
        )
        min_aggs = [
            F.min(name).alias(name) for name in ("hops", "previous_key", "seen")
        ]
        grouped = grouped.agg(*min_aggs, F.max("walked").alias("walked"))
        unseen = materialize(
            grouped.filter(isnull("seen") | (col("hops") < col("seen"))).drop("seen")
        )
        release(frontier)
        return unseen

    def _origins(self, requests: DataFrame) -> DataFrame:
        """Return the robots.txt state of each requested ``origin``: ``is_new``, ``wait`` and its current ``rules``."""
        origin = (
            when(_is_robots_request(), col("role"))
            .otherwise(extract_origin("url_key"))
            .alias("origin")
        )
        robots_visits = self.visits.filter(_is_robots_request()).select(
            origin, "rules", is_transient_failure().alias("failed")
        )
        states = requests.select(
            origin, _is_robots_request().alias("pending")
        ).unionByName(robots_visits, True)
        states = states.groupBy("origin").agg(
            bool_or("pending").alias("pending"),
            bool_or("failed").alias("failed"),
            first("rules", ignorenulls=True).alias("rules"),
        )
        must_wait = col("pending") | isnull("failed")
        is_blocked = must_wait | (col("failed") & self._wait_for_robots)
        return states.filter(isnotnull("pending")).select(
            "origin",
            (~col("pending") & isnull("failed")).alias("is_new"),
            must_wait.alias("wait"),
            when(is_blocked, disallow_all_rules())
            .otherwise(col("rules"))
            .alias("rules"),
        )

    def _visit(
        self, planned_visits: DataFrame, num_batches: int, round_no: int
    ) -> None:
        """Download and store the pages for the planned visits, and record each completed visit with its page's links.

        Only the downloads are batched. Stored pages and recorded responses are looked up once for all batches.
        """
        keys = planned_visits.select("url_key")
        prefilter = thin_to_keys if num_batches == 1 else thin_by_filter
        stored_links = self.pages.select(
            "url_key", struct("redirect_key", "next_key").alias("known")
        )
        assigned = assign_stops(
            planned_visits,
            prefilter(stored_links.unionByName(self._recording, True), keys),
        )
        if num_batches == 1:
            downloads = [self._download(assigned)]
        else:
            batched = materialize(
                assigned.withColumn("batch", pmod(F.hash("unit"), lit(num_batches))),
                ["batch"],
            )
            downloads = [
                self._download(batched.filter(col("batch") == batch))
                for batch in range(num_batches)
            ]
            release(batched)
        results = reduce(DataFrame.union, downloads)
        self._pages.append(
            self._described(
                results.filter(isnotnull("tries")).withColumn("url", col("url_key"))
            )
        )

        visits = (
            planned_visits.filter(col("step") == 0)
            .select(*_VISIT_COLUMNS)
            .union(results.filter(isnotnull("role")).select(*_VISIT_COLUMNS))
        )
        outcomes = prefilter(self.pages.select("url_key", *_OUTCOME_COLUMNS), keys)
        self._visits.append(
            visits.join(outcomes, "url_key").withColumn("round_no", lit(round_no))
        )
        release(*downloads)

    def _download(self, assigned: DataFrame) -> DataFrame:
        """Download whole chains, store the fetch attempts and return the ``download_legs`` result with ``fetch_id``."""
        next_link = self._profile and self._profile.next_link
        results = download_legs(
            assigned, self._transport, next_link, self._max_concurrent
        )
        results = materialize(
            results.withColumn("fetch_id", self._store.next_id + col("row_no")).drop(
                "row_no"
            )
        )
        attempts = results.filter(isnull("role"))
        self._store.append(
            attempts.withColumns(
                {"host": extract_host("url_key"), "url": col("url_key")}
            )
        )
        return results

    def _described(self, tries: DataFrame) -> DataFrame:
        """Extract links, fields and robots rules from fetch attempts, and drop the response bodies.

        Any page is checked for rules, because a robots.txt request can redirect to any URL.
        """
        if self._profile:
            parsed = with_page_content(
                tries.withColumn("html", when(is_success(), col("html"))), self._profile
            )
        else:
            null_href = lit(None).cast("string")
            empty_hrefs = array().cast("array<string>")
            parsed = tries.withColumns(
                {
                    "next_href": null_href,
                    "base_href": null_href,
                    "ad_hrefs": empty_hrefs,
                }
            )
        # A redirect has no body and thus no next-page link, so its location is resolved through next_href instead.
        target_href = when(is_redirect(), col("location")).otherwise(
            nullif("next_href", lit(""))
        )
        return with_link_targets(parsed.withColumn("next_href", target_href)).select(
            "url_key",
            "fetch_id",
            "url",
            "status",
            "tries",
            when(is_success() & col("html").rlike("(?i)user-agent"), self._rules).alias(
                "rules"
            ),
            when(is_redirect(), col("next_key")).alias("redirect_key"),
            when(is_success(), col("next_key")).alias("next_key"),
            "ad_keys",
            *(self._profile.fields if self._profile else ()),
        )


def _is_robots_request() -> Column:
    return ~col("role").isin(LISTING, AD, PAGE)


def _build_request(
    key: Column,
    role: Column,
    hops: Column | int = 0,
    previous_key: Column | None = None,
    walked: Column | int = 0,
) -> Column:
    chain_fields = lit(hops).alias("hops"), lit(previous_key).cast("string").alias(
        "previous_key"
    )
    return struct(
        key.alias("url_key"),
        role.alias("role"),
        *chain_fields,
        lit(walked).alias("walked"),
    )


def _get_allowed_visits(requests: DataFrame, origins: DataFrame) -> DataFrame:
    """Return the requests and predicted visits that are currently allowed, plus robots.txt requests for new origins."""
    robots_request = _build_request(concat("origin", lit(ROBOTS_PATH)), col("origin"))
    robots_requests = origins.filter(col("is_new")).select(
        inline(array(robots_request))
    )
    planned_visits = plan_prefetch_visits(
        requests.unionByName(robots_requests), col("walked")
    )
    flagged = RobotsIndex(origins.select("origin", "rules")).mark(planned_visits)
    return flagged.filter(col("permitted") | _is_robots_request()).drop("permitted")


def _get_requests_awaiting_robots(requests: DataFrame, origins: DataFrame) -> DataFrame:
    """Return the requests whose origin's robots rules are not known yet."""
    page_requests = requests.filter(~_is_robots_request()).withColumn(
        "origin", extract_origin("url_key")
    )
    return lookup_join(
        page_requests,
        origins.filter(col("wait")).select("origin"),
        "origin",
        "left_semi",
    ).drop("origin")


def _get_follow_up_requests(visits: DataFrame) -> DataFrame:
    """Return requests for the redirect targets, next pages and ads found by ``visits``."""
    key = col("url_key")
    role = col("role")
    hops = col("hops")
    is_listing = col("role") == LISTING
    redirect = _build_request(
        when(hops < MAX_REDIRECTS, col("redirect_key")), role, hops + 1, key
    )
    next_page = _build_request(
        when(is_listing, col("next_key")), role, 0, key, col("step")
    )
    ads = transform(
        when(is_listing, col("ad_keys")), lambda ad_key: _build_request(ad_key, lit(AD))
    )
    requests = concat(array(redirect, next_page), coalesce(ads, array()))
    return visits.select(inline(requests)).filter(isnotnull("url_key"))
