"""Crawl policy: a URL may be requested if its domain is allowed and its origin's robots.txt rules permit it."""

from collections.abc import Mapping
from functools import cache, cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    exists,
    explode,
    isnotnull,
    isnull,
    lit,
    lower,
    when,
)

from adsift.functions.expressions import bind
from adsift.functions.robots import (
    DEFAULT_AGENT,
    ROBOTS_PATH,
    is_robots_file,
    parse_robots_rules,
)
from adsift.functions.urls import extract_host, extract_origin, parent_domains
from adsift.operators.joins import lookup_join
from adsift.operators.pages import current_pages, is_success
from adsift.operators.robots_index import RobotsIndex

# Allowlists up to this size are inlined as an array literal; larger ones use a join.
_MAX_LITERAL_DOMAINS = 200


class AllowedDomains:
    """Case-insensitive allowlist of ``domain_name`` values, each matching the domain and its subdomains."""

    def __init__(self, domains: DataFrame):
        self._domains = domains.filter(col("domain_name") != "").select(
            lower("domain_name").alias("domain")
        )

    @cached_property
    def _suffixes(self) -> Column | None:
        suffixes = [
            f".{row.domain}" for row in self._domains.take(_MAX_LITERAL_DOMAINS + 1)
        ]
        return (
            None
            if len(suffixes) > _MAX_LITERAL_DOMAINS
            else lit(suffixes).cast("array<string>")
        )

    def mark(self, df: DataFrame, host: Column | None = None) -> DataFrame:
        """Add an ``onsite`` flag for whether ``host`` is allowed. Defaults to the host of the row's ``url_key``."""
        host = extract_host("url_key") if host is None else host
        if self._suffixes is not None:
            is_onsite = bind(
                concat(lit("."), host),
                lambda dotted_host: exists(self._suffixes, dotted_host.endswith),
            )
            return df.withColumn("onsite", coalesce(is_onsite, lit(False)))
        df = df.withColumn("_host", host)
        allowed_hosts = (
            df.select("_host")
            .distinct()
            .withColumn("domain", explode(parent_domains("_host")))
            .transform(lookup_join, self._domains.distinct(), "domain", "left_semi")
            .select("_host", lit(True).alias("onsite"))
            .distinct()
        )
        return (
            lookup_join(df, allowed_hosts, "_host")
            .fillna({"onsite": False})
            .drop("_host")
        )


def filter_robots_fetches(fetches: DataFrame) -> DataFrame:
    """Prefilter the fetch log to possible robots.txt fetches, using a check cheap enough to run on every row."""
    return fetches.filter(col("url").contains(ROBOTS_PATH))


@cache
def rules_of_fetch(agent: str = DEFAULT_AGENT) -> Column:
    """Parse ``rules`` from a fetch that has a ``url_key``. Null unless it is a successful robots.txt fetch."""
    return when(
        is_success() & is_robots_file("url_key"), parse_robots_rules("html", agent)
    ).alias("rules")


def get_rules_by_origin(pages: DataFrame) -> DataFrame:
    """Return ``origin`` and ``rules`` for the current pages that have robots rules."""
    return pages.filter(isnotnull("rules")).select(
        extract_origin("url_key").alias("origin"), "rules"
    )


def get_current_robots_rules(
    fetches: DataFrame, agent: str = DEFAULT_AGENT
) -> DataFrame:
    """Return ``origin`` and ``rules`` from the latest fetch of each robots.txt file."""
    return get_rules_by_origin(
        current_pages(filter_robots_fetches(fetches), rules_of_fetch(agent))
    )


def with_refusal_reason(
    df: DataFrame,
    domains: AllowedDomains,
    robots: RobotsIndex,
    is_start: Column | None = None,
    hot_origins: Mapping[int, int] | None = None,
) -> DataFrame:
    """Add ``refusal``: the reason the row's ``url_key`` may not be requested, or null if it is allowed.

    Reasons are checked in the order ``invalid``, ``offsite``, ``robots``. Start URLs are exempt from the domain check.
    """
    is_onsite = col("onsite") if is_start is None else col("onsite") | is_start
    refusal_reason = (
        when(isnull("url_key"), "invalid")
        .when(~is_onsite, "offsite")
        .when(~col("permitted"), "robots")
    )
    flagged = robots.mark(domains.mark(df), hot_origins)
    return flagged.withColumn("refusal", refusal_reason).drop("onsite", "permitted")
