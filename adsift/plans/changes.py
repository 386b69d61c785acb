"""Detect changes to a site's ads by comparing the current crawl with a replay of an earlier one."""

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    equal_null,
    isnull,
    struct,
    unix_micros,
    when,
    zeroifnull,
)

from adsift.operators.crawl import Crawl
from adsift.plans.crawls import open_crawls, get_start_urls
from adsift.profiles import AD_BOARD, SiteProfile
from adsift.sources.storage import materialize, resolve_output_folder
from adsift.sources.tables import read_table

__all__ = ["crawl_changes"]


def crawl_changes(
    spark: SparkSession,
    data_dir: str,
    since: datetime | None = None,
    spider: str = "main",
    profile: SiteProfile = AD_BOARD,
    start_urls: Sequence[str] | None = None,
    domains: Sequence[str] | None = None,
    cache_dir: str | None = None,
) -> DataFrame:
    """Return the ads added, removed or changed in the full crawl ``since`` a given timestamp, with the reason.

    ``since`` defaults to one week before the latest fetch. Both crawls share a parse cache, by default a new one, so
    unchanged pages are parsed only once. ``change_kind`` is ``added``, ``removed`` or ``changed``, and each field's
    previous value is in ``old_<field>``. Links that normalize to the same ``url_key`` do not count as a change.

    ``absence`` gives the reason an ad is absent from one crawl: ``missing`` from the log, an ``http_error``,
    disallowed by ``robots``, ``redirected`` elsewhere, or ``unlisted`` (available, but not on any crawled listing).
    A redirect that cannot be followed gives ``offsite``, ``invalid`` or ``too_many_redirects``.
    """
    seed_urls = get_start_urls(spark, data_dir, spider, urls=start_urls)
    since = since or _get_latest_fetch_time(
        read_table(spark, data_dir, "page_fetches")
    ) - timedelta(weeks=1)
    cache_dir = str(resolve_output_folder(spark, cache_dir, "crawl_changes"))
    old_crawl, new_crawl = open_crawls(
        spark, data_dir, seed_urls, [since, None], cache_dir, profile, domains
    )

    def get_ads(crawl: Crawl, alias: str) -> DataFrame:
        ad = struct("link", struct(*profile.fields).alias("values"))
        return crawl.ads(seed_urls).select("url_key", ad.alias(alias))

    diff = get_ads(old_crawl, "old").join(get_ads(new_crawl, "new"), "url_key", "full")
    diff = materialize(diff.filter(~equal_null("old.values", "new.values")))
    with_reasons = (
        _with_absence_reason(diff.filter(isnull("old")), old_crawl)
        .unionByName(_with_absence_reason(diff.filter(isnull("new")), new_crawl))
        .unionByName(diff.dropna(subset=["old", "new"]), allowMissingColumns=True)
    )
    return with_reasons.select(
        "url_key",
        when(isnull("old"), "added")
        .when(isnull("new"), "removed")
        .otherwise("changed")
        .alias("change_kind"),
        "absence",
        coalesce("new.link", "old.link").alias("link"),
        *[col("new.values")[name].alias(name) for name in profile.fields],
        *[col("old.values")[name].alias(f"old_{name}") for name in profile.fields],
    )


def _with_absence_reason(ads: DataFrame, crawl: Crawl) -> DataFrame:
    """Add the ``absence`` reason to ads that a crawl did not find by looking them up in its stored sites."""
    absence_reason = (
        when(col("outcome") != "ok", col("outcome"))
        .when(col("final_key") != col("url_key"), "redirected")
        .otherwise("unlisted")
    )
    return crawl.sites.lookup(ads, distinct=True).select(
        *ads.columns, absence_reason.alias("absence")
    )


def _get_latest_fetch_time(fetches: DataFrame) -> datetime:
    micros = fetches.agg(zeroifnull(unix_micros(F.max("fetched_at")))).first()[0]
    return datetime.fromtimestamp(0, UTC) + timedelta(microseconds=micros)
