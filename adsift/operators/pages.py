"""Derive pages from the fetch log and extract their content.

The response body is by far the largest column. Every job extracts the few values it needs in the scan task,
so only those values are shuffled.
"""

from collections.abc import Mapping
from datetime import datetime
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    exists,
    get,
    isnotnull,
    lead,
    lit,
    sha2,
    struct,
    transform,
    unhex,
    when,
)

from adsift.functions.expressions import ColumnOrName, bind, required
from adsift.functions.selectors import Selector, select_values
from adsift.functions.urls import (
    resolve_base_url,
    resolve_href,
    url_key,
    strip_fragment,
)
from adsift.operators.sizing import repartition_if_small
from adsift.operators.versions import get_latest_per_key
from adsift.profiles import BASE_HREF

FETCH_ORDER = ("fetched_at", "fetch_id")
REDIRECT_STATUSES = (301, 302, 303, 307, 308)
RETRYABLE_STATUSES = (408, 429, 500, 502, 503, 504, 522, 524)
MAX_RETRIES = 2

# URL expressions take about 100 ms to build, so cache them by column name.
_cached_url_key = cache(url_key)


def is_success() -> Column:
    """Return whether a fetch's ``status`` is 2xx. Only successful fetches are scraped."""
    return col("status").between(200, 299)


def is_redirect() -> Column:
    """Return whether a fetch has a redirect ``status`` and a non-empty ``location``."""
    return col("status").isin(*REDIRECT_STATUSES) & (
        coalesce("location", lit("")) != ""
    )


def was_fetched_by(as_of: datetime | None, timestamp_col: str = "fetched_at") -> Column:
    """Return whether a fetch happened at or before ``as_of``. None matches every fetch."""
    return lit(True) if as_of is None else col(timestamp_col) <= as_of


def body_digest() -> Column:
    """Return the 32-byte SHA-256 digest of a fetch's ``html``, or null if it has no body."""
    return unhex(sha2("html", 256))


def with_url_key(df: DataFrame, url_col: str = "url") -> DataFrame:
    """Add ``url_key`` and drop rows whose URL has no valid key."""
    return df.withColumn("url_key", required(_cached_url_key(url_col)))


def current_pages(fetches: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Return the ID, timestamp, status and ``columns`` of the latest fetch per URL key, regardless of status."""
    return get_latest_per_key(
        with_url_key(fetches).select("url_key", *FETCH_ORDER, "status", *columns),
        ["url_key"],
        FETCH_ORDER,
    )


def build_page_history(fetches: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Return all fetches with the ``current_pages`` columns plus ``successor``. Assumes few fetches per key."""
    pages = with_url_key(fetches).select("url_key", *FETCH_ORDER, "status", *columns)
    window = Window.partitionBy("url_key").orderBy(*FETCH_ORDER)
    return pages.withColumn("successor", lead(struct("fetched_at")).over(window))


def pages_as_of(history: DataFrame, as_of: datetime | None) -> DataFrame:
    """Filter the output of ``build_page_history`` to the pages that were current at ``as_of``."""
    is_superseded = isnotnull("successor") & was_fetched_by(
        as_of, "successor.fetched_at"
    )
    return history.filter(was_fetched_by(as_of) & ~is_superseded).drop("successor")


def extract_columns(
    pages: DataFrame,
    first: Mapping[str, Selector] | None = None,
    every: Mapping[str, Selector] | None = None,
    with_base: bool = False,
) -> DataFrame:
    """Parse each ``html`` once and add one column per selector.

    Columns for ``first`` hold the first match or null, and columns for ``every`` hold an array of all matches.
    ``with_base`` also adds ``base_href``, which ``linked_key`` requires, for pages with at least one match.
    """
    first = {**(first or {}), **({"base_href": BASE_HREF} if with_base else {})}
    every = every or {}
    matches = col("_found")
    return (
        pages.withColumn(
            "_found",
            select_values(
                "html", {**first, **every}, ["base_href"] if with_base else []
            ),
        )
        .withColumns(
            {name: get(matches[name], 0) for name in first}
            | {name: matches[name] for name in every}
        )
        .drop("_found")
    )


def extract_records(
    pages: DataFrame, fields: Mapping[str, Selector], *keep_cols: str
) -> DataFrame:
    """Return one record per page with ``keep_cols``, the page URL as ``link`` and the first match for each field."""
    return extract_columns(pages, first=fields).select(
        *keep_cols, strip_fragment("url").alias("link"), *fields
    )


def prepare_for_parsing(fetches: DataFrame) -> DataFrame:
    """Set ``html`` to null for unsuccessful fetches, and repartition small inputs to use all cores.

    Unsuccessful fetches are kept because they still supersede older ones.
    """
    return repartition_if_small(
        fetches.withColumn("html", when(is_success(), col("html"))), "fetch_id"
    )


@cache
def linked_key(href: str, page_url: str = "url") -> Column:
    """Resolve an href against the row's page URL and ``base_href``, and return the target's URL key."""
    return when(
        isnotnull(href),
        url_key(resolve_href(resolve_base_url(page_url, "base_href"), href)),
    )


@cache
def linked_keys(hrefs: str) -> Column:
    """Resolve each of a page's hrefs to a URL key, as ``linked_key`` does."""

    def resolve_keys(base_url: Column) -> Column:
        return transform(
            hrefs,
            lambda href: when(isnotnull(href), url_key(resolve_href(base_url, href))),
        )

    return bind(
        when(exists(hrefs, isnotnull), resolve_base_url("url", "base_href")),
        resolve_keys,
    )
