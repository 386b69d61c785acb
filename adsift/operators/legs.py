"""Download chains of pages, such as paginated search results, without running a Spark job per page.

Each page links only to the next one. When that link changes a single number in the page's URL, Spark can predict the
following URL keys and filter them like any other request. A request and its predicted keys form a prefetch chain
(*leg*) of planned visits (*stops*), numbered by ``step``. A task downloads them in order for as long as each page
actually links to the next planned visit.

A URL is therefore never requested unless a page links to it, and a misprediction only ends the chain early. Tasks keep
no queue or seen set, and have no URL normalization or robots logic. Prefetch chains grow with the number of pages
already followed, up to a limit, and a task holds only part of a chain in memory at a time.
"""

import re
from collections.abc import Callable, Iterable, Iterator
from functools import cache, lru_cache, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    concat,
    explode,
    first,
    floor,
    get,
    greatest,
    isnotnull,
    least,
    length,
    lit,
    nullif,
    nvl2,
    regexp_replace,
    repeat,
    sequence,
    sort_array,
    split,
    struct,
    when,
)

from adsift.functions.markup import make_recycling_parser
from adsift.functions.selectors import Selector, make_page_scraper
from adsift.functions.urls import link_pattern
from adsift.operators.download import (
    ATTEMPT_SCHEMA,
    Transport,
    map_with_host_concurrency,
    make_replay_transport,
    fetch_with_retries,
)
from adsift.operators.pages import REDIRECT_STATUSES, with_url_key
from adsift.operators.site import MAX_REDIRECTS
from adsift.profiles import BASE_HREF

# At page n of a search, predict _GROWTH * n further pages, capped at LONGEST_LEG.
_GROWTH, LONGEST_LEG = 16, 100_000

# A large number may be an ID, not a page number, so chains exceed UNPROVEN_LEG only as a multiple of the previous one.
UNPROVEN_LEG, _PROVEN_GROWTH = 2_000, 4

# Matches two URL keys joined by "#". Groups: common prefix, first key's number, common suffix, second key's number.
_SINGLE_NUMBER_DIFF_PATTERN = (
    r"^([^/]*//[^/]*/[^#]*?)(?<!\d)(\d{1,12}+)(?!\d)([^#]*+)#\1(\d{1,12}+)\3$"
)

# Matches literal digits in a link pattern, excluding repetition quantifiers.
_LITERAL_NUMBER = re.compile(r"(?<![{0-9])([0-9]+)")

_cached_link_pattern = cache(link_pattern)


def plan_prefetch_visits(requests: DataFrame, walked: Column | int = 0) -> DataFrame:
    """Expand requests (``url_key``, ``role``, ``hops`` and a nullable ``previous_key``) into planned visits.

    The result has those columns plus ``step``, ``reach`` (the chain's last step) and ``unit`` (its first key). A chain
    follows only the link type it started with: redirects, which count as hops, or next-page links. ``walked`` is the
    number of steps completed by the previous chain.
    """
    key_pair = concat("previous_key", lit("#"), "url_key")
    parts = split(
        regexp_replace(key_pair, _SINGLE_NUMBER_DIFF_PATTERN, "$1#$3#$2#$4"), "#"
    )
    prefix, suffix, previous_digits, digits = (
        get("parts", index) for index in range(4)
    )
    number = digits.cast("bigint")
    step = col("step")
    hops = col("hops")
    stride = nullif(number - previous_digits.cast("bigint"), lit(0))
    pages_ahead = when(stride < 0, floor(number / -stride)).otherwise(
        _GROWTH * ceil(number / stride)
    )
    growth_limit = greatest(_PROVEN_GROWTH * col("walked"), lit(UNPROVEN_LEG))
    last_step = when(hops > 0, MAX_REDIRECTS - hops).otherwise(
        least(pages_ahead, growth_limit, lit(LONGEST_LEG))
    )

    def predict_key(steps: Column) -> Column:
        number_text = (number + stride * steps).cast("string")
        pad_width = when(
            digits.startswith("0"), length(digits) - length(number_text)
        ).otherwise(0)
        predicted_key = concat(prefix, repeat(lit("0"), pad_width), number_text, suffix)
        return when(steps == 0, col("unit")).when(steps > 0, predicted_key)

    chains = requests.withColumns(
        {"unit": col("url_key"), "parts": parts, "walked": lit(walked)}
    )
    chains = chains.withColumn("reach", nvl2(stride, last_step, lit(0)).cast("int"))
    planned_visits = chains.withColumn(
        "step", explode(sequence(lit(0), "reach"))
    ).select(
        "unit",
        "reach",
        "step",
        "role",
        when(hops > 0, hops + step).otherwise(0).alias("hops"),
        predict_key(step - 1).alias("previous_key"),
        predict_key(step).alias("url"),
    )
    return with_url_key(planned_visits).drop("url")


def assign_stops(stops: DataFrame, supplies: DataFrame) -> DataFrame:
    """Assign each URL key to the chain that would reach it first, so that no two tasks download it.

    Each row of ``supplies`` has a ``url_key`` and either a stored page's links (``known``) or a recorded response
    (``answer``).
    """
    claim = struct(
        "step", (-col("reach")).alias("rank"), "unit", "role", "hops", "previous_key"
    ).alias("claim")
    by_key = (
        stops.select("url_key", claim)
        .unionByName(supplies, allowMissingColumns=True)
        .groupBy("url_key")
    )
    assigned = by_key.agg(
        F.min("claim").alias("claim"),
        first("known", ignorenulls=True).alias("known"),
        sort_array(collect_list("answer")).alias("answers"),
    )
    assigned = assigned.filter(isnotnull("claim")).select(
        "url_key", "claim.*", "known", "answers"
    )
    assigned = assigned.withColumn(
        "link_pattern", _cached_link_pattern("previous_key", "url_key")
    )
    return assigned.drop("rank", "previous_key")


def download_legs(
    assigned: DataFrame,
    transport: Transport | None,
    next_link: Selector | None,
    max_concurrent: int,
) -> DataFrame:
    """Download the ``assigned`` pages that are not stored yet, or replay recorded responses if there is no transport.

    Rows with a ``role`` are visits to predicted keys. All other rows are fetch attempts, and each key's last attempt
    holds the attempt count in ``tries``. Evaluating the result sends the requests, so materialize it before reuse.
    """
    download_chain = partial(
        _download_prefetch_chain, transport=transport, next_link=next_link
    )
    if transport is None:
        # Replay has no network latency, so extra threads would only add contention.
        max_concurrent = min(
            max_concurrent, assigned.sparkSession.sparkContext.defaultParallelism
        )
    schema = (
        f"url_key string, role string, hops int, step int, tries int, {ATTEMPT_SCHEMA}"
    )
    return map_with_host_concurrency(
        assigned, download_chain, schema, max_concurrent, order=["step"]
    )


def _download_prefetch_chain(
    leg: Iterable[dict], transport: Transport | None, next_link: Selector | None
) -> Iterator[dict]:
    visits = iter(leg)
    scrape = make_recycling_parser(lambda: make_page_scraper([next_link, BASE_HREF]))
    if (visit := next(visits))["step"]:
        return
    while visit:
        key = {"url_key": visit["url_key"]}
        if visit["step"]:
            yield key | {
                "role": visit["role"],
                "hops": visit["hops"],
                "step": visit["step"],
            }
        attempts = (
            []
            if visit["known"]
            else fetch_with_retries(
                visit["url_key"], transport or make_replay_transport(visit["answers"])
            )
        )
        yield from (
            key
            | attempt
            | {"tries": len(attempts) if attempt is attempts[-1] else None}
            for attempt in attempts
        )
        next_visit = next(
            (candidate for candidate in visits if candidate["role"] == visit["role"]),
            None,
        )
        is_consecutive = next_visit and next_visit["step"] == visit["step"] + 1
        visit = (
            next_visit
            if is_consecutive
            and _is_linked_from_previous(next_visit, visit["known"], attempts, scrape)
            else None
        )


def _is_linked_from_previous(
    visit: dict,
    stored_links: dict | None,
    tries: list[dict],
    scrape: Callable[[str], list[list[str]]],
) -> bool:
    """Return whether the previous page, either already stored or just fetched, links or redirects to ``visit``."""
    if stored_links:
        return (
            visit["url_key"]
            == stored_links["redirect_key" if visit["hops"] else "next_key"]
        )
    status, hrefs, base_hrefs = tries[-1].get("status", 0), [], []
    if visit["hops"] and status in REDIRECT_STATUSES:
        hrefs = [tries[-1]["location"] or ""]
    elif not visit["hops"] and 200 <= status <= 299:
        hrefs, base_hrefs = scrape(tries[-1]["html"] or "")
    link = "\n".join(next(iter(values), "") for values in (hrefs, base_hrefs))
    return bool(visit["link_pattern"]) and matches_link_pattern(
        visit["link_pattern"], link
    )


def matches_link_pattern(pattern: str, link: str) -> bool:
    """Return whether ``link`` fully matches a pattern built by ``link_pattern``.

    Compiling a pattern is much slower than parsing a page, and the patterns in a chain differ only in their numbers.
    The numbers are therefore prepended to the link, and a single cached regex matches them with backreferences.
    """
    parts = _LITERAL_NUMBER.split(pattern)
    return bool(
        _compile_number_template(*parts[::2]).fullmatch(" ".join([*parts[1::2], link]))
    )


@lru_cache(maxsize=1024)
def _compile_number_template(head: str, *after_numbers: str) -> re.Pattern:
    number_groups = "".join(
        f"(?P<n{index}>[0-9]+) " for index in range(len(after_numbers))
    )
    return re.compile(
        number_groups
        + head
        + "".join(f"(?P=n{index}){text}" for index, text in enumerate(after_numbers))
    )
