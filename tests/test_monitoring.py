"""Test the fetch log monitoring reports against brute-force results computed from each page's history."""

from collections import defaultdict
from itertools import pairwise

from adsift.plans import monitoring
from tests.brute_force import pages, urls
from tests.brute_force.crawler import ad_fetches, get_fetch_histories, succeeded
from tests.support import assert_same_rows


def test_selector_drift(spark, tables):
    matches = defaultdict(lambda: defaultdict(list))
    for fetch in ad_fetches(tables["page_fetches"]):
        for field, value in zip(
            ["name", "category", "number"], pages.record(fetch.html)
        ):
            matches[fetch.host, field][fetch.fetched_at.date()].append(
                value is not None
            )
    expected = []
    for (host, field), flags_by_date in matches.items():
        prior_flags = []
        for fetch_date, flags in sorted(flags_by_date.items()):
            baseline_rate = sum(prior_flags) / len(prior_flags) if prior_flags else None
            drifted = (
                len(flags) >= 5
                and baseline_rate is not None
                and sum(flags) / len(flags) < baseline_rate / 2
            )
            expected.append(
                (
                    host,
                    fetch_date,
                    field,
                    len(flags),
                    sum(flags),
                    baseline_rate,
                    drifted,
                )
            )
            prior_flags += flags
    schema = (
        "host string, fetch_date date, field_name string, ad_fetches bigint, matched bigint, "
        "earlier_rate double, drifted boolean"
    )
    assert_same_rows(monitoring.selector_drift(spark, str(tables)), expected, schema)


def test_robots_compliance_audit(spark, tables):
    histories = get_fetch_histories(tables["page_fetches"])
    expected = []
    for url_key, fetches in histories.items():
        robots_key = f"{urls.origin_of(url_key)}/robots.txt"
        for fetch in fetches if url_key != robots_key else []:
            prior_robots_fetches = [
                f
                for f in histories.get(robots_key, [])
                if f.fetched_at <= fetch.fetched_at
            ]
            for robots_fetch in filter(succeeded, prior_robots_fetches[-1:]):
                if pattern := urls.find_disallow_pattern(
                    urls.robots_rules(robots_fetch.html), url_key
                ):
                    expected.append(
                        (
                            fetch.fetch_id,
                            url_key,
                            robots_fetch.fetch_id,
                            pattern,
                            tables.crawler.permitted(url_key),
                        )
                    )
    schema = "fetch_id bigint, url_key string, robots_fetch_id bigint, pattern string, permitted_now boolean"
    assert_same_rows(
        monitoring.robots_compliance_audit(spark, str(tables)), expected, schema
    )


def test_page_change_rates(spark, tables):
    valid_fetches = [
        fetch
        for fetch in tables["page_fetches"]
        if succeeded(fetch) and fetch.html is not None
    ]
    expected = []
    for url_key, fetches in get_fetch_histories(valid_fetches).items():
        if body_pairs := list(pairwise(fetch.html for fetch in fetches)):
            body_changes = sum(before != after for before, after in body_pairs)
            contact_changes = sum(
                pages.record(before) != pages.record(after)
                for before, after in body_pairs
            )
            span_days = (
                fetches[-1].fetched_at - fetches[0].fetched_at
            ).total_seconds() / 86_400
            expected.append(
                (
                    url_key,
                    len(fetches),
                    body_changes,
                    contact_changes,
                    body_changes / span_days if span_days else None,
                )
            )
    schema = "url_key string, fetches bigint, body_changes bigint, contact_changes bigint, changes_per_day double"
    assert_same_rows(monitoring.page_change_rates(spark, str(tables)), expected, schema)
