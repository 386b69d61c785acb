"""Tests for the parse cache, point-in-time crawls and change detection. All pages are synthetic."""

from dataclasses import replace
from datetime import UTC, timedelta

import pytest

from adsift.operators import crawl
from adsift.plans.changes import crawl_changes
from adsift.plans.crawls import crawl_ads, crawl_links
from adsift.plans.stores import compact_page_store
from adsift.profiles import AD_BOARD
from tests.brute_force.crawler import Crawler
from tests.odd_rows import (
    SITE,
    START,
    build_ad_html,
    make_fetch_row,
    build_listing_html,
    timestamp_at_minute,
)
from tests.support import assert_same_rows

SINGLE_SITE_OPTIONS = {"start_urls": [SITE], "domains": ["ads.example"]}


def get_ads_by_key(crawler, start_urls):
    return {
        key: crawler.ad(key)
        for key in crawler.ad_pages(
            crawler.listings(crawler.starts(start_urls, "main"))
        )
    }


def compute_expected_changes(tables, since):
    earlier_fetches = [
        row
        for row in tables["page_fetches"]
        if row.fetched_at.replace(tzinfo=UTC) <= since
    ]
    old_crawler = Crawler(earlier_fetches, tables["allowed_domains"])
    new_crawler = tables.crawler
    old_ads, new_ads = (
        get_ads_by_key(crawler, tables["start_urls"])
        for crawler in (old_crawler, new_crawler)
    )

    def get_absence_reason(crawler, key):
        outcome, final_key, _ = crawler.lookup(key)
        return (
            outcome
            if outcome != "ok"
            else "unlisted" if final_key == key else "redirected"
        )

    for key in old_ads.keys() | new_ads.keys():
        if key not in old_ads:
            yield key, "added", get_absence_reason(old_crawler, key), *new_ads[
                key
            ], None, None, None
        elif key not in new_ads:
            yield key, "removed", get_absence_reason(new_crawler, key), old_ads[key][
                0
            ], None, None, None, *old_ads[key][1:]
        elif old_ads[key][1:] != new_ads[key][1:]:
            yield key, "changed", None, *new_ads[key], *old_ads[key][1:]


def test_crawl_parses_only_uncached_bodies(spark, new_tables, output, parsed_bodies):
    def crawl_ad_names(**options):
        return crawl_ads(
            spark,
            str(new_tables),
            cache_dir=str(output),
            **SINGLE_SITE_OPTIONS,
            **options,
        ).select("link", "name")

    listing_html = build_listing_html(["ad"], "more/")
    ad_html = build_ad_html("Marta", None, "1")
    pages = {
        "": listing_html,
        "more/": listing_html,
        "ad": ad_html,
        "more/ad": ad_html,
        "about": "No selector finds anything here.",
    }
    new_tables.add(
        page_fetches=[
            make_fetch_row(n, f"{SITE}/{path}", html)
            for n, (path, html) in enumerate(pages.items())
        ]
    )
    assert_same_rows(
        crawl_ad_names(), [(f"{SITE}/ad", "Marta"), (f"{SITE}/more/ad", "Marta")]
    )
    assert parsed_bodies.value == 2

    pages["more/ad"] = build_ad_html("Anna", None, "2")
    refetches = [
        make_fetch_row(n, f"{SITE}/{path}", html, at=timestamp_at_minute(1))
        for n, (path, html) in enumerate(pages.items(), 10)
    ]
    new_tables.add(page_fetches=refetches)
    assert_same_rows(
        crawl_ad_names(), [(f"{SITE}/ad", "Marta"), (f"{SITE}/more/ad", "Anna")]
    )
    assert_same_rows(
        crawl_ad_names(as_of=START),
        [(f"{SITE}/ad", "Marta"), (f"{SITE}/more/ad", "Marta")],
    )
    assert parsed_bodies.value == 3

    modified_profile = replace(
        AD_BOARD, fields={**AD_BOARD.fields, "name": AD_BOARD.fields["number"]}
    )
    assert_same_rows(
        crawl_ad_names(profile=modified_profile),
        [(f"{SITE}/ad", "1"), (f"{SITE}/more/ad", "2")],
    )


def test_page_store_crawl_reuses_cache_built_from_fetch_log(
    spark, odd_tables, output, like_a_cluster, parsed_bodies
):
    expected = get_ads_by_key(odd_tables.crawler, odd_tables["start_urls"]).values()
    cache_dir = str(output / "cache")
    assert_same_rows(crawl_ads(spark, str(odd_tables), cache_dir=cache_dir), expected)
    initial_parse_count = parsed_bodies.value
    compact_page_store(spark, str(odd_tables), str(output))
    assert_same_rows(
        crawl_ads(
            spark, str(odd_tables), cache_dir=cache_dir, store_dir=str(output / "store")
        ),
        expected,
    )
    assert parsed_bodies.value == initial_parse_count


def test_page_store_crawl_rejects_as_of(spark, output):
    with pytest.raises(ValueError, match="restore_fetch_log"):
        crawl_links(
            spark,
            "no tables needed",
            store_dir=str(output),
            as_of=START,
            **SINGLE_SITE_OPTIONS,
        )


def test_last_week_changes_match_brute_force_crawl_diff(spark, sample_tables):
    since = max(row.fetched_at for row in sample_tables["page_fetches"]).replace(
        tzinfo=UTC
    ) - timedelta(weeks=1)
    expected = list(compute_expected_changes(sample_tables, since))
    assert expected
    assert_same_rows(crawl_changes(spark, str(sample_tables)), expected)


def test_changes_report_kind_and_absence_reason(spark, new_tables):
    ad_paths = ["same", "edited", "gone", "moved", "dropped", "barred"]
    ad_html = build_ad_html("Marta", None, "1")
    before = [
        ("", build_listing_html(ad_paths)),
        *((path, ad_html) for path in [*ad_paths, "hidden"]),
    ]
    after = [
        (
            "",
            build_listing_html(
                ["same", "edited", "gone", "moved", "barred", "hidden", "fresh"]
            ),
        ),
        ("s%61me", ad_html),
        ("edited", build_ad_html("Marta", "(Shop)", "1")),
        ("gone", ad_html, 410),
        ("moved", None, 301, "/same"),
        ("robots.txt", "User-agent: *\nDisallow: /barred"),
        ("fresh", "An ad without any field."),
    ]
    timestamped_pages = [(page, START) for page in before] + [
        (page, timestamp_at_minute(1)) for page in after
    ]
    new_tables.add(
        page_fetches=[
            make_fetch_row(n, f"{SITE}/{page[0]}", *page[1:], at=ts)
            for n, (page, ts) in enumerate(timestamped_pages)
        ]
    )
    expected = {
        "edited": ("changed", None),
        "gone": ("removed", "http_error"),
        "moved": ("removed", "redirected"),
        "dropped": ("removed", "unlisted"),
        "barred": ("removed", "robots"),
        "hidden": ("added", "unlisted"),
        "fresh": ("added", "missing"),
    }
    changes_df = crawl_changes(
        spark, str(new_tables), START, **SINGLE_SITE_OPTIONS
    ).select("url_key", "change_kind", "absence")
    assert_same_rows(
        changes_df, [(f"{SITE}/{path}", *change) for path, change in expected.items()]
    )


def test_empty_log_has_no_changes(spark, new_tables):
    assert crawl_changes(
        spark, str(new_tables.add(page_fetches=[])), **SINGLE_SITE_OPTIONS
    ).isEmpty()


def test_links_are_resolved_once_for_fetch_shared_by_both_crawls(
    spark, new_tables, monkeypatch
):
    captured_dfs = []
    with_link_targets = crawl.with_link_targets
    monkeypatch.setattr(
        crawl,
        "with_link_targets",
        lambda df: captured_dfs.append(df) or with_link_targets(df),
    )
    versions = [
        make_fetch_row(
            n,
            f"{SITE}/ad",
            build_ad_html(f"Seller {n}", None, "1"),
            at=timestamp_at_minute(n // 2),
        )
        for n in range(1, 8)
    ]
    new_tables.add(
        page_fetches=[
            make_fetch_row(0, f"{SITE}/", build_listing_html(["ad"]), at=START),
            *versions,
        ]
    )
    changes_df = crawl_changes(
        spark, str(new_tables), timestamp_at_minute(1), **SINGLE_SITE_OPTIONS
    )
    assert_same_rows(
        changes_df.select("change_kind", "old_name", "name"),
        [("changed", "Seller 3", "Seller 7")],
    )
    assert sorted(row.fetch_id for df in captured_dfs for row in df.collect()) == [
        0,
        3,
        7,
    ]


def test_changes_handle_duplicates_and_edge_cases_without_broadcast(
    spark, odd_tables, like_a_cluster
):
    assert_same_rows(
        crawl_changes(spark, str(odd_tables), START),
        compute_expected_changes(odd_tables, START),
    )
