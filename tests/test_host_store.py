"""Test page store compaction and that crawls read only in-scope pages. All pages are synthetic."""

import re
import shutil

import pytest

from adsift.cli import JOBS
from adsift.operators import bloom
from adsift.plans.crawls import crawl_ads, crawl_links, crawl_workload
from adsift.plans.frontier import page_scan
from adsift.plans.stores import compact_page_store
from adsift.plans.stores_sql import COMPACT_PAGE_STORE
from tests.brute_force import urls
from tests.odd_rows import (
    SITE,
    build_ad_html,
    make_fetch_row,
    build_listing_html,
    timestamp_at_minute,
)
from tests.support import (
    InputTables,
    assert_same_rows,
    collect_rows,
    count_scanned_rows,
    spark_jobs,
)

HOSTS = [f"site{n}.example" for n in range(12)]
ADS = 5


def build_compacted_store(spark, tables, output_dir):
    compact_page_store(spark, str(tables), str(output_dir))
    return str(output_dir / "store")


@pytest.fixture(scope="module")
def odd_store(spark, odd_tables, tmp_path_factory):
    return build_compacted_store(
        spark, odd_tables, tmp_path_factory.mktemp("odd store")
    )


@pytest.fixture(scope="module")
def many_sites(tmp_path_factory):
    """Build a fetch log with one listing and its ads per host, each fetched three times with different content."""
    pages = [
        ("", build_listing_html([f"ad{n}" for n in range(ADS)])),
        *((f"ad{n}", None) for n in range(ADS)),
    ]
    rows = [
        (
            f"https://{host}/{path}",
            (html or build_ad_html(host, "(Shop)", f"000000{rev}")) + f"<!-- {rev} -->",
            rev,
        )
        for host in HOSTS
        for path, html in pages
        for rev in range(3)
    ]
    fetches = [
        make_fetch_row(n, url, html, at=timestamp_at_minute(rev))
        for n, (url, html, rev) in enumerate(rows)
    ]
    return InputTables(tmp_path_factory.mktemp("sites")).add(page_fetches=fetches)


@pytest.fixture(scope="module")
def sites_store(spark, many_sites, tmp_path_factory):
    return build_compacted_store(
        spark, many_sites, tmp_path_factory.mktemp("sites store")
    )


@pytest.fixture(params=["log", "store"])
def store_dir(request):
    return request.getfixturevalue("sites_store") if request.param == "store" else None


def test_fetches_without_url_key_are_rejected_intact_and_deduplicated(
    spark, new_tables, output
):
    invalid_rows = [
        make_fetch_row(1, "junk", "x"),
        make_fetch_row(1, "junk", "y"),
        make_fetch_row(2, None),
        make_fetch_row(None, "", "", status=None),
    ]
    new_tables.add(
        page_fetches=[*invalid_rows, make_fetch_row(1, SITE, "a"), *invalid_rows]
    )
    assert_same_rows(
        compact_page_store(spark, str(new_tables), str(output)).select(
            "fetch_id", "fetches"
        ),
        [(1, 1)],
    )
    assert_same_rows(output / "rejected", invalid_rows)
    assert [len(row) for row in collect_rows(output / "store/ledger")] == [11]


def test_compaction_scans_log_only_for_digests_and_bodies(spark, new_tables, output):
    new_tables.add(
        page_fetches=[make_fetch_row(1, SITE, "a"), make_fetch_row(2, "junk", "b")]
        * 500
    )
    with spark_jobs(spark) as jobs:
        compact_page_store(spark, str(new_tables), str(output))
    assert count_scanned_rows(spark, jobs) // 1_000 == 2


def test_compaction_limits_scans_of_intermediate_tables(spark, new_tables, output):
    new_tables.add(
        page_fetches=[make_fetch_row(n, f"{SITE}/{n}", "a") for n in range(1_000)]
    )
    with spark_jobs(spark) as jobs:
        compact_page_store(spark, str(new_tables), str(output))
    assert count_scanned_rows(spark, jobs) // 1_000 <= 11


def test_empty_log_produces_empty_store(spark, new_tables, output):
    store_path = build_compacted_store(spark, new_tables.add(page_fetches=[]), output)
    assert page_scan(spark, "no tables needed", store_dir=store_path).isEmpty()
    assert crawl_ads(
        spark, "no tables needed", start_urls=[SITE], domains=[], store_dir=store_path
    ).isEmpty()


@pytest.mark.parametrize("job", ["page_scan", "crawl_links", "crawl_ads"])
def test_store_and_log_return_same_rows(spark, odd_tables, odd_store, tmp_path, job):
    shutil.copytree(
        odd_tables.folder,
        tmp_path / "rest",
        ignore=shutil.ignore_patterns("page_fetches.parquet"),
    )
    assert_same_rows(
        JOBS[job](spark, str(tmp_path / "rest"), store_dir=odd_store),
        JOBS[job](spark, str(odd_tables)),
    )


def test_store_readers_merge_only_uncompacted_log_files(
    spark, many_sites, new_tables, output, parsed_bodies
):
    store_path = build_compacted_store(
        spark, new_tables.add(page_fetches=many_sites["page_fetches"]), output
    )
    site = f"https://{HOSTS[0]}"
    new_fetches = [
        make_fetch_row(
            -1,
            f"{site}/",
            build_listing_html(["ad0", "ad1", "ad2", "fresh"]),
            at=timestamp_at_minute(9),
        ),
        make_fetch_row(
            -2,
            f"{site}/fresh",
            build_ad_html("New", None, "1"),
            at=timestamp_at_minute(9),
        ),
        make_fetch_row(-3, f"{site}/ad1", status=410, at=timestamp_at_minute(9)),
        make_fetch_row(
            -4,
            f"{site}/ad2",
            build_ad_html("Late and outdated", None, "2"),
            at=timestamp_at_minute(1),
        ),
        make_fetch_row(
            -5, "https://elsewhere.example/ad", build_ad_html("Off-site", None, "3")
        ),
    ]
    new_tables.add(page_fetches=new_fetches)

    ads_df = crawl_ads(
        spark,
        str(new_tables),
        start_urls=[site],
        domains=HOSTS[:1],
        store_dir=store_path,
    )
    expected = [
        (f"{site}/ad0", HOSTS[0]),
        (f"{site}/ad2", HOSTS[0]),
        (f"{site}/fresh", "New"),
    ]
    assert_same_rows(ads_df.select("link", "name"), expected)
    assert parsed_bodies.value == ADS + 1
    pages_df = page_scan(spark, str(new_tables), store_dir=store_path)
    assert_same_rows(pages_df, page_scan(spark, str(new_tables)))
    assert [
        file.rpartition("/")[2]
        for file in pages_df.inputFiles()
        if "/page_fetches." in file
    ] == ["1.parquet"]


def test_crawl_workload_matches_actual_parse_counts(spark, odd_tables, parsed_bodies):
    workload_df = crawl_workload(spark, str(odd_tables))
    link_parse_count, ad_parse_count = (
        workload_df.groupBy().sum("parsed_for_links", "parsed_for_ads").first()
    )
    crawl_links(spark, str(odd_tables), spider="main")
    assert 0 < parsed_bodies.value == link_parse_count < ad_parse_count
    crawl_ads(spark, str(odd_tables))
    assert parsed_bodies.value == link_parse_count + ad_parse_count


def test_single_host_scan_prunes_partitions_and_avoids_shuffle(
    spark, many_sites, sites_store, capsys
):
    pages_df = page_scan(
        spark, "no tables needed", hosts=["SITE3.example"], store_dir=sites_store
    )
    pages_df.explain("formatted")
    plan = capsys.readouterr().out
    assert re.search(
        r"PartitionFilters: .*is_current#\d+, .*\(host_bucket#\d+ = \d+\)", plan
    )
    assert "EqualTo(url_host,site3.example)" in plan and "Exchange" not in plan
    assert_same_rows(
        pages_df, page_scan(spark, str(many_sites), hosts=["site3.example"])
    )
    assert [urls.host_of(row[0]) for row in collect_rows(pages_df)] == [
        "site3.example"
    ] * (ADS + 1)


@pytest.mark.parametrize("size", ["small", "large"])
def test_single_host_crawl_parses_only_its_current_pages(
    spark, many_sites, store_dir, parsed_bodies, request, monkeypatch, size
):
    if size == "large":
        request.getfixturevalue("like_a_cluster")
        monkeypatch.setattr(bloom, "BROADCAST_BYTES", 0)
    start_url = f"https://{HOSTS[3]}/"
    ads_df = crawl_ads(
        spark,
        str(many_sites),
        start_urls=[start_url],
        domains=[HOSTS[3]],
        store_dir=store_dir,
    )
    assert_same_rows(
        ads_df,
        [(f"{start_url}ad{n}", HOSTS[3], "(Shop)", "0000002") for n in range(ADS)],
    )
    assert parsed_bodies.value == ADS + 1


def test_crawl_links_parses_only_listings_and_offsite_start_page(
    spark, many_sites, store_dir, parsed_bodies
):
    start_urls = [f"https://{host}/" for host in HOSTS[:2]]
    hrefs_df = crawl_links(
        spark,
        str(many_sites),
        start_urls=start_urls,
        domains=HOSTS[:1],
        store_dir=store_dir,
    )
    assert_same_rows(hrefs_df, [(f"ad{n}",) for n in range(ADS)] * 2)
    assert parsed_bodies.value == 2


def test_robots_rules_apply_to_offsite_start_urls(spark, new_tables, output):
    pages = {
        "robots.txt": "User-agent: *\nDisallow: /closed",
        "closed": build_listing_html("a"),
        "open": build_listing_html("b"),
    }
    new_tables.add(
        page_fetches=[
            make_fetch_row(n, f"{SITE}/{path}", html)
            for n, (path, html) in enumerate(pages.items())
        ]
    )
    start_urls = [f"{SITE}/closed", f"{SITE}/open"]
    for store_path in (None, build_compacted_store(spark, new_tables, output)):
        assert_same_rows(
            crawl_links(
                spark,
                str(new_tables),
                start_urls=start_urls,
                domains=[],
                store_dir=store_path,
            ),
            [("b",)],
        )
