"""Test the downloader using mock responses instead of the network."""

import io
import re
import time
import urllib.request
import urllib.response
from email import message_from_string
from itertools import accumulate, product

import pytest
from pyspark.sql.functions import lit

from adsift.functions.urls import link_pattern
from adsift.operators import legs, live_crawl
from adsift.operators.download import HttpTransport, map_with_host_concurrency
from adsift.plans.downloads import crawl_live_site, fetch_live_pages
from adsift.sources.page_store import PageStore
from adsift.sources.tables import PAGE_FETCHES_SCHEMA
from tests.brute_force import urls
from tests.brute_force.files import read_feed_folder
from tests.brute_force.live_crawler import LiveCrawler
from tests.odd_rows import SITE, START, build_ad_html, build_listing_html
from tests.support import assert_same_rows, collect_rows

DOWNLOAD_ATTEMPTS_SCHEMA = (
    "url_key string, tries int, status int, is_listing boolean, is_ad boolean, "
    "name string, category string, number string"
)


def make_fake_transport(responses):
    def transport(url):
        if url not in responses:
            raise ConnectionError("made-up outage")
        return responses[url]

    return transport


def test_downloads_respect_allowed_domains_and_robots_and_resume(
    spark, new_tables, output
):
    allowed = {
        f"{SITE}/robots.txt": (200, "User-agent: *\nDisallow: /private", None),
        f"{SITE}/a": (200, "A", None),
        f"{SITE}/loop": (302, None, "loop"),
        f"{SITE}/hide": (302, None, "/private/2"),
        f"{SITE}/leave": (302, None, "//other.test/"),
        f"{SITE}/moved": (301, None, "//m.ads.example/b"),
        "https://m.ads.example/robots.txt": (404, "User-agent: *\nDisallow: /", None),
        "https://m.ads.example/b": (404, None, None),
    }
    unavailable = {
        f"{SITE}/busy": (503, None, None),
        "https://busy.ads.example/robots.txt": (503, None, None),
    }
    blocked = dict.fromkeys(
        [
            f"{SITE}/private/1",
            f"{SITE}/private/2",
            "https://other.test/",
            "https://busy.ads.example/c",
        ],
        (200, "", None),
    )
    queued_urls = [
        f"{SITE}/{path}"
        for path in (
            "a",
            "a#x",
            "loop",
            "hide",
            "leave",
            "moved",
            "busy",
            "down",
            "private/1",
            "robots.txt",
        )
    ]
    queued_urls += ["junk", "https://other.test/", "https://busy.ads.example/c"]
    new_tables.add(
        crawl_requests=[
            (n, url, "ad", START, START) for n, url in enumerate(queued_urls)
        ],
        allowed_domains=[("ads.example",)],
    )

    first_run_df = fetch_live_pages(
        spark,
        str(new_tables),
        str(output),
        transport=make_fake_transport(allowed | unavailable | blocked),
    )
    expected = [
        (url, response[0])
        for url, response in [*allowed.items(), *[*unavailable.items()] * 3]
    ]
    assert_same_rows(first_run_df.select("url", "status"), expected)
    assert [row[0] for row in collect_rows(output / "failures")] == [f"{SITE}/down"] * 3

    recovered = dict.fromkeys(
        [*unavailable, f"{SITE}/down", "https://busy.ads.example/c"], (200, "", None)
    )
    fetch_live_pages(
        spark,
        str(new_tables),
        str(output),
        transport=make_fake_transport(allowed | blocked | recovered),
    )
    fetches_df = spark.read.schema(PAGE_FETCHES_SCHEMA).parquet(
        f"{output}/page_fetches.parquet"
    )
    assert_same_rows(
        fetches_df.select("url", "status"),
        expected + [(url, 200) for url in [*recovered, f"{SITE}/robots.txt"]],
    )
    assert fetches_df.select("fetch_id").distinct().count() == fetches_df.count()


def test_requests_respect_global_and_per_host_concurrency_limits(spark):
    def slow_fetch(unit_rows):
        start_time = time.time()
        time.sleep(0.05)
        return [
            {
                "host": unit_rows[0]["unit"].split("/")[2],
                "html": f"{start_time} {time.time()}",
            }
        ]

    def get_peak_concurrency(bodies):
        events = sorted(
            (float(timestamp), delta)
            for body in bodies
            for timestamp, delta in zip(body.split(), (1, -1))
        )
        return max(accumulate(delta for _, delta in events))

    requests_df = spark.createDataFrame(
        [(f"https://h{n % 2 * n}.example/{n}",) for n in range(120)], "unit string"
    )
    rows = collect_rows(
        map_with_host_concurrency(
            requests_df,
            slow_fetch,
            "host string, html string",
            max_concurrent=16,
            per_host=3,
        ).drop("row_no")
    )
    assert len(rows) == 120 and 1 < get_peak_concurrency(body for _, body in rows) <= 16
    assert (
        get_peak_concurrency(body for host, body in rows if host == "h0.example") <= 3
    )


@pytest.mark.parametrize(
    "path, expected",
    [
        ("/latin", (200, "ü adbot", None)),
        ("/unknown-charset", (404, "\N{REPLACEMENT CHARACTER} adbot", None)),
        ("/moved", (301, "\N{REPLACEMENT CHARACTER} adbot", "/latin")),
        ("/robots.txt", (301, "\N{REPLACEMENT CHARACTER} adbot", "/latin")),
        ("/go?to=/robots.txt", (301, "\N{REPLACEMENT CHARACTER} adbot", "/latin")),
    ],
)
def test_http_transport(monkeypatch, path, expected):
    def fake_http_open(handler, request):
        status, header = {
            "/latin": (200, "Content-Type: text/html; charset=latin-1"),
            "/unknown-charset": (404, "Content-Type: text/html; charset=none"),
        }.get(
            request.full_url.removeprefix("http://ads.example"),
            (301, "Location: /latin"),
        )
        body = io.BytesIO(f"ü {request.get_header('User-agent')}".encode("latin-1"))
        response = urllib.response.addinfourl(
            body, message_from_string(header), request.full_url, status
        )
        response.msg = "made up"
        return response

    monkeypatch.setattr(urllib.request.HTTPHandler, "http_open", fake_http_open)
    assert HttpTransport()(f"http://ads.example{path}") == expected


@pytest.fixture
def recorded_site(new_tables):
    """A synthetic site with long pagination, assorted redirects, failing pages and robots.txt edge cases."""

    def ok_response(html):
        return 200, None, None, html

    def redirect_response(location):
        return 302, None, location, None

    timeout = (None, "timeout", None, None)
    unavailable = (503, None, None, None)
    ad_response = ok_response(build_ad_html("N", "(C)", "01"))
    ad_hrefs = "flaky dead gone loop go/1 far/0 private/x out?to=/robots.txt s?page=3 //m.ads.example/a //x.ads.example/a"
    responses = {
        "robots.txt": [unavailable, redirect_response("/rules")],
        "rules": [
            ok_response("User-agent: *\nDisallow: /private\nDisallow: /s?page=50$")
        ],
        **{
            f"s?page={n}": [
                ok_response(build_listing_html([f"ad-{n % 7}"], f"?page={n + 1}"))
            ]
            for n in range(60)
        },
        "s?page=20": [
            ok_response(build_listing_html(ad_hrefs.split(), "./s?page=21#top"))
        ],
        "s?page=30": [redirect_response("s?page=31")],
        **{f"ad-{n}": [ad_response, unavailable] for n in range(7)},
        **{
            f"{prefix}/{n}": [redirect_response(str(n + 1)) if n < 21 else ad_response]
            for prefix in ("go", "far")
            for n in range(22)
        },
        "flaky": [timeout, unavailable, ad_response],
        "dead": [unavailable, timeout],
        "loop": [redirect_response("loop")],
        "private/x": [ad_response],
        "out?to=/robots.txt": [redirect_response("//other.test/x")],
    }
    responses = {f"{SITE}/{path}": attempts for path, attempts in responses.items()} | {
        "https://other.test/robots.txt": [redirect_response("/rules")],
        "https://other.test/1": [
            ok_response(build_listing_html(["x", f"{SITE}/ad-1"], "2"))
        ],
        "https://m.ads.example/robots.txt": [timeout],
        "https://x.ads.example/robots.txt": [
            ok_response("User-agent: adbot\nDisallow: /")
        ],
        **{
            url: [ad_response]
            for url in [
                "https://other.test/2",
                "https://other.test/x",
                "HTTPS://M.ads.example/a#",
            ]
        },
    }
    rows = [
        (url, *attempt, 7)
        for url, attempts in responses.items()
        for attempt in attempts
    ]
    seed_urls = [
        f"{SITE}/s?page=1",
        f"{SITE}/s?page=1#again",
        f"{SITE}/s?page=9",
        "https://other.test/1",
        "junk",
    ]
    return new_tables.add(
        recorded_responses=[(n, *row) for n, row in enumerate(rows)][::-1],
        start_urls=[(url, "main") for url in seed_urls],
        allowed_domains=[("ads.example",)],
    )


@pytest.mark.parametrize("site", ["sample_tables", "recorded_site"])
def test_live_crawl_matches_reference_crawler(spark, request, output, site):
    tables = request.getfixturevalue(site)
    crawler = LiveCrawler(tables)
    expected = crawler.crawl(
        row.url for row in tables["start_urls"] if row.spider == "main"
    )
    assert_same_rows(
        crawl_live_site(spark, str(tables), str(output)),
        expected,
        DOWNLOAD_ATTEMPTS_SCHEMA,
    )
    fetches_df = spark.read.schema(PAGE_FETCHES_SCHEMA).parquet(
        f"{output}/page_fetches.parquet"
    )
    assert_same_rows(fetches_df.select("url", "status"), crawler.responses())
    assert_same_rows(
        read_feed_folder(output / "feed", "jsonlines"),
        [(row[0], *row[5:]) for row in expected if row[4]],
    )


def test_interrupted_live_crawl_resumes_without_duplicate_downloads(
    spark, recorded_site, output, monkeypatch
):
    original_append, batches = PageStore.append, []

    def append_until_interrupted(store, attempts):
        batches.append(attempts)
        if len(batches) == 5:
            raise KeyboardInterrupt
        original_append(store, attempts)

    monkeypatch.setattr(PageStore, "append", append_until_interrupted)
    monkeypatch.setattr(live_crawl, "REQUESTS_PER_BATCH", 300)
    with pytest.raises(KeyboardInterrupt):
        crawl_live_site(spark, str(recorded_site), str(output))
    partial_fetches_df = spark.read.schema(PAGE_FETCHES_SCHEMA).parquet(
        f"{output}/page_fetches.parquet"
    )
    assert not partial_fetches_df.isEmpty()

    crawler = LiveCrawler(recorded_site)
    expected = crawler.crawl(row.url for row in recorded_site["start_urls"])
    assert_same_rows(crawl_live_site(spark, str(recorded_site), str(output)), expected)
    fetches_df = spark.read.schema(PAGE_FETCHES_SCHEMA).parquet(
        f"{output}/page_fetches.parquet"
    )
    assert_same_rows(fetches_df.select("url", "status"), crawler.responses())
    assert fetches_df.select("fetch_id").distinct().count() == fetches_df.count()


def test_queued_urls_are_replayed_from_recorded_responses(spark, sample_tables):
    crawler = LiveCrawler(sample_tables)
    for row in sample_tables["crawl_requests"]:
        crawler.request(urls.canonicalize_url(row.url))
    fetches_df = fetch_live_pages(spark, str(sample_tables), wait_for_robots=False)
    assert_same_rows(fetches_df.select("url", "status"), crawler.responses())


def test_link_pattern_matches_only_links_resolving_to_its_key(spark):
    parts = [
        "",
        "/",
        "//",
        "2",
        "a.b",
        "..",
        ".",
        "?",
        "b=2&a&&b=1",
        "&a",
        " ü%c3%a9",
        "%",
        "#",
        ":",
        f"{SITE}/",
        "\n",
    ]
    hrefs = sorted({"".join(combination) for combination in product(parts, repeat=3)})
    links = list(
        product(hrefs, [None, "", "/x/y?z", f"{SITE}/x/", "x/", "//other.test/", "\n"])
    )
    for page in (f"{SITE}/s/p?page=1", f"{SITE}/s/../p"):
        targets = {
            f"{href}\n{base or ''}": urls.canonicalize_url(
                urls.resolve_on_page(page, base, href)
            )
            for href, base in links
        }
        keys = sorted(filter(None, set(targets.values())))[::5]
        patterns = spark.createDataFrame(
            [(page, key) for key in keys], "page string, key string"
        )
        patterns = (
            patterns.select("key", link_pattern("page", "key").alias("pattern"))
            .dropna()
            .collect()
        )
        matched = [
            (link, key)
            for key, pattern in patterns
            for link in filter(re.compile(pattern).fullmatch, targets)
        ]
        assert [(link, key) for link, key in matched if targets[link] != key] == []
        assert len(matched) > 100


def test_link_pattern_matches_common_href_variants(spark):
    page, key = (lit(f"{SITE}/f%C3%BCr/s?blank=&page={n}&q=a%20%C3%A9") for n in (1, 2))
    (pattern,) = spark.range(1).select(link_pattern(page, key)).first()
    queries = [
        "?blank=&page=2&q=a%20%C3%A9",
        "?q=a é&page=2&blank",
        "?&page=2&&q=a%20%c3%a9&blank=&#top",
    ]
    for path, query in product(["", "s", "/für/s", f"{SITE}/f%c3%bcr/s"], queries):
        assert re.fullmatch(pattern, f"{path}{query}\n")
        assert bool(re.fullmatch(pattern, f"{path}{query}\n/elsewhere/")) == (
            "/" in path
        )


@pytest.mark.parametrize(
    "previous, path, hops, foreseen",
    [
        (
            "s?from=25&n=25",
            "s?from=50&n=25",
            0,
            ["s?from=75&n=25", "s?from=100&n=25", "s?from=125&n=25"],
        ),
        ("p-007.html", "p-008.html", 0, ["p-009.html", "p-010.html", "p-011.html"]),
        ("old/3", "old/2", 0, ["old/1", "old/0"]),
        ("go/8/8", "go/8/9", 18, ["go/8/10", "go/8/11"]),
        ("go/1", "go/2", 20, []),
        ("a/1/1", "a/2/2", 0, []),
        ("a/1", "a/1", 0, []),
        ("a/1", "b/2", 0, []),
        (None, "a/2", 0, []),
    ],
)
def test_prefetch_predicts_urls_when_link_changes_one_number(
    spark, monkeypatch, previous, path, hops, foreseen
):
    monkeypatch.setattr(legs, "LONGEST_LEG", 3)
    request = f"{SITE}/{path}", "listing", hops, previous and f"{SITE}/{previous}"
    visits_df = legs.plan_prefetch_visits(
        spark.createDataFrame(
            [request], "url_key string, role string, hops int, previous_key string"
        )
    )
    assert_same_rows(
        visits_df.select("step", "url_key"),
        enumerate(f"{SITE}/{visit_path}" for visit_path in [path, *foreseen]),
    )


def test_long_pagination_is_prefetched_in_few_bounded_chains(
    spark, new_tables, output, monkeypatch
):
    def build_page_html(n):
        href, base = [
            ("?page={}&q=ü", ""),
            ("/s?q=%C3%BC&page={}", "<base href=/b/>"),
            ("s?q=ü&page={}", ""),
        ][n % 3]
        return build_listing_html([], href.format(n + 1) if n < 700 else None, base)

    # The recorded responses include thousands of unlinked pages beyond the end of the pagination.
    new_tables.add(
        recorded_responses=[
            (n, f"{SITE}/s?q=ü&page={n}", 200, None, None, build_page_html(n), 7)
            for n in range(5_000)
        ],
        start_urls=[(f"{SITE}/s?q=ü&page=100", "main")],
        allowed_domains=[("ads.example",)],
    )
    batch_sizes = []
    original_download = live_crawl.download_legs
    monkeypatch.setattr(legs, "LONGEST_LEG", 250)
    monkeypatch.setattr(
        live_crawl,
        "download_legs",
        lambda visits_df, *args: batch_sizes.append(visits_df.count())
        or original_download(visits_df, *args),
    )
    attempted_df = crawl_live_site(spark, str(new_tables), str(output)).select(
        "url_key"
    )
    assert_same_rows(
        attempted_df,
        [
            (f"{SITE}/robots.txt",),
            *((f"{SITE}/s?page={n}&q=%C3%BC",) for n in range(100, 701)),
        ],
    )
    assert batch_sizes == [1, 1, 251, 251, 251]


def test_prefetch_depth_grows_with_pages_actually_crawled(
    spark, new_tables, output, monkeypatch
):
    offsets = range(70_000, 73_500)
    pages = [
        (n, build_listing_html([], f"?after={n + 1}" if n + 1 in offsets else None))
        for n in range(70_000, 74_000)
    ]
    new_tables.add(
        recorded_responses=[
            (n, f"{SITE}/s?after={n}", 200, None, None, html, 7) for n, html in pages
        ],
        start_urls=[(f"{SITE}/s?after=70000", "main")],
        allowed_domains=[("ads.example",)],
    )
    batch_sizes = []
    original_download = live_crawl.download_legs
    monkeypatch.setattr(
        live_crawl,
        "download_legs",
        lambda visits_df, *args: batch_sizes.append(visits_df.count())
        or original_download(visits_df, *args),
    )
    attempted_df = crawl_live_site(spark, str(new_tables), str(output)).select(
        "url_key"
    )
    assert_same_rows(
        attempted_df,
        [(f"{SITE}/robots.txt",), *((f"{SITE}/s?after={n}",) for n in offsets)],
    )
    assert batch_sizes == [1, 1, 2_001, 8_001]


def test_batches_in_a_round_share_one_recorded_response_lookup(
    spark, new_tables, monkeypatch
):
    queued_urls = [f"{SITE}/{name}" for name in "abcdefghi"]
    new_tables.add(
        recorded_responses=[
            (n, url, 200, None, None, url, 7) for n, url in enumerate(queued_urls)
        ],
        crawl_requests=[
            (n, url, "ad", START, START) for n, url in enumerate(queued_urls)
        ],
        allowed_domains=[("ads.example",)],
    )
    calls = []
    original_assign = live_crawl.assign_stops
    original_append = PageStore.append
    monkeypatch.setattr(live_crawl, "REQUESTS_PER_BATCH", 3)
    monkeypatch.setattr(
        live_crawl,
        "assign_stops",
        lambda *args: calls.append("search") or original_assign(*args),
    )
    monkeypatch.setattr(
        PageStore,
        "append",
        lambda *args: calls.append("store") or original_append(*args),
    )
    fetches_df = fetch_live_pages(spark, str(new_tables), wait_for_robots=False)
    assert_same_rows(fetches_df.select("url", "html"), zip(queued_urls, queued_urls))
    assert calls == ["search", "store", "search", "store", "store", "store"]


def test_link_patterns_sharing_a_compiled_regex_agree_with_fullmatch(spark):
    key_template = f"{SITE}/f%C3%BCr/2/s?n=2&page={{}}&q=a%20b"
    pairs_df = spark.createDataFrame(
        [(key_template.format(n), key_template.format(n + 1)) for n in range(30)],
        "page string, key string",
    )
    patterns = [
        pattern for pattern, in pairs_df.select(link_pattern("page", "key")).collect()
    ]
    href_templates = [
        "?n=2&page={}&q=a b",
        "/für/2/s?page={}&q=a%20b&n=2",
        "?n={}&page=2&q=a b",
        "2 ?n=2&page={}&q=a b",
    ]
    links = [
        template.format(n) + "\n"
        for template in href_templates
        for n in [*range(32), "02", ""]
    ]
    expected = [pair for pair in product(patterns, links) if re.fullmatch(*pair)]
    assert len(expected) > 60
    assert [
        pair for pair in product(patterns, links) if legs.matches_link_pattern(*pair)
    ] == expected
