"""Test the crawl coverage reports against a sequential reference crawler."""

from collections import Counter, defaultdict

from adsift.plans import coverage
from tests.brute_force import pages, urls
from tests.brute_force.crawler import redirects, succeeded
from tests.support import assert_same_rows


def starts(tables):
    return tables.crawler.starts(tables["start_urls"], "main")


def test_broken_ad_links(spark, tables):
    crawler = tables.crawler
    anchors = [
        (key, link_no, href, crawler.lookup(crawler.target(key, href))[0])
        for key in crawler.listings(starts(tables))
        for link_no, href in enumerate(pages.ad_hrefs(crawler.pages[key].html))
    ]
    schema = "listing_key string, link_no int, href string, outcome string"
    assert_same_rows(
        coverage.broken_ad_links(spark, str(tables)),
        [row for row in anchors if row[3] != "ok"],
        schema,
    )


def test_orphan_ad_pages(spark, tables):
    crawler = tables.crawler
    successful_pages = {
        key: page for key, page in crawler.pages.items() if succeeded(page)
    }
    linked_keys = {
        target
        for key in successful_pages
        for target in crawler.ad_keys(key)
        if target != key
    }

    def get_orphan_reason(key):
        reasons = {
            "offsite": not crawler.onsite(key),
            "robots": not crawler.permitted(key),
            "unreached": key in linked_keys,
        }
        return next(filter(reasons.get, reasons), "unlinked")

    missed_keys = successful_pages.keys() - crawler.ad_pages(
        crawler.listings(starts(tables))
    )
    expected = [
        (key, get_orphan_reason(key))
        for key in missed_keys
        if pages.record(successful_pages[key].html) != (None, None, None)
    ]
    assert_same_rows(
        coverage.orphan_ad_pages(spark, str(tables)),
        expected,
        "url_key string, reason string",
    )


def walks(tables):
    def follow_pagination(start_key):
        visited, last_key = {start_key}, start_key
        while next_keys := tables.crawler.next_keys(last_key):
            outcome, key, _ = tables.crawler.lookup(next_keys[0])
            if outcome != "ok" or key in visited:
                return (
                    start_key,
                    len(visited),
                    last_key,
                    "cycle" if outcome == "ok" else outcome,
                )
            visited.add(last_key := key)
        return start_key, len(visited), last_key, "no_next"

    return map(follow_pagination, starts(tables))


def test_pagination_ends(spark, tables):
    schema = (
        "start_key string, listing_pages bigint, last_key string, end_reason string"
    )
    assert_same_rows(
        coverage.pagination_ends(spark, str(tables)), walks(tables), schema
    )


def test_pagination_ends_when_cycles_cross_blocks(spark, odd_tables, tiny_blocks):
    assert_same_rows(
        coverage.pagination_ends(spark, str(odd_tables)), walks(odd_tables)
    )


def test_most_linked_ads(spark, tables):
    listings_by_ad = defaultdict(list)
    for link in set(tables["link_records"]):
        key = urls.canonicalize_url(
            urls.resolve_on_page(link.page_url, link.base_href, link.href)
        )
        if key and urls.canonicalize_url(link.page_url):
            listings_by_ad[key].append(urls.canonicalize_url(link.page_url))
    ranked = sorted(
        (-len(set(listings)), -len(listings), key)
        for key, listings in listings_by_ad.items()
    )[:100]
    expected = [
        (rank, key, -listings, -anchors)
        for rank, (listings, anchors, key) in enumerate(ranked, start=1)
    ]
    schema = "place int, url_key string, listings bigint, anchors bigint"
    assert_same_rows(coverage.most_linked_ads(spark, str(tables)), expected, schema)


def test_page_link_rank(spark, tables):
    nodes = {key: page for key, page in tables.crawler.pages.items() if succeeded(page)}
    out_links = {
        key: {
            target
            for href in pages.hrefs(page.html)
            if (target := tables.crawler.target(key, href)) in nodes
        }
        - {key}
        for key, page in nodes.items()
    }
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(20):
        contributions = dict.fromkeys(
            nodes, sum(scores[key] for key in nodes if not out_links[key]) / len(nodes)
        )
        for key in nodes:
            for target in out_links[key]:
                contributions[target] += scores[key] / len(out_links[key])
        scores = {key: 0.15 / len(nodes) + 0.85 * contributions[key] for key in nodes}
    in_degrees = Counter(target for targets in out_links.values() for target in targets)
    expected = [(key, in_degrees[key], scores[key]) for key in nodes]
    assert_same_rows(
        coverage.page_link_rank(spark, str(tables)),
        expected,
        "url_key string, in_links bigint, score double",
    )


def test_crawl_stats(spark, tables):
    crawler = tables.crawler
    key_pairs_by_group = defaultdict(list)
    requests = [
        ("start", urls.canonicalize_url(row.url))
        for row in tables["start_urls"]
        if row.spider == "main"
    ]
    for listing in crawler.listings(starts(tables)):
        requests += [("next", key) for key in crawler.next_keys(listing)]
        requests += [("ad", key) for key in crawler.ad_keys(listing)]
    for kind, key in requests:
        outcome, final_key, _ = crawler.lookup(key, is_start=kind == "start")
        key_pairs_by_group[kind, outcome].append((key, final_key))
    expected = [
        (
            *group,
            len(key_pairs),
            len(dict(key_pairs).keys() - {None}),
            len(crawler.pages.keys() & dict(key_pairs).values()),
        )
        for group, key_pairs in key_pairs_by_group.items()
    ]
    assert_same_rows(coverage.crawl_stats(spark, str(tables)), expected)


def test_redirect_sinks(spark, tables):
    crawler = tables.crawler
    hosts_by_target = defaultdict(list)
    for key in (key for key, page in crawler.pages.items() if redirects(page)):
        hosts_by_target[crawler.lookup(key, checked=False)[1]].append(urls.host_of(key))
    sinks = [
        key
        for key in hosts_by_target
        if key in crawler.pages and len(hosts_by_target[key]) >= 3
    ]
    expected = [
        (
            key,
            crawler.pages[key].status,
            len(hosts_by_target[key]),
            len(set(hosts_by_target[key])),
        )
        for key in sinks
    ]
    assert expected
    assert_same_rows(coverage.redirect_sinks(spark, str(tables)), expected)
