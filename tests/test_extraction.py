"""Test the extraction jobs against a reference built on the standard library's HTML parser."""

from collections import defaultdict

import pytest

from adsift.plans import extraction
from tests.brute_force import pages, phones, urls
from tests.brute_force.crawler import succeeded
from tests.odd_rows import SITE, make_fetch_row
from tests.support import assert_same_rows


def get_successful_fetches(tables):
    return set(filter(succeeded, tables["page_fetches"]))


def get_successful_pages(tables):
    return {
        url_key: page
        for url_key, page in tables.crawler.pages.items()
        if succeeded(page)
    }


def test_extract_record(spark, tables):
    expected = [
        (f.fetch_id, f.url.partition("#")[0], *pages.record(f.html))
        for f in get_successful_fetches(tables)
    ]
    schema = "fetch_id bigint, link string, name string, category string, number string"
    assert_same_rows(extraction.extract_record(spark, str(tables)), expected, schema)


@pytest.mark.parametrize(
    "place, field", list(enumerate(["name", "category", "number"]))
)
def test_extract_single_field(spark, odd_tables, place, field):
    expected = [
        (f.fetch_id, pages.record(f.html)[place])
        for f in get_successful_fetches(odd_tables)
    ]
    result_df = getattr(extraction, f"extract_{field}")(spark, str(odd_tables))
    assert_same_rows(result_df, expected, f"fetch_id bigint, {field} string")


def test_extract_links(spark, tables):
    expected = [
        (f.fetch_id, *link)
        for f in get_successful_fetches(tables)
        for link in enumerate(pages.ad_hrefs(f.html))
    ]
    assert_same_rows(
        extraction.extract_links(spark, str(tables)),
        expected,
        "fetch_id bigint, link_no int, href string",
    )


def test_extract_next_page(spark, tables):
    expected = [
        (
            f.fetch_id,
            href,
            urls.canonicalize_url(
                urls.resolve_on_page(f.url, pages.base_href(f.html), href)
            ),
        )
        for f in get_successful_fetches(tables)
        if (href := pages.next_href(f.html))
    ]
    schema = "fetch_id bigint, next_href string, next_key string"
    assert_same_rows(extraction.extract_next_page(spark, str(tables)), expected, schema)


def test_filter_has_next(spark, tables):
    next_links = [
        (url_key, page.fetch_id, pages.next_href(page.html))
        for url_key, page in get_successful_pages(tables).items()
    ]
    assert_same_rows(
        extraction.filter_has_next(spark, str(tables)),
        [row for row in next_links if row[2]],
    )


def test_extract_all_numbers(spark, tables):
    first_nodes = {}
    for url_key, page in get_successful_pages(tables).items():
        for node_no, number in enumerate(pages.numbers(page.html)):
            for phone_key in phones.keys(number):
                first_nodes.setdefault((url_key, phone_key), node_no)
    expected = [(*key, node_no) for key, node_no in first_nodes.items() if node_no]
    schema = "url_key string, phone_key string, node_no int"
    assert_same_rows(
        extraction.extract_all_numbers(spark, str(tables)), expected, schema
    )


def matches_steps(node, steps):
    *ancestor_steps, step = steps
    attr_value = step["attr_name"] and node.attrs.get(step["attr_name"].lower())
    return (
        node.tag is not None
        and (step["tag"] or node.tag).lower() == node.tag
        and (step["class_token"] is None or node.has_class(step["class_token"]))
        and (
            step["attr_name"] is None
            or attr_value is not None
            and step["attr_value"] in (None, attr_value)
        )
        and (
            not ancestor_steps
            or any(
                matches_steps(ancestor, ancestor_steps) for ancestor in node.ancestors()
            )
        )
    )


def test_extract_by_selectors(spark, tables):
    expected = []
    rules = [rule for rule in tables["field_selectors"] if rule.steps]
    for fetch in get_successful_fetches(tables):
        for rule in rules:
            matched_nodes = [
                node
                for node in pages.tree(fetch.html).walk()
                if matches_steps(node, rule.steps)
            ]
            if attr_name := rule.take_attr and rule.take_attr.lower():
                values = [
                    node.attrs[attr_name]
                    for node in matched_nodes
                    if attr_name in node.attrs
                ]
            else:
                values = pages.tree(fetch.html).texts_under(matched_nodes.__contains__)
            expected += [
                (fetch.fetch_id, rule.field_name, first_match, len(values))
                for first_match in values[:1]
            ]
    schema = "fetch_id bigint, field_name string, first_match string, match_count int"
    assert_same_rows(
        extraction.extract_by_selectors(spark, str(tables)), expected, schema
    )


def test_extract_by_selectors_handles_large_rule_sets(spark, new_tables):
    steps = [{"tag": "p", "class_token": f"c{n}"} for n in range(10_001)]
    new_tables.add(
        field_selectors=[(f"field {n}", None, [step]) for n, step in enumerate(steps)],
        page_fetches=[
            make_fetch_row(
                1, SITE, "<p class=c0>first<p class=c5000>middle<p class=c10000>last"
            )
        ],
    )
    assert_same_rows(
        extraction.extract_by_selectors(spark, str(new_tables)),
        [
            (1, "field 0", "first", 1),
            (1, "field 5000", "middle", 1),
            (1, "field 10000", "last", 1),
        ],
    )


def test_scrape_article_pages(spark, tables):
    def scrape_page(page):
        root = pages.tree(page.html)
        headlines = [
            heading
            for article in root.find("article")
            for heading in article.find("h1")
        ]
        field_nodes = (
            headlines,
            [div for div in root.find("div") if div.has_class("ad")],
            root.find("footer"),
        )
        return (
            page.page_id,
            page.url and page.url.partition("#")[0],
            *(nodes[0].all_text() if nodes else None for nodes in field_nodes),
        )

    schema = (
        "page_id bigint, link string, headline string, advert string, footer string"
    )
    assert_same_rows(
        extraction.scrape_article_pages(spark, str(tables)),
        map(scrape_page, tables["pages"]),
        schema,
    )


def test_harvest_navigation_links(spark, tables):
    page_ids_by_url = defaultdict(list)
    for page in tables["pages"]:
        for href in pages.hrefs(
            page.html,
            lambda anchor: any(node.tag == "nav" for node in anchor.ancestors()),
        ):
            url_key = page.url is not None and urls.canonicalize_url(
                urls.resolve_on_page(page.url, pages.base_href(page.html), href)
            )
            if url_key and f".{urls.host_of(url_key)}".endswith(".example.org"):
                page_ids_by_url[url_key].append(page.page_id)
    expected = [
        (url_key, len(page_ids), len(set(page_ids)))
        for url_key, page_ids in page_ids_by_url.items()
    ]
    schema = "url_key string, anchors bigint, source_pages bigint"
    assert_same_rows(
        extraction.harvest_navigation_links(spark, str(tables)), expected, schema
    )
