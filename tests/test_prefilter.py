"""Test that the prefilter applied before the Python UDF never drops a matching page."""

import random
import string
from html.entities import html5

from pyspark.sql.functions import size

from adsift.functions.selectors import (
    Selector,
    SelectorStep,
    may_match,
    make_page_scraper,
    select_values,
)
from adsift.plans.crawls import crawl_links
from adsift.profiles import AD_BOARD
from tests.brute_force.crawler import succeeded
from tests.odd_rows import build_ad_html, build_listing_html
from tests.support import assert_same_rows, collect_rows

WORD_CHARACTERS = string.ascii_letters + string.digits + "_"
SELECTORS = {
    **AD_BOARD.fields,
    "links": AD_BOARD.ad_links,
    "next": AD_BOARD.next_link,
    "no_words": Selector((SelectorStep("nav"), SelectorStep("b"))),
    "accented": Selector((SelectorStep(class_token="prix-été"),)),
}


def make_html_df(spark, pages):
    return spark.createDataFrame([(page,) for page in pages], "html string")


def test_prefilter_detects_all_escaped_word_characters(spark):
    entity_formats = ["&#{:d};", "&#000{:d}", "&#x{:x};", "&#X00{:X} "]
    numeric_entities = [
        fmt.format(ord(character))
        for character in WORD_CHARACTERS
        for fmt in entity_formats
    ]
    named_entities = [
        f"&{name}" for name, text in html5.items() if set(text) & set(WORD_CHARACTERS)
    ]
    non_matching = [
        "&#39;",
        "&#187;",
        "&#x27;",
        "&#xbb;",
        "&#1048;",
        "&#x418;",
        "&amp;",
        "&raquo;",
        "title_synopsis",
    ]
    filtered_df = make_html_df(
        spark, numeric_entities + named_entities + non_matching
    ).filter(may_match("html", [AD_BOARD.ad_links]))
    assert_same_rows(
        filtered_df, [(page,) for page in numeric_entities + named_entities]
    )


def test_prefilter_does_not_change_extracted_values(spark):
    rng = random.Random(5)
    base_pages = [
        build_listing_html(["a"]),
        build_listing_html([], "b"),
        build_ad_html("N", "(C)", "01"),
        "<NAV><B>x</B>",
        "<p>nothing",
    ]
    base_pages.append('<i class="prix-&eacute;t&eacute;">9</i>')

    def mutate_random_char(html):
        pos = rng.randrange(len(html))
        return (
            html[:pos]
            + rng.choice([f"&#{ord(html[pos])};", html[pos].upper(), ""])
            + html[pos + 1 :]
        )

    pages = base_pages + [mutate_random_char(html) for html in base_pages * 150]
    for name, selector in SELECTORS.items():
        result_df = make_html_df(spark, pages).select(
            "html", select_values("html", {name: selector})[name]
        )
        expected = [(page, make_page_scraper([selector])(page)[0]) for page in pages]
        assert_same_rows(result_df, expected)
        assert sum(bool(values) for _, values in expected) > 20


def test_pages_without_selector_keywords_skip_python_parsing(spark, parsed_bodies):
    pages_df = make_html_df(
        spark,
        [
            build_listing_html(["a"]),
            build_ad_html("N", "(C)", "01") + "<base href=/x>&#187;",
            None,
        ],
    )
    selectors = {
        "links": AD_BOARD.ad_links,
        "base": Selector((SelectorStep("base"),), attribute="href"),
    }
    link_counts = collect_rows(
        pages_df.select(
            size(select_values("html", selectors, auxiliary=["base"]).links)
        )
    )
    assert (link_counts, parsed_bodies.value) == ([(1,), (0,), (0,)], 1)


def test_crawl_links_parses_only_pages_with_listing_markup(
    spark, sample_tables, parsed_bodies
):
    crawl_links(spark, str(sample_tables))
    current_fetches = set(sample_tables.crawler.pages.values())
    bodies = [
        fetch.html or ""
        for fetch in sample_tables["page_fetches"]
        if fetch in current_fetches and succeeded(fetch)
    ]
    listing_bodies = [
        body for body in bodies if "title_synopsis_adv" in body or "pageoff" in body
    ]
    assert 0 < parsed_bodies.value <= len(listing_bodies) < 0.7 * len(bodies)
