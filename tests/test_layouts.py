"""Test that a synthetic site redesign is detected and that the learned selectors extract held-out values."""

import random
import tracemalloc
from collections import defaultdict
from itertools import combinations

import pyarrow as pa
import pytest

from adsift.functions.markup import map_pages
from adsift.functions.selectors import Selector, SelectorStep, make_page_scraper
from adsift.plans import extraction, layouts
from tests.brute_force import pages, urls
from tests.brute_force.crawler import ad_fetches
from tests.odd_rows import (
    build_ad_html,
    make_fetch_row,
    build_listing_html,
    timestamp_at_minute,
    record,
)
from tests.support import InputTables, assert_same_rows, collect_rows

PAGE_TEMPLATE = "<html><body><header><h1>Board</h1></header><main id=ad{n}>{content}</main><footer><p>Board</footer>"
OLD = "https://old.ads.example/x-adv{}"
NEW = "https://new.ads.example/x-adv{}"


def values(n):
    return f"Seller {n}", "(Shop)" if n % 2 else "(Private)", f"000-{n:04d}"


def build_redesigned_html(n):
    name, category, number = values(n)
    card = f'<div class="card"><h3 class="who">{name}</h3><em>{category}</em></div>'
    return f'{card}<div id="call"><p>{number}</div>{"<img>" * (n % 5 == 0)}'


@pytest.fixture(scope="module")
def redesign(tmp_path_factory):
    """Build two hosts, one redesigned. Of its 20 ads, three are labeled by records and three by older fetches."""
    pages = [(OLD.format(n), build_ad_html(*values(n)), 9) for n in range(30)] + [
        (NEW.format(n), build_redesigned_html(n), 9) for n in range(20)
    ]
    pages += [(NEW.format(n), build_ad_html(*values(n)), 0) for n in range(3)]
    fetches = [
        make_fetch_row(
            n,
            url,
            PAGE_TEMPLATE.format(n=n, content=content),
            at=timestamp_at_minute(minute),
        )
        for n, (url, content, minute) in enumerate(pages)
    ]
    edge_cases = [
        (build_listing_html(["a"]), 200),
        (None, 200),
        ("no markup", 200),
        (build_redesigned_html(1), 500),
    ]
    return InputTables(tmp_path_factory.mktemp("redesign")).add(
        page_fetches=fetches
        + fetches[:9]
        + [
            make_fetch_row(100 + n, f"https://ads.example/{n}", *page)
            for n, page in enumerate(edge_cases)
        ],
        ad_records=[
            record(n, NEW.format(n), *values(n if n < 6 else 99)) for n in range(3, 7)
        ],
    )


def test_redesigned_pages_cluster_into_one_uncovered_layout(spark, redesign):
    urls_by_layout = {}
    for url_key, *layout in collect_rows(
        layouts.cluster_page_layouts(spark, str(redesign))
    ):
        urls_by_layout.setdefault(tuple(layout), set()).add(url_key)
    assert {layout[1:]: url_keys for layout, url_keys in urls_by_layout.items()} == {
        (30, True): set(map(OLD.format, range(30))),
        (20, False): set(map(NEW.format, range(20))),
        (1, True): {"https://ads.example/0"},
    }


@pytest.mark.parametrize("min_similarity", [0.5, 0.8])
def test_jaccard_similarity_join_returns_each_pair_once(
    spark, like_a_cluster, monkeypatch, min_similarity
):
    monkeypatch.setattr(layouts, "TILE_SETS", 7)
    rng = random.Random(min_similarity)
    templates = [rng.sample(range(60), size) for size in (1, 2, 5, 10, 20, 20)]
    variants = [
        {item for item in rng.choice(templates) if rng.random() < 0.9}
        for _ in range(300)
    ]
    sets = sorted(
        (rng.randrange(4), node, items | {60 + node % 3})
        for node, items in enumerate(variants)
    )
    pairs = [
        (left, right, len(a & b) / len(a | b))
        for (_, left, a), (_, right, b) in combinations(sets, 2)
    ]
    rows = [(weight, node, list(items)) for weight, node, items in sets]
    sets_df = spark.createDataFrame(rows, "weight int, node int, items array<int>")
    expected = [pair for pair in pairs if pair[2] >= min_similarity]
    assert_same_rows(
        layouts.find_similar_heavier_sets(sets_df, min_similarity), expected
    )
    assert any(pair[2] == min_similarity for pair in expected)


def test_learned_selectors_generalize_to_unseen_ads(spark, redesign):
    selectors = layouts.learn_replacement_selectors(spark, str(redesign)).collect()
    assert {
        (row.host, row.field_name, row.selector, row.repaired_pages)
        for row in selectors
    } == {
        ("new.ads.example", "name", "h3.who", 20),
        ("new.ads.example", "category", "em", 20),
        ("new.ads.example", "number", "p", 20),
    }
    redesign.add(
        field_selectors=[
            (row.field_name, None, [step.asDict() for step in row.steps])
            for row in selectors
        ]
    )
    scraped_df = (
        extraction.extract_by_selectors(spark, str(redesign))
        .filter("fetch_id BETWEEN 30 AND 49")
        .drop("match_count")
    )
    assert_same_rows(
        scraped_df,
        [
            (30 + n, *field)
            for n in range(20)
            for field in zip(["name", "category", "number"], values(n))
        ],
    )


def test_replacement_selectors_target_only_redesigned_hosts(
    spark, sample_tables, output
):
    current_ads = [
        (urls.host_of(key), page)
        for key, page in sample_tables.crawler.pages.items()
        if ad_fetches([page])
    ]
    max_fetched_at = max(page.fetched_at for _, page in current_ads)
    recent_bodies = defaultdict(list)
    for host, page in current_ads:
        if (max_fetched_at - page.fetched_at).days < 7:
            recent_bodies[host].append(page.html or "")
    broken_hosts = {
        host
        for host, bodies in recent_bodies.items()
        if not any(any(pages.record(body)) for body in bodies)
    }

    selectors = layouts.learn_replacement_selectors(
        spark, str(sample_tables), str(output)
    ).collect()
    # A single page is not enough to distinguish a redesign from a one-off layout variant.
    assert (
        set()
        < {host for host in broken_hosts if len(recent_bodies[host]) > 1}
        <= {row.host for row in selectors}
        <= broken_hosts
    )
    assert collect_rows(output / "variants")
    for row in selectors:
        scrape = make_page_scraper(
            [Selector(tuple(SelectorStep(*step) for step in row.steps))]
        )
        assert sum(
            bool(scrape(body)[0]) for body in recent_bodies[row.host]
        ) >= 0.7 * len(recent_bodies[row.host])


def test_candidate_search_parses_only_current_pages(spark, new_tables, monkeypatch):
    parse_count = spark.sparkContext.accumulator(0)
    make_reader = layouts._candidates_reader

    def make_counting_reader():
        reader = make_reader()
        return lambda source: parse_count.add(bool(source)) or reader(source)

    monkeypatch.setattr(layouts, "_candidates_reader", make_counting_reader)
    new_tables.add(
        page_fetches=[
            make_fetch_row(
                n,
                NEW.format(n % 4),
                f"{build_redesigned_html(n % 4)}<!--{n}-->",
                at=timestamp_at_minute(n),
            )
            for n in range(40)
        ],
        ad_records=[record(n, NEW.format(n), *values(n)) for n in range(4)],
    )
    selectors_df = layouts.learn_replacement_selectors(spark, str(new_tables))
    assert_same_rows(
        selectors_df.select("field_name", "repaired_pages"),
        [("name", 4), ("category", 4), ("number", 4)],
    )
    assert parse_count.value == 4


def test_map_pages_peak_memory_does_not_scale_with_batch_size():
    def measure_peak_bytes(batch_size):
        bodies = pa.array([f"<p>{n:0100000d}" for n in range(batch_size)])
        tracemalloc.start()
        assert map_pages(bodies, lambda: len) == [100_003] * batch_size
        _, peak = tracemalloc.get_traced_memory()
        tracemalloc.stop()
        return peak

    assert measure_peak_bytes(400) < 1.2 * measure_peak_bytes(40)
