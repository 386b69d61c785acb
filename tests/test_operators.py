"""Operator unit tests, mostly with broadcast joins disabled and multiple partitions to simulate a cluster."""

import random
import re
from collections import Counter, defaultdict
from itertools import groupby

import pytest
from pyspark.sql.functions import spark_partition_id

from adsift.operators import graphs, versions
from adsift.operators.chains import compute_chain_depths, find_chain_ends
from adsift.operators.graphs import (
    connected_components,
    page_rank,
    compute_shortest_depths,
)
from adsift.operators.joins import anti_join_keys, semi_join_keys, lookup_join
from adsift.operators.numbering import with_index_in_group, with_row_index
from adsift.operators.policy import AllowedDomains
from adsift.operators.versions import as_of_join, group_consecutive_states
from adsift.plans.layouts import cluster_sets
from adsift.plans.monitoring import compute_peak_overlap
from adsift.sources.storage import Folder, materialize, materialize_bucketed, release
from tests.brute_force.crawler import bfs_distances
from tests.odd_rows import timestamp_at_minute
from tests.support import assert_same_rows, get_physical_plan, collect_rows


@pytest.fixture
def table(spark):
    return lambda rows, schema: materialize(spark.createDataFrame(list(rows), schema))


@pytest.fixture(params=["like_a_cluster", "tiny_blocks"])
def scattered(request):
    request.getfixturevalue(request.param)


def generate_chain_graph():
    """Build a long chain with merging branches, a cycle with a tail, and a self-loop, using random node IDs."""
    node_ids = random.Random(1).sample(range(1000), 200)
    successors = {n: n + 1 for n in [*range(60), *range(100, 111)]} | {
        70: 30,
        71: 70,
        72: 30,
        111: 105,
        120: 120,
    }
    return {
        node_ids[node]: node_ids[successor] for node, successor in successors.items()
    }, node_ids


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(table, like_a_cluster, how):
    df = table(
        [(["hot", None, "absent", str(n % 40)][n % 4], n) for n in range(400)],
        "key string, n int",
    )
    lookup_df = table(
        [("hot", 0), (None, 1), *((str(n), n) for n in range(20))],
        "key string, value int",
    )
    assert_same_rows(
        lookup_join(df, lookup_df, "key", how), df.join(lookup_df, "key", how)
    )


def test_hot_key_is_salted_unless_lookup_is_broadcast(spark, table, request):
    skewed_df = table([(max(n - 900, 0), n) for n in range(1000)], "key int, n int")
    lookup_df = table([(0,), (1,)], "key int")
    assert "BroadcastHashJoin" in get_physical_plan(
        lookup_join(skewed_df, lookup_df, "key")
    )
    request.getfixturevalue("like_a_cluster")
    rows_per_task = Counter(
        collect_rows(
            lookup_join(skewed_df, lookup_df, "key").select(spark_partition_id())
        )
    )
    assert max(rows_per_task.values()) < 600


def get_max_partition_size(df):
    return max(count for _, count in df.groupBy(spark_partition_id()).count().collect())


def test_duplicate_rows_are_spread_across_partitions(spark, table, like_a_cluster):
    df = spark.range(100_000, numPartitions=8).selectExpr("id DIV 100000 AS key")
    assert (
        get_max_partition_size(
            lookup_join(df, table([(0,), (1,)], "key bigint"), "key")
        )
        <= 50_000
    )


def test_connected_components_avoids_skew_on_star_graph(
    spark, like_a_cluster, monkeypatch
):
    max_partition_sizes = []

    def lookup_join_spy(*args):
        joined_df = lookup_join(*args)
        max_partition_sizes.append(
            0 if joined_df.isEmpty() else get_max_partition_size(joined_df)
        )
        return joined_df

    monkeypatch.setattr(graphs, "lookup_join", lookup_join_spy)
    star_edges_df = materialize(
        spark.range(1, 100_001).selectExpr("id AS source", "0L AS target")
    )
    assert (
        connected_components(star_edges_df).filter("component = 0").count() == 100_000
    )
    assert 0 < max(max_partition_sizes) <= 50_000


def test_wide_rows_are_prefiltered_by_key_before_shuffle(spark, table, request):
    wide_df = table(
        [(n % 500 or None, f"body {n}") for n in range(1000)], "id bigint, body string"
    )
    keys_df = table([(n,) for n in [None, *range(0, 700, 7)]], "id bigint")
    for _ in range(2):
        assert_same_rows(
            semi_join_keys(wide_df, keys_df), wide_df.join(keys_df, "id", "left_semi")
        )
        assert_same_rows(
            anti_join_keys(wide_df, keys_df), wide_df.join(keys_df, "id", "left_anti")
        )
        request.getfixturevalue("like_a_cluster")
    assert re.search(
        r"(?s)SortMergeJoin.*Exchange hash.*BroadcastHashJoin.*body",
        get_physical_plan(semi_join_keys(wide_df, keys_df)),
    )


def test_bucketed_table_joins_without_shuffle_and_can_be_released(
    spark, like_a_cluster
):
    bucketed_df = materialize_bucketed(spark.range(100), "id")
    assert (
        get_physical_plan(
            bucketed_df.join(spark.range(5).selectExpr("id * 2 AS id"), "id")
        ).count("Exchange")
        == 1
    )
    folder = Folder(spark.sparkContext, bucketed_df.inputFiles()[0]).parent
    assert bucketed_df.count() == 100 and folder.exists()
    release(bucketed_df)
    assert not folder.exists()


def test_chain_ends(table, scattered):
    successors, _ = generate_chain_graph()
    links_df = table(
        [(n, next_node, 1, n, next_node) for n, next_node in successors.items()],
        "node int, next int, steps long, least int, last int",
    )
    for node, next_node, steps, min_node, last_node in (
        rows := collect_rows(find_chain_ends(links_df))
    ):
        path = list(
            bfs_distances([node], lambda n: [successors[n]] if n in successors else [])
        )
        if path[-1] in successors:
            assert next_node in path[
                path.index(successors[path[-1]]) :
            ] and min_node == min(path)
        else:
            assert (next_node, steps, min_node, last_node) == (
                None,
                len(path) - 1,
                min(path[:-1]),
                path[-1],
            )
    assert len(rows) == len(successors)


def test_chain_depths(table, scattered):
    successors, node_ids = generate_chain_graph()
    starts = {
        "a": [node_ids[0], node_ids[71], node_ids[100], node_ids[199]],
        "b": [node_ids[2], node_ids[109], node_ids[120]],
    }
    expected = [
        (group, *node_depth)
        for group, nodes in starts.items()
        for node_depth in bfs_distances(
            nodes, lambda n: [successors[n]] if n in successors else []
        ).items()
    ]
    starts_df = table(
        [(group, node, 0) for group, nodes in starts.items() for node in nodes],
        "g string, node int, depth int",
    )
    assert_same_rows(
        compute_chain_depths(
            starts_df, table(successors.items(), "node int, next int"), groups=["g"]
        ),
        expected,
    )


def test_shortest_depths_updates_depth_when_shorter_path_is_found(table, tiny_blocks):
    chain_edges = [(n, n + 1) for n in range(300)]
    branch_edges = [
        (1000 + n, target) for n in range(10) for target in (1001 + n, 2000)
    ]
    edges = [
        *chain_edges,
        (0, 1000),
        *branch_edges,
        (1010, 200),
        (300, 0),
        (5, 5),
        (3000, 1),
    ]
    expected = bfs_distances(
        [0], lambda node: [target for source, target in edges if source == node]
    )
    assert_same_rows(
        compute_shortest_depths(
            table([(0,)], "node int"), table(edges, "source int, target int")
        ),
        expected.items(),
    )


def test_shortest_depths_traverses_long_bidirectional_chain(table):
    edges_df = table(
        [edge for n in range(2000) for edge in ((n, n + 1), (n + 1, n))],
        "source int, target int",
    )
    assert_same_rows(
        compute_shortest_depths(table([(500,)], "node int"), edges_df),
        [(n, abs(n - 500)) for n in range(2001)],
    )


def test_connected_components(table, tiny_blocks):
    edges = [
        *generate_chain_graph()[0].items(),
        *((5000, leaf) for leaf in range(4000, 4020)),
    ]
    neighbours = defaultdict(list)
    for source, target in edges:
        neighbours[source].append(target)
        neighbours[target].append(source)
    expected = [
        (node, min_node)
        for node in neighbours
        if (min_node := min(bfs_distances([node], neighbours.get))) != node
    ]
    assert_same_rows(
        connected_components(table(edges, "source int, target int")), expected
    )


def test_page_rank_with_links_too_large_to_broadcast(table, like_a_cluster):
    scores_df = page_rank(
        table([(0,), (1,)], "id long"),
        table([(0, 1)], "source long, target long"),
        2,
        damping=0.5,
    )
    assert_same_rows(scores_df, [(0, 13 / 32), (1, 19 / 32)])


@pytest.mark.parametrize("forward", [False, True])
def test_as_of_join(table, like_a_cluster, forward):
    rng = random.Random(2)
    events = [
        (rng.choice("aab!"), timestamp_at_minute(rng.randrange(40) / 4), n)
        for n in range(200)
    ]
    versions = [
        (rng.choice("aaab?"), timestamp_at_minute(rng.randrange(4, 36) / 4), n)
        for n in range(25)
    ]

    def find_expected_version(key, event_time):
        candidates = [
            version[1:]
            for version in versions
            if version[0] == key
            and (version[1] >= event_time if forward else version[1] <= event_time)
        ]
        return (min if forward else max)(candidates, default=None)

    joined_df = as_of_join(
        table(events, "k string, at timestamp, n int"),
        table(versions, "k string, at timestamp, v int"),
        "k",
        "at",
        forward,
    )
    assert_same_rows(
        joined_df, [(*event, find_expected_version(*event[:2])) for event in events]
    )


@pytest.mark.parametrize("block_rows", [1, 7, 4096])
def test_consecutive_states_are_grouped_across_blocks(
    table, like_a_cluster, monkeypatch, block_rows
):
    monkeypatch.setattr(versions, "_BLOCK_ROWS", block_rows)
    rng = random.Random(5)
    states = [
        state
        for state in rng.choices(["x", "y", None], k=80)
        for _ in range(rng.choice([1, 1, 2, 5, 40]))
    ]
    rows = [
        (rng.choice(["a", "a", "a", "b", None]), state, n)
        for n, state in enumerate(states)
    ] + [("c", "x", 0)]
    expected = []
    for key in ("a", "b", "c", None):
        runs = [
            list(run)
            for _, run in groupby(
                (row for row in rows if row[0] == key), lambda row: row[1]
            )
        ]
        expected += [
            (*run[0][:2], run[0][2:], run[-1][2:], len(run), run is runs[-1])
            for run in runs
        ]
    unordered_df = table(rng.sample(rows, len(rows)), "k string, state string, n int")
    assert_same_rows(
        group_consecutive_states(unordered_df, "k", ["n"], "state"), expected
    )


def test_numbering_across_partitions(table, like_a_cluster):
    sorted_rows = sorted((min(n % 7, 2), n) for n in range(500))
    df = table(random.Random(3).sample(sorted_rows, 500), "g int, n int")
    assert_same_rows(
        with_row_index(df, ["g", "n"]),
        [(*row, index) for index, row in enumerate(sorted_rows)],
    )
    expected_in_group = [
        (*row, index - sorted_rows.index((row[0], row[0])))
        for index, row in enumerate(sorted_rows)
    ]
    assert_same_rows(with_index_in_group(df, "g", ["n"], "turn"), expected_in_group)


@pytest.mark.parametrize("further_domains", [0, 500])
def test_short_and_long_domain_allowlists_give_same_results(table, further_domains):
    domains = [
        "Ads.example",
        "ads.example",
        "test",
        "",
        *(f"d{n}.example" for n in range(further_domains)),
    ]
    expected = {
        **dict.fromkeys(
            ["https://ads.example/", "http://u@a_b.ads.example:1/", "https://x.test/"],
            True,
        ),
        **dict.fromkeys(
            [
                "https://notads.example/",
                "https://ads.example@x/",
                "https://ads.example./",
                None,
            ],
            False,
        ),
    }
    keys_df = table([(key,) for key in expected], "url_key string")
    assert_same_rows(
        AllowedDomains(table(zip(domains), "domain_name string")).mark(keys_df),
        expected.items(),
    )


def test_low_weight_set_does_not_merge_two_clusters(table):
    weighted_sets = {
        "a": (range(20), 50),
        "a2": (range(19), 9),
        "between": (range(2, 21), 1),
        "b": (range(4, 23), 40),
        "far": (range(50, 60), 1),
    }
    sets_df = table(
        [
            (node, list(items), weight)
            for node, (items, weight) in weighted_sets.items()
        ],
        "node string, items array<int>, weight int",
    )
    assert_same_rows(
        cluster_sets(sets_df, 0.8),
        {"a": "a", "a2": "a", "between": "a", "b": "b", "far": "far"}.items(),
    )


def test_peak_overlap_of_intervals_that_span_minutes(table, like_a_cluster):
    rng = random.Random(4)
    starts = [(rng.choice(["a", "a", None]), rng.randrange(60) / 4) for _ in range(90)]
    intervals = [
        (
            key,
            timestamp_at_minute(start),
            timestamp_at_minute(start + rng.randrange(1, 20) / 4),
        )
        for key, start in starts
    ]

    def compute_expected_peak(key):
        key_intervals = [interval[1:] for interval in intervals if interval[0] == key]
        overlap_counts = {
            ts: sum(start <= ts < end for start, end in key_intervals)
            for ts, _ in sorted(key_intervals)
        }
        return (
            key,
            max(overlap_counts.values()),
            max(overlap_counts, key=overlap_counts.get),
        )

    result_df = compute_peak_overlap(
        table(intervals, "k string, start timestamp, end timestamp"),
        "k",
        "start",
        "end",
    )
    assert_same_rows(
        result_df, [compute_expected_peak("a"), compute_expected_peak(None)]
    )
