"""Iterative graph algorithms on ``(source, target)`` edges. Each pass is materialized to shared storage."""

from functools import reduce
from itertools import batched, count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    isnotnull,
    lit,
    size,
)

from adsift.functions.expressions import ColumnOrName
from adsift.operators import blocks
from adsift.operators.chains import (
    compute_chain_depths,
    find_tree_roots,
    traverse_within_blocks,
)
from adsift.operators.joins import NO_HOT_KEYS, semi_join_keys, lookup_join
from adsift.operators.sizing import fits_broadcast
from adsift.sources.storage import (
    AppendOnlyTable,
    materialize,
    materialize_bucketed,
    release,
)

# Number of breadth-first search iterations per multi-hop shortcut step.
_ITERATIONS_PER_SHORTCUT = 8

# Number of PageRank iterations planned as a single query before the results are materialized.
_ROUNDS_PER_TABLE = 5


def compute_shortest_depths(
    starts: DataFrame, edges: DataFrame, locality: ColumnOrName = "node"
) -> DataFrame:
    """Return every ``node`` reachable from the distinct start nodes, with its shortest path length as ``depth``.

    Each iteration expands the frontier (the nodes whose depth just improved) and shuffles and writes only those
    rows. A long path would cost one iteration per edge, so the search periodically advances multiple hops: by
    pointer jumping along non-branching paths, and by local traversal of all edges within a ``locality``. If such
    a shortcut overestimates a depth, later iterations correct it.
    """
    starts = materialize(starts.select("node", lit(0).cast("bigint").alias("depth")))
    edges = edges.filter(col("source") != col("target")).select("source", "target")
    edges = materialize(
        lookup_join(
            edges, starts.toDF("target", "depth"), "target", "left_anti"
        ).distinct()
    )
    frontier = starts
    visited = AppendOnlyTable(starts)
    for iteration in count(1):
        sources = frontier.toDF("source", "depth")
        frontier_edges = semi_join_keys(edges, sources.select("source")).join(
            sources, "source"
        )
        candidates = frontier_edges.select(
            col("target").alias("node"), (col("depth") + 1).alias("depth")
        )
        if iteration % _ITERATIONS_PER_SHORTCUT == 0:
            chain_depths = compute_chain_depths(
                candidates, _get_single_successor_edges(edges), locality
            )
            candidates = traverse_within_blocks(
                chain_depths, edges.toDF("node", "next"), locality
            ).drop("next")
        candidates = materialize(_min_depth_per_node(candidates))
        known_depths = semi_join_keys(visited.rows, candidates.select("node")).toDF(
            "known", "before"
        )
        is_not_shorter = (col("node") == col("known")) & (col("depth") >= col("before"))
        frontier, prev_frontier = (
            materialize(candidates.join(known_depths, is_not_shorter, "left_anti")),
            frontier,
        )
        release(candidates, prev_frontier)
        if frontier.isEmpty():
            return _min_depth_per_node(visited.rows)
        visited.append(frontier)


def _min_depth_per_node(depths: DataFrame) -> DataFrame:
    return depths.groupBy("node").agg(F.min("depth").alias("depth"))


def _get_single_successor_edges(edges: DataFrame) -> DataFrame:
    out_degrees = edges.groupBy(col("source").alias("node")).agg(
        F.min("target").alias("next"), F.count("*").alias("n")
    )
    return materialize(out_degrees.filter(col("n") == 1).drop("n"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the minimum node of its ``component``. The minimum nodes themselves are omitted.

    In each phase, nodes attach to their minimum neighbour, pointer jumping finds the roots of the resulting
    trees, and each tree is contracted to one node. Two phases at least halve the node count, regardless of the
    graph's diameter. Once the remaining edges fit into one block, a single task processes them.
    """
    labels = edges.select("source", "target").toDF("node", "component").limit(0)
    stale_tables = []
    while True:
        edges = edges.filter(col("source") != col("target")).select("source", "target")
        star_edges = materialize(
            blocks.map_blocks(edges, "target", _contract_to_star_edges)
        )
        release(*stale_tables)
        edge_count = star_edges.count()
        is_last_phase = not edge_count or (
            edge_count < blocks.BLOCK_ROWS and fits_broadcast(star_edges)
        )
        if is_last_phase:
            roots = materialize(
                blocks.map_single_block(star_edges, _contract_to_star_edges)
            )
        else:
            roots = find_tree_roots(
                star_edges.groupBy(col("source").alias("node")).agg(
                    F.min("target").alias("next")
                )
            )
        roots = roots.toDF("node", "component")
        merged_labels = (
            materialize(
                _relabel_with_roots(labels, "component", roots).unionByName(roots)
            )
            if stale_tables
            else roots
        )
        if is_last_phase:
            release(star_edges, labels)
            return merged_labels
        labels, stale_tables = merged_labels, [star_edges, labels]
        # Relabelling the sources makes all edges of a star identical, so deduplicate before the second lookup.
        edges = _relabel_with_roots(
            _relabel_with_roots(star_edges, "source", roots).distinct(), "target", roots
        )


def _relabel_with_roots(df: DataFrame, name: str, roots: DataFrame) -> DataFrame:
    joined = lookup_join(df, roots.toDF(name, "_root"), name)
    return joined.withColumn(name, coalesce("_root", name)).select(df.columns)


def _contract_to_star_edges(edges: pa.Table) -> pa.Table:
    """Use union-find to replace the edges with one edge from each non-root node to its component's minimum node."""
    parents = {}
    for edge in zip(*edges.to_pydict().values()):
        min_root, max_root = sorted(_root(parents, node) for node in edge)
        if min_root != max_root:
            parents[max_root] = min_root
    nodes = list(parents)
    return pa.table(
        [nodes, [_root(parents, node) for node in nodes]], schema=edges.schema
    )


def _root(parents: dict, node: object) -> object:
    while node in parents:
        grandparent = parents.get(parents[node], parents[node])
        parents[node], node = grandparent, grandparent
    return node


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Add the PageRank ``score`` to ``nodes``. ``edges`` must be distinct and reference nodes by ``id``.

    Scores are initialized uniformly. Dangling nodes (no outgoing edges) distribute their score across all nodes.

    Each iteration propagates scores along the edges, then redistributes the missing mass evenly so they sum to 1.
    Both steps are linear, so a score is a weighted sum of *flows*: the mass that reaches the node in 0, 1, 2, ...
    steps if every node starts with 1. Flows need no global aggregation between iterations, and the weights are
    derived from their totals at the end.
    """
    node_count = nodes.count()
    if not node_count:
        return nodes.withColumn("score", lit(0.0))
    out_links = edges.groupBy(col("source").alias("id")).agg(
        collect_list("target").alias("targets")
    )
    if not fits_broadcast(out_links := materialize(out_links)):
        out_links = materialize_bucketed(out_links, "id")

    flow = nodes.select("id", lit(1.0).alias("flow"), lit(0).alias("steps"))
    flows = [flow]
    for batch in batched(range(1, iterations + 1), _ROUNDS_PER_TABLE):
        batch_flows = [
            flow := _propagate_rank(flow, out_links, damping).withColumn(
                "steps", lit(steps)
            )
            for steps in batch
        ]
        flows.append(materialize(reduce(DataFrame.union, batch_flows)))
        flow = flows[-1].filter(col("steps") == batch[-1])
    flows = reduce(DataFrame.union, flows)

    totals = dict(flows.groupBy("steps").sum("flow").collect())
    weights = []
    for _ in range(iterations + 1):
        propagated_mass = sum(
            weight * totals.get(steps, 0)
            for steps, weight in enumerate(weights, start=1)
        )
        weights.insert(0, (1 - propagated_mass) / node_count)
    score = F.sum(lit(weights)[col("steps")] * col("flow"))
    return nodes.join(flows.groupBy("id").agg(score.alias("score")), "id").select(
        *nodes.columns, "score"
    )


def _propagate_rank(flow: DataFrame, out_links: DataFrame, damping: float) -> DataFrame:
    sources = lookup_join(flow, out_links, "id", "inner", NO_HOT_KEYS)
    contributions = sources.select(
        "targets", (damping * col("flow") / size("targets")).alias("share")
    )
    # Filter nulls explicitly. Otherwise the next iteration's join would infer this filter and prevent shuffle reuse.
    contributions = contributions.select(
        explode("targets").alias("id"), "share"
    ).filter(isnotnull("id"))
    return contributions.groupBy("id").agg(F.sum("share").alias("flow"))
