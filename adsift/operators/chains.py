"""Traversal of chains in which every node has at most one successor, such as pagination and redirects.

A links table has one row per ``node``, with its successor in ``next``. Following one link at a time would
take one Spark job per page, so the traversal runs in two stages instead:

1. Links are partitioned by a ``locality`` key, such as their site, and each task traverses its links locally.
   Spark sizes these partitions and splits a large site across several. Most chains are resolved at this stage.
2. Chains that cross partitions are resolved by pointer jumping. Each iteration self-joins the table, multiplying
   the distance a link spans. Any chain, with or without a cycle, takes O(log length) iterations.
"""

import heapq
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_min,
    coalesce,
    col,
    concat,
    element_at,
    isnotnull,
    isnull,
    least,
    lit,
    posexplode,
    struct,
)

from adsift.functions.expressions import ColumnOrName
from adsift.operators.blocks import map_blocks
from adsift.operators.joins import lookup_join
from adsift.operators.sizing import fits_broadcast
from adsift.sources.storage import materialize, release

# Links followed per iteration. Broadcast joins need no shuffle, so fewer iterations with more hops are cheaper.
_SHUFFLED_HOPS, _BROADCAST_HOPS = 2, 6

# A cross-site pagination link interrupts a traversal only once, so resume locally before using pointer jumping.
_BLOCK_PASSES = 3

# Exceeds the row count of any links table, so a chain of this length must contain a cycle.
_INFINITE_STEPS = 2**40


def find_chain_ends(
    links: DataFrame, locality: ColumnOrName = "node", max_steps: int = _INFINITE_STEPS
) -> DataFrame:
    """Follow each node's chain to its last link, whose ``next`` is null or has no matching row.

    The result has the same columns as ``links``. ``steps``, which is 1 for a link with a successor, is summed
    along the chain, and the optional ``least`` column holds the chain's minimum. All other columns come from
    the last link. ``next`` is null if the chain terminates. Otherwise it is a node on the chain's cycle,
    or a node at least ``max_steps`` ahead.
    """
    is_unresolved = isnotnull("next") & (col("steps") < max_steps)
    links = materialize(
        map_blocks(links, locality, lambda block: _find_ends_in_block(block, max_steps))
    )
    span, prev_unresolved_count = 1, None
    while not _has_converged(
        unresolved_count := links.filter(is_unresolved).count(),
        prev_unresolved_count,
        span,
    ):
        paths, hops = _follow_links(links.filter(is_unresolved), links)
        updated_links = paths.select(
            [_aggregate_path_field(name).alias(name) for name in links.columns]
        )
        links, prev_links = (
            materialize(updated_links.unionByName(links.filter(~is_unresolved))),
            links,
        )
        release(prev_links)
        span = span * hops
        prev_unresolved_count = unresolved_count
    return links


def find_tree_roots(parents: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``root``, given acyclic links in which ``next`` is the node's parent."""
    links = parents.select(
        "node", "next", lit(1).cast("bigint").alias("steps"), col("next").alias("root")
    )
    return find_chain_ends(links).select("node", "root")


def compute_chain_depths(
    starts: DataFrame,
    links: DataFrame,
    locality: ColumnOrName = "node",
    groups: Sequence[str] = (),
) -> DataFrame:
    """Return every ``node`` reachable from each group's start nodes, with its minimum ``depth``.

    The depth is the start node's depth plus the number of links followed. Chains that merge are traversed once,
    not once per start node. ``links`` is read several times.
    """
    links = links.select("node", "next").filter(isnotnull("next"))
    starts = starts.select(*groups, "node", col("depth").cast("bigint"))
    partial_depths = []
    for _ in range(_BLOCK_PASSES):
        visited = traverse_within_blocks(starts, links, locality)
        # A traversal is interrupted at a node that has a link in the full table but not in its block.
        is_interrupted = (isnull("next") & isnotnull("known_next")).alias("interrupted")
        visited = visited.join(links.toDF("node", "known_next"), "node", "left")
        visited = materialize(visited.select(*starts.columns, is_interrupted))
        partial_depths.append(visited.drop("interrupted"))
        starts = visited.filter(col("interrupted")).drop("interrupted")
        if starts.isEmpty():
            break
    else:
        partial_depths.append(_compute_depths_by_pointer_jumping(starts, links, groups))
    if len(partial_depths) == 1:
        return partial_depths[0]
    return materialize(
        _min_depth_per_node(reduce(DataFrame.unionByName, partial_depths), groups)
    )


def traverse_within_blocks(
    starts: DataFrame, links: DataFrame, locality: ColumnOrName
) -> DataFrame:
    """Return the nodes reachable from ``starts`` without leaving a block, with their ``depth`` along those paths.

    A node may have multiple links here. ``next`` is one of its successors, or null if it has none in its block.
    """
    return map_blocks(
        starts.unionByName(links, allowMissingColumns=True),
        locality,
        _compute_depths_in_block,
    )


def _find_ends_in_block(links: pa.Table, max_steps: int) -> pa.Table:
    """Resolve chains by pointer jumping on row indices, stopping at successors outside the block."""
    next_idx = pc.index_in(links["next"], links["node"]).fill_null(-1).to_numpy().copy()
    last_idx = np.arange(len(links))
    steps = links["steps"].to_numpy().copy()
    sort_keys = links["least" if "least" in links.column_names else "node"]
    sorted_idx = pc.sort_indices(sort_keys).to_numpy()
    min_rank = np.argsort(sorted_idx)
    while len(active_idx := np.flatnonzero((next_idx >= 0) & (steps < max_steps))):
        successor_idx = next_idx[active_idx]
        steps[active_idx] = np.minimum(
            steps[active_idx] + steps[successor_idx], _INFINITE_STEPS
        )
        min_rank[active_idx] = np.minimum(min_rank[active_idx], min_rank[successor_idx])
        last_idx[active_idx], next_idx[active_idx] = (
            last_idx[successor_idx],
            next_idx[successor_idx],
        )
    aggregated = {
        "node": links["node"],
        "steps": steps,
        "least": sort_keys.take(sorted_idx[min_rank]),
    }
    return pa.table(
        [
            aggregated.get(name, links[name].take(last_idx))
            for name in links.column_names
        ],
        schema=links.schema,
    )


def _compute_depths_in_block(block: pa.Table) -> pa.Table:
    """Run Dijkstra's algorithm on a block of start rows (with a ``depth``) and link rows (with a ``next``)."""
    rows = list(zip(*block.to_pydict().values()))
    successors = {}
    for *_, node, depth, successor in rows:
        if depth is None:
            successors.setdefault(node, []).append(successor)
    frontier = sorted(
        (depth, tuple(group), node)
        for *group, node, depth, _ in rows
        if depth is not None
    )
    depths = {}
    while frontier:
        depth, group, node = heapq.heappop(frontier)
        if (group, node) not in depths:
            depths[group, node] = depth
            for successor in successors.get(node, ()):
                heapq.heappush(frontier, (depth + 1, group, successor))
    visited = [
        (*group, node, depth, successors.get(node, [None])[0])
        for (group, node), depth in depths.items()
    ]
    return (
        pa.table(list(map(list, zip(*visited))), schema=block.schema)
        if visited
        else block.slice(0, 0)
    )


def _compute_depths_by_pointer_jumping(
    starts: DataFrame, links: DataFrame, groups: Sequence[str]
) -> DataFrame:
    """Compute depths by building one jump table per iteration, then applying them from longest span to shortest."""
    levels, span, prev_unresolved_count = [], 1, None
    while not _has_converged(
        unresolved_count := links.count(), prev_unresolved_count, span
    ):
        paths, hops = _follow_links(links, links)
        level = materialize(paths.withColumn("path", col("path.next")))
        levels.append((span, level.drop("next")))
        links = level.drop("path").filter(isnotnull("next"))
        span = span * hops
        prev_unresolved_count = unresolved_count
    visited = starts
    for span, level in reversed(levels):
        path_nodes = posexplode(concat(array("node"), coalesce("path", array()))).alias(
            "jumps", "node"
        )
        expanded = visited.join(level, "node", "left").select(
            *groups, "depth", path_nodes
        )
        visited = _min_depth_per_node(
            expanded.withColumn(
                "depth", col("depth") + col("jumps").cast("bigint") * span
            ),
            groups,
        )
    return visited


def _min_depth_per_node(depths: DataFrame, groups: Sequence[str]) -> DataFrame:
    return depths.groupBy(*groups, "node").agg(F.min("depth").alias("depth"))


def _follow_links(first_links: DataFrame, links: DataFrame) -> tuple[DataFrame, int]:
    """Extend each first link into a multi-hop ``path`` that ends at ``next``. Return the paths and the hop count."""
    hops = _BROADCAST_HOPS if fits_broadcast(links) else _SHUFFLED_HOPS
    link = struct(*links.drop("node").columns)
    successors = links.select("node", link)
    joined = first_links.select("node", "next", link.alias("link_0"))
    for hop in range(1, hops):
        joined = lookup_join(joined, successors.toDF("next", f"link_{hop}"), "next")
        joined = joined.withColumn("next", col(f"link_{hop}.next"))
    path = array_compact(array(*[f"link_{hop}" for hop in range(hops)]))
    return joined.select("node", "next", path.alias("path")), hops


def _aggregate_path_field(name: str) -> Column:
    if name in ("node", "next"):
        return col(name)
    if name == "steps":
        total_steps = aggregate(
            "path.steps", lit(0).cast("bigint"), lambda acc, steps: acc + steps
        )
        return least(total_steps, lit(_INFINITE_STEPS))
    return (
        array_min("path.least") if name == "least" else element_at(f"path.{name}", -1)
    )


def _has_converged(
    unresolved_count: int, prev_unresolved_count: int | None, span: int
) -> bool:
    """Return whether every chain is either resolved or cyclic and fully traversed.

    If an iteration resolves no chain, only cyclic ones remain, and none has more than ``unresolved_count`` nodes.
    """
    return unresolved_count == 0 or (
        unresolved_count == prev_unresolved_count and span >= unresolved_count
    )
