"""Exact self-join of documents on the Jaccard similarity of their word n-grams (shingles).

Shingle sets are compared in tiles, banded by set size. Size banding alone would pair every document with a fixed
fraction of the corpus, so three steps prune the candidates first. None of them drops a similar pair (a *link*):

1. Filter out sets with too many unshared shingles to reach the threshold. This removes most sets.
2. Deduplicate the rest: identical sets form an equivalence *class*, represented by its smallest ``doc_id``.
3. Apply the prefix filter: similar sets share one of their rarest shingles, so these serve as blocking keys.

Steps 1 and 3 use only the *head* of a set, i.e. its smallest hashes. If two sets share o elements, the smallest
c * o of those are within the first n - (1 - c) * o elements of a set of size n. For any c, heads of that length
therefore overlap in all but as many elements as the full sets are allowed to differ in.

A *block* holds candidate sets that may be similar. It is partitioned by set size into *bands*, wide enough that
similar sets fall in the same or adjacent bands, and each band is split into *tiles* of bounded size. A task
compares two tiles at a time, so blocks can be arbitrarily large. Bitmap signatures give an upper bound on the
overlap of two sets (Sandes, Teodoro and Melo 2020), and only pairs that pass this filter are verified by
intersecting their sorted arrays.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    desc,
    explode,
    floor,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    log,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from adsift.llm.batches import (
    MIN_TASK_BYTES,
    HASH_MULTIPLIER,
    flatten_lists,
    map_batches,
    offsets_to_parent_indices,
    to_python_strings,
    split_words,
    whole_text,
)
from adsift.operators.graphs import connected_components
from adsift.operators.joins import anti_join_keys, semi_join_keys, lookup_join
from adsift.operators.sizing import repartition_if_small
from adsift.sources.storage import materialize, materialize_with_cleanup, release

# Values of c for steps 1 and 3. A longer head shuffles more data but prunes more candidates; the result is the same.
_SCREENED = Fraction(1, 8)
_INDEXED = Fraction(1, 2)

# Upper bounds on the average tile size: 8 MB of hashes.
TILE_SETS, TILE_ELEMENTS = 2048, 1 << 20

# Split small inputs into up to this many tiles of this many sets, so that one task does not run every comparison.
_SPREAD_TILES, _SPREAD_TILE_SETS = 24, 128

# When only adjacent tiles are compared, replication does not depend on tile size, and small tiles balance the tasks.
_NEARBY_TILE_SETS = 64

_BITS_PER_ELEMENT = 4
_EDGE_SCHEMA = pa.schema(
    {"source": pa.int64(), "target": pa.int64(), "similarity": pa.float64()}
)

# In components with more sets than this, links among the sets near the centre are counted without comparing them.
CENTRED_SETS = 64


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents whose five-word shingles have a Jaccard similarity of 0.8 or more, and count their links."""
    docs = repartition_if_small(
        spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id", MIN_TASK_BYTES
    )
    return materialize_with_cleanup(
        lambda: JaccardJoin(docs).components_with_link_counts()
    )


class JaccardJoin:
    """Find documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``.

    Shingles are compared by their 64-bit hashes. A text that is null or has no words yields an empty set and
    matches nothing. Rows are deduplicated by ``doc_id``, keeping the maximum text, and rows with a null id are
    dropped. Other columns are ignored. Empty input produces empty output.
    """

    def __init__(self, docs: DataFrame, width: int = 5, threshold: float = 0.8):
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "The width must be positive, and the threshold above 0 and at most 1"
            )
        self._width = width
        self._threshold = Fraction(threshold).limit_denominator(10**6)
        docs = docs.select(col("doc_id").cast("bigint"), "text").filter(
            isnotnull("doc_id")
        )

        screened = materialize(self._screen(docs))
        self._loners = screened.filter(isnotnull("size"))
        candidates = semi_join_keys(
            docs, screened.filter(isnull("size")).select("doc_id")
        )
        sets = materialize(self._whole_sets(candidates))
        min_id = F.min("doc_id").alias("set_id")
        self._sets = materialize(
            sets.groupBy("digest", "size").agg(
                min_id, F.first("shingles").alias("shingles")
            )
        )
        members = lookup_join(
            sets.drop("shingles"),
            self._sets.select("digest", "set_id"),
            "digest",
            "inner",
        )
        self._members = materialize(members.drop("digest"))
        release(sets)

    def classes(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``class_id``, the smallest id with an identical, non-empty set."""
        docs = self._members.unionByName(self._loners, allowMissingColumns=True)
        class_id = coalesce(when(col("size") > 0, col("set_id")), "doc_id")
        return docs.select(
            "doc_id",
            col("size").cast("bigint").alias("n_shingles"),
            class_id.alias("class_id"),
        )

    def links(self) -> DataFrame:
        """Return all similar pairs of classes as ``class_id``, the greater ``other_class_id`` and ``similarity``."""
        members = materialize(self._block_members(self._unconnected()))
        links = compare_in_tiles(
            members, self._sets, self._threshold, spanning=False
        ).distinct()
        return links.select("target", "source", "similarity").toDF(
            "class_id", "other_class_id", "similarity"
        )

    def components(self) -> DataFrame:
        """Return ``classes`` with ``component_id``, the smallest ``doc_id`` in the connected component.

        A group of n near-duplicates has n * n links, but n are enough to connect it. A first, linear pass therefore
        compares each set in only one block and only with adjacent tiles. The second pass is exhaustive, but covers
        only blocks that still span several components, and skips comparisons within the largest of those components.
        """
        blocks = self._block_members(self._unconnected())
        members = blocks.groupBy("set_id", "size", "component").agg(
            F.max("block").alias("block")
        )
        members = materialize(members.withColumn("settled", lit(False)))
        links = compare_in_tiles(
            members, self._sets, self._threshold, spanning=True, nearby_only=True
        )
        initial_labels = _merge_components(
            self._sets.select("set_id", col("set_id").alias("component")), links
        )
        component_sizes = initial_labels.groupBy("component").agg(
            F.count("*").alias("weight")
        )
        initial_labels = materialize(
            _skew_safe_join(initial_labels, component_sizes, "component")
        )

        members = materialize(
            self._block_members(self._prefixes.join(initial_labels, "set_id"))
        )
        links = materialize(
            compare_in_tiles(members, self._sets, self._threshold, spanning=True)
        )
        for end in ("source", "target"):
            links = lookup_join(
                links,
                initial_labels.select(col("set_id").alias(end), "component"),
                end,
                "inner",
            )
            links = links.drop(end).withColumnRenamed("component", end)
        labels = materialize(
            _merge_components(initial_labels, links).toDF("class_id", "component_id")
        )
        component_id = coalesce("component_id", "doc_id").alias("component_id")
        return lookup_join(self.classes(), labels, "class_id").select(
            "doc_id", "n_shingles", component_id, "class_id"
        )

    def components_with_link_counts(self) -> DataFrame:
        """Return ``components`` with ``n_links``, the number of other documents similar to each document.

        Links never cross components, so blocking by component compares each pair at most once. The sets in a
        component's core are all linked to each other, so their counts come from the core's total without comparisons.
        This keeps the work linear for n near-duplicates of one text. All other links are found and aggregated within
        each tile pair, and are never materialized as rows.
        """
        threshold = self._threshold
        components = materialize(self.components())
        classes = components.groupBy(
            col("class_id").alias("set_id"),
            col("component_id").alias("block"),
            col("n_shingles").alias("size"),
        ).agg(F.count("*").alias("copies"))
        blocks = (
            classes.groupBy("block")
            .agg(F.count("*").alias("sets"))
            .filter(col("sets") > 1)
        )
        members = materialize(
            _skew_safe_join(classes, blocks, "block").withColumn(
                "component", col("set_id")
            )
        )
        members = self._with_cores(members)

        def count_links(tile_pair: pa.Table) -> pa.Table:
            rows = tile_pair.sort_by("set_id")
            ids = rows["set_id"].to_numpy()
            copies = rows["copies"].to_numpy()
            n_links = np.zeros(len(rows), np.int64)
            for sources, targets, _ in _TilePair(rows, threshold).links(spanning=False):
                sources = np.searchsorted(ids, sources)
                targets = np.searchsorted(ids, targets)
                np.add.at(n_links, sources, copies[targets])
                np.add.at(n_links, targets, copies[sources])
            return pa.table({"class_id": ids, "n_links": n_links}).filter(n_links > 0)

        tile_pairs = _replicate_to_tile_pairs(
            members, self._sets, threshold, carried=("copies",)
        )
        inter_class = tile_pairs.groupBy("tile_pair").applyInArrow(
            count_links, "class_id bigint, n_links bigint"
        )
        intra_class = classes.filter(col("copies") > 1).select(
            "set_id", col("copies") - 1
        )
        cores = members.filter(col("settled"))
        cores = _skew_safe_join(
            cores, cores.groupBy("block").agg(F.sum("copies").alias("total")), "block"
        )
        counts = inter_class.union(intra_class).union(
            cores.select("set_id", col("total") - col("copies"))
        )
        counts = counts.groupBy("class_id").agg(F.sum("n_links").alias("n_links"))
        return _skew_safe_join(components, counts, "class_id", "left").fillna(
            {"n_links": 0}
        )

    def _with_cores(self, members: DataFrame) -> DataFrame:
        """Flag as ``settled`` each block's *core*: the sets close enough to its centre that any two are similar.

        The *centre* consists of the shingles found in a majority of the block's sets. Two sets missing a and b of its
        c shingles share at least c - a - b. This reaches the threshold t if (1 + t)(c - a - b) >= t times the sum of
        their sizes, which holds whenever each set satisfies its own half of the inequality.
        """
        large_block_members = members.filter(col("sets") > CENTRED_SETS)
        if large_block_members.isEmpty():
            return members.withColumn("settled", lit(False))
        sets = semi_join_keys(
            self._sets.select("set_id", "shingles"),
            large_block_members.select("set_id"),
        )
        sets = materialize(large_block_members.join(sets, "set_id"))
        by_shingle = sets.withColumn("shingle", explode("shingles")).groupBy(
            "block", "sets", "shingle"
        )
        common = by_shingle.count().filter(2 * col("count") > col("sets"))
        joined = _skew_safe_join(
            sets,
            common.groupBy("block").agg(collect_list("shingle").alias("centre")),
            "block",
        )
        n_missing, (num, denom) = (
            size(array_except("centre", "shingles")),
            self._threshold.as_integer_ratio(),
        )
        is_core = (size("centre") - 2 * n_missing).cast("bigint") * (
            num + denom
        ) >= col("size") * (2 * num)
        cores = joined.filter(is_core).select("set_id", lit(True).alias("settled"))
        return materialize(
            members.join(cores, "set_id", "left").fillna({"settled": False})
        )

    def _screen(self, docs: DataFrame) -> DataFrame:
        """Return every ``doc_id``, with its set ``size`` if it is guaranteed to have no match and null otherwise."""
        width, threshold = self._width, self._threshold

        def extract_heads(texts: pa.Array) -> pa.Array:
            sets = build_shingle_sets(texts, width)
            min_overlaps = (math.ceil(threshold * len(s)) for s in sets)
            heads = [
                s[: len(s) - math.floor((1 - _SCREENED) * overlap)]
                for s, overlap in zip(sets, min_overlaps)
            ]
            columns = [
                pa.array(map(len, sets), pa.int32()),
                pa.array(heads, pa.list_(pa.int64())),
            ]
            return pa.StructArray.from_arrays(columns, ["size", "head"])

        size_and_head = map_batches(
            extract_heads, whole_text("text"), "struct<size: int, head: array<bigint>>"
        )
        shingles = docs.select("doc_id", size_and_head.alias("cut")).select(
            "doc_id", "cut.size", explode("cut.head").alias("shingle")
        )
        # Aggregate rather than join to avoid skew: a shingle in a third of the corpus reduces to one row per task.
        shingle_counts = shingles.groupBy("shingle").agg(
            F.min("doc_id").alias("doc_id"),
            F.min("size").alias("size"),
            F.count("*").alias("holders"),
        )
        unshared = (
            shingle_counts.filter(col("holders") == 1).groupBy("doc_id", "size").count()
        )
        singletons = unshared.filter(
            col("count") > col("size") - _share(threshold, col("size"))
        ).drop("count")
        row_counts = docs.groupBy("doc_id").agg(F.count("*").alias("rows"))
        return row_counts.join(
            singletons.withColumn("rows", lit(1)), ["doc_id", "rows"], "left"
        ).drop("rows")

    def _whole_sets(self, docs: DataFrame) -> DataFrame:
        """Return each ``doc_id`` with its full set of ``shingles``, the set's ``size`` and its 128-bit ``digest``."""
        width = self._width
        shingles = map_batches(
            lambda texts: pa.array(
                build_shingle_sets(texts, width), pa.list_(pa.int64())
            ),
            whole_text("text"),
            "array<bigint>",
        )
        sets = (
            docs.groupBy("doc_id")
            .agg(F.max("text").alias("text"))
            .select("doc_id", shingles.alias("shingles"))
        )
        digest = concat_ws(
            ":", xxhash64("shingles"), xxhash64(size("shingles"), "shingles")
        )
        return sets.select("*", size("shingles").alias("size"), digest.alias("digest"))

    @cached_property
    def _prefixes(self) -> DataFrame:
        """Prefix index: ``set_id``, ``size`` and each ``shingle`` among the set's rarest that another set shares."""
        min_overlap = _share(self._threshold, col("size"))
        head_overlap = _share(_INDEXED, min_overlap)
        head = F.slice(
            "shingles", 1, (col("size") - min_overlap + head_overlap).cast("int")
        )
        shingles = self._sets.select("set_id", "size", explode(head).alias("shingle"))
        shared = _skew_safe_join(
            shingles,
            shingles.groupBy("shingle").count().filter(col("count") > 1),
            "shingle",
        )
        by_frequency = Window.partitionBy("set_id").orderBy(
            desc("count"), desc("shingle")
        )
        rarest = shared.withColumn("place", row_number().over(by_frequency)).filter(
            col("place") >= head_overlap
        )
        return materialize(rarest.select("set_id", "size", "shingle"))

    def _unconnected(self) -> DataFrame:
        return self._prefixes.withColumns(
            {"component": col("set_id"), "weight": lit(1)}
        )

    @staticmethod
    def _block_members(prefixes: DataFrame) -> DataFrame:
        """Assign sets that share a prefix shingle to one block, unless they are already all in one component.

        The block key is the id of their largest component, so the many shingles of a near-duplicate group produce
        one or a few blocks rather than one block per shingle.
        """
        blocks = prefixes.groupBy("shingle").agg(
            F.max(struct("weight", "component")).component.alias("block"),
            (F.min("component") != F.max("component")).alias("mixed"),
        )
        members = _skew_safe_join(prefixes, blocks.filter(col("mixed")), "shingle")
        settled = (col("component") == col("block")).alias("settled")
        return (
            members.select("block", "set_id", "size", "component")
            .distinct()
            .select("*", settled)
        )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the smallest id in each component. All columns and rows with a null id are preserved."""
    components = JaccardJoin(docs, width, threshold).components()
    return anti_join_keys(
        docs,
        materialize(
            components.filter(col("doc_id") != col("component_id")).select("doc_id")
        ),
    )


def _share(fraction: Fraction, count: Column) -> Column:
    """Return ``ceil(fraction * count)`` using exact integer arithmetic."""
    scaled = count.cast("bigint") * fraction.numerator + (fraction.denominator - 1)
    return call_function("div", scaled, lit(fraction.denominator))


def _skew_safe_join(
    df: DataFrame, table: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join on a skewed key, where a single value may account for a third of the rows.

    ``table`` is materialized first because ``lookup_join`` needs its actual size to handle the skew.
    """
    return lookup_join(df, materialize(table), key, how)


def _merge_components(labels: DataFrame, links: DataFrame) -> DataFrame:
    """Merge the components connected by ``links`` and return each ``set_id`` with its updated ``component``."""
    with_roots = _skew_safe_join(
        labels,
        connected_components(links).toDF("component", "root"),
        "component",
        "left",
    )
    return with_roots.select("set_id", coalesce("root", "component").alias("component"))


def compare_in_tiles(
    members: DataFrame,
    sets: DataFrame,
    threshold: Fraction,
    spanning: bool,
    nearby_only: bool = False,
) -> DataFrame:
    """Return ``source``, ``target`` and ``similarity`` for pairs within a block that meet the Jaccard ``threshold``.

    ``sets`` has ``set_id`` and ``shingles``. ``members`` has ``block``, ``set_id``, ``size``, the current
    ``component``, and a ``settled`` flag for sets that need not be compared with each other; it is read more than once.

    With ``spanning``, sets that are already connected are skipped, so a dense group costs about one intersection
    per set. With ``nearby_only``, a tile is compared only with nearby tiles, which is linear but may miss links.
    """

    def find_links(tile_pair: pa.Table) -> pa.Table:
        links = list(_TilePair(tile_pair, threshold).links(spanning))
        return (
            pa.table(list(map(np.concatenate, zip(*links))), schema=_EDGE_SCHEMA)
            if links
            else _EDGE_SCHEMA.empty_table()
        )

    tile_pairs = _replicate_to_tile_pairs(members, sets, threshold, nearby_only)
    return tile_pairs.groupBy("tile_pair").applyInArrow(
        find_links, "source bigint, target bigint, similarity double"
    )


def _replicate_to_tile_pairs(
    members: DataFrame,
    sets: DataFrame,
    threshold: Fraction,
    nearby_only: bool = False,
    carried: tuple[str, ...] = (),
) -> DataFrame:
    """Replicate each member, with its ``shingles`` and the ``carried`` columns, to every ``tile_pair`` it is in."""
    band_ratio = float(1 / threshold) * 1.001
    members = members.withColumn("band", floor(log(band_ratio, "size")))
    sets_per_tile = min(TILE_SETS, _NEARBY_TILE_SETS) if nearby_only else TILE_SETS
    weight = greatest("size", lit(TILE_ELEMENTS // sets_per_tile))
    min_tiles = least(F.count("*") / _SPREAD_TILE_SETS, lit(_SPREAD_TILES))
    n_tiles = ceil(greatest(F.sum(weight) / TILE_ELEMENTS, min_tiles)).alias("tiles")
    cells = members.groupBy("block", "band", "settled").agg(n_tiles)
    # Bands grow geometrically, so each block has few cells to collect.
    cells = cells.groupBy("block").agg(
        collect_list(struct("band", "settled", "tiles")).alias("cells")
    )

    member_sets = semi_join_keys(
        sets.select("set_id", "shingles"), members.select("set_id").distinct()
    )
    band = col("band")
    settled = col("settled")
    tile_idx = col("number")
    own_cell = F.filter(
        "cells", lambda cell: (cell.band == band) & (cell.settled == settled)
    )[0]
    other_cells = F.filter(
        "cells", lambda cell: (F.abs(cell.band - band) <= 1) & ~(cell.settled & settled)
    )
    last_tile_idx = col("other.tiles") - 1
    nearby_tiles = F.filter(
        sequence(tile_idx - 1, tile_idx + 1),
        lambda tile: tile.between(0, last_tile_idx),
    )
    own_tile = struct("band", "settled", "number")
    other_tile = struct(
        "other.band", "other.settled", col("other_number").alias("number")
    )
    return (
        _skew_safe_join(members, cells, "block")
        .select(
            "*",
            pmod(xxhash64("set_id"), own_cell.tiles).alias("number"),
            other_cells.alias("others"),
        )
        .join(member_sets, "set_id")
        .withColumn("other", explode("others"))
        .withColumn(
            "other_number",
            explode(nearby_tiles if nearby_only else sequence(lit(0), last_tile_idx)),
        )
        .select(
            struct("block", sort_array(array(own_tile, other_tile)))
            .cast("string")
            .alias("tile_pair"),
            (own_tile <= other_tile).alias("is_left"),
            (own_tile >= other_tile).alias("is_right"),
            "set_id",
            "component",
            "shingles",
            *carried,
        )
    )


def compute_bitmap_signatures(elements: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return one bitmap per set as a row of 64-bit words, with a bit set for each of its hashes."""
    n_words = math.ceil(np.diff(offsets).max() * _BITS_PER_ELEMENT / 64)
    bits = np.zeros((len(offsets) - 1, 64 * n_words), bool)
    bits[offsets_to_parent_indices(offsets), elements % (64 * n_words)] = True
    return np.packbits(bits, axis=1).view(np.uint64)


def compute_overlap_upper_bounds(
    signatures: np.ndarray, sizes: np.ndarray, row: int, others: np.ndarray
) -> np.ndarray:
    """Return an upper bound on the overlap between the set at ``row`` and each set in ``others``.

    Every differing signature bit implies an element that belongs to only one of the two sets.
    """
    hamming_distances = np.bitwise_count(signatures[others] ^ signatures[row]).sum(
        axis=1, dtype=np.int64
    )
    return np.minimum(
        np.minimum(sizes[others], sizes[row]),
        (sizes[others] + sizes[row] - hamming_distances) // 2,
    )


class _TilePair:
    """The shingle sets of two tiles, or of one tile compared with itself, indexed by row number."""

    def __init__(self, rows: pa.Table, threshold: Fraction):
        self._threshold = threshold
        self._ids = rows["set_id"].to_numpy()
        self._components = rows["component"].to_numpy().copy()
        self._is_left = rows["is_left"].to_numpy()
        self._is_right = rows["is_right"].to_numpy()
        self._elements, self._offsets = flatten_lists(rows["shingles"].combine_chunks())
        self._sizes = np.diff(self._offsets).astype(np.int64)

    def links(
        self, spanning: bool
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        ids = self._ids
        components = self._components
        sizes = self._sizes
        signatures = compute_bitmap_signatures(self._elements, self._offsets)
        right = np.flatnonzero(self._is_right)
        for row in np.flatnonzero(self._is_left):
            others = right[right > row] if self._is_right[row] else right
            others = others[components[others] != components[row]]
            if len(others):
                others = others[
                    self._suffices(
                        compute_overlap_upper_bounds(signatures, sizes, row, others),
                        row,
                        others,
                    )
                ]
            # Start with small batches, since the first link often connects all remaining candidates.
            batch_size = 1
            while len(others):
                batch = others[:batch_size]
                others = others[batch_size:]
                batch_size = 2 * batch_size
                overlaps = self._overlaps(row, batch)
                if (is_similar := self._suffices(overlaps, row, batch)).any():
                    matches = batch[is_similar]
                    overlaps = overlaps[is_similar]
                    similarity = overlaps / (sizes[row] + sizes[matches] - overlaps)
                    yield np.maximum(ids[row], ids[matches]), np.minimum(
                        ids[row], ids[matches]
                    ), similarity
                    if spanning:
                        components[
                            (components[:, None] == components[matches]).any(axis=1)
                        ] = components[row]
                        others = others[components[others] != components[row]]

    def _suffices(
        self, overlaps: np.ndarray, row: int, others: np.ndarray
    ) -> np.ndarray:
        union_sizes = self._sizes[row] + self._sizes[others] - overlaps
        return (
            overlaps * self._threshold.denominator
            >= union_sizes * self._threshold.numerator
        )

    def _overlaps(self, row: int, others: np.ndarray) -> np.ndarray:
        shingles = self._set(row)
        probes = np.concatenate([self._set(other) for other in others])
        is_shared = (
            shingles.take(np.searchsorted(shingles, probes), mode="clip") == probes
        )
        sizes = self._sizes[others]
        return np.add.reduceat(is_shared, np.cumsum(sizes) - sizes, dtype=np.int64)

    def _set(self, row: int) -> np.ndarray:
        return self._elements[self._offsets[row] : self._offsets[row + 1]]


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's ``width``-word shingles, after ASCII lowercasing.

    A text with fewer than ``width`` words yields one shingle, and a text with no words yields none.
    """
    words = split_words(pc.ascii_lower(texts))
    vocabulary = to_python_strings(words.vocabulary.cast(pa.binary()))
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )

    # Zero-pad between texts so that shingles never cross a document boundary.
    padding = width - 1
    padded = np.zeros(len(words.codes) + padding * (len(texts) + 1), np.uint64)
    padded[
        np.arange(len(words.codes)) + padding * offsets_to_parent_indices(words.offsets)
    ] = hashes[words.codes]
    shingles = np.zeros(len(padded) - padding, np.uint64)
    for word_idx in range(width):
        shingles += padded[word_idx : word_idx + len(shingles)]
        shingles *= HASH_MULTIPLIER
        shingles ^= shingles >> np.uint64(32)

    sets = []
    for text_idx, (first, end) in enumerate(pairwise(words.offsets.tolist())):
        start = first + padding * text_idx
        count = max(end - first - padding, min(end - first, 1))
        ordered = np.sort(shingles[start : start + count].view(np.int64))
        sets.append(
            np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])
        )
    return sets
