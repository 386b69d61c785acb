"""Combiners: partition-local processing that reduces later shuffles."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from adsift.functions.expressions import ColumnOrName, column

# Maximum number of rows that a combiner buffers; may be exceeded by up to one Arrow batch.
BLOCK_ROWS = 200_000


def map_blocks(
    df: DataFrame, partition_key: ColumnOrName, combine: Callable[[pa.Table], pa.Table]
) -> DataFrame:
    """Apply ``combine`` to bounded-size blocks, co-locating rows by ``partition_key`` on a best-effort basis.

    Unlike a group, a block has no guarantees: adaptive query execution coalesces small partitions and splits large
    ones. ``combine`` must preserve the schema, and the caller's result must not depend on block boundaries.
    """

    def combine_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = []
        for batch in batches:
            block.append(batch)
            if sum(map(len, block)) >= BLOCK_ROWS:
                yield from combine(pa.Table.from_batches(block)).to_batches()
                block = []
        if block:
            yield from combine(pa.Table.from_batches(block)).to_batches()

    rebalanced = (
        df.withColumn("_locality", column(partition_key))
        .hint("rebalance", "_locality")
        .drop("_locality")
    )
    return rebalanced.mapInArrow(combine_blocks, df.schema)


def map_single_block(
    df: DataFrame, combine: Callable[[pa.Table], pa.Table]
) -> DataFrame:
    """Apply ``combine`` to all of ``df`` at once. The caller must ensure it has fewer than ``BLOCK_ROWS`` rows."""

    def combine_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if block := list(batches):
            yield from combine(pa.Table.from_batches(block)).to_batches()

    return df.coalesce(1).mapInArrow(combine_partition, df.schema)
