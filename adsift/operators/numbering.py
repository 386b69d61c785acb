"""Assign consecutive row indexes and detect sequence gaps without sorting an entire group in one task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_prepend,
    col,
    collect_set,
    floor,
    from_json,
    inline,
    lag,
    lit,
    monotonically_increasing_id,
    shiftright,
    sort_array,
    struct,
    zip_with,
)

from adsift.operators.joins import lookup_join
from adsift.sources.storage import materialize

# monotonically_increasing_id stores a row's offset within its partition in the lower 33 bits.
_ROW_OFFSET_BITS = 33

# Gap detection first groups values into blocks of this many consecutive numbers.
_BLOCK_SIZE = 8192


def with_row_index(
    df: DataFrame, order_by: Sequence[str], index_col: str = "row_index"
) -> DataFrame:
    """Add a zero-based row index in ``order_by`` order, using a distributed sort and cumulative partition sizes."""
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn(index_col, monotonically_increasing_id())
    )
    partition_id = shiftright(index_col, _ROW_OFFSET_BITS).cast("int")
    row_offset = col(index_col).bitwiseAND((1 << _ROW_OFFSET_BITS) - 1)
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    partition_offsets = accumulate(
        (partition_sizes.get(n, 0) for n in range(max(partition_sizes, default=0))),
        initial=0,
    )
    return sorted_df.withColumn(
        index_col,
        from_json(lit(str(list(partition_offsets))), "array<bigint>")[partition_id]
        + row_offset,
    )


def with_index_in_group(
    df: DataFrame, group_col: str, order_by: Sequence[str], index_col: str
) -> DataFrame:
    """Add a zero-based index within each non-null group, in ``order_by`` order. Large groups span multiple tasks."""
    indexed = with_row_index(df, [group_col, *order_by], index_col)
    group_offsets = indexed.groupBy(group_col).agg(F.min(index_col).alias("_start"))
    return (
        lookup_join(indexed, group_offsets, group_col)
        .withColumn(index_col, col(index_col) - col("_start"))
        .drop("_start")
    )


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their one-based row number in ``place``.

    Spark also applies the row number filter before the shuffle, so no task receives an entire group.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= limit)


def find_missing_ranges(df: DataFrame, key_col: str, number_col: str) -> DataFrame:
    """Return each key's gaps between 1 and its maximum number, as ``first_missing`` to ``last_missing`` ranges."""
    blocks = df.groupBy(
        key_col, floor(col(number_col) / _BLOCK_SIZE).alias("block")
    ).agg(sort_array(collect_set(number_col)).alias("numbers"))
    previous_block_max = lag(array_max("numbers"), 1, 0).over(
        Window.partitionBy(key_col).orderBy("block")
    )
    candidate_gaps = zip_with(
        array_prepend("numbers", col("before_block")),
        "numbers",
        lambda lower, upper: struct(
            (lower + 1).alias("first_missing"), (upper - 1).alias("last_missing")
        ),
    )
    return (
        blocks.withColumn("before_block", previous_block_max)
        .select(key_col, inline(candidate_gaps))
        .filter(col("first_missing") <= col("last_missing"))
    )
