"""Joins optimized for skewed keys, such as a pinned ad or the largest host, and for rows too wide to shuffle."""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    explode,
    isnull,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from adsift.functions.expressions import ColumnOrName
from adsift.operators.bloom import might_contain
from adsift.operators.sizing import fits_broadcast, get_shuffle_partitions
from adsift.sources.storage import materialize

# Only the most frequent keys can overload a task; all others are joined unsalted.
_HOT_KEY_CANDIDATES = 100

# Salts are hash-partitioned across tasks, so several per task are needed to balance the load.
_SALTS_PER_TASK = 4

# Pass as ``hot_keys`` to skip skew detection when each key occurs only a few times.
NO_HOT_KEYS: Mapping[int, int] = {}


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    how: str = "left",
    hot_keys: Mapping[int, int] | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` that is unique on ``key``, handling key skew in ``rows``.

    A table within the broadcast threshold is broadcast. Otherwise rows with ``hot_keys`` are salted across
    multiple tasks, and only the matching table rows are replicated. If ``hot_keys`` is not given, an extra pass
    over ``rows`` detects them. ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``.
    """
    if fits_broadcast(table):
        joined = rows.join(broadcast(table), key, how)
    elif hot_keys := find_hot_keys(rows, key) if hot_keys is None else hot_keys:
        salted_rows, salted_table = _salt_join_inputs(rows, table, key, hot_keys)
        joined = salted_rows.join(salted_table, [key, "_salt"], how).drop("_salt")
    else:
        joined = rows.join(table, key, how)
    return joined.select(*dict.fromkeys([*rows.columns, *joined.columns]))


def wide_lookup_join(
    rows: DataFrame, table: DataFrame, key: str, tasks: int
) -> DataFrame:
    """Run a left ``lookup_join`` without broadcasting, for page bodies that are far larger in memory than on disk.

    Spark would size partitions by compressed bytes, so the caller specifies the minimum number of ``tasks``.
    """
    tasks = max(tasks, rows.sparkSession.sparkContext.defaultParallelism)
    hot_keys = find_hot_keys(rows, key, tasks)
    sides, join_keys = (
        (_salt_join_inputs(rows, table, key, hot_keys), [key, "_salt"])
        if hot_keys
        else ((rows, table), [key])
    )
    rows, table = (side.repartition(tasks, *join_keys) for side in sides)
    return rows.join(table.hint("merge"), join_keys, "left").drop("_salt")


def indexed_join(
    rows: DataFrame,
    index: DataFrame,
    key: str,
    how: str = "left",
    hot_keys: Mapping[int, int] | None = None,
) -> DataFrame:
    """Run a ``lookup_join`` against a table bucketed by ``key``, avoiding salting, which would shuffle the table.

    Rows with hot keys are not shuffled either: their matching index entries, at most 100, are broadcast.
    """
    hot_keys = find_hot_keys(rows, key) if hot_keys is None else hot_keys
    is_hot = xxhash64(key).isin(list(hot_keys))
    joined = rows.filter(~is_hot).join(index, key, how)
    if hot_keys:
        joined = joined.union(
            rows.filter(is_hot).join(broadcast(index.filter(is_hot)), key, how)
        )
    return joined.select(*dict.fromkeys([*rows.columns, *joined.columns]))


def find_hot_keys(rows: DataFrame, key: ColumnOrName, tasks: int = 1) -> dict[int, int]:
    """Map the hash of each hot key to the number of tasks to spread it across.

    A key is hot if it has more than half the rows of an average shuffle partition. The partition count is the
    session's setting or ``tasks``, whichever is larger.
    """
    top_keys = call_function("approx_top_k", xxhash64(key), lit(_HOT_KEY_CANDIDATES))
    total_rows, candidates = rows.agg(F.count("*"), top_keys).first()
    rows_per_task = max(total_rows / (2 * max(get_shuffle_partitions(rows), tasks)), 1)
    return {
        key_hash: math.ceil(count / rows_per_task)
        for key_hash, count in candidates
        if count > rows_per_task
    }


def ensure_size_estimate(table: DataFrame) -> DataFrame:
    """Materialize a lookup table that appears too large to broadcast, since size estimates ignore filters."""
    return table if fits_broadcast(table) else materialize(table)


def semi_join_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter wide ``rows`` to those whose key is in ``keys``.

    ``keys`` must have a single column of distinct values and an accurate size estimate. If it is too large to
    broadcast, a Bloom filter is applied first to avoid shuffling non-matching rows.
    """
    renamed, key, keys = _with_positional_column_names(rows, keys)
    if fits_broadcast(keys):
        return renamed.join(broadcast(keys), col(key) == col("key"), "left_semi").toDF(
            *rows.columns
        )
    candidates = might_contain(renamed, key, keys, "likely").filter(col("likely"))
    # Use an inner join because Catalyst would push a semi-join below the Bloom filter.
    return (
        candidates.join(keys, col(key) == col("key"))
        .select(renamed.columns)
        .toDF(*rows.columns)
    )


def thin_to_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Approximate ``semi_join_keys`` without shuffling ``rows``. Bloom filter false positives are retained."""
    return (
        semi_join_keys(rows, keys)
        if fits_broadcast(keys)
        else thin_by_filter(rows, keys)
    )


def thin_by_filter(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Like ``thin_to_keys``, but always use a Bloom filter, for large key sets that may be small on disk."""
    renamed, key, keys = _with_positional_column_names(rows, keys)
    return (
        might_contain(renamed, key, keys, "likely")
        .filter(col("likely"))
        .drop("likely")
        .toDF(*rows.columns)
    )


def anti_join_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that ``semi_join_keys`` excludes. Rows ruled out by the Bloom filter are not shuffled."""
    renamed, key, keys = _with_positional_column_names(rows, keys)
    if fits_broadcast(keys):
        return renamed.join(broadcast(keys), col(key) == col("key"), "left_anti").toDF(
            *rows.columns
        )
    probed = might_contain(renamed, key, keys, "likely")
    false_positives = (
        probed.filter(col("likely"))
        .join(keys, col(key) == col("key"), "left")
        .filter(isnull("key"))
    )
    return (
        probed.filter(~col("likely"))
        .union(false_positives.drop("key"))
        .drop("likely")
        .toDF(*rows.columns)
    )


def _with_positional_column_names(
    rows: DataFrame, keys: DataFrame
) -> tuple[DataFrame, str, DataFrame]:
    """Rename the columns of ``rows`` by position to avoid name collisions.

    Return the renamed rows, the new name of their join key, and ``keys`` as a ``key`` column of the same type.
    """
    (key,) = keys.columns
    renamed = rows.toDF(*[f"c{i}" for i in range(len(rows.columns))])
    typed_keys = keys.select(col(key).cast(rows.schema[key].dataType).alias("key"))
    return renamed, f"c{rows.columns.index(key)}", typed_keys


def _salt_join_inputs(
    rows: DataFrame, table: DataFrame, key: str, hot_keys: Mapping[int, int]
) -> tuple[DataFrame, DataFrame]:
    """Add a ``_salt`` join key to both sides, replicating each hot key's table row once per salt."""
    tasks_by_hash = map_from_arrays(
        lit(list(hot_keys)).cast("array<bigint>"), lit(list(hot_keys.values()))
    )
    num_salts = coalesce(
        tasks_by_hash[xxhash64(col(key).cast(rows.schema[key].dataType))]
        * _SALTS_PER_TASK,
        lit(1),
    )
    # Unlike a random salt, this one is deterministic when a partition is recomputed. Adding the partition ID
    # spreads out duplicate rows, so no task receives many more of them than a single input partition held.
    salt = F.hash(*rows.columns).cast("bigint") + spark_partition_id()
    salted_rows = rows.withColumn("_salt", pmod(salt, num_salts).cast("int"))
    salted_table = table.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return salted_rows, salted_table
