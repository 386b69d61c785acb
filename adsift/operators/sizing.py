"""Broadcast and partitioning decisions based on the optimizer's size estimates, without triggering a Spark job."""

from pyspark.sql import DataFrame

# Arrays that repeat across rows, such as robots.txt rules, are far larger in memory than on disk.
_ARRAY_EXPANSION_FACTOR = 16


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Catalyst's size estimate: the file sizes for a scan, and typically a large overestimate after a join."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Whether ``rows`` are within ``spark.sql.autoBroadcastJoinThreshold``."""
    expansion_factor = (
        _ARRAY_EXPANSION_FACTOR if "array<" in df.schema.simpleString() else 1
    )
    return (
        estimate_size_bytes(df) * expansion_factor
        <= _get_sql_conf(df).autoBroadcastJoinThreshold()
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the initial number of shuffle partitions for ``df``."""
    return _get_sql_conf(df).numShufflePartitions()


def repartition_if_small(
    df: DataFrame, partition_col: str, min_partition_bytes: int = 1
) -> DataFrame:
    """Repartition a small scan across the available cores before expensive per-row work.

    Partitions average at least ``min_partition_bytes``. A large scan is returned unchanged.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(df)
    num_partitions = min(num_cores, size_bytes // min_partition_bytes)
    too_few_splits = size_bytes < num_cores * _get_sql_conf(df).filesOpenCostInBytes()
    return (
        df.repartition(num_partitions, partition_col)
        if too_few_splits and num_partitions > 1
        else df
    )


def _get_sql_conf(df: DataFrame):
    return df.sparkSession._jsparkSession.sessionState().conf()
