"""Helpers for running checkpointed, resumable streaming queries and deduplicating streams."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from adsift.sources.storage import Folder

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_CACHED_PLAN_PARTITIONING_KEY = (
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
)


def run_stream(
    spark: SparkSession,
    writer: DataStreamWriter,
    output_folder: Folder,
    poll_seconds: int | None,
) -> None:
    """Process all available files and return, or keep polling for new files if ``poll_seconds`` is set.

    Deduplication state can outgrow the heap, so RocksDB is used unless the session configures another state store.
    """
    trigger = (
        {"processingTime": f"{poll_seconds} seconds"}
        if poll_seconds
        else {"availableNow": True}
    )
    provider_is_unset = spark.conf.get(_STATE_STORE_PROVIDER_KEY, None) is None
    if provider_is_unset:
        spark.conf.set(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
    try:
        query = (
            writer.option("checkpointLocation", str(output_folder / "_checkpoint"))
            .trigger(**trigger)
            .start()
        )
    finally:
        if provider_is_unset:
            spark.conf.unset(_STATE_STORE_PROVIDER_KEY)
    query.awaitTermination()


def for_each_batch(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    output_folder: Folder,
    poll_seconds: int | None,
    distinct: bool = False,
) -> None:
    """Run ``stream`` via ``run_stream``, calling ``handler`` on each non-empty micro-batch.

    The handler must be idempotent, skipping batch IDs it has already committed. With ``distinct``, each
    micro-batch is deduplicated once up front and the handler reuses the cached result.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if distinct:
            # This only affects the stream's own session. Without it, even a tiny batch keeps all shuffle partitions.
            batch_df.sparkSession.conf.set(_CACHED_PLAN_PARTITIONING_KEY, True)
            batch_df = batch_df.distinct()
        # count() evaluates the whole batch, which commits the streaming state even if the handler skips the batch.
        batch_df.persist()
        try:
            if batch_df.count():
                handler(batch_df, batch_id)
        finally:
            batch_df.unpersist()

    run_stream(
        stream.sparkSession,
        stream.writeStream.foreachBatch(process_batch),
        output_folder,
        poll_seconds,
    )


def first_arrivals(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream by ``keys``, regardless of how late duplicates arrive.

    Streaming ``dropDuplicates`` has no map-side aggregation, so all rows for a hot key, such as a pinned ad,
    would go to one task. To limit that skew, each Arrow batch is deduplicated before the shuffle.
    """

    def deduplicate_arrow_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_table = pa.table(batch).append_column(
                "_row", [np.arange(len(batch))]
            )
            yield batch.take(
                indexed_table.group_by(keys)
                .aggregate([("_row", "min")])["_row_min"]
                .to_numpy()
            )

    return stream.mapInArrow(deduplicate_arrow_batches, stream.schema).dropDuplicates(
        list(keys)
    )
