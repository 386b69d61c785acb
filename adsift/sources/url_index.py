"""An index of the latest fetch per URL key, persisted between runs so that each fetch is shuffled only once.

The ``pages`` table is bucketed by ``url_key`` and stores response bodies only for robots files. An update reads
only the log files not yet recorded in the ``log_files`` table, and appends their latest fetches to the buckets.
All entries for a key share a bucket, so selecting the latest one and joining requests to it never shuffle the index.

Indexing a fetch is idempotent, and log files are marked as processed only after their fetches are written, so the
next update recovers from an interruption at any point. Concurrent writers are not supported.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from adsift.functions.robots import is_robots_file
from adsift.operators.pages import FETCH_ORDER, current_pages
from adsift.operators.sizing import get_shuffle_partitions
from adsift.operators.versions import get_latest_per_key
from adsift.sources.fetch_log import LOG_FILES_SCHEMA, FetchLog
from adsift.sources.storage import Export, Folder, materialize, publishing, release

_INDEX_SCHEMA = "url_key string, fetched_at timestamp, fetch_id bigint, status int, url string, location string, html string"
_BUCKETS_PREFIX = "buckets-"


class UrlIndex:
    """An index of an append-only fetch log, stored in ``folder``. ``buckets`` applies only to a new index.

    Once a bucket has more than ``compact_after`` files, the index is compacted to drop superseded entries.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: Folder,
        buckets: int | None = None,
        compact_after: int = 16,
    ):
        self._spark = spark
        self._compact_after = compact_after
        self._pages = folder / "pages"
        self._log_files = folder / "log_files"
        Export(self._pages).settle()
        bucket_counts = [
            int(path.rpartition(_BUCKETS_PREFIX)[2])
            for path in self._pages.glob(f"{_BUCKETS_PREFIX}*")
        ]
        self.buckets = (
            bucket_counts[0]
            if bucket_counts
            else buckets or get_shuffle_partitions(spark.range(0))
        )

    def update(self, log_path: str) -> int:
        """Index the new or modified files of the Parquet table at ``log_path`` and return the file count."""
        self._log_files.create()
        fetch_log = FetchLog(self._spark, log_path)
        new_files = materialize(
            fetch_log.files_beyond(
                self._spark.read.schema(LOG_FILES_SCHEMA).parquet(str(self._log_files))
            )
        )
        if fetches := fetch_log.read(new_files):
            self._append(fetches)
            new_files.coalesce(1).write.mode("append").parquet(str(self._log_files))
            if len(self._location(self._pages).glob("*_00000.*")) > self._compact_after:
                self.compact()
        release(new_files)
        return len(fetches.inputFiles()) if fetches else 0

    def pages(self) -> DataFrame:
        """Return the latest fetch per ``url_key``, partitioned by that key. ``html`` is set only for robots files."""
        with self._table(self._pages) as table_name:
            return get_latest_per_key(
                self._spark.table(table_name), ["url_key"], FETCH_ORDER
            )

    def compact(self) -> None:
        """Compact each bucket independently into a single file containing only the latest entries."""
        with publishing(self._pages) as staging, self._table(staging) as table_name:
            self.pages().write.insertInto(table_name)

    def _append(self, fetches: DataFrame) -> None:
        robots_text = when(is_robots_file("url_key"), col("html")).alias("html")
        entries = current_pages(fetches, "url", "location", robots_text).repartition(
            self.buckets, "url_key"
        )
        with self._table(self._pages) as table_name:
            entries.write.insertInto(table_name)

    def _location(self, pages_folder: Folder) -> Folder:
        return pages_folder / f"{_BUCKETS_PREFIX}{self.buckets}"

    @contextmanager
    def _table(self, pages_folder: Folder) -> Iterator[str]:
        """Register an external table for the duration of the block, since bucketing requires catalog metadata."""
        table_name = f"adsift_url_index_{uuid.uuid4().hex}"
        location = self._location(pages_folder)
        location.create()
        escaped_location = str(location).replace("\\", "\\\\").replace("'", "\\'")
        self._spark.sql(
            f"CREATE TABLE {table_name} ({_INDEX_SCHEMA}) USING parquet "
            f"CLUSTERED BY (url_key) SORTED BY (url_key) INTO {self.buckets} BUCKETS LOCATION '{escaped_location}'"
        )
        try:
            yield table_name
        finally:
            self._spark.sql(f"DROP TABLE {table_name}")
