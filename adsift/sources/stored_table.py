"""A Parquet table that is updated incrementally, one batch at a time."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from adsift.sources.storage import Folder, ManagedFolder

_COMMITTED = "_COMMITTED"


class StoredTable:
    """A merge-on-read table stored as numbered Parquet folders, each a full snapshot or an incremental batch.

    A folder is visible only once it has a commit marker, so an interrupted batch leaves the previous state
    readable. ``merge`` combines rows with the same key into one and must be commutative and associative. It
    is applied on read, so write cost scales with the batch rather than the table. The table is compacted
    only when more than ``compact_after`` batches have accumulated to half its base size. Without ``merge``
    the table is append-only. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: Folder,
        schema: StructType | str,
        merge: Callable[[DataFrame], DataFrame] | None = None,
        compact_after: int = 32,
    ):
        self._spark = spark
        self._folder = folder
        self._schema = schema
        self._merge = merge or (lambda df: df)
        self._compact_after = compact_after
        self._written: list[ManagedFolder] = []

    @property
    def version(self) -> int:
        """The ID of the last committed batch, or -1 for a new table."""
        return max((_parse_version(path) for path in self._committed()), default=-1)

    def read(self) -> DataFrame:
        """Return the table's current rows."""
        paths = self._current()
        if not paths:
            return self._spark.createDataFrame([], self._schema).limit(0)
        df = self._spark.read.schema(self._schema).parquet(*paths)
        return self._merge(df) if len(paths) > 1 else df

    def upsert(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Merge ``df`` into the table. Streaming callers pass ``batch_id`` so that replayed batches are skipped."""
        version = self.version
        if batch_id is not None and batch_id <= version:
            return
        self._commit(
            self._merge(df), version + 1 if batch_id is None else batch_id, "batch"
        )
        if self._is_fragmented():
            self.replace(self.read())

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df`` and delete the folders previously written by this instance."""
        superseded_folders = list(self._written)
        self._commit(df, max(self.version, 0), "whole")
        for folder in superseded_folders:
            folder.remove()
            self._written.remove(folder)

    def obsolete_folders(self) -> list[str]:
        """Return folders from earlier runs that are no longer part of the table. Its owner may delete them."""
        return sorted(set(self._folder.glob("*-*")) - set(self._current()))

    def _is_fragmented(self) -> bool:
        paths = self._current()
        if len(paths) <= self._compact_after:
            return False
        base_size, *batch_sizes = (
            Folder(self._spark.sparkContext, path).size() for path in paths
        )
        return sum(batch_sizes) >= base_size / 2

    def _commit(self, df: DataFrame, version: int, commit_type: str) -> None:
        sequence_number = (
            max((int(_label(path)[0]) for path in self._committed()), default=-1) + 1
        )
        folder = ManagedFolder(
            self._folder, f"{sequence_number:08d}-{commit_type}-{version}"
        )
        try:
            df.write.parquet(str(folder))
        except BaseException:
            folder.remove()
            raise
        folder.touch(_COMMITTED)
        self._written.append(folder)

    def _committed(self) -> list[str]:
        return [
            marker.rpartition("/")[0] for marker in self._folder.glob(f"*/{_COMMITTED}")
        ]

    def _current(self) -> list[str]:
        paths = self._committed()
        return paths[
            max(
                (i for i, path in enumerate(paths) if _label(path)[1] == "whole"),
                default=0,
            ) :
        ]


def _label(path: str) -> list[str]:
    return path.rpartition("/")[2].split("-")


def _parse_version(path: str) -> int:
    return int(_label(path)[2])
