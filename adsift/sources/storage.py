"""Storage utilities for the cluster's shared file system: intermediate tables and output publishing.

This module only deletes folders that it has just created.
"""

import json
import logging
import re
import tempfile
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing, contextmanager
from contextvars import ContextVar
from datetime import UTC, datetime
from functools import cache, reduce
from weakref import WeakKeyDictionary

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from adsift.operators.sizing import get_shuffle_partitions

log = logging.getLogger(__name__)

# Above this file count, listing with a Spark job is faster than making JVM calls for each file.
FEW_FILES = 64


@cache
def _get_hadoop_path_class(context: SparkContext) -> Callable:
    return context._jvm.org.apache.hadoop.fs.Path


class Folder:
    """A path on any Hadoop file system. ``str()`` returns a path suitable for Spark readers and writers."""

    def __init__(self, context: SparkContext, path: str):
        self._context = context
        unqualified_path = _get_hadoop_path_class(context)(str(path))
        self._file_system = unqualified_path.getFileSystem(
            context._jsc.hadoopConfiguration()
        )
        self._path = self._file_system.makeQualified(unqualified_path)
        self._text = self._path.toString()

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self._context, f"{self}/{name}")

    @property
    def name(self) -> str:
        return self._text.rpartition("/")[2]

    @property
    def parent(self) -> "Folder":
        return Folder(self._context, self._path.getParent().toString())

    @property
    def uri(self) -> str:
        """The path as a PyArrow-compatible URI: percent-encoded, with the ``s3a`` scheme replaced by ``s3``."""
        return re.sub("^s3a:", "s3:", self._path.toUri().toASCIIString())

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths under this folder that match a glob pattern."""
        return sorted(
            status.getPath().toString()
            for status in self._file_system.globStatus((self / pattern)._path)
        )

    def file_sizes(self) -> dict[str, int]:
        """Return file sizes keyed by relative path, listing recursively and skipping hidden and empty files."""

        def walk(path: object, prefix: str) -> Iterator[tuple[str, int]]:
            for status in self._file_system.listStatus(path):
                if (name := (child := status.getPath()).getName()).startswith(
                    ("_", ".")
                ) and "=" not in name:
                    continue
                if status.isDirectory():
                    yield from walk(child, f"{prefix}{name}/")
                elif size := status.getLen():
                    yield prefix + name, size

        if not self.exists():
            return {}
        if self._file_system.getContentSummary(self._path).getFileCount() <= FEW_FILES:
            return dict(sorted(walk(self._path, "")))
        files_df = (
            SparkSession.active()
            .read.format("binaryFile")
            .load(self._text, recursiveFileLookup=True)
        )
        return {
            path[len(self._text) + 1 :]: size
            for path, size in sorted(files_df.select("path", "length").collect())
        }

    def size(self) -> int:
        """Return the total size in bytes of all files under this folder."""
        return self._file_system.getContentSummary(self._path).getLength()

    def create(self) -> None:
        self._file_system.mkdirs(self._path)

    def touch(self, name: str) -> None:
        """Create an empty file in the folder."""
        self._file_system.create((self / name)._path).close()

    def write_text(self, text: str) -> None:
        """Write ``text`` to a new file at this path, failing if it already exists."""
        with closing(self._file_system.create(self._path, False)) as stream:
            stream.write(bytearray(text.encode()))

    def read_text(self) -> str:
        with closing(self._file_system.open(self._path)) as stream:
            return stream.readAllBytes().decode()

    def move_to(self, target: "Folder") -> None:
        """Rename the folder or file; ``target`` must not exist."""
        target.parent.create()
        if target.exists() or not self._file_system.rename(self._path, target._path):
            raise OSError(f"Could not move {self} to {target}")


class ManagedFolder(Folder):
    """A new, uniquely named folder owned by this run, and therefore the only folder type that can be deleted."""

    def __init__(self, parent: Folder, prefix: str):
        super().__init__(parent._context, f"{parent}/{prefix}-{uuid.uuid4().hex[:16]}")

    def remove(self) -> None:
        self._file_system.delete(self._path, True)

    def remove_on_exit(self) -> None:
        self.create()
        self._file_system.deleteOnExit(self._path)


_scratch_tables: WeakKeyDictionary[DataFrame, ManagedFolder] = WeakKeyDictionary()
_intermediate_folders: ContextVar[list[ManagedFolder]] = ContextVar(
    "intermediate_folders"
)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names.

    Only a session without executors of its own may do without the setting. It gets a temporary folder, which
    is removed with all that it holds when the application ends.
    """
    context = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or context.getCheckpointDir()
    ):
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", context.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return str(_get_scratch_folder(context, f"file:{tempfile.gettempdir()}"))


@cache
def _get_scratch_folder(context: SparkContext, shared: str) -> Folder:
    scratch_folder = ManagedFolder(Folder(context, shared), "adsift-scratch")
    scratch_folder.remove_on_exit()
    return scratch_folder


def _new_table_folder(spark: SparkSession) -> ManagedFolder:
    folder = ManagedFolder(
        _get_scratch_folder(spark.sparkContext, get_shared_folder(spark)), "table"
    )
    _intermediate_folders.get([]).append(folder)
    return folder


def materialize(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` to the shared folder and read it back, so it is computed once and survives executor loss.

    Unlike a checkpoint, the table is compressed, supports column pruning and gives the planner accurate size
    statistics. Filters on the ``partition_by`` columns benefit from partition pruning. The table is deleted by
    ``release``, or otherwise when the application exits.
    """
    spark = df.sparkSession
    folder = _new_table_folder(spark)
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False)
    writer.parquet(str(folder), partitionBy=list(partition_by) or None)
    materialized_df = spark.read.schema(df.schema).parquet(str(folder))
    _scratch_tables[materialized_df] = folder
    return materialized_df


def materialize_with_cleanup(build: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``build``, then delete the intermediate scratch tables it created."""
    folders = []
    token = _intermediate_folders.set(folders)
    try:
        df = build()
    finally:
        _intermediate_folders.reset(token)
    materialized_df = materialize(df)
    for folder in folders:
        folder.remove()
    return materialized_df


def materialize_bucketed(df: DataFrame, key: str) -> DataFrame:
    """Materialize ``df`` bucketed by ``key``, so repeated joins on that key do not shuffle it."""
    spark = df.sparkSession
    num_buckets = get_shuffle_partitions(df)
    folder = _new_table_folder(spark)
    table_name = f"adsift_{folder.name.replace('-', '_')}"
    writer = (
        df.repartition(num_buckets, key).write.bucketBy(num_buckets, key).sortBy(key)
    )
    writer.saveAsTable(table_name, format="parquet", path=str(folder))
    bucketed_df = spark.table(table_name)
    # The DataFrame retains the metadata it needs, so the catalog entry can be dropped.
    spark.sql(f"DROP TABLE {table_name}")
    _scratch_tables[bucketed_df] = folder
    return bucketed_df


def release(*dfs: DataFrame) -> None:
    """Delete the files of materialized DataFrames, which must no longer be in use. Other DataFrames are ignored."""
    for df in dfs:
        if folder := _scratch_tables.pop(df, None):
            folder.remove()


class AppendOnlyTable:
    """An append-only scratch table for iterative jobs, so each iteration writes only its new rows."""

    def __init__(self, initial_df: DataFrame):
        self.rows = materialize(initial_df)
        self._folder = str(_scratch_tables.pop(self.rows))

    def append(self, df: DataFrame) -> None:
        """Append ``df``. DataFrames previously derived from ``self.rows`` do not see the new rows."""
        df.select(self.rows.columns).to(self.rows.schema).write.mode("append").parquet(
            self._folder
        )
        self.rows = df.sparkSession.read.schema(self.rows.schema).parquet(self._folder)


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, job: str
) -> Folder:
    """Return ``output_dir`` if given, otherwise a new folder for this run of ``job`` under the shared folder."""
    if output_dir is not None:
        return Folder(spark.sparkContext, output_dir)
    folder = ManagedFolder(
        Folder(spark.sparkContext, f"{get_shared_folder(spark)}/adsift-output"), job
    )
    log.info("%s writes to %s", job, folder)
    return folder


class CorruptExportError(OSError):
    """Raised when a file listed in an export's manifest is missing or has an unexpected size."""


class Export:
    """An output folder committed atomically through a manifest, so an interruption always leaves a complete export.

    New files are written to a staging folder, then committed by publishing a small manifest of their names and sizes.
    Folders are moved only after the commit, since on an object store a move is a slow file-by-file copy: the previous
    export goes to ``_replaced``, and the new one takes its place. During the move, ``files`` resolves each committed
    file to its current location. The next writer completes an interrupted move. Concurrent writers are not supported.
    """

    def __init__(self, target: Folder):
        self._target = target
        self._manifests = target.parent / f"_manifests/{target.name}"

    def commit(self, staging: Folder) -> None:
        """Commit the files in ``staging``, which must be a subfolder of ``_staging`` next to the target."""
        self.settle()
        manifest = {
            "version": self._newest_manifest().get("version", 0) + 1,
            "committed_at": _utc_timestamp(),
            "staging": staging.name,
            "files": staging.file_sizes(),
        }
        staging.create()
        draft_path = self._manifests / f"{staging.name}.draft"
        draft_path.write_text(json.dumps(manifest, indent=1))
        draft_path.move_to(self._manifests / f"{manifest['version']:08d}.json")
        self.settle()

    def settle(self) -> None:
        """Move the committed files into the target folder, for tools that do not read manifests."""
        manifest = self._newest_manifest()
        if self._is_settled(manifest):
            return
        staging = self._staging(manifest)
        version = f"{manifest['version']:08d}"
        if not (self._manifests / f"{version}.cleared").exists():
            if self._target.exists():
                self._target.move_to(
                    self._target.parent
                    / f"_replaced/{_utc_timestamp()}/{self._target.name}"
                )
            self._manifests.touch(f"{version}.cleared")
        _move_folder(staging, self._target)
        self._manifests.touch(f"{version}.settled")

    def files(self) -> list[str]:
        """Return the committed file paths, validated by size, or the target folder if no files are recorded."""
        locations = self._locate(self._newest_manifest())
        return [f"{folder}/{name}" for name, folder in locations.items()] or [
            str(self._target)
        ]

    def first_file(self, below: str) -> str | None:
        """Return the path of the first committed file in the subfolder ``below``, or None if it has none."""
        manifest = self._newest_manifest()
        name = next(
            (
                name
                for name in manifest.get("files", ())
                if name.startswith(f"{below}/")
            ),
            None,
        )
        return (
            name
            and f"{self._target if self._is_settled(manifest) else self._locate(manifest)[name]}/{name}"
        )

    def table(self, spark: SparkSession, below: str, schema: str) -> DataFrame:
        """Read the committed Parquet table in the subfolder ``below``. The table may be partitioned."""
        manifest = self._newest_manifest()
        if self._is_settled(manifest):
            return spark.read.schema(schema).parquet(f"{self._target}/{below}")
        paths_by_base = defaultdict(list)
        for name, folder in self._locate(manifest).items():
            if name.startswith(f"{below}/"):
                paths_by_base[f"{folder}/{below}"].append(f"{folder}/{name}")
        dfs = [
            spark.read.schema(schema).option("basePath", base).parquet(*paths)
            for base, paths in paths_by_base.items()
        ]
        return reduce(
            DataFrame.unionByName, dfs, spark.createDataFrame([], schema).limit(0)
        )

    def _locate(self, manifest: dict) -> dict[str, Folder]:
        """Map each committed file to its current folder. A file stays in staging until it is fully in the target."""
        if not manifest:
            return {}
        folders = (
            [self._target]
            if self._is_settled(manifest)
            else [self._target, self._staging(manifest)]
        )
        locations = {
            file: folder for folder in folders for file in folder.file_sizes().items()
        }
        if missing := [
            name
            for name, size in manifest["files"].items()
            if (name, size) not in locations
        ]:
            raise CorruptExportError(
                f"{len(missing)} files of {self._target} are missing or altered, such as {missing[0]}"
            )
        return {name: locations[name, size] for name, size in manifest["files"].items()}

    def _newest_manifest(self) -> dict:
        paths = self._manifests.glob("*.json")
        return (
            json.loads((self._manifests / paths[-1].rpartition("/")[2]).read_text())
            if paths
            else {}
        )

    def _is_settled(self, manifest: dict) -> bool:
        return (
            not manifest
            or (self._manifests / f"{manifest['version']:08d}.settled").exists()
        )

    def _staging(self, manifest: dict) -> Folder:
        return self._target.parent / f"_staging/{manifest['staging']}"


def _utc_timestamp() -> str:
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}"


def _move_folder(source: Folder, target: Folder) -> None:
    """Rename a folder, or resume an interrupted move by moving the remaining files."""
    if target.exists():
        for name in sorted(source.file_sizes().keys() - target.file_sizes().keys()):
            (source / name).move_to(target / name)
    elif source.exists():
        source.move_to(target)


@contextmanager
def publishing(target: Folder) -> Iterator[Folder]:
    """Yield a staging folder and commit it as the ``Export`` at ``target`` if the block succeeds."""
    staging = ManagedFolder(target.parent / "_staging", target.name)
    try:
        yield staging
    except BaseException:
        staging.remove()
        raise
    Export(target).commit(staging)


def publish_table(df: DataFrame, target: Folder) -> DataFrame:
    """Publish ``df`` as a Parquet table at ``target`` and read it back."""
    with publishing(target) as staging:
        df.write.parquet(str(staging))
    return df.sparkSession.read.schema(df.schema).parquet(str(target))
