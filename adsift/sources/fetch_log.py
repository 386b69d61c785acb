"""File-level access to the growing fetch log, for derived tables that track which files they have ingested."""

from pyspark.sql import DataFrame, SparkSession

from adsift.sources.storage import Folder
from adsift.sources.tables import PAGE_FETCHES_SCHEMA, validate_columns

# A file that is overwritten at the same path counts as a new file.
LOG_FILES_SCHEMA = "path string, length bigint, modificationTime timestamp"


class FetchLog:
    """The Parquet table at ``path``, with a snapshot of its file listing in ``files``."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path
        self.files = (
            spark.read.format("binaryFile")
            .load(path)
            .select("path", "length", "modificationTime")
        )

    def files_beyond(self, ingested_files: DataFrame) -> DataFrame:
        """Return the log files that are not in ``ingested_files``."""
        return self.files.join(ingested_files, self.files.columns, "left_anti")

    def read(self, files: DataFrame) -> DataFrame | None:
        """Validate the columns of ``files`` and read their fetches. Return None if ``files`` is empty."""
        # Safe to collect: the driver needs these paths anyway to plan the scan.
        if not (paths := [row.path for row in files.select("path").collect()]):
            return None
        is_single_file = paths == [str(Folder(self._spark.sparkContext, self._path))]
        options = {} if is_single_file else {"basePath": self._path}
        validate_columns(
            self._spark.read.options(**options).parquet(*paths),
            PAGE_FETCHES_SCHEMA,
            f"Table {self._path}",
        )
        return (
            self._spark.read.options(**options)
            .schema(PAGE_FETCHES_SCHEMA)
            .parquet(*paths)
        )
