"""Append-only fetch log for download results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, current_timestamp, isnotnull

from adsift.sources.storage import Folder
from adsift.sources.tables import PAGE_FETCHES_SCHEMA

_FAILURES_SCHEMA = "url string, fetched_at timestamp, error string, fetch_id bigint"


class PageStore:
    """The table ``page_fetches.parquet`` with every response, and ``failures`` with the tries that got none."""

    def __init__(self, spark: SparkSession, output: Folder):
        self._spark = spark
        self._fetches = output / "page_fetches.parquet"
        self._failures = output / "failures"
        self._fetches.create()
        self._failures.create()
        self.next_id = self.tries().agg(F.max("fetch_id") + 1).first()[0] or 0

    def fetches(self) -> DataFrame:
        return self._spark.read.schema(PAGE_FETCHES_SCHEMA).parquet(str(self._fetches))

    def tries(self) -> DataFrame:
        """Return the union of both tables. IDs increase with each attempt at a URL; a null status means no response."""
        return self.fetches().unionByName(
            self._read_failures(), allowMissingColumns=True
        )

    def append(self, attempts: DataFrame) -> None:
        """Append fetch attempts whose IDs start at ``next_id``. ``attempts`` is evaluated more than once."""
        max_id, response_count, failure_count = attempts.agg(
            F.max("fetch_id"), count("status"), count("error")
        ).first()
        if response_count:
            responses = attempts.filter(isnotnull("status")).withColumn(
                "stored_at", current_timestamp()
            )
            responses.select(self.fetches().columns).write.mode("append").parquet(
                str(self._fetches)
            )
        if failure_count:
            failures = attempts.filter(isnotnull("error")).select(
                self._read_failures().columns
            )
            failures.write.mode("append").parquet(str(self._failures))
        self.next_id = self.next_id if max_id is None else max_id + 1

    def _read_failures(self) -> DataFrame:
        return self._spark.read.schema(_FAILURES_SCHEMA).parquet(str(self._failures))
