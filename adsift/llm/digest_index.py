"""Exact deduplication against a persistent index of SHA-256 digests, using only DataFrame operations.

The index is a Parquet table, bucketed and sorted by digest. Each new batch is reduced to one row per digest,
sort-merge anti-joined with the index, and appended. Only the batch's digests are shuffled, never the index.
"""

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    equal_null,
    isnotnull,
    isnull,
    lit,
    lower,
    sha2,
    struct,
    unhex,
)

from adsift.operators.joins import anti_join_keys, semi_join_keys, lookup_join
from adsift.operators.sizing import get_shuffle_partitions
from adsift.sources.storage import Folder, materialize, resolve_output_folder

_BUCKETS_PREFIX = "buckets-"


def exact_duplicate_groups(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Add the documents to a digest index (a new one by default) and report which is kept in each duplicate group."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    index = DigestIndex(spark, resolve_output_folder(spark, index_dir, "digest_index"))
    dedup_results = index.add(docs)
    return dedup_results.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        lower(F.hex("digest")).alias("text_sha256"),
    )


class DigestIndex:
    """Persistent mapping from the ``digest`` of every text seen so far to the ``keep_id`` of its canonical document.

    ``buckets`` only applies to a new index and defaults to the session's shuffle partitions. The bucket count is
    stored in the path, so later sessions can open the index without a metastore. Concurrent writes are not supported.
    """

    def __init__(self, spark: SparkSession, folder: Folder, buckets: int | None = None):
        existing_bucket_counts = [
            int(path.rpartition(_BUCKETS_PREFIX)[2])
            for path in folder.glob(f"{_BUCKETS_PREFIX}*")
        ]
        self.buckets = (
            existing_bucket_counts[0]
            if existing_bucket_counts
            else buckets or get_shuffle_partitions(spark.range(0))
        )
        location = folder / f"{_BUCKETS_PREFIX}{self.buckets}"
        location.create()
        self._spark = spark
        self._table = (
            f"digest_index_{hashlib.sha256(str(location).encode()).hexdigest()[:24]}"
        )
        escaped_location = str(location).replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._table} (digest binary, keep_id bigint) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{escaped_location}'"
        )

    def entries(self) -> DataFrame:
        self._spark.catalog.refreshTable(self._table)
        return self._spark.table(self._table)

    def add(self, docs: DataFrame) -> DataFrame:
        """Index a batch and return ``doc_id``, ``digest``, ``keep_id``, ``group_size`` and ``kept`` for each row.

        An already indexed text retains its ``keep_id``; a new text gets its largest ``doc_id`` in the batch.
        ``group_size`` is the number of rows in the batch with that text. The operation is idempotent, so retrying
        a batch after a failure leaves the index unchanged and returns the same result.

        Texts are compared without normalization, and null is treated as empty. Non-null ids take precedence over
        null ids. Duplicate rows are each counted and returned. Other columns are ignored, and an empty batch
        returns no rows.
        """
        digests = materialize(
            docs.select(col("doc_id").cast("bigint"), _text_digest().alias("digest"))
        )
        groups = digests.groupBy("digest").agg(
            F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
        )
        # Materialize first, or Catalyst would join before aggregating and send all duplicates of a text to one task.
        # With one partition per bucket, the join needs no further shuffle and each batch adds one file per bucket.
        groups = materialize(groups).repartition(self.buckets, "digest")
        new_entries = groups.join(self.entries().hint("merge"), "digest", "left_anti")
        new_entries.select("digest", "keep_id").write.insertInto(self._table)

        resolved_groups = materialize(
            groups.drop("keep_id").join(self.entries().hint("merge"), "digest")
        )
        return lookup_join(digests, resolved_groups, "digest", "inner").select(
            "doc_id",
            "digest",
            "keep_id",
            "group_size",
            equal_null("doc_id", "keep_id").alias("kept"),
        )


def drop_exact_duplicates(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """Add ``docs`` to the index and return the canonical rows with all columns, keeping one copy of repeated rows.

    Rows with a unique text are never shuffled.
    """
    duplicates = index.add(docs).filter((col("group_size") > 1) | ~col("kept"))
    duplicate_ids = materialize(duplicates.select("doc_id").distinct())
    candidates = semi_join_keys(docs, duplicate_ids).union(
        docs.filter(isnull("doc_id"))
    )
    hashed_candidates = candidates.select(
        _text_digest().alias("digest"), struct("*").alias("row")
    ).alias("entered")
    is_canonical = (col("entered.digest") == col("index.digest")) & equal_null(
        "row.doc_id", "keep_id"
    )
    canonical_rows = (
        hashed_candidates.join(index.entries().alias("index"), is_canonical)
        .select("entered.*")
        .dropDuplicates(["digest"])
    )
    return anti_join_keys(docs.filter(isnotnull("doc_id")), duplicate_ids).union(
        canonical_rows.select("row.*")
    )


def _text_digest() -> Column:
    return unhex(sha2(coalesce("text", lit("")), 256))


# Reference implementation of exact_duplicate_groups in DuckDB SQL.
EXACT_DUPLICATE_GROUPS_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""
