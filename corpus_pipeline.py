"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory. Its result is
materialized as Parquet and read back, so losing an executor recomputes at most one stage's tasks. Every stage
except the last preserves its input columns. See each operator's docstring for how it handles null ids, null or
empty texts, duplicate rows and empty tables.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from adsift.llm.batches import MIN_TASK_BYTES, limit_arrow_batch_size
from adsift.llm.digest_index import DigestIndex, drop_exact_duplicates
from adsift.llm.jaccard import drop_near_duplicates
from adsift.llm.learning import held_out
from adsift.llm.packing import build_training_pieces
from adsift.llm.pii import PiiModel, redact_documents
from adsift.llm.toxicity import ToxicityModel, drop_toxic
from adsift.operators.sizing import repartition_if_small
from adsift.sources.storage import (
    materialize_with_cleanup,
    resolve_output_folder,
    release,
)

# The joins fill the executor heaps, so use smaller Arrow batches than a standalone operator would.
BATCH_BYTES = 3 << 19


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the ``labels`` table."""
    limit_arrow_batch_size(spark, BATCH_BYTES)
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return drop_toxic(docs, ToxicityModel.fit(docs, labels.filter(~held_out())))


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents by exact text, keeping the one with the largest id."""
    return drop_exact_duplicates(
        docs, DigestIndex(spark, resolve_output_folder(spark, None, "digest_index"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents by five-word shingle similarity and keep the one with the smallest id in each cluster."""
    limit_arrow_batch_size(spark, BATCH_BYTES)
    return drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders, without dropping any documents."""
    limit_arrow_batch_size(spark, BATCH_BYTES)
    return redact_documents(docs, PiiModel.fit(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and its position in a 1024-token sequence."""
    limit_arrow_batch_size(spark, BATCH_BYTES)
    return build_training_pieces(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_duplicates),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("pii", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final stage's output."""
    docs = repartition_if_small(
        spark.read.parquet(f"{sf_dir}/documents.parquet"), "doc_id", MIN_TASK_BYTES
    )
    for _, stage in STAGES:
        docs, previous_docs = (
            materialize_with_cleanup(partial(stage, spark, docs, sf_dir)),
            docs,
        )
        release(previous_docs)
    return docs
