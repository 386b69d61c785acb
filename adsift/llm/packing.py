"""Pack documents into training sequences with the Harmonic bin packing algorithm (Lee and Lee 1985).

Size class k holds pieces that fit exactly k to a sequence, and a sequence is closed once it has k pieces.
The algorithm is online and needs only one open sequence per class, so each task packs its own partition
in constant memory and no tokens are shuffled.
"""

import os
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, inline, spark_partition_id, substr
from pyspark.sql.pandas.types import from_arrow_schema

from adsift.llm.batches import (
    MIN_TASK_BYTES,
    limit_arrow_batch_size,
    binary_array_from_offsets,
    iter_releasing_memory,
    whole_text,
)
from adsift.llm.tokens import TOKEN_ID_DTYPE, DocumentTokenizer
from adsift.operators.sizing import repartition_if_small

_PIECE_TYPE = pa.struct(
    dict.fromkeys(["doc_id", "start", "length", "doc_tokens", "offset"], pa.int64())
)
_SEQUENCE_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "input_ids": pa.binary(),
        "pieces": pa.list_(_PIECE_TYPE),
    }
)

# Number of low bits of a sequence id that hold its position within the partition. The high bits hold the partition id.
_POSITION_BITS = 33


def packing_report(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 1024-token sequences and report the location of each piece."""
    docs = repartition_if_small(
        spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id", MIN_TASK_BYTES
    )
    return build_training_pieces(docs, tokenizer_dir).drop("token_ids")


def build_training_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack ``docs`` and return one row per piece, with its binary-encoded ``token_ids`` and their checksum."""
    tokenizer_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    tokenizer = DocumentTokenizer(
        os.path.join(tokenizer_dir, "byte_bpe_50k.json"), end_id=0
    )
    return explode_packed_pieces(pack_documents(docs, tokenizer)).select(
        "doc_id",
        "start",
        "length",
        crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


class Piece(NamedTuple):
    """A contiguous slice of one document's token ids."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray


@dataclass(frozen=True)
class HarmonicPackingConfig:
    """Sequence capacity and size class settings for Harmonic packing.

    Pieces short enough to fit ``classes`` or more to a sequence share the last class, which is packed next-fit.
    A piece that would leave more than ``max_waste`` tokens of its slot unused is split to exactly fill a slot
    of the next class. With ``max_waste=capacity``, only documents longer than the capacity are split.
    """

    capacity: int = 1024
    classes: int = 12
    max_waste: int = 24

    def class_of(self, length: int) -> int:
        return min(self.capacity // length, self.classes)

    def cuts(self, doc_tokens: int) -> Iterator[tuple[int, int]]:
        """Yield the start and end token offsets of each piece of a document."""
        start = 0
        while length := min(doc_tokens - start, self.capacity):
            size_class = self.class_of(length)
            if (
                size_class < self.classes
                and self.capacity // size_class - length > self.max_waste
            ):
                length = self.capacity // (size_class + 1)
            yield start, start + length
            start += length


class _OpenSequences:
    """Buffers one partially filled sequence per size class."""

    def __init__(self, config: HarmonicPackingConfig):
        self._shape = config
        self._by_class: dict[int, list[Piece]] = {}

    def add(self, doc_id: int | None, ids: np.ndarray) -> Iterator[list[Piece]]:
        """Add a document's pieces and yield any sequences that are closed as a result."""
        config = self._shape
        for start, end in config.cuts(len(ids)):
            size_class = config.class_of(end - start)
            used_tokens = sum(
                len(piece.ids) for piece in self._by_class.get(size_class, ())
            )
            if used_tokens + end - start > config.capacity:
                yield self._by_class.pop(size_class)
            pieces = self._by_class.setdefault(size_class, [])
            pieces.append(Piece(doc_id, start, len(ids), ids[start:end]))
            if len(pieces) == size_class < config.classes:
                yield self._by_class.pop(size_class)

    def rest(self) -> list[list[Piece]]:
        return list(self._by_class.values())


def pack_documents(
    docs: DataFrame,
    tokenizer: DocumentTokenizer,
    config: HarmonicPackingConfig = HarmonicPackingConfig(),
    pad_id: int = 0,
) -> DataFrame:
    """Return one row per sequence: a unique ``sequence_id``, padded binary-encoded ``input_ids``, and ``pieces``.

    Each piece records its ``doc_id``, its ``start`` within the document's ``doc_tokens`` tokens, its ``length`` and
    its ``offset`` in the sequence. Every row of ``docs`` is packed, including duplicates and rows with a null id.
    Null or empty text produces only the end token. Other columns are ignored, and empty input returns no rows.
    """

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_sequences = _OpenSequences(config)
        base_id = 0
        n_emitted = 0
        for batch in iter_releasing_memory(batches):
            base_id = batch["partition"][0].as_py() << _POSITION_BITS
            ids, offsets = tokenizer(batch["text"])
            closed_sequences = [
                sequence
                for doc_id, (start, end) in zip(
                    batch["doc_id"].to_pylist(), pairwise(offsets.tolist())
                )
                for sequence in open_sequences.add(doc_id, ids[start:end])
            ]
            yield _build_sequence_batch(
                closed_sequences, base_id + n_emitted, config.capacity, pad_id
            )
            n_emitted += len(closed_sequences)
        yield _build_sequence_batch(
            open_sequences.rest(), base_id + n_emitted, config.capacity, pad_id
        )

    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select(col("doc_id").cast("bigint"), whole_text("text").alias("text"))
    # Sort into a deterministic row order so that a retried task produces identical sequences.
    sorted_texts = texts.sortWithinPartitions("doc_id", "text").withColumn(
        "partition", spark_partition_id()
    )
    return sorted_texts.mapInArrow(pack_partition, from_arrow_schema(_SEQUENCE_SCHEMA))


def explode_packed_pieces(sequences: DataFrame) -> DataFrame:
    """Explode ``pack_documents`` output to one row per piece, slicing its binary ``token_ids`` from the sequence."""
    bytes_per_token = TOKEN_ID_DTYPE.itemsize
    token_ids = substr(
        "input_ids",
        col("offset") * bytes_per_token + 1,
        col("length") * bytes_per_token,
    )
    return (
        sequences.select("*", inline("pieces"))
        .withColumn("token_ids", token_ids)
        .drop("input_ids", "pieces")
    )


def _build_sequence_batch(
    sequences: list[list[Piece]], first_id: int, capacity: int, pad_id: int
) -> pa.RecordBatch:
    input_ids = np.full((len(sequences), capacity), pad_id, TOKEN_ID_DTYPE)
    piece_metadata = []
    for row, pieces in zip(input_ids, sequences):
        piece_metadata.append([])
        offset = 0
        for piece in pieces:
            row[offset : offset + len(piece.ids)] = piece.ids
            piece_metadata[-1].append(
                (piece.doc_id, piece.start, len(piece.ids), piece.doc_tokens, offset)
            )
            offset += len(piece.ids)
    row_indices = np.arange(len(sequences))
    encoded_ids = binary_array_from_offsets(
        input_ids.ravel().view(np.uint8),
        row_indices * capacity * TOKEN_ID_DTYPE.itemsize,
    )
    return pa.record_batch(
        [first_id + row_indices, encoded_ids, piece_metadata], _SEQUENCE_SCHEMA
    )
