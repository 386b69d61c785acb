"""Store token ids as Arrow IPC files that a trainer can memory-map.

A folder holds shards and a Parquet ``manifest``. Within a shard, documents are concatenated in ``doc_id`` order
and packed into fixed-length sequences; only the last sequence is padded. Each file is an Arrow stream of fixed-size
record batches with a footer, so any sequence can be located by its index and read zero-copy. The schema is:

- ``input_ids``: a fixed-size list of 16-bit or, for a large vocabulary, 32-bit unsigned integers;
- ``attention_mask``: a fixed-size list of booleans, false for padding;
- ``doc_ids`` and ``doc_offsets``: the documents that begin in the sequence, and their start offsets within it.
"""

import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, floor, length, zeroifnull

from adsift.llm.batches import (
    limit_arrow_batch_size,
    binary_array_from_offsets,
    flatten_lists,
    offsets_to_parent_indices,
    whole_text,
)
from adsift.llm.tokens import TOKEN_ID_DTYPE, DocumentTokenizer
from adsift.operators.sizing import get_shuffle_partitions
from adsift.sources.storage import Folder, resolve_output_folder, publishing

# A shard is flushed once it reaches this many tokens, which bounds the memory of the task that writes it.
SHARD_TOKENS = 16 << 20

_TOKENS_PER_BATCH = 1 << 19
_MANIFEST_SCHEMA = (
    "partition int, part int, file string, documents bigint, tokens bigint"
)


def export_token_ids(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write token ids as Arrow files to ``tokens``, and read back each document's offset, length and checksum."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    tokenizer_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    tokenizer = DocumentTokenizer(
        os.path.join(tokenizer_dir, "word_bpe_49k.json"), end_id=2
    )
    folder = resolve_output_folder(spark, output_dir, "token_ids") / "tokens"
    write_token_files(docs, tokenizer, folder)
    stored = read_token_files(spark, folder)
    n_tokens = floor(length("token_ids") / TOKEN_ID_DTYPE.itemsize).alias("n_tokens")
    return stored.select(
        "doc_id", "start", n_tokens, crc32("token_ids").alias("ids_crc32")
    )


def write_token_files(
    docs: DataFrame,
    tokenizer: DocumentTokenizer,
    target: Folder,
    sequence_length: int = 1024,
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Tokenize all documents and publish the shards to ``target``.

    Texts are range-partitioned and sorted by ``doc_id``, and each task encodes and writes its partition. Spark commits
    the manifest, so it lists only files from successful task attempts. Files not in the manifest are not published.

    Every row is written, including duplicates; null ids sort first, and ties are ordered by text. A null or empty
    text yields only the end-of-document token. Other columns are ignored, and empty input gives an empty manifest.
    """
    id_dtype = np.uint16 if tokenizer.id_count <= 1 << 16 else np.uint32
    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select(col("doc_id").cast("bigint"), whole_text("text").alias("text"))
    sorted_texts = texts.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )

    with publishing(target) as staging:
        staging.create()
        staging_uri = staging.uri

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            file_system, folder = pyarrow.fs.FileSystem.from_uri(staging_uri)
            partition_id = TaskContext.get().partitionId()
            for shard_idx, (doc_ids, ids, lengths) in enumerate(
                _iter_shards(batches, tokenizer, id_dtype, shard_tokens)
            ):
                file_name = (
                    f"{partition_id:06d}-{shard_idx:04d}-{uuid.uuid4().hex[:8]}.arrow"
                )
                sequences = _build_sequence_table(
                    doc_ids, ids, lengths, sequence_length
                )
                with file_system.open_output_stream(f"{folder}/{file_name}") as sink:
                    with pa.ipc.new_file(sink, sequences.schema) as writer:
                        writer.write_table(
                            sequences, max(_TOKENS_PER_BATCH // sequence_length, 1)
                        )
                shard_info = {
                    "partition": np.int32([partition_id]),
                    "part": np.int32([shard_idx]),
                    "file": [file_name],
                }
                yield pa.record_batch(
                    {**shard_info, "documents": [len(doc_ids)], "tokens": [len(ids)]}
                )

        sorted_texts.mapInArrow(write_partition, _MANIFEST_SCHEMA).write.parquet(
            str(staging / "manifest")
        )
        manifest = docs.sparkSession.read.schema(_MANIFEST_SCHEMA).parquet(
            str(staging / "manifest")
        )
        written_files = {path.rpartition("/")[2] for path in staging.glob("*.arrow")}
        for file_name in written_files - set(
            manifest.select("file").toArrow()["file"].to_pylist()
        ):
            (staging / file_name).move_to(
                staging.parent / f"{staging.name}-abandoned/{file_name}"
            )


def read_token_files(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return one row per document: ``doc_id``, its global token offset ``start``, and its packed ``token_ids``."""
    folder_uri = folder.uri

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in batch.to_pylist()):
            yield from TokenFile(f"{folder_uri}/{shard['file']}").documents(
                shard["start"]
            )

    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(str(folder / "manifest"))
    # The unpartitioned window is cheap: the running total is over one row per shard, not per document.
    preceding_window = Window.orderBy("partition", "part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    shards = manifest.select(
        "file", zeroifnull(F.sum("tokens").over(preceding_window)).alias("start")
    )
    return shards.repartition(get_shuffle_partitions(shards)).mapInArrow(
        read_shards, "doc_id bigint, start bigint, token_ids binary"
    )


class TokenFile:
    """Random access to the sequences of one shard. Local files are memory-mapped."""

    def __init__(self, uri: str):
        file_system, path = pyarrow.fs.FileSystem.from_uri(uri)
        is_local = isinstance(file_system, pyarrow.fs.LocalFileSystem)
        self._reader = pa.ipc.open_file(
            pa.memory_map(path) if is_local else file_system.open_input_file(path)
        )
        self._batch_rows = len(self._reader.get_batch(0))
        self.sequence_length = self._reader.schema.field("input_ids").type.list_size

    def __len__(self) -> int:
        num_full_batches = self._reader.num_record_batches - 1
        return num_full_batches * self._batch_rows + len(
            self._reader.get_batch(num_full_batches)
        )

    def __getitem__(self, number: int) -> tuple[pa.Array, pa.Array]:
        """Return the token ids and attention mask of a sequence as zero-copy views."""
        batch_idx, row_idx = divmod(number, self._batch_rows)
        if not 0 <= batch_idx < self._reader.num_record_batches:
            raise IndexError(f"No sequence {number}")
        batch = self._reader.get_batch(batch_idx)
        return (
            batch["input_ids"][row_idx].values,
            batch["attention_mask"][row_idx].values,
        )

    def documents(self, start: int = 0) -> Iterator[pa.RecordBatch]:
        """Yield the shard's documents, with token offsets counted from ``start``.

        The last document of a record batch may continue in the next one, so it is buffered until it is complete.
        """
        ids = np.empty(0, TOKEN_ID_DTYPE)
        offsets = np.empty(0, np.int64)
        doc_ids = pa.array([], pa.int64())
        for batch_idx in range(self._reader.num_record_batches):
            batch = self._reader.get_batch(batch_idx)
            doc_offsets, list_offsets = flatten_lists(batch["doc_offsets"])
            offsets = np.append(
                offsets,
                len(ids)
                + offsets_to_parent_indices(list_offsets) * self.sequence_length
                + doc_offsets,
            )
            doc_ids = pa.concat_arrays([doc_ids, batch["doc_ids"].flatten()])
            unpadded = (
                batch["input_ids"].flatten().filter(batch["attention_mask"].flatten())
            )
            ids = np.append(ids, unpadded.to_numpy())
            if batch_idx == self._reader.num_record_batches - 1:
                offsets = np.append(offsets, len(ids))
            num_docs = len(offsets) - 1
            num_tokens = int(offsets[-1])
            token_ids = binary_array_from_offsets(
                ids[:num_tokens].view(np.uint8), offsets[:-1] * TOKEN_ID_DTYPE.itemsize
            )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[:num_docs],
                    "start": start + offsets[:-1],
                    "token_ids": token_ids,
                }
            )
            ids = ids[num_tokens:]
            offsets = offsets[-1:] - num_tokens
            doc_ids = doc_ids[num_docs:]
            start = start + num_tokens


def _iter_shards(
    batches: Iterator[pa.RecordBatch],
    tokenizer: DocumentTokenizer,
    id_dtype: type,
    shard_tokens: int,
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield each shard's document ids, concatenated token ids and per-document token counts."""

    def concat_parts(parts: list[tuple]) -> tuple:
        doc_ids, ids, lengths = zip(*parts)
        return pa.concat_arrays(doc_ids), np.concatenate(ids), np.concatenate(lengths)

    parts, num_tokens = [], 0
    for batch in batches:
        ids, offsets = tokenizer(batch["text"])
        # Copy the doc_id column so that the batch, whose columns share one buffer, can be freed.
        parts.append(
            (
                pa.concat_arrays([batch["doc_id"]]),
                ids.astype(id_dtype),
                np.diff(offsets),
            )
        )
        if (num_tokens := num_tokens + len(ids)) >= shard_tokens:
            yield concat_parts(parts)
            parts, num_tokens = [], 0
    if parts:
        yield concat_parts(parts)


def _build_sequence_table(
    doc_ids: pa.Array, ids: np.ndarray, lengths: np.ndarray, sequence_length: int
) -> pa.Table:
    padding = (0, -len(ids) % sequence_length)
    input_ids = pa.FixedSizeListArray.from_arrays(
        pa.array(np.pad(ids, padding)), sequence_length
    )
    mask = pa.FixedSizeListArray.from_arrays(
        pa.array(np.pad(np.ones(len(ids), bool), padding)), sequence_length
    )
    sequence_idx, doc_offsets = np.divmod(np.cumsum(lengths) - lengths, sequence_length)
    list_offsets = np.searchsorted(sequence_idx, np.arange(len(input_ids) + 1))
    return pa.table(
        {
            "input_ids": input_ids,
            "attention_mask": mask,
            "doc_ids": pa.ListArray.from_arrays(list_offsets, doc_ids),
            "doc_offsets": pa.ListArray.from_arrays(
                list_offsets, doc_offsets.astype(np.int32)
            ),
        }
    )
