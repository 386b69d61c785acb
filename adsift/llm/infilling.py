"""Fill-in-the-middle (FIM) transformation (Bavarian et al. 2022), implemented with a secondary sort.

Each text is split into prefix, middle and suffix, and written with the middle last so that a model learns to infill.
The parts are never concatenated in place. They are emitted as *chunks* with a bounded number of code points, keyed by
document and output position. A single shuffle partitions the chunks by document and sorts each partition by both keys,
the DataFrame equivalent of ``repartitionAndSortWithinPartitions``. Each task therefore reads every output in order and
can hash it incrementally. Restoring reverses this: the sentinels in the stream identify the part each chunk belongs
to, and the partitions are sorted again without a second shuffle.
"""

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    conv,
    least,
    length,
    lit,
    monotonically_increasing_id,
    sha2,
    shiftright,
    struct,
    substring,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from adsift.llm.batches import (
    MIN_TASK_BYTES,
    rows_to_batches,
    limit_arrow_batch_size,
    batches_to_rows,
    whole_text,
)
from adsift.operators.sizing import repartition_if_small

# Sentinel tokens for the prefix, middle and suffix, and the order of those parts in each format.
SENTINELS = ("<P>", "<M>", "<S>")
PART_ORDER_BY_FORMAT = {"psm": (0, 2, 1), "spm": (2, 0, 1)}
PLAIN_FORMAT = "plain"

_SENTINEL_RE = re.compile(f"({'|'.join(SENTINELS)})")
_PARTIAL_SENTINEL_RE = re.compile(r"(?:<[PMS]?)?\Z")

# Number of low bits that monotonically_increasing_id uses for the row number within a partition.
_ROW_BITS = 33

_SPLIT_TYPE = pa.struct(
    {
        "n": pa.int64(),
        "form": pa.string(),
        "prefix_chars": pa.int64(),
        "middle_chars": pa.int64(),
    }
)
_KEY_FIELDS = {"doc_id": pa.int64(), "row_no": pa.int64()}
_CHUNK_SCHEMA = pa.schema(
    _KEY_FIELDS | {"position": pa.int64(), "piece": pa.string(), "cut": _SPLIT_TYPE}
)
_RESTORED_CHUNK_SCHEMA = pa.schema(
    [*_CHUNK_SCHEMA, ("part", pa.int32()), ("output_sha256", pa.string())]
)


def infilling_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the FIM transformation to every document, restore it, and return the digests of both texts."""
    docs = repartition_if_small(
        spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id", MIN_TASK_BYTES
    )
    return compute_round_trip_digests(FillInMiddle().pieces(docs))


@dataclass(frozen=True)
class FillInMiddle:
    """Applies FIM to ``rate_percent`` of the documents, using the suffix-first format for ``spm_percent`` of those.

    The format and both split points are derived from ``seed`` and ``doc_id``, so task retries are deterministic. Texts
    that are null, empty or contain a sentinel use the plain format. A null id is hashed as an empty string. Rows are
    transformed independently, so duplicate rows and ids each produce a result. Other columns are ignored, and empty
    input returns no rows. Text chunks have at most ``piece_chars`` code points, regardless of document length.
    """

    seed: int = 1
    rate_percent: int = 90
    spm_percent: int = 20
    piece_chars: int = 1 << 16

    def __post_init__(self):
        if self.piece_chars < 1:
            raise ValueError(
                f"A piece holds at least one character, not {self.piece_chars}"
            )

    def pieces(self, docs: DataFrame) -> DataFrame:
        """Return output chunks as ``doc_id``, ``row_no``, ``position`` and ``piece``, sorted within each partition.

        The first chunk of each output carries the split metadata in ``cut``: ``n`` (length in code points), ``form``,
        ``prefix_chars`` and ``middle_chars``.
        """
        chunk_size = self.piece_chars

        def emit_chunks(rows: Iterator[tuple]) -> Iterator[tuple]:
            for doc_id, row_no, text, split in rows:
                for position, chunk in enumerate(
                    _iter_output_chunks(text, split, chunk_size)
                ):
                    yield doc_id, row_no, position, chunk, None if position else split

        # A retry may renumber the rows in a partition, but the partition id is stable. Adding it to the shuffle key
        # keeps rows with duplicate or null ids as evenly distributed as they were in the input.
        chunks = _map_rows(self._with_cuts(docs), emit_chunks, _CHUNK_SCHEMA)
        source_partition = shiftright("row_no", _ROW_BITS)
        return chunks.repartition("doc_id", source_partition).sortWithinPartitions(
            *_KEY_FIELDS, "position"
        )

    def transform(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``form`` and the transformed ``text`` for each row of ``docs``."""
        return assemble_texts(self.pieces(docs))

    def _with_cuts(self, docs: DataFrame) -> DataFrame:
        doc_id = col("doc_id").cast("bigint")
        seeded_hash = sha2(concat_ws("", lit(f"{self.seed}:"), doc_id), 256).alias(
            "draws"
        )
        docs = docs.select(
            doc_id, whole_text("text").alias("text"), seeded_hash
        ).withColumn("n", length("text"))
        split_a, split_b, rate_draw, spm_draw = (
            conv(substring("draws", 8 * i + 1, 8), 16, 10).cast("bigint")
            for i in range(4)
        )
        n = col("n").cast("bigint")
        split_a = split_a % (n + 1)
        split_b = split_b % (n + 1)
        is_plain = (
            (n == 0)
            | (rate_draw % 100 >= self.rate_percent)
            | col("text").rlike(_SENTINEL_RE.pattern)
        )
        fim_format = (
            when(is_plain, PLAIN_FORMAT)
            .when(spm_draw % 100 < self.spm_percent, "spm")
            .otherwise("psm")
        )
        is_split = col("form") != PLAIN_FORMAT
        split = struct(
            n.alias("n"),
            "form",
            when(is_split, least(split_a, split_b)).alias("prefix_chars"),
            when(is_split, F.abs(split_a - split_b)).alias("middle_chars"),
        )
        row_no = monotonically_increasing_id().alias("row_no")
        return docs.withColumn("form", fim_format).select(
            "doc_id", row_no, "text", split.alias("cut")
        )


def restore_chunks(chunks: DataFrame) -> DataFrame:
    """Strip the sentinels from output chunks and sort the chunks back into their original text order.

    The order depends only on the output and its format. A final empty chunk carries ``cut`` and ``output_sha256``.
    """

    def rekey_chunks(rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, doc_rows in groupby(rows, itemgetter(0, 1)):
            *_, first_chunk, split = next(doc_rows)
            digest = hashlib.sha256()
            output_chunks = _iter_updating_digest(
                chain([first_chunk], (chunk for *_, chunk, _ in doc_rows)),
                digest.update,
            )
            for position, (part, chunk) in enumerate(
                split_on_sentinels(output_chunks, split["form"])
            ):
                yield *key, position, chunk, None, part, None
            yield *key, 0, "", split, len(SENTINELS), digest.hexdigest()

    return _map_rows(chunks, rekey_chunks, _RESTORED_CHUNK_SCHEMA).sortWithinPartitions(
        *_KEY_FIELDS, "part", "position"
    )


def restore(transformed: DataFrame) -> DataFrame:
    """Invert ``FillInMiddle.transform``, returning the original text for each ``doc_id``, ``form``, ``text`` row."""
    null_bigint = lit(None).cast("bigint")
    split = struct(
        *[
            col(field.name) if field.name == "form" else null_bigint.alias(field.name)
            for field in _SPLIT_TYPE
        ]
    )
    single_chunk_cols = [
        col("doc_id").cast("bigint"),
        monotonically_increasing_id(),
        lit(0),
        whole_text("text"),
        split,
    ]
    return assemble_texts(
        restore_chunks(transformed.select(single_chunk_cols).toDF(*_CHUNK_SCHEMA.names))
    ).drop("form")


def assemble_texts(chunks: DataFrame) -> DataFrame:
    """Concatenate sorted chunks into one row of ``doc_id``, ``form`` and ``text`` per document."""

    def concat_chunks(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (doc_id, _), doc_rows in groupby(rows, itemgetter(0, 1)):
            *_, texts, formats = zip(*doc_rows)
            yield doc_id, formats[0] or formats[-1], "".join(texts)

    schema = pa.schema({"doc_id": pa.int64(), "form": pa.string(), "text": pa.string()})
    return _map_rows(
        chunks.select(*_KEY_FIELDS, "piece", "cut.form"), concat_chunks, schema
    )


def compute_round_trip_digests(chunks: DataFrame) -> DataFrame:
    """Return ``doc_id``, the split metadata, ``output_sha256`` and ``restored_sha256`` for each output.

    Both texts are hashed incrementally, so neither is ever assembled in full.
    """

    def compute_digests(rows: Iterator[tuple]) -> Iterator[tuple]:
        digest = hashlib.sha256()
        for doc_id, chunk, split, output_sha256 in rows:
            digest.update(chunk)
            if output_sha256:
                yield doc_id, *split.values(), output_sha256, digest.hexdigest()
                digest = hashlib.sha256()

    restored = restore_chunks(chunks).select(
        "doc_id", col("piece").cast("binary"), "cut", "output_sha256"
    )
    digest_fields = [
        (name, pa.string()) for name in ("output_sha256", "restored_sha256")
    ]
    return _map_rows(
        restored,
        compute_digests,
        pa.schema([("doc_id", pa.int64()), *_SPLIT_TYPE, *digest_fields]),
    )


def split_on_sentinels(
    chunks: Iterable[str], fim_format: str
) -> Iterator[tuple[int, str]]:
    """Yield (part index, text) pairs for the text between sentinels. A sentinel may span chunk boundaries."""
    if fim_format not in PART_ORDER_BY_FORMAT:
        yield from ((0, chunk) for chunk in chunks)
        return
    part, partial_sentinel = 0, ""
    for chunk in chunks:
        text = partial_sentinel + chunk
        partial_sentinel = _PARTIAL_SENTINEL_RE.search(text[-2:])[0]
        for token in _SENTINEL_RE.split(text.removesuffix(partial_sentinel)):
            if token in SENTINELS:
                part = SENTINELS.index(token)
            elif token:
                yield part, token
    if partial_sentinel:
        yield part, partial_sentinel


def _iter_output_chunks(text: str, split: dict, chunk_size: int) -> Iterator[str]:
    def iter_chunks(start: int, end: int) -> Iterator[str]:
        return (
            text[offset : min(offset + chunk_size, end)]
            for offset in range(start, end, chunk_size)
        )

    if split["form"] == PLAIN_FORMAT:
        yield from iter_chunks(0, max(len(text), 1))
        return
    bounds = (
        0,
        split["prefix_chars"],
        split["prefix_chars"] + split["middle_chars"],
        len(text),
    )
    for part in PART_ORDER_BY_FORMAT[split["form"]]:
        yield SENTINELS[part]
        yield from iter_chunks(bounds[part], bounds[part + 1])


def _iter_updating_digest(
    chunks: Iterable[str], update_digest: Callable[[bytes], None]
) -> Iterator[str]:
    for chunk in chunks:
        update_digest(chunk.encode())
        yield chunk


def _map_rows(
    df: DataFrame,
    partition_fn: Callable[[Iterator[tuple]], Iterator[tuple]],
    schema: pa.Schema,
) -> DataFrame:
    limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(
        lambda batches: rows_to_batches(partition_fn(batches_to_rows(batches)), schema),
        from_arrow_schema(schema),
    )
