"""Byte-level byte-pair encoding (BPE) and decoding using a ``.tiktoken`` rank file.

A segment tree over the byte positions keeps the next pair to merge at its root. Each merge updates three
leaves, so encoding an n-byte piece takes O(n log n), even for a megabyte of text without whitespace.
"""

import base64
import math
import os
from collections.abc import Mapping
from pathlib import Path

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, floor, length, lit, sha2

from adsift.functions.expressions import ColumnOrName
from adsift.llm.batches import (
    MIN_TASK_BYTES,
    WorkerCachedFunction,
    binary_array_from_offsets,
    flatten_bytes,
    map_batches,
    to_python_strings,
    whole_text,
)
from adsift.llm.tokens import TOKEN_ID_DTYPE, ChunkEncoder, pack_ids
from adsift.operators.sizing import repartition_if_small

# GPT-2 pre-tokenization pattern: splits text into pieces that are encoded independently (Radford et al. 2019).
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

_NO_MERGE_RANK = math.inf


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and the SHA-256 of the IDs and decoded bytes."""
    docs_df = repartition_if_small(
        spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id", MIN_TASK_BYTES
    )
    tokenizer_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    bpe = ByteBpe.from_file(os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken"))
    encoded_df = docs_df.select("doc_id", bpe.encode("text").alias("token_ids"))
    n_tokens = floor(length("token_ids") / TOKEN_ID_DTYPE.itemsize).alias("n_tokens")
    hashed_df = encoded_df.select(
        "doc_id", n_tokens, sha2("token_ids", 256).alias("ids_sha256"), "token_ids"
    )
    return hashed_df.withColumn(
        "decoded_sha256", sha2(bpe.decode("token_ids"), 256)
    ).drop("token_ids")


class ByteBpe:
    """A byte-level BPE tokenizer that exposes encoding and decoding as column functions.

    Both run row by row without a shuffle: duplicate rows each get a result, other columns are unaffected regardless
    of their names, and empty input produces no rows.
    """

    def __init__(self, ranks: Mapping[bytes, int]):
        if missing := [byte for byte in range(256) if bytes([byte]) not in ranks]:
            raise ValueError(
                f"A byte-level vocabulary needs all 256 bytes; {len(missing)} are missing"
            )
        self._encode = WorkerCachedFunction(lambda: _build_encoder(ranks))
        self._tokens = WorkerCachedFunction(lambda: _tokens_by_id(ranks).take)

    @classmethod
    def from_file(cls, path: str) -> "ByteBpe":
        """Load a file with one Base64-encoded token and its rank per line. Only the driver needs the file."""
        entries = (
            line.split() for line in Path(path).read_bytes().splitlines() if line
        )
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    def encode(self, text: ColumnOrName) -> Column:
        """Encode the full text as packed token IDs, without special tokens. Null or empty text produces no IDs."""
        return map_batches(self._encode, whole_text(text), "binary")

    def decode(self, token_ids: ColumnOrName) -> Column:
        """Decode packed token IDs to bytes. Null is treated as empty; an out-of-range ID raises an error."""
        lookup_tokens = self._tokens

        def decode_batch(packed_ids: pa.BinaryArray) -> pa.BinaryArray:
            id_bytes, offsets = flatten_bytes(packed_ids)
            data, token_starts = flatten_bytes(
                lookup_tokens(id_bytes.view(TOKEN_ID_DTYPE))
            )
            return binary_array_from_offsets(
                data, token_starts[offsets[:-1] // TOKEN_ID_DTYPE.itemsize]
            )

        return map_batches(decode_batch, coalesce(token_ids, lit(b"")), "binary")


def merge_byte_pairs(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Return the token IDs of one piece by merging adjacent pairs, lowest rank first and leftmost on ties.

    Each current token is identified by its start offset. Its leaf stores ``rank * size + position`` for the pair
    it forms with the next token, so the minimum of the tree is the leftmost pair with the lowest rank.
    """
    if piece in ranks:
        return [ranks[piece]]
    size, get_rank = len(piece), ranks.get
    next_start = list(range(1, size + 1))
    prev_start = list(range(-1, size))
    leaves = [
        get_rank(piece[start : start + 2], _NO_MERGE_RANK) * size + start
        for start in range(size - 1)
    ]
    tree = [_NO_MERGE_RANK] * size + leaves + [_NO_MERGE_RANK]
    for node in range(size - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])

    while tree[1] != _NO_MERGE_RANK:
        start = tree[1] % size
        right, left = next_start[start], prev_start[start]
        end = next_start[start] = next_start[right]
        prev_start[end] = start
        _update_min_tree(tree, size + right, _NO_MERGE_RANK)
        next_pair_rank = (
            get_rank(piece[start : next_start[end]], _NO_MERGE_RANK)
            if end < size
            else _NO_MERGE_RANK
        )
        _update_min_tree(tree, size + start, next_pair_rank * size + start)
        if left >= 0:
            _update_min_tree(
                tree,
                size + left,
                get_rank(piece[left:end], _NO_MERGE_RANK) * size + left,
            )

    ids, start = [], 0
    while start < size:
        ids.append(ranks[piece[start : next_start[start]]])
        start = next_start[start]
    return ids


def _update_min_tree(tree: list[float], node: int, value: float) -> None:
    """Set a node's value and propagate the minimum upward, stopping at the first unchanged ancestor."""
    while node and tree[node] != value:
        tree[node] = value
        if tree[node ^ 1] < value:
            value = tree[node ^ 1]
        node >>= 1


def _build_encoder(ranks: Mapping[bytes, int]) -> ChunkEncoder:
    pretokenize = regex.compile(SPLIT_PATTERN).findall

    def encode(chunk: str) -> list[int]:
        return [
            token_id
            for piece in pretokenize(chunk)
            for token_id in merge_byte_pairs(piece.encode(), ranks)
        ]

    return ChunkEncoder(lambda chunks: pack_ids(map(encode, to_python_strings(chunks))))


def _tokens_by_id(ranks: Mapping[bytes, int]) -> pa.Array:
    id_to_token = {rank: token for token, rank in ranks.items()}
    return pa.array(map(id_to_token.get, range(max(id_to_token) + 1)), pa.binary())
