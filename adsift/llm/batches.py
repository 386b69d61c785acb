"""Utilities for Python workers: size-limited Arrow batches, byte and word access, and per-worker caching."""

import pickle
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from adsift.functions.expressions import ColumnOrName

# Processing a batch of texts takes about 10x its size in memory, so Spark's 64 MB default is too large.
BATCH_BYTES = 3 << 20
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_ADSIFT_BATCH_BYTES_CONF = "spark.adsift.maxBytesPerBatch"

# Odd multiplier for Fibonacci hashing: 2 ** 64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Approximate memory overhead of a row as Python objects, excluding its string values.
_ROW_BYTES = 200

# Minimum input size per task. Smaller partitions do not justify the cost of loading a model.
MIN_TASK_BYTES = 1 << 20


def limit_arrow_batch_size(spark: SparkSession, batch_bytes: int = BATCH_BYTES) -> None:
    """Limit the size of the Arrow batches sent to Python workers, unless the user has configured a limit.

    DataFrames read the setting at execution time, so it is never restored. The smallest requested size applies.
    """
    current_limit = spark.conf.get(_ARROW_BATCH_BYTES_CONF, None)
    if current_limit is None or (
        current_limit == spark.conf.get(_ADSIFT_BATCH_BYTES_CONF, None)
        and batch_bytes < int(current_limit)
    ):
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, batch_bytes)
        spark.conf.set(_ADSIFT_BATCH_BYTES_CONF, batch_bytes)


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def whole_text(text: ColumnOrName) -> Column:
    """Sanitize operator input: replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def map_batches(
    func: Callable[[pa.Array], pa.Array], column: ColumnOrName, return_type: str
) -> Column:
    """Apply ``func`` to batches of a column as an Arrow UDF. The UDF is marked nondeterministic only to stop
    Catalyst from evaluating it twice."""

    def apply(values: pa.Array) -> pa.Array:
        result = func(values)
        pa.default_memory_pool().release_unused()
        return result

    limit_arrow_batch_size(SparkSession.active())
    return arrow_udf(apply, return_type).asNondeterministic()(column)


def iter_releasing_memory(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield batches, releasing unused memory after each one. Arrow would otherwise hold it until the worker exits."""
    for batch in batches:
        yield batch
        pa.default_memory_pool().release_unused()


def iter_text_batches(
    texts: pa.Array | pa.ChunkedArray, batch_bytes: int = BATCH_BYTES
) -> Iterator[pa.Array]:
    """Yield texts in order, in batches of about ``batch_bytes``. Individual texts are never split."""
    batch_ids = np.cumsum(pc.binary_length(texts).to_numpy()) // batch_bytes
    for start, end in pairwise(
        [*np.flatnonzero(np.diff(batch_ids, prepend=-1)), len(texts)]
    ):
        batch = texts[start:end]
        yield (
            pa.concat_arrays(batch.chunks)
            if isinstance(batch, pa.ChunkedArray)
            else batch
        )


def batches_to_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Flatten record batches into a stream of row tuples, for processing that spans batch boundaries."""
    for batch in iter_releasing_memory(batches):
        yield from zip(*(values.to_pylist() for values in batch.columns))


def rows_to_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Group a stream of row tuples into record batches of about ``BATCH_BYTES``."""
    string_indices = [i for i, field in enumerate(schema) if field.type == pa.string()]
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += _ROW_BYTES + sum(len(row[i] or "") for i in string_indices)
        if buffered_bytes >= BATCH_BYTES:
            yield pa.record_batch(list(zip(*buffer)), schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer)), schema)


class WorkerCachedFunction:
    """A function built lazily once per Python worker, so its model and caches are reused across tasks."""

    def __init__(self, build: Callable[[], Callable]):
        self._slot = SparkSession.active().sparkContext.broadcast(
            {"build": cloudpickle.dumps(build)}
        )

    def __call__(self, *args):
        cache = self._slot.value
        if "function" not in cache:
            cache["function"] = pickle.loads(cache["build"])()
        return cache["function"](*args)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array that has no nulls."""
    _, offsets, data = (values := values.cast(pa.binary())).buffers()
    offsets = np.frombuffer(offsets, np.int32, values.offset + len(values) + 1)[
        values.offset :
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and offsets of an array of numeric lists, like ``flatten_bytes``."""
    offsets = lists.offsets.to_numpy()
    return lists.flatten().to_numpy(), offsets - offsets[0]


def binary_array_from_offsets(data: np.ndarray, starts: np.ndarray) -> pa.BinaryArray:
    """Build a zero-copy binary array over ``data`` whose values begin at the offsets in ``starts``."""
    offsets = np.append(starts, len(data)).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


def string_array_from_offsets(data: np.ndarray, starts: np.ndarray) -> pa.StringArray:
    """Like ``binary_array_from_offsets``, but for UTF-8 data. Offsets must fall on character boundaries."""
    return binary_array_from_offsets(data, starts).view(pa.string())


def to_python_strings(strings: pa.Array) -> list[str]:
    """Convert a string array to a Python list, several times faster than ``to_pylist``."""
    return strings.to_numpy(zero_copy_only=False).tolist()


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Given list offsets, return the index of the parent list for each flattened element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


class WordBatch(NamedTuple):
    """The dictionary-encoded words of a batch of texts, so expensive work runs once per ``vocabulary`` entry."""

    vocabulary: pa.StringArray
    codes: np.ndarray  # Vocabulary index of each word occurrence.
    offsets: (
        np.ndarray
    )  # Text ``n`` contains the words from ``offsets[n]`` to ``offsets[n + 1]``.
    starts: (
        np.ndarray
    )  # Byte offset of each word occurrence, relative to the start of the batch.


def split_words(texts: pa.Array) -> WordBatch:
    """Split texts on ASCII whitespace."""
    data, text_offsets = flatten_bytes(texts)
    is_word_byte = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    follows_boundary = np.append(True, ~is_word_byte)
    follows_boundary[text_offsets] = True
    is_word_start = is_word_byte & follows_boundary[:-1]
    words = string_array_from_offsets(
        data[is_word_byte], np.flatnonzero(is_word_start[is_word_byte])
    ).dictionary_encode()
    starts = np.flatnonzero(is_word_start)
    return WordBatch(
        words.dictionary,
        words.indices.to_numpy(),
        np.searchsorted(starts, text_offsets),
        starts,
    )
