"""A Bloom filter stored as a table, so that building and probing it scale like any other aggregation and join.

It is a split-block filter (Putze, Sanders and Singler 2007): a key sets one bit in each of the eight words of
one block. Each block is a row, so a probe needs a single row and the filter never has to fit on one machine.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_contains,
    bit_or,
    broadcast,
    call_function,
    col,
    isnotnull,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

_WORDS_PER_BLOCK = 8

# 16 bits per key, for a false positive rate of about 0.1%.
_KEYS_PER_BLOCK = 32

# Broadcast filters are capped at 16 MB. Beyond 8 million keys, the false positive rate increases.
BROADCAST_BYTES = 16 << 20
_MAX_BROADCAST_BLOCKS = BROADCAST_BYTES // (8 * _WORDS_PER_BLOCK)


def build_bloom_filter(df: DataFrame, key: str) -> DataFrame:
    """Build a Bloom filter on ``key``, with columns ``block``, ``words`` and ``blocks`` (the total block count)."""
    num_distinct_keys = df.agg(approx_count_distinct(key)).first()[0]
    num_blocks = _required_block_count(num_distinct_keys)
    return _build_filter_words(df, key, num_blocks).select(
        col("_block").alias("block"),
        col("_words").alias("words"),
        lit(num_blocks).cast("bigint").alias("blocks"),
    )


def probe_bloom_filter(df: DataFrame, key: str, bloom_filter: DataFrame) -> DataFrame:
    """Add ``maybe_seen`` to rows with distinct keys: true for every key in the filter, with rare false positives."""
    num_blocks = next((row.blocks for row in bloom_filter.select("blocks").take(1)), 1)
    return _probe_filter_words(
        df,
        key,
        bloom_filter.select("block", "words").toDF("_block", "_words"),
        num_blocks,
        "maybe_seen",
    )


def might_contain(
    df: DataFrame, key: str, keys_df: DataFrame, flag_col: str
) -> DataFrame:
    """Add ``flag_col``, true where ``key`` may be among the distinct keys in ``keys_df``, without shuffling ``df``."""
    num_blocks = min(_required_block_count(keys_df.count()), _MAX_BROADCAST_BLOCKS)
    return _probe_filter_words(
        df,
        key,
        broadcast(_build_filter_words(keys_df, *keys_df.columns, num_blocks)),
        num_blocks,
        flag_col,
    )


def _required_block_count(num_keys: int) -> int:
    return max(math.ceil(num_keys / _KEYS_PER_BLOCK), 1)


def _build_filter_words(df: DataFrame, key: str, num_blocks: int) -> DataFrame:
    words = array(
        *[bit_or(_bit_mask(key, word_idx)) for word_idx in range(_WORDS_PER_BLOCK)]
    )
    return df.groupBy(_block(key, num_blocks).alias("_block")).agg(
        words.alias("_words")
    )


def _probe_filter_words(
    df: DataFrame, key: str, words: DataFrame, num_blocks: int, flag_col: str
) -> DataFrame:
    masked_words = array(
        *[
            col("_words")[word_idx].bitwiseAND(_bit_mask(key, word_idx))
            for word_idx in range(_WORDS_PER_BLOCK)
        ]
    )
    return (
        df.join(words, _block(key, num_blocks) == col("_block"), "left")
        .withColumn(flag_col, isnotnull("_words") & ~array_contains(masked_words, 0))
        .drop("_block", "_words")
    )


def _block(key: str, num_blocks: int) -> Column:
    return pmod(xxhash64(key), lit(num_blocks))


def _bit_mask(key: str, word_idx: int) -> Column:
    """Return the key's single-bit mask for one word, selected by six bits of a second hash."""
    bit_idx = shiftright(xxhash64(lit(1), key), 6 * word_idx).bitwiseAND(63).cast("int")
    return call_function("shiftleft", lit(1).cast("bigint"), bit_idx)
