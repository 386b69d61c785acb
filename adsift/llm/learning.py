"""Shared utilities for model-based operators: holdout splits, character n-gram counts and logistic regression.

A *gram* packs a character and the three before it into one integer, 16 bits each, with the last character in the
lowest bits. Its last n characters are therefore ``gram & NGRAM_MASKS[n - 1]``. Letters are lowercased; non-letters
and word boundaries are encoded as ``SPACE_CODE``.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, equal_null, lit

from adsift.functions.expressions import ColumnOrName, column
from adsift.llm.batches import (
    limit_arrow_batch_size,
    iter_releasing_memory,
    to_python_strings,
    split_words,
    whole_text,
)

ORDER, CHARACTER_BITS = 4, 16
NGRAM_MASKS = (0xFFFF, 0xFFFF_FFFF, 0xFFFF_FFFF_FFFF, -1)
SPACE_CODE = ord(" ")

# Code points beyond 16 bits are hashed into the surrogate range, which never occurs in valid text.
_SURROGATES = range(0xD800, 0xE000)

_L2_PENALTY = 0.05
_MAX_STEPS, _TOLERANCE = 200, 1e-7


def held_out(folds: int = 5, fold: int = 0) -> Column:
    """Return whether a document is held out from training, i.e. its ``doc_id`` hashes to ``fold`` out of ``folds``."""
    return equal_null(
        crc32(col("doc_id").cast("string").cast("binary")) % folds, lit(fold)
    ).alias("held_out")


def fold_to_16_bits(code_points: np.ndarray) -> np.ndarray:
    """Map code points to 16 bits, hashing larger values into the surrogate range."""
    return np.where(
        code_points > NGRAM_MASKS[0],
        _SURROGATES.start + code_points % len(_SURROGATES),
        code_points,
    )


def extract_char_ngrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the grams that end on or immediately after a letter, in order, and the word index of each."""
    lowercased = pc.utf8_lower(words)
    padding = " " * (ORDER - 1)
    code_points = np.frombuffer(
        padding.join(["", *to_python_strings(lowercased), ""]).encode("utf-32-le"),
        "<u4",
    )
    is_letter = np.strings.isalpha(code_points.view("<U1"))
    code_points = np.where(is_letter, fold_to_16_bits(code_points), SPACE_CODE).astype(
        np.int64
    )
    ends = np.flatnonzero(is_letter[1:] | is_letter[:-1]) + 1
    grams = code_points[ends]
    for lag in range(1, ORDER):
        grams |= code_points[ends - lag] << (lag * CHARACTER_BITS)
    char_to_word = np.repeat(
        np.arange(len(words)), pc.utf8_length(lowercased).to_numpy() + len(padding)
    )
    return grams, char_to_word[ends - len(padding)]


def count_ngrams(docs: DataFrame, group: ColumnOrName) -> DataFrame:
    """Return the ``count`` of each ``gram`` per integer ``group``, computed over the full text of each document."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_releasing_memory(batches):
            for group_id in pc.unique(batch["group"]):
                words = split_words(
                    batch["text"].filter(pc.equal(batch["group"], group_id))
                )
                grams, gram_to_word = extract_char_ngrams(words.vocabulary)
                encoded = pa.array(grams).dictionary_encode()
                counts = np.bincount(
                    encoded.indices.to_numpy(), np.bincount(words.codes)[gram_to_word]
                )
                columns = [
                    pa.repeat(group_id, len(counts)),
                    encoded.dictionary,
                    counts.astype(np.int64),
                ]
                yield pa.record_batch(columns, ["group", "gram", "count"])

    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select(
        column(group).cast("int").alias("group"), whole_text("text").alias("text")
    )
    partial_counts = texts.mapInArrow(
        count_partition, "group int, gram bigint, count bigint"
    )
    return partial_counts.groupBy("group", "gram").agg(F.sum("count").alias("count"))


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(log_odds / 2))


def fit_logistic(
    features: np.ndarray, positive_rates: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Fit logistic regression weights, with ``positive_rates`` as soft labels and ``counts`` as sample weights.

    The input is small because it has already been aggregated or sampled in Spark. Uses Newton's method with a small
    L2 penalty and a bounded step size.
    """
    weights = np.zeros(features.shape[1])
    for _ in range(_MAX_STEPS):
        predicted = sigmoid(features @ weights)
        gradient = (
            features.T @ (counts * (predicted - positive_rates)) + _L2_PENALTY * weights
        )
        hessian = (features.T * (counts * predicted * (1 - predicted))) @ features
        step = np.linalg.solve(hessian + _L2_PENALTY * np.eye(len(weights)), gradient)
        step_norm = np.abs(step).max(initial=0)
        weights -= step / max(step_norm, 1)
        if step_norm < _TOLERANCE:
            break
    return weights
