"""Toxicity scoring for texts whose obfuscated words have been restored by ``deobfuscation``.

A few words can make a text toxic, regardless of its length. Each word therefore gets the score of its most predictive
stem in the labelled examples, and a logistic regression combines a text's top word scores with its length, since
longer texts have more chance matches.

Duplicates and boilerplate must not count as independent evidence, or every word of a widely copied insult would look
toxic. A word is therefore counted once per distinct *context* (its surrounding words), and each example is weighted by
the fraction of its words left after this deduplication. Words in which two examples differ always count for both.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    left,
    lit,
    nullif,
    size,
    split,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import DoubleType

from adsift.functions.expressions import required
from adsift.llm.batches import (
    MIN_TASK_BYTES,
    HASH_MULTIPLIER,
    WorkerCachedFunction,
    iter_releasing_memory,
    map_batches,
    offsets_to_parent_indices,
    to_python_strings,
    split_words,
    unique_column_name,
)
from adsift.llm.deobfuscation import compute_corpus_ngrams, with_deobfuscated_text
from adsift.llm.learning import fit_logistic, held_out, sigmoid
from adsift.operators.sizing import repartition_if_small
from adsift.sources.storage import materialize, release

# A stem is a word prefix. A trailing space marks the end of the word, so the longest stem is usually the whole word.
STEM_LENGTHS = (3, 4, 5, 6, 7, 8, 30)

# Smoothing prior: each stem gets this many pseudo-counts, split according to the base toxicity rate.
_PRIOR_WORDS = 3

# The odds ratio a stem must exceed to enter the lexicon, and the number of top-scoring words used per text.
_LEAST_ODDS_RATIO, _WORDS_WEIGHED = 1.5, 4

# Lower bound on a text's length in distinct words, since being short does not make a text toxic.
_MIN_LENGTH = 64

# A word's context window extends this many words to either side.
_CONTEXT_WORDS = 2


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the labels outside the holdout set, and score every document for toxicity."""
    docs = repartition_if_small(
        spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id", MIN_TASK_BYTES
    )
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = ToxicityModel.fit(docs, labels.filter(~held_out()))
    scored = model.with_scores(docs.select("doc_id", "text"))
    return scored.select(
        "doc_id",
        held_out(),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
    )


@dataclass(frozen=True)
class Lexicon:
    """Toxicity-associated ``stems``, with counts of matching distinct words in ``toxic`` and ``clean`` examples."""

    stems: pa.Array
    toxic: np.ndarray
    clean: np.ndarray
    toxic_share: float

    def features(
        self,
        restored: pa.Array,
        labels: np.ndarray | None = None,
        counted_words: pa.Array | None = None,
    ) -> np.ndarray:
        """Return features per deobfuscated text: an intercept, log length, and the top-k word score sum per metric.

        If ``labels`` is given, the texts are training examples and use leave-one-out counts, to match unseen texts.
        ``counted_words`` holds the words that each example contributed to the counts, and defaults to all of them.
        """
        text_idx, word_idx, stem_idx = self._matches(restored)
        lengths = np.maximum(
            np.bincount(text_idx, minlength=len(restored)) / _MIN_LENGTH, 1
        )
        toxic_counts, clean_counts = self.toxic[stem_idx], self.clean[stem_idx]
        if labels is not None:
            counted_text_idx, counted_word_idx, counted_stem_idx = self._matches(
                restored if counted_words is None else counted_words
            )
            counted_keys = np.sort(
                counted_text_idx[counted_word_idx] * len(self.stems) + counted_stem_idx
            )
            match_keys = text_idx[word_idx] * len(self.stems) + stem_idx
            own_counts = np.searchsorted(
                counted_keys, match_keys, side="right"
            ) - np.searchsorted(counted_keys, match_keys)
            is_toxic = labels[text_idx[word_idx]]
            toxic_counts, clean_counts = (
                toxic_counts - own_counts * is_toxic,
                clean_counts - own_counts * ~is_toxic,
            )
        word_starts = np.flatnonzero(np.diff(word_idx, prepend=-1))
        top_k_sums = [
            _sum_top_k(
                np.maximum.reduceat(stem_scores, word_starts),
                text_idx[word_idx[word_starts]],
                len(restored),
            )
            for stem_scores in self._suspicions(toxic_counts, clean_counts)
        ]
        return np.column_stack([np.ones(len(restored)), np.log(lengths), *top_k_sums])

    def _matches(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index of each distinct (text, word) pair, and the pair and stem indices of each match."""
        words = split_words(texts)
        vocab_size = max(len(words.vocabulary), 1)
        pairs = np.sort(
            offsets_to_parent_indices(words.offsets) * vocab_size + words.codes
        )
        text_idx, codes = np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], vocab_size)
        stem_idx = self._entries(words.vocabulary)[codes]
        return text_idx, np.nonzero(stem_idx >= 0)[0], stem_idx[stem_idx >= 0]

    def _entries(self, words: pa.Array) -> np.ndarray:
        """Return the lexicon index per word and stem length; -1 if the stem is unknown or repeats the previous one."""
        terminated_words = pc.binary_join_element_wise(words, "", " ")
        stems = pa.concat_arrays(
            [
                pc.utf8_slice_codeunits(terminated_words, 0, length)
                for length in STEM_LENGTHS
            ]
        )
        stem_idx = (
            pc.index_in(stems, self.stems)
            .fill_null(-1)
            .to_numpy()
            .reshape(len(STEM_LENGTHS), len(words))
            .T
        )
        return np.where(np.diff(stem_idx, prepend=-1) != 0, stem_idx, -1)

    def _suspicions(
        self, toxic_counts: np.ndarray, clean_counts: np.ndarray
    ) -> np.ndarray:
        """Return two scores per stem: its smoothed log odds ratio, and its toxicity rate weighted by significance."""
        toxic_rate = (toxic_counts + _PRIOR_WORDS * self.toxic_share) / (
            toxic_counts + clean_counts + _PRIOR_WORDS
        )
        toxic_log_ratio = np.log(toxic_rate / self.toxic_share)
        clean_log_ratio = np.log((1 - toxic_rate) / (1 - self.toxic_share))
        significance = np.log1p(
            np.maximum(
                toxic_counts * toxic_log_ratio + clean_counts * clean_log_ratio, 0
            )
        )
        return np.where(
            (toxic_counts > 1) & (toxic_log_ratio > 0),
            [toxic_log_ratio - clean_log_ratio, toxic_rate * significance],
            0,
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A character n-gram model of the corpus, a lexicon, and logistic regression weights for its features."""

    grams: DataFrame
    lexicon: Lexicon
    weights: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, max_examples: int = 25_000
    ) -> "ToxicityModel":
        """Fit the n-gram model on all ``docs``, and the lexicon and weights on ``labels`` (``doc_id``, ``toxic``).

        At most ``max_examples`` labels are sampled by id hash, and every qualifying stem in them is used. Null labels,
        null ids and labels without a matching document are ignored. Rows with the same id are deduplicated to one
        example per label. The empty text is always added as a clean example, so without labels nothing is toxic.
        """
        ngrams = materialize(compute_corpus_ngrams(docs))
        examples = with_deobfuscated_text(
            _select_training_examples(docs, labels, max_examples), ngrams, "text"
        )
        examples = materialize(examples.select("doc_id", "toxic", "text"))
        weight = size(split("counted", " ")) / size(split("words", " "))
        weighted_examples = materialize(
            _deduplicate_word_contexts(examples).withColumn("weight", weight)
        )
        lexicon = _build_lexicon(weighted_examples)
        extract_features = WorkerCachedFunction(
            lambda: partial(_extract_example_features, lexicon)
        )
        features = map_batches(
            extract_features, struct("words", "toxic", "counted"), "array<double>"
        )
        training_table = weighted_examples.select("toxic", "weight", features).toArrow()
        release(examples, weighted_examples)
        targets, sample_weights, features = (
            values.to_pylist() for values in training_table.columns
        )
        features = np.array([*features, *lexicon.features(pa.array([""]))])
        sample_weights = np.append(
            np.array(sample_weights) * len(sample_weights) / (sum(sample_weights) or 1),
            1,
        )
        return cls(
            ngrams,
            lexicon,
            fit_logistic(features, np.array([*targets, 0.0]), sample_weights),
        )

    def with_scores(self, docs: DataFrame, output_col: str = "score") -> DataFrame:
        """Add ``output_col`` with the probability that the full ``text`` is toxic. Null is treated as empty."""
        return with_deobfuscated_text(
            docs,
            self.grams,
            output_col,
            partial(_score_texts, self.lexicon, self.weights),
            DoubleType(),
        )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows scoring below ``threshold``, with all their columns. Rows are scored independently."""
    score_col = unique_column_name(docs, "score")
    return (
        model.with_scores(docs, score_col)
        .filter(col(score_col) < threshold)
        .drop(score_col)
    )


def _sum_top_k(values: np.ndarray, text_idx: np.ndarray, num_texts: int) -> np.ndarray:
    """Sum the ``_WORDS_WEIGHED`` largest values per text. ``text_idx`` must be sorted in ascending order."""
    sorted_values = values[np.argsort(text_idx - values / (values.max(initial=0) + 1))]
    is_top_k = (
        np.arange(len(values)) - np.searchsorted(text_idx, text_idx) < _WORDS_WEIGHED
    )
    return np.bincount(text_idx[is_top_k], sorted_values[is_top_k], num_texts)


def _score_texts(lexicon: Lexicon, weights: np.ndarray, restored: pa.Array) -> pa.Array:
    return pa.array(sigmoid(lexicon.features(restored) @ weights))


def _extract_example_features(lexicon: Lexicon, examples: pa.StructArray) -> pa.Array:
    texts, labels, counted_words = examples.flatten()
    features = lexicon.features(
        texts, labels.to_numpy(zero_copy_only=False), counted_words
    )
    return pa.array(list(features), pa.list_(pa.float64()))


def _select_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    labels = labels.select(
        col("doc_id").cast("bigint"), col("toxic").cast("boolean")
    ).dropna()
    sample = labels.orderBy(xxhash64("doc_id"), "toxic").limit(max_examples)
    labelled = docs.select(col("doc_id").cast("bigint"), "text").join(
        broadcast(sample), "doc_id"
    )
    return labelled.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))


def _deduplicate_word_contexts(examples: DataFrame) -> DataFrame:
    """Return each example's distinct ``words``, and as ``counted`` those no earlier example has in the same context.

    Clean examples rank first, since a passage found in a clean example does not make a text toxic. Examples with no
    counted words are dropped. Most contexts occur once, so only the duplicates are joined back to their examples. A
    context has at most one row per example, which bounds the size of its window partition.
    """
    contexts = examples.mapInArrow(
        _hash_word_contexts, "toxic boolean, doc_id bigint, word string, setting bigint"
    )
    row_number = F.row_number().over(
        Window.partitionBy("setting", "word").orderBy("toxic", "doc_id")
    )
    duplicates = contexts.withColumn("turn", row_number).filter(col("turn") > 1)
    duplicates = duplicates.groupBy("doc_id", "toxic").agg(
        collect_list("word").alias("repeated")
    )
    words = array_join(array_distinct(split("text", " ")), " ").alias("words")
    counted_words = array_except(
        array_remove(split("words", " "), ""), coalesce("repeated", array())
    )
    return (
        examples.select("doc_id", "toxic", words)
        .join(duplicates, ["doc_id", "toxic"], "left")
        .withColumn(
            "counted", required(nullif(array_join(counted_words, " "), lit("")))
        )
        .drop("repeated")
    )


def _hash_word_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each distinct word of each example, with a hash of the context of its first occurrence."""
    for batch in iter_releasing_memory(batches):
        words = split_words(batch["text"])
        text_idx = offsets_to_parent_indices(words.offsets)
        vocab_bytes = to_python_strings(words.vocabulary.cast(pa.binary()))
        # Pad with zeros between texts so that a context window cannot cross a text boundary.
        positions = np.arange(len(text_idx)) + _CONTEXT_WORDS * (text_idx + 1)
        word_hashes = np.zeros(
            len(text_idx) + _CONTEXT_WORDS * (len(batch) + 1), np.uint64
        )
        word_hashes[positions] = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64
        )[words.codes]
        _, first_idx = np.unique(text_idx << 32 | words.codes, return_index=True)
        context_hashes = np.zeros(len(first_idx), np.uint64)
        for offset in range(-_CONTEXT_WORDS, _CONTEXT_WORDS + 1):
            context_hashes = (
                context_hashes + word_hashes[positions[first_idx] + offset]
            ) * HASH_MULTIPLIER
        example_keys = batch.select(["toxic", "doc_id"]).take(text_idx[first_idx])
        columns = [
            *example_keys.columns,
            words.vocabulary.take(words.codes[first_idx]),
            context_hashes.view(np.int64),
        ]
        yield pa.record_batch(columns, ["toxic", "doc_id", "word", "setting"])


def _build_lexicon(examples: DataFrame) -> Lexicon:
    toxic_weight = F.sum(col("weight") * col("toxic").cast("int"))
    num_examples, toxic_rate = examples.agg(
        count("*"), zeroifnull(toxic_weight / F.sum("weight"))
    ).first()
    base_rate = (num_examples * toxic_rate + 1) / (num_examples + 2)
    count_exprs = count_if("toxic").alias("toxic"), count_if(~col("toxic")).alias(
        "clean"
    )
    word_counts = (
        examples.select("toxic", explode(split("counted", " ")).alias("word"))
        .groupBy("word")
        .agg(*count_exprs)
    )
    terminated_word = concat("word", lit(" "))
    stem = explode(
        array_distinct(
            array(*[left(terminated_word, lit(length)) for length in STEM_LENGTHS])
        )
    )
    has_min_support = col("toxic") > 1
    # A whole-word stem gets no counts from other words, so rare ones can be filtered out before the shuffle.
    by_stem = (
        word_counts.withColumn("stem", stem)
        .filter(has_min_support | ~col("stem").endswith(" "))
        .groupBy("stem")
    )
    stem_counts = by_stem.sum("toxic", "clean").toDF("stem", "toxic", "clean")
    odds_ratio = (col("toxic") / base_rate + _PRIOR_WORDS) / (
        col("clean") / (1 - base_rate) + _PRIOR_WORDS
    )
    stems, toxic_counts, clean_counts = (
        stem_counts.filter(has_min_support & (odds_ratio > _LEAST_ODDS_RATIO))
        .toArrow()
        .columns
    )
    return Lexicon(
        stems.combine_chunks(),
        toxic_counts.to_numpy(),
        clean_counts.to_numpy(),
        base_rate,
    )
