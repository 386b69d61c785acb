"""A quality classifier: histogram gradient-boosted trees over document-level text features.

Tasks compute the language-agnostic features in ``FEATURE_NAMES`` for each text. The features of a bounded sample
of labelled documents are quantile-binned, and trees are grown level by level from gradient histograms
(Ke et al. 2017). All trees are complete and of equal depth, so the ensemble is stored as three arrays, and a batch of
documents traverses all trees at once with one lookup per level. Scoring is map-only and does not shuffle the texts.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from adsift.functions.expressions import ColumnOrName
from adsift.llm.batches import (
    MIN_TASK_BYTES,
    HASH_MULTIPLIER,
    flatten_bytes,
    map_batches,
    offsets_to_parent_indices,
    split_words,
    whole_text,
)
from adsift.llm.learning import held_out, sigmoid
from adsift.operators.sizing import repartition_if_small

# The fraction of a text's bytes in each of these classes is a feature.
_BYTE_CLASSES = {
    "upper_case": range(ord("A"), ord("Z") + 1),
    "lower_case": range(ord("a"), ord("z") + 1),
    "digit": b"0123456789",
    "white_space": b" \t\n\x0b\x0c\r",
    "punctuation": b".,;:'\"()-",
    "exclamation": b"!?",
    "symbol": b"#$%&*+=@^_~",
    "markup": b"/<>[\\]{|}",
    "non_ascii": range(0x80, 0x100),
}

FEATURE_NAMES = (
    "bytes",
    *(f"{byte_class}_share" for byte_class in _BYTE_CLASSES),
    "byte_entropy",
    "words",
    "mean_word_length",
    "short_word_share",
    "long_word_share",
    "alphabetic_word_share",
    "shouted_word_share",
    "distinct_word_share",
    "top_word_share",
    "repeated_trigram_share",
    "lines",
    "mean_line_length",
    "finished_line_share",
    "repeated_line_share",
)

_SHORT_WORD, _LONG_WORD = 3, 20


def quality_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.7
) -> DataFrame:
    """Train on the quality labels outside the holdout set, and score every document."""
    docs = repartition_if_small(
        spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id", MIN_TASK_BYTES
    )
    is_held_out = held_out(folds=4, fold=2)
    model = BoostingParams().fit(
        docs, spark.read.parquet(f"{data_dir}/labels.parquet").filter(~is_held_out)
    )
    scored = docs.select("doc_id", is_held_out, model.score("text").alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


@dataclass(frozen=True)
class TreeEnsemble:
    """Complete binary trees, one per row of the arrays. The children of node n are 2n + 1 and 2n + 2.

    ``statistics`` holds the index of each node's split feature. A sample goes right if that feature exceeds the
    node's threshold, which is infinite for nodes without a split.
    """

    prior: float
    statistics: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Return the prior plus the sum of all trees' leaf values for each feature row."""
        num_trees, num_internal_nodes = self.statistics.shape
        tree_idx = np.arange(num_trees)
        node_idx = np.zeros((len(features), num_trees), np.intp)
        for _ in range(num_internal_nodes.bit_length()):
            values = np.take_along_axis(
                features, self.statistics[tree_idx, node_idx], axis=1
            )
            node_idx = 2 * node_idx + 1 + (values > self.thresholds[tree_idx, node_idx])
        return self.prior + self.leaves[tree_idx, node_idx - num_internal_nodes].sum(
            axis=1
        )

    def score(self, text: ColumnOrName) -> Column:
        """Return the probability that a text is high quality. Null is treated as empty, with all features 0."""
        return map_batches(
            lambda texts: pa.array(
                sigmoid(self.log_odds(extract_text_features(texts)))
            ),
            whole_text(text),
            "double",
        )


def drop_low_quality(
    docs: DataFrame, model: TreeEnsemble, threshold: float = 0.7
) -> DataFrame:
    """Return the rows scoring at least ``threshold``, with all their columns. Rows are scored independently."""
    return docs.filter(model.score("text") >= threshold)


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for boosting with logistic loss. ``least_weight`` is the minimum Hessian sum per leaf."""

    trees: int = 60
    depth: int = 3
    bins: int = 128
    learning_rate: float = 0.15
    ridge: float = 1.0
    least_weight: float = 0.25
    least_gain: float = 1.0
    max_examples: int = 50_000

    def fit(self, docs: DataFrame, labels: DataFrame) -> TreeEnsemble:
        """Train on at most ``max_examples`` of the ``labels`` (``doc_id``, ``quality``), sampled by id hash.

        Null labels, null ids, labels without a matching document and extra columns are ignored. Rows with the same
        id are deduplicated to one example per label. With no examples, e.g. for an empty table, every text scores 0.5.
        """
        labels = (
            labels.select("doc_id", col("quality").cast("boolean")).dropna().distinct()
        )
        sample = labels.orderBy(xxhash64("doc_id"), "quality").limit(self.max_examples)
        featurized = (
            docs.select("doc_id", "text")
            .join(broadcast(sample), "doc_id")
            .select("doc_id", "quality", document_features("text").alias("statistics"))
        )
        examples = (
            featurized.groupBy("doc_id", "quality")
            .agg(F.max("statistics").alias("statistics"))
            .toArrow()
        )
        examples = examples.sort_by([("doc_id", "ascending"), ("quality", "ascending")])
        features = (
            examples["statistics"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, len(FEATURE_NAMES))
        )
        return self.grow(features, examples["quality"].to_numpy().astype(bool))

    def grow(self, features: np.ndarray, labels: np.ndarray) -> TreeEnsemble:
        """Train an ensemble on a feature matrix. Ties between splits go to the first feature, then the lowest bin."""
        bin_edges = np.stack(
            [_quantile_bin_edges(values, self.bins) for values in features.T]
        )
        binned = np.column_stack(
            [
                np.searchsorted(edges, values)
                for edges, values in zip(bin_edges, features.T)
            ]
        )
        prior = float(np.log((labels.sum() + 1) / ((~labels).sum() + 1)))
        log_odds = np.full(len(features), prior)
        trees = []
        for _ in range(self.trees):
            predicted = sigmoid(log_odds)
            gradients, hessians = predicted - labels, predicted * (1 - predicted)
            node_idx, split_features, split_bins = (
                np.zeros(len(features), np.intp),
                [],
                [],
            )
            for level in range(self.depth):
                split_feature, split_bin = self._best_splits(
                    binned, node_idx, 1 << level, gradients, hessians
                )
                node_idx = 2 * node_idx + (
                    binned[np.arange(len(features)), split_feature[node_idx]]
                    > split_bin[node_idx]
                )
                split_features.extend(split_feature)
                split_bins.extend(split_bin)
            grad_sum, hess_sum = (
                np.bincount(node_idx, values, 1 << self.depth)
                for values in (gradients, hessians)
            )
            leaf_values = -self.learning_rate * grad_sum / (hess_sum + self.ridge)
            log_odds += leaf_values[node_idx]
            trees.append(
                (split_features, bin_edges[split_features, split_bins], leaf_values)
            )
        return TreeEnsemble(prior, *map(np.array, zip(*trees)))

    def _best_splits(
        self,
        binned: np.ndarray,
        node_idx: np.ndarray,
        num_nodes: int,
        gradients: np.ndarray,
        hessians: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the best split feature and the last bin of the left child for each node in a level."""
        num_features = binned.shape[1]
        hist_idx = (
            (node_idx[:, None] * num_features + np.arange(num_features)) * self.bins
            + binned
        ).ravel()
        histograms = (
            np.bincount(
                hist_idx,
                values.repeat(num_features),
                num_nodes * num_features * self.bins,
            )
            for values in (gradients, hessians)
        )
        left_grad, left_hess = (
            hist.reshape(num_nodes, num_features, self.bins).cumsum(axis=2)
            for hist in histograms
        )
        total_grad = left_grad[..., -1:]
        total_hess = left_hess[..., -1:]
        gain = (
            left_grad**2 / (left_hess + self.ridge)
            + (total_grad - left_grad) ** 2 / (total_hess - left_hess + self.ridge)
            - total_grad**2 / (total_hess + self.ridge)
        )
        is_valid_split = (
            np.minimum(left_hess, total_hess - left_hess) >= self.least_weight
        )
        gain = np.where(is_valid_split, gain.round(9), 0).reshape(num_nodes, -1)
        split_feature, split_bin = np.divmod(gain.argmax(axis=1), self.bins)
        return split_feature, np.where(
            gain.max(axis=1) > self.least_gain, split_bin, self.bins - 1
        )


def _quantile_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return the upper edges of equal-frequency bins: midpoints between observed values, padded with infinity."""
    distinct, counts = np.unique(values, return_counts=True)
    edge_idx = np.arange(len(distinct))
    if len(distinct) > num_bins:
        edge_idx = np.unique(
            np.searchsorted(
                counts.cumsum(), np.arange(1, num_bins) * len(values) / num_bins
            )
        )
    edge_idx = edge_idx[edge_idx < len(distinct) - 1]
    return np.append(
        (distinct[edge_idx] + distinct[edge_idx + 1]) / 2,
        np.full(num_bins - len(edge_idx), np.inf),
    )


def document_features(text: ColumnOrName) -> Column:
    """Return an array column of a text's features, in ``FEATURE_NAMES`` order."""
    return map_batches(
        lambda texts: pa.array(
            list(extract_text_features(texts)), pa.list_(pa.float64())
        ),
        whole_text(text),
        "array<double>",
    )


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return a feature matrix with one row per text and columns in ``FEATURE_NAMES`` order."""
    return np.column_stack(
        [
            *_extract_byte_features(texts),
            *_extract_word_features(texts),
            *_extract_line_features(texts),
        ]
    )


def _extract_byte_features(texts: pa.Array) -> list[np.ndarray]:
    data, offsets = flatten_bytes(texts)
    hist_idx = np.repeat(np.arange(len(texts)) * 256, np.diff(offsets))
    hist_idx += data
    sizes = np.diff(offsets)
    byte_freqs = (
        np.bincount(hist_idx, minlength=256 * len(texts)).reshape(-1, 256)
        / np.maximum(sizes, 1)[:, None]
    )
    entropy = -(
        byte_freqs
        * np.log2(byte_freqs, out=np.zeros_like(byte_freqs), where=byte_freqs > 0)
    ).sum(axis=1)
    return [
        sizes,
        *(
            byte_freqs[:, list(byte_class)].sum(axis=1)
            for byte_class in _BYTE_CLASSES.values()
        ),
        entropy,
    ]


def _extract_word_features(texts: pa.Array) -> list[np.ndarray]:
    words, num_texts = split_words(texts), len(texts)
    text_idx = offsets_to_parent_indices(words.offsets)
    word_counts = np.diff(words.offsets)
    lengths = pc.utf8_length(words.vocabulary).to_numpy()
    flags = (
        predicate(words.vocabulary).to_numpy(zero_copy_only=False)
        for predicate in (pc.utf8_is_alpha, pc.utf8_is_upper)
    )
    word_metrics = [lengths, lengths <= _SHORT_WORD, lengths >= _LONG_WORD, *flags]
    sums = [
        np.bincount(text_idx, metric[words.codes], num_texts) for metric in word_metrics
    ]

    term_text_idx, term_counts = _count_codes_per_text(text_idx, words.codes)
    max_term_counts = np.zeros(num_texts, np.int64)
    np.maximum.at(max_term_counts, term_text_idx, term_counts)

    trigram_hashes = text_idx[2:].astype(np.uint64)
    for position in range(3):
        trigram_hashes = (trigram_hashes * HASH_MULTIPLIER) ^ words.codes[position:][
            : len(trigram_hashes)
        ].astype(np.uint64)
        trigram_hashes ^= trigram_hashes >> np.uint64(32)
    within_text = text_idx[2:] == text_idx[:-2]
    trigram_codes = (
        pa.array(trigram_hashes[within_text]).dictionary_encode().indices.to_numpy()
    )
    trigram_text_idx, trigram_counts = _count_codes_per_text(
        text_idx[2:][within_text], trigram_codes
    )

    sums += [
        np.bincount(term_text_idx, minlength=num_texts),
        max_term_counts,
        np.bincount(trigram_text_idx, trigram_counts - 1, num_texts),
    ]
    return [word_counts, *(total / np.maximum(word_counts, 1) for total in sums)]


def _extract_line_features(texts: pa.Array) -> list[np.ndarray]:
    """Compute line-level features. Lines are trimmed, and empty lines are ignored."""
    line_lists = pc.split_pattern(texts, "\n")
    num_texts = len(texts)
    lines = pc.ascii_trim_whitespace(line_lists.flatten())
    lengths = pc.utf8_length(lines).to_numpy()
    lines = lines.filter(lengths > 0)
    text_idx = offsets_to_parent_indices(line_lists.offsets.to_numpy())[lengths > 0]
    data, offsets = flatten_bytes(lines)
    has_terminal_punct = np.isin(data[offsets[1:] - 1], list(b'.!?"'))
    distinct_text_idx, occurrences = _count_codes_per_text(
        text_idx, lines.dictionary_encode().indices.to_numpy()
    )
    line_counts = np.bincount(text_idx, minlength=num_texts)
    sums = [
        np.bincount(text_idx, lengths[lengths > 0], num_texts),
        np.bincount(text_idx, has_terminal_punct, num_texts),
    ]
    return [
        line_counts,
        *(
            total / np.maximum(line_counts, 1)
            for total in [
                *sums,
                np.bincount(distinct_text_idx, occurrences - 1, num_texts),
            ]
        ),
    ]


def _count_codes_per_text(
    text_idx: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and occurrence count of each distinct (text, code) pair."""
    pairs, counts = np.unique(text_idx << 32 | codes, return_counts=True)
    return pairs >> 32, counts
