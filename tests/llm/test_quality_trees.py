"""Tests for the quality classifier: reference checks of features, splits and traversal, plus held-out accuracy."""

import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from adsift.llm.learning import sigmoid
from adsift.llm.quality_trees import (
    FEATURE_NAMES,
    BoostingParams,
    drop_low_quality,
    quality_scores,
    extract_text_features,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_prose
from tests.support import assert_same_rows, get_physical_plan, collect_rows

SCHEMA = "doc_id bigint, held_out boolean, score double, predicted int"


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def reference_statistics(text):
    def mean(values, items):
        return sum(values) / max(len(items), 1)

    data = text.encode()
    words = re.findall("[^ \t-\r]+", text)
    lines = [
        line
        for line in (line.strip(" \t\x0b\x0c\r") for line in text.split("\n"))
        if line
    ]
    trigrams = list(zip(words, words[1:], words[2:]))
    return {
        "bytes": len(data),
        "upper_case_share": mean([len(re.findall(b"[A-Z]", data))], data),
        "non_ascii_share": mean((byte > 127 for byte in data), data),
        "byte_entropy": -sum(
            n / len(data) * math.log2(n / len(data)) for n in Counter(data).values()
        ),
        "words": len(words),
        "mean_word_length": mean(map(len, words), words),
        "short_word_share": mean((len(word) <= 3 for word in words), words),
        "alphabetic_word_share": mean(map(str.isalpha, words), words),
        "distinct_word_share": mean([len(set(words))], words),
        "top_word_share": mean([max(Counter(words).values(), default=0)], words),
        "repeated_trigram_share": mean([len(trigrams) - len(set(trigrams))], words),
        "lines": len(lines),
        "mean_line_length": mean(map(len, lines), lines),
        "finished_line_share": mean((line[-1] in '.!?"' for line in lines), lines),
        "repeated_line_share": mean([len(lines) - len(set(lines))], lines),
    }


@pytest.fixture(scope="module")
def examples():
    """Return examples labeled by the XOR of two feature thresholds, which no single split or linear model can fit."""
    rng = np.random.default_rng(3)
    features = rng.integers(0, 40, (3000, 5)).astype(float)
    return features, (features[:, 1] > 12) ^ (features[:, 3] > 25)


def test_features_match_reference_for_each_text():
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    for text, row in zip(texts, extract_text_features(pa.array(texts)), strict=True):
        expected = reference_statistics(text)
        assert {
            name: value
            for name, value in zip(FEATURE_NAMES, row, strict=True)
            if name in expected
        } == pytest.approx(expected)
        assert row == pytest.approx(extract_text_features(pa.array([text]))[0])


def test_histogram_split_matches_exhaustive_search(examples):
    features, labels = examples
    stump = BoostingParams(trees=1, depth=1).grow(features, labels)
    prior_prob = sigmoid(stump.prior)

    def compute_gain(split):
        left_mask = features[:, split[0]] <= split[1]
        return sum(
            (prior_prob - labels[mask]).sum() ** 2
            / (mask.sum() * prior_prob * (1 - prior_prob) + 1)
            for mask in (left_mask, ~left_mask)
        )

    best_split = max(
        (
            (feature_index, value + 0.5)
            for feature_index in range(5)
            for value in range(39)
        ),
        key=compute_gain,
    )
    assert (stump.statistics[0, 0], stump.thresholds[0, 0]) == best_split


def test_vectorized_prediction_matches_recursive_traversal(examples):
    features, labels = examples
    forest = BoostingParams(bins=32).grow(features[:2000], labels[:2000])

    def traverse(tree, row, node=0):
        if node >= forest.statistics.shape[1]:
            return forest.leaves[tree, node - forest.statistics.shape[1]]
        goes_right = row[forest.statistics[tree, node]] > forest.thresholds[tree, node]
        return traverse(tree, row, 2 * node + (2 if goes_right else 1))

    expected = [
        forest.prior + sum(traverse(tree, row) for tree in range(len(forest.leaves)))
        for row in features[:50]
    ]
    assert forest.log_odds(features[:50]) == pytest.approx(expected)
    assert np.mean((forest.log_odds(features[2000:]) > 0) == labels[2000:]) > 0.95


def test_every_document_is_scored(spark, corpus):
    scored_df = quality_scores(spark, str(corpus))
    assert ", ".join(map(" ".join, scored_df.dtypes)) == SCHEMA
    rows = collect_rows(scored_df)
    assert_same_rows(
        [row[:2] for row in rows],
        [(doc_id, is_held_out(doc_id)) for doc_id in corpus.texts],
    )
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.7)
        for _, _, score, predicted in rows
    )


def test_predicts_held_out_labels_without_leakage(spark, sample_corpus, tmp_path):
    labels = sample_corpus.column("labels", "quality")
    scored_rows = collect_rows(quality_scores(spark, str(sample_corpus)))
    for label in (0, 1):
        predictions = [
            predicted
            for doc_id, held_out, _, predicted in scored_rows
            if held_out and labels.get(doc_id) == label
        ]
        assert predictions.count(label) >= 0.9 * len(predictions) > 0

    flipped_labels = [
        1 - label if is_held_out(doc_id) else label for doc_id, label in labels.items()
    ]
    pq.write_table(
        pa.table({"doc_id": list(labels), "quality": flipped_labels}),
        tmp_path / "labels.parquet",
    )
    pq.write_table(
        pq.read_table(sample_corpus.folder / "documents.parquet"),
        tmp_path / "documents.parquet",
    )
    assert_same_rows(quality_scores(spark, str(tmp_path)), scored_rows)


def test_filter_preserves_columns_and_duplicate_rows_without_shuffle(spark):
    rows = [
        (
            n,
            (
                generate_prose(n, 80)
                if n % 2
                else generate_prose(n, 80).upper().replace(" ", "!! ")
            ),
        )
        for n in range(60)
    ]
    docs_df = documents(
        spark, [*rows, rows[1], rows[2], (None, generate_prose(99, 80))]
    )
    label_rows = [
        *((n, n % 2) for n in range(40)),
        (1, 1),
        (None, 0),
        (41, None),
        (999, 0),
    ]
    forest = BoostingParams(max_examples=30).fit(
        docs_df, spark.createDataFrame(label_rows, "doc_id bigint, quality int")
    )
    filtered_df = drop_low_quality(docs_df, forest)
    assert_same_rows(
        filtered_df,
        [row for row in collect_rows(docs_df) if row[0] is None or row[0] % 2],
    )
    assert "Exchange" not in get_physical_plan(filtered_df)


def test_score_defaults_to_one_half_without_training_data(spark):
    docs_df = documents(spark, [(1, "some text"), (2, None)])
    forest = BoostingParams().fit(
        docs_df, spark.createDataFrame([], "doc_id bigint, quality int")
    )
    assert_same_rows(docs_df.select(forest.score("text")), [(0.5,), (0.5,)])
