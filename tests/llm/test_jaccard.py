"""Tests for the n-gram Jaccard similarity join, using a brute-force all-pairs comparison as the reference."""

import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from adsift.llm import jaccard
from adsift.llm.jaccard import JaccardJoin, drop_near_duplicates, near_duplicate_groups
from tests.llm.corpora import documents, generate_prose
from tests.support import assert_same_rows


def shingles(text, width):
    words = re.findall(rb"[^\x20\x09-\x0D]+", text.encode().lower())
    return frozenset(
        tuple(words[n : n + width])
        for n in range(max(len(words) - width + 1, min(len(words), 1)))
    )


def brute_force_jaccard_join(texts, width=5, threshold=Fraction(4, 5)):
    """Return the expected rows of ``components`` and ``links`` by comparing all pairs."""
    shingle_sets = {
        doc_id: shingles(text, width) for doc_id, text in sorted(texts.items())
    }
    first_id_by_set = {}
    class_ids = {
        doc_id: first_id_by_set.setdefault(grams, doc_id) if grams else doc_id
        for doc_id, grams in shingle_sets.items()
    }
    links, component_ids = [], dict(class_ids)
    for (left, left_id), (right, right_id) in combinations(first_id_by_set.items(), 2):
        if min(len(left), len(right)) >= threshold * max(len(left), len(right)) and (
            overlap := len(left & right)
        ):
            if (similarity := Fraction(overlap, len(left | right))) >= threshold:
                links.append((left_id, right_id, float(similarity)))
                root_id, merged_id = sorted(
                    [component_ids[left_id], component_ids[right_id]]
                )
                component_ids = {
                    doc_id: root_id if label == merged_id else label
                    for doc_id, label in component_ids.items()
                }
    return [
        (doc_id, len(grams), component_ids[doc_id], class_ids[doc_id])
        for doc_id, grams in shingle_sets.items()
    ], links


def with_link_counts(components, links):
    """Append to each ``components`` row the number of other documents in the same class or a linked class."""
    class_ids = [row[-1] for row in components]
    neighbors = {class_id: {class_id} for class_id in class_ids}
    for left_id, right_id, _ in links:
        neighbors[left_id].add(right_id)
        neighbors[right_id].add(left_id)
    return [
        (*row, sum(class_id in neighbors[row[-1]] for class_id in class_ids) - 1)
        for row in components
    ]


def generate_near_duplicates(seed):
    """Generate clusters of edited copies near the threshold, a long chain, and texts dominated by a shared passage."""
    rng, texts = random.Random(seed), []
    for cluster_id, num_copies in enumerate([60, 25, 8, 5, 3, 2, 2, 2, 1, 1]):
        original = generate_prose(cluster_id, rng.choice([6, 14, 40, 90, 150])).split()
        for _ in range(num_copies):
            words = original[: len(original) - rng.randrange(len(original) // 4 + 1)]
            for _ in range(rng.randrange(3)):
                words[rng.randrange(len(words))] = rng.choice(
                    ["the", "odd", f"x{rng.random()}"]
                )
            texts.append(" ".join(words))
    chain = generate_prose("chain", 400).split()
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 300, 10)]
    texts += [
        f"{generate_prose('passage', 80)} {generate_prose(100 + n, n)}"
        for n in range(40)
    ]
    texts += [" ".join(rng.choices("ab", k=rng.randrange(60))) for _ in range(40)]
    return dict(zip(rng.sample(range(-500, 500), len(texts)), texts))


def test_components_match_brute_force(spark, corpus):
    assert_same_rows(
        near_duplicate_groups(spark, str(corpus)),
        with_link_counts(*brute_force_jaccard_join(corpus.texts)),
        "doc_id bigint, n_shingles bigint, component_id bigint, class_id bigint, n_links bigint",
    )


@pytest.mark.parametrize("width, threshold", [(5, Fraction(4, 5)), (2, Fraction(1, 2))])
def test_finds_all_links_across_small_tiles(
    spark, like_a_cluster, monkeypatch, width, threshold
):
    monkeypatch.setattr(jaccard, "TILE_SETS", 4)
    texts = generate_near_duplicates(width)
    components, links = brute_force_jaccard_join(texts, width, threshold)
    join = JaccardJoin(documents(spark, list(texts.items())), width, float(threshold))
    assert_same_rows(join.components(), components)
    assert_same_rows(join.links(), links)


def test_link_counts_include_exact_duplicates_without_double_counting(
    spark, like_a_cluster, monkeypatch
):
    monkeypatch.setattr(jaccard, "TILE_SETS", 4)
    monkeypatch.setattr(jaccard, "CENTRED_SETS", 2)
    texts = generate_near_duplicates(5)
    texts |= {1000 + n: text for n, text in enumerate(list(texts.values())[::7] * 2)}
    join = JaccardJoin(documents(spark, list(texts.items())))
    assert_same_rows(
        join.components_with_link_counts(),
        with_link_counts(*brute_force_jaccard_join(texts)),
    )


def test_threshold_is_inclusive_and_duplicate_ids_count_as_one_document(spark):
    words = generate_prose(3, 14).split()
    text_10, text_8, text_6 = (
        " ".join(words[: num_shingles + 4]) for num_shingles in (10, 8, 6)
    )
    rows = [
        (1, text_10),
        (2, text_8),
        (2, text_8),
        (3, text_6),
        (4, text_10),
        (4, "a lesser text"),
        (None, text_10),
        (5, None),
        (6, ""),
    ]
    docs_df = documents(spark, rows)
    assert_same_rows(
        JaccardJoin(docs_df).components().drop("class_id"),
        [(1, 10, 1), (2, 8, 1), (3, 6, 3), (4, 10, 1), (5, 0, 5), (6, 0, 6)],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id"), [(1,), (3,), (None,), (5,), (6,)]
    )


@given(st.lists(st.sets(st.integers(-300, 300), min_size=1), min_size=2, max_size=5))
def test_bitmap_bounds_never_underestimate_overlap(sets):
    sizes = np.array([len(shingle_set) for shingle_set in sets])
    signatures = jaccard.compute_bitmap_signatures(
        np.concatenate([sorted(shingle_set) for shingle_set in sets]),
        np.cumsum([0, *sizes]),
    )
    bounds = jaccard.compute_overlap_upper_bounds(
        signatures, sizes, 0, np.arange(len(sets))
    )
    assert all(bound >= len(sets[0] & other) for bound, other in zip(bounds, sets))


def test_spanning_mode_emits_few_links_for_dense_cluster(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "TILE_SETS", 50)
    sets_df = spark.range(1000).selectExpr(
        "id AS set_id", "array_append(sequence(1L, 30L), 100 + id) AS shingles"
    )
    members_df = sets_df.selectExpr(
        "0L AS block", "set_id", "31 AS size", "set_id AS component", "false AS settled"
    )
    links_df = jaccard.compare_in_tiles(
        members_df, sets_df, Fraction(4, 5), spanning=True, nearby_only=True
    )
    assert 999 <= links_df.count() <= 5000


def test_large_block_is_split_into_small_tile_pairs(spark):
    sets_df = spark.range(2_000).selectExpr(
        "id AS set_id", "sequence(id, id + 30) AS shingles"
    )
    members_df = sets_df.selectExpr(
        "0L AS block", "set_id", "31 AS size", "set_id AS component", "false AS settled"
    )
    tile_pair_counts = (
        jaccard._replicate_to_tile_pairs(members_df, sets_df, Fraction(4, 5))
        .groupBy("tile_pair")
        .count()
        .collect()
    )
    assert max(row_count for _, row_count in tile_pair_counts) < 400


def test_link_counting_avoids_all_pairs_comparison_of_near_duplicates(
    spark, monkeypatch
):
    intersection_count = spark.sparkContext.accumulator(0)
    original_overlaps = jaccard._TilePair._overlaps

    def overlaps_spy(tile_pair, probe, candidates):
        intersection_count.add(len(candidates))
        return original_overlaps(tile_pair, probe, candidates)

    monkeypatch.setattr(jaccard._TilePair, "_overlaps", overlaps_spy)
    words = generate_prose(5, 120).split()
    num_copies = 3_000
    rows = [
        (n, " ".join([*words[: n % 120], f"edit{n}", *words[n % 120 + 1 :]]))
        for n in range(num_copies)
    ]
    link_counts_df = JaccardJoin(documents(spark, rows)).components_with_link_counts()
    assert_same_rows(
        link_counts_df.select("component_id", "n_links").distinct(),
        [(0, num_copies - 1)],
    )
    assert 0 < intersection_count.value < 10 * num_copies
