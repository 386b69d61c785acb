"""Test the ML jobs for quality on held-out labels, label leakage, and scoring with saved models."""

import json
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from adsift.plans import models
from adsift.plans.models import fit_voting_model, predict_by_votes
from tests.brute_force import phones
from tests.odd_rows import SITE, make_fetch_row, record
from tests.support import assert_same_rows, collect_rows


def report(output_dir):
    return json.loads(
        "".join(file.read_text() for file in (output_dir / "report").glob("part-*"))
    )


def auc(rows):
    positive_scores, negative_scores = (
        np.array([score for _, label, score in rows if label is target_label])
        for target_label in (True, False)
    )
    return (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2


def test_predict_category_beats_majority_class_baseline(spark, sample_tables, output):
    rows = collect_rows(models.predict_category(spark, str(sample_tables), str(output)))
    records = sorted(
        sample_tables["ad_records"], key=lambda row: (row.scraped_at, row.record_id)
    )
    label_by_link = {
        row.link: (row.category or "").strip().lower() or None for row in records
    }
    assert_same_rows([row[:2] for row in rows], label_by_link.items())
    label_counts = Counter(filter(None, label_by_link.values()))
    assert {predicted for *_, predicted in rows} <= set(label_counts)
    accuracy = (
        sum(label == predicted for _, label, predicted in rows) / label_counts.total()
    )
    assert accuracy > max(label_counts.values()) / label_counts.total() + 0.3
    assert report(output) == {
        "held_out_rows": label_counts.total(),
        "accuracy": pytest.approx(accuracy),
    }

    unseen_df = spark.createDataFrame(
        [("a", "Unheard Motors", None), ("b", None, None)],
        "link string, name string, number string",
    )
    predictions = dict(
        collect_rows(models.score_categories(unseen_df, str(output / "model")))
    )
    assert predictions["a"] == "(dealer)" and predictions["b"] in label_counts


@pytest.mark.parametrize(
    "categories, predicted",
    [(["a", "b"], ["b", "a"]), (["a", None], [None, "a"]), ([None, " "], [None, None])],
)
def test_predict_category_excludes_own_label(spark, new_tables, categories, predicted):
    new_tables.add(
        ad_records=[
            record(n, str(n), f"Name{n}", category)
            for n, category in enumerate(categories)
        ]
    )
    assert [
        row[2]
        for row in sorted(collect_rows(models.predict_category(spark, str(new_tables))))
    ] == predicted


def test_voting_model_retains_all_categories_per_feature(spark):
    # "rare" ranks 20th for each feature, but is the only category shared by all features.
    examples = [
        (f"{feature}-{n}", [f"clue {feature}"])
        for feature in range(9)
        for n in range(19)
    ] * 2
    examples += [("rare", [f"clue {feature}"]) for feature in range(9)]
    model_df = fit_voting_model(
        spark.createDataFrame(examples, "label string, clues array<string>")
    )
    assert {len(row.votes) for row in model_df.collect()} == {20}
    ad = [(1, None, [f"clue {feature}" for feature in range(9)])]
    ad = spark.createDataFrame(ad, "id int, label string, clues array<string>")
    assert_same_rows(predict_by_votes(ad, "id", model_df), [(1, None, "rare")])


def test_predict_dead_ads_ranks_dead_pages_first(spark, sample_tables, output):
    rows = collect_rows(models.predict_dead_ads(spark, str(sample_tables), str(output)))
    ads = {
        url_key: page
        for url_key, page in sample_tables.crawler.pages.items()
        if url_key.partition("-adv")[2][:1].isdigit()
    }
    assert_same_rows(
        [row[:2] for row in rows],
        [(url_key, page.status in (404, 410)) for url_key, page in ads.items()],
    )
    assert auc(rows) > 0.7
    assert report(output)["auc"] == pytest.approx(auc(rows), abs=0.01)

    unfetched_df = spark.createDataFrame(
        [(f"{SITE}/archive/x-adv1.html",), (f"{SITE}/home/x-adv1.html",)], "url string"
    )
    archived_ad, active_ad = sorted(
        collect_rows(models.score_urls(unfetched_df, str(output / "model")))
    )
    assert 1 > archived_ad[2] > active_ad[2] > 0


def test_predict_dead_ads_has_no_label_leakage(spark, new_tables):
    rng = random.Random(1)
    new_tables.add(
        page_fetches=[
            make_fetch_row(n, f"{SITE}/own{n:x}/-adv1", status=rng.choice([200, 404]))
            for n in range(600)
        ]
    )
    assert auc(
        collect_rows(models.predict_dead_ads(spark, str(new_tables)))
    ) == pytest.approx(0.5, abs=0.1)


@pytest.mark.parametrize("statuses", [[200], [200] * 9, [404] * 9])
def test_risk_scores_are_valid_probabilities_for_single_class_data(
    spark, new_tables, statuses
):
    new_tables.add(
        page_fetches=[
            make_fetch_row(n, f"{SITE}/-adv{n}", status=status)
            for n, status in enumerate(statuses)
        ]
    )
    assert [
        0 <= risk <= 1
        for *_, risk in collect_rows(models.predict_dead_ads(spark, str(new_tables)))
    ] == [True] * len(statuses)


def test_match_advertisers_scores_every_pair_of_known_records(spark, odd_tables):
    rows = collect_rows(models.match_advertisers(spark, str(odd_tables)))
    record_ids = {row.record_id for row in odd_tables["ad_records"]}
    pairs = [
        pair
        for pair in odd_tables["match_labels"]
        if {pair.left_record_id, pair.right_record_id} <= record_ids
    ]
    assert_same_rows(
        [row[:2] for row in rows],
        [(pair.pair_id, pair.same_advertiser) for pair in pairs],
    )
    assert all(0 <= probability <= 1 for *_, probability in rows)


def test_match_advertisers_ranks_true_pairs_first_and_is_symmetric(
    spark, sample_tables, output
):
    rows = collect_rows(
        models.match_advertisers(spark, str(sample_tables), str(output))
    )
    assert auc(rows) > 0.9
    assert report(output)["auc"] == pytest.approx(auc(rows), abs=0.01)

    pairs_df, records_df = (
        spark.read.parquet(f"{sample_tables}/{name}.parquet")
        for name in ("match_labels", "ad_records")
    )
    swapped_df = pairs_df.toDF(
        "pair_id", "right_record_id", "left_record_id", "same_advertiser"
    )
    scored_df = models.score_pairs(
        pairs_df.unionByName(swapped_df), records_df, str(output / "model")
    )
    assert set(
        Counter(collect_rows(scored_df.select("pair_id", "match_probability"))).values()
    ) == {2}


def test_advertiser_segments(spark, tables):
    rows = collect_rows(models.advertiser_segments(spark, str(tables)))
    records_by_phone = defaultdict(list)
    for row in tables["ad_records"]:
        for key in phones.keys(row.number):
            records_by_phone[key].append((row.link, row.run_date, row.name))
    distinct_counts = [
        (key, *(len(set(values) - {None}) for values in zip(*records)))
        for key, records in records_by_phone.items()
    ]
    assert_same_rows([row[:4] for row in rows], distinct_counts)

    points = np.log1p([row[1:4] for row in rows])
    segments = np.array([row[4] for row in rows])
    assert set(segments) == set(range(5))
    distances = np.array(
        [
            ((points - points[segments == n].mean(axis=0)) ** 2).sum(axis=1)
            for n in range(5)
        ]
    )
    assert (distances.argmin(axis=0) == segments).all()
    assert (
        distances.min(axis=0).sum() < 0.25 * ((points - points.mean(axis=0)) ** 2).sum()
    )


def test_fewer_than_k_distinct_points_get_separate_segments(spark, new_tables):
    new_tables.add(
        ad_records=[
            record(1, "a", number="0000001, 0000002, 0000003"),
            record(2, "b", number="0000003"),
        ]
    )
    segments_df = models.advertiser_segments(spark, str(new_tables)).select(
        "phone_key", "segment"
    )
    assert_same_rows(
        segments_df,
        [("0000001", 0), ("0000002", 0), ("0000003", 1)],
        "phone_key string, segment int",
    )


def test_six_distinct_points_produce_five_nonempty_segments(spark, new_tables):
    ads_per_phone = [1] * 50 + [400, 401, 402, 403, 404]
    ads = [
        (phone, ad) for phone, count in enumerate(ads_per_phone) for ad in range(count)
    ]
    new_tables.add(
        ad_records=[
            record(n, str(ad), number=f"{phone:07d}")
            for n, (phone, ad) in enumerate(ads)
        ]
    )
    assert {
        row[4]
        for row in collect_rows(models.advertiser_segments(spark, str(new_tables)))
    } == set(range(5))
