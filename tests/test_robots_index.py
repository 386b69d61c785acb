"""Test that indexing large robots.txt files gives the same results as a full rule scan. All files are synthetic."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size

from adsift.functions.robots import parse_robots_rules
from adsift.functions.urls import extract_origin
from adsift.operators import robots_index
from adsift.operators.robots_index import RobotsIndex
from adsift.plans.frontier import filter_robots, follow_links, robots_rule_hits
from tests.brute_force import urls
from tests.odd_rows import SITE
from tests.support import assert_same_rows, collect_rows


def build_robots_index(spark, robots_files):
    robots_df = spark.createDataFrame(
        robots_files.items(), "origin string, text string"
    )
    return RobotsIndex(
        robots_df.select("origin", parse_robots_rules("text").alias("rules"))
    )


def make_url_keys_df(spark, keys):
    return spark.createDataFrame([(key,) for key in keys], "url_key string")


@pytest.mark.parametrize("settings", ["spark", "like_a_cluster"])
def test_index_matches_full_scan_on_random_rules(spark, request, monkeypatch, settings):
    request.getfixturevalue(settings)
    monkeypatch.setattr(robots_index, "INLINE_RULES", 32)
    rng = random.Random(settings)

    def generate_text(alphabet, min_length, max_length):
        return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))

    def generate_rule():
        pattern = (
            rng.choice("///*")
            + generate_text("aaabbb/*", 2, 13)
            + rng.choice(["", "", "$"])
        )
        return f"{rng.choice(['Allow', 'Disallow'])}: {pattern}\n"

    def generate_file(num_rules):
        return "User-agent: *\n" + "".join(generate_rule() for _ in range(num_rules))

    robots_files = {
        SITE: generate_file(400),
        f"{SITE}:81": generate_file(60) + "Disallow: *",
        "https://short.example": generate_file(10),
    }
    origins = [SITE, *robots_files, "https://without.example"]
    keys = [
        f"{rng.choice(origins)}/{generate_text('aaabbb/$', 0, 16)}" for _ in range(1500)
    ] + [f"{SITE}/abab"] * 700
    rules = {origin: urls.robots_rules(robots_files.get(origin)) for origin in origins}
    permitted_by_key = {
        key: urls.find_disallow_pattern(rules[urls.origin_of(key)], key) is None
        for key in set(keys)
    }
    assert 200 < sum(permitted_by_key.values()) < len(permitted_by_key) - 200
    marked_df = build_robots_index(spark, robots_files).mark(
        make_url_keys_df(spark, [*keys, None])
    )
    assert_same_rows(
        marked_df, [(key, permitted_by_key.get(key, True)) for key in [*keys, None]]
    )


@pytest.mark.parametrize("pattern", ["/shop/{}/", "/*?session={}&", "/*-adv{}.html$"])
def test_index_prunes_candidate_rules_per_url(spark, pattern):
    index = build_robots_index(
        spark,
        {
            SITE: "User-agent: *\n"
            + "".join(map(f"Disallow: {pattern}\n".format, range(10_000)))
        },
    )
    numbers = range(0, 20_000, 37)
    keys_df = make_url_keys_df(
        spark, [f"{SITE}/shop/{n}/?session={n}&z=item-adv{n}.html" for n in numbers]
    )
    assert index.mark(keys_df).filter(~col("permitted")).count() == sum(
        n < 10_000 for n in numbers
    )
    with_origin_df = keys_df.withColumn("origin", extract_origin("url_key")).join(
        index.origins, "origin"
    )
    candidate_counts_df = (
        index.candidates(with_origin_df)
        .groupBy("url_key")
        .agg(F.sum(size("rules")).alias("rules"))
    )
    assert candidate_counts_df.agg(F.max("rules")).first()[0] <= 10


def test_jobs_return_same_rows_when_every_file_is_indexed(
    spark, odd_tables, monkeypatch
):
    jobs = filter_robots, robots_rule_hits, follow_links
    expected = [collect_rows(job(spark, str(odd_tables))) for job in jobs]
    monkeypatch.setattr(robots_index, "INLINE_RULES", 0)
    for job, rows in zip(jobs, expected):
        assert_same_rows(job(spark, str(odd_tables)), rows)
