"""Tests for the physical plan properties that determine whether a job scales."""

import re

import pytest

from adsift.cli import JOBS
from adsift.operators import joins
from tests.brute_force.crawler import succeeded
from tests.support import get_physical_plan, spark_jobs

HTML_PARSING_JOBS = [
    "extract_record",
    "extract_links",
    "extract_next_page",
    "extract_all_numbers",
    "extract_by_selectors",
    "harvest_navigation_links",
    "selector_drift",
    "page_change_rates",
]


@pytest.fixture
def large_scans(spark):
    """Lower the file open cost so that the small test files count as having enough splits for every core."""
    spark.conf.set("spark.sql.files.openCostInBytes", 1)
    yield
    spark.conf.unset("spark.sql.files.openCostInBytes")


def get_explain_output(spark, tables, job, capsys):
    JOBS[job](spark, str(tables)).explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize(
    "job", [*HTML_PARSING_JOBS, "page_scan", "fetch_status_rollup", "parse_robots"]
)
def test_bodies_are_scanned_and_parsed_once_and_never_shuffled(
    spark, odd_tables, large_scans, capsys, job
):
    plan = get_explain_output(spark, odd_tables, job, capsys)
    assert len(re.findall(r"\) Scan parquet", plan)) == 1
    assert len(re.findall(r"\) ArrowEvalPython", plan)) == (job in HTML_PARSING_JOBS)
    exchange_inputs = re.findall(r"\) Exchange\n(.*)", plan)
    assert exchange_inputs and not any(
        re.search(r"\bhtml#", columns) for columns in exchange_inputs
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, odd_tables, capsys):
    plan = get_explain_output(spark, odd_tables, "extract_links", capsys)
    assert "GreaterThanOrEqual(status,200), LessThanOrEqual(status,299)" in plan
    assert "ReadSchema: struct<fetch_id:bigint,html:string,status:int>" in plan


@pytest.mark.parametrize(
    "job",
    [
        "retry_candidates",
        "search_page_gaps",
        "approx_fetch_quantiles",
        "page_store_merge",
    ],
)
def test_html_column_is_pruned_when_unused(spark, odd_tables, capsys, job):
    assert not re.search(
        "ReadSchema: .*html:string", get_explain_output(spark, odd_tables, job, capsys)
    )


@pytest.mark.parametrize(
    "job",
    [
        "resolve_url",
        "dedup_urls",
        "filter_robots",
        "normalize_phones",
        "category_summary",
    ],
)
def test_url_robots_and_phone_jobs_run_in_parallel_in_jvm(spark, odd_tables, job):
    plan = get_physical_plan(JOBS[job](spark, str(odd_tables)))
    assert not re.search(
        "Python|Arrow|SinglePartition|CartesianProduct|NestedLoop", plan
    )


def test_explode_phones_does_not_shuffle(spark, odd_tables):
    assert "Exchange" not in get_physical_plan(
        JOBS["explode_phones"](spark, str(odd_tables))
    )


@pytest.mark.parametrize("job", ["top_advertisers", "review_sample"])
def test_rankings_apply_window_group_limit_before_shuffle(spark, odd_tables, job):
    assert re.search(
        "WindowGroupLimit .*Partial",
        get_physical_plan(JOBS[job](spark, str(odd_tables))),
    )


@pytest.mark.parametrize("job", ["scrape_content", "scrape_harvested_links"])
@pytest.mark.parametrize("settings", ["large_scans", "like_a_cluster"])
def test_only_requested_pages_are_parsed(
    spark, sample_tables, parsed_bodies, request, job, settings
):
    request.getfixturevalue(settings)
    record_count = JOBS[job](spark, str(sample_tables)).count()
    # About 1% of the fetches in the log are duplicated.
    assert 0 < parsed_bodies.value <= 1.05 * record_count


def test_resumed_crawl_does_not_reparse_bodies(spark, odd_tables, parsed_bodies):
    JOBS["crawl_ads_resume"](spark, str(odd_tables))
    fetches = [
        fetch
        for fetch in odd_tables["page_fetches"]
        if succeeded(fetch) and fetch.html is not None
    ]
    matching_fetches = [
        fetch
        for fetch in fetches
        if re.search("title_synopsis_adv|pageoff|itemprop", fetch.html)
    ]
    assert parsed_bodies.value == len(matching_fetches)


def test_crawl_without_broadcast_avoids_recomputation(
    spark, sample_tables, like_a_cluster, monkeypatch
):
    captured_dfs = []
    find_hot_keys = joins.find_hot_keys
    monkeypatch.setattr(
        joins,
        "find_hot_keys",
        lambda df, key: captured_dfs.append(df) or find_hot_keys(df, key),
    )
    with spark_jobs(spark) as jobs:
        JOBS["crawl_ads"](spark, str(sample_tables))
    assert len(jobs) <= 60
    assert not any("HashAggregate" in get_physical_plan(df) for df in captured_dfs)


def test_page_rank_runs_about_one_job_per_iteration(spark, sample_tables):
    with spark_jobs(spark) as jobs:
        JOBS["page_link_rank"](spark, str(sample_tables)).collect()
    assert len(jobs) <= 50
