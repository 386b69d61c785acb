"""Tests for the URL index persisted between runs. All pages are synthetic."""

import pytest

from adsift.plans.frontier import follow_links
from adsift.sources.storage import Folder
from adsift.sources.tables import SchemaError
from adsift.sources.url_index import UrlIndex
from tests.odd_rows import SITE, START, make_fetch_row, timestamp_at_minute
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    count_shuffled_rows,
    spark_jobs,
)


def open_index(spark, index_dir, **options):
    return UrlIndex(spark, Folder(spark.sparkContext, str(index_dir)), **options)


def test_index_lookups_match_fetch_log_lookups(spark, sample_tables, output):
    indexed_df = follow_links(spark, str(sample_tables), index_dir=str(output))
    assert_same_rows(indexed_df, follow_links(spark, str(sample_tables)))


def test_index_handles_late_and_duplicate_fetches_across_runs(
    spark, odd_tables, new_tables, output, like_a_cluster
):
    fetches = odd_tables["page_fetches"]
    new_tables.add(
        crawl_requests=odd_tables["crawl_requests"],
        allowed_domains=odd_tables["allowed_domains"],
    )
    open_index(spark, output, buckets=3).update(
        f"{new_tables.add(page_fetches=fetches[::2])}/page_fetches.parquet"
    )
    indexed_df = follow_links(
        spark,
        str(new_tables.add(page_fetches=fetches[1::2] + fetches[:9])),
        index_dir=str(output),
    )
    assert_same_rows(indexed_df, follow_links(spark, str(odd_tables)))


def test_incremental_run_shuffles_only_new_fetches(
    spark, new_tables, output, like_a_cluster
):
    new_tables.add(
        page_fetches=[make_fetch_row(n, f"{SITE}/{n}") for n in range(20_000)],
        crawl_requests=[
            (n, f"{SITE}/{path}", "ad", START, START)
            for n, path in enumerate([1, 2, 3, "no", 1, 1])
        ],
        allowed_domains=[("ads.example",)],
    )
    with spark_jobs(spark) as jobs:
        open_index(spark, output).update(f"{new_tables}/page_fetches.parquet")
    assert 20_000 <= count_shuffled_rows(spark, jobs) < 20_100

    redirect_fetch = make_fetch_row(
        -1, f"{SITE}/2", None, 301, "/3", timestamp_at_minute(1)
    )
    stale_fetch = make_fetch_row(-2, f"{SITE}/1", status=404)
    new_tables.add(page_fetches=[redirect_fetch, stale_fetch])
    with spark_jobs(spark) as jobs:
        rows = (
            follow_links(spark, str(new_tables), index_dir=str(output))
            .select("outcome", "fetch_id")
            .collect()
        )
    assert_same_rows(
        rows, [("ok", 1), ("ok", 3), ("ok", 3), ("missing", None), ("ok", 1), ("ok", 1)]
    )
    assert count_shuffled_rows(spark, jobs) < 100


def test_failed_update_recovers_and_compaction_preserves_rows(
    spark, new_tables, output, monkeypatch
):
    log_path = f"{new_tables}/page_fetches.parquet"
    original_append = UrlIndex._append

    def fail_before_marking_files_processed(index, fetches):
        original_append(index, fetches)
        raise RuntimeError("made to fail")

    new_tables.add(page_fetches=[make_fetch_row(n, f"{SITE}/{n}") for n in range(20)])
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(UrlIndex, "_append", fail_before_marking_files_processed)
        open_index(spark, output, buckets=2).update(log_path)
    assert [open_index(spark, output).update(log_path) for _ in range(2)] == [1, 0]

    new_tables.add(
        page_fetches=[make_fetch_row(n + 100, f"{SITE}/{n}") for n in range(10, 30)]
    )
    index = open_index(spark, output, compact_after=2)
    assert index.update(log_path) == 1
    assert len(list(output.glob("pages/buckets-2/*.parquet"))) == 2
    assert_same_rows(
        index.pages().select("fetch_id"),
        [(n if n < 10 else n + 100,) for n in range(30)],
    )
    assert "Exchange" not in get_physical_plan(index.pages())


def test_update_rejects_file_with_missing_column(spark, tmp_path, output):
    spark.range(1).toDF("fetch_id").write.parquet(str(tmp_path / "log"))
    with pytest.raises(SchemaError, match="column url is missing"):
        open_index(spark, output).update(str(tmp_path / "log"))
