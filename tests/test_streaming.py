"""Test that streaming jobs give the same results regardless of arrival order, batching and restarts."""

import pytest
from pyspark.errors import StreamingQueryException

from adsift.sources.storage import materialize
from adsift.streaming import requests, streams_sql
from adsift.streaming.fetches import (
    stream_crawl_sessions,
    stream_fetch_health,
    stream_pages_to_phones,
)
from adsift.streaming.phones import stream_phone_registry
from adsift.streaming.requests import stream_admit_requests, stream_request_fetch_match
from tests.brute_force import files, pages, phones, urls
from tests.brute_force.crawler import ad_fetches
from tests.odd_rows import SITE, make_fetch_row, timestamp_at_minute
from tests.support import assert_same_rows, get_physical_plan, collect_rows

AD_SCHEMA = "link string, name string, category string, number string"


@pytest.fixture
def run_with_a_stop(spark, new_tables, output):
    """Run a job over three batches, simulating a crash after the second is written but before its checkpoint commit.

    The third batch is a backfill whose files are backdated by a month.
    """

    def run(job, **rows_by_table):
        def add_batch(batch_index):
            new_tables.add(
                days_old=30 * (batch_index == 2),
                **{
                    name: rows[
                        batch_index
                        * len(rows)
                        // 3 : (batch_index + 1)
                        * len(rows)
                        // 3
                    ]
                    for name, rows in rows_by_table.items()
                },
            )

        add_batch(0)
        add_batch(1)
        job(spark, str(new_tables), str(output), files_per_batch=1)
        last_commit = max(
            int(file.name) for file in (output / "_checkpoint/commits").glob("[0-9]*")
        )
        for name in (f"{last_commit}", f".{last_commit}.crc"):
            (output / "_checkpoint/commits" / name).unlink()
        add_batch(2)
        return job(spark, str(new_tables), str(output), files_per_batch=1)

    return run


def get_expected_phone_rows(tables):
    records = [
        (f.fetch_id, f.url.partition("#")[0], *pages.record(f.html))
        for f in ad_fetches(tables["page_fetches"])
    ]
    return [
        (*row, *piece) for row in records for piece in enumerate(phones.pieces(row[-1]))
    ]


def get_expected_inbox_rows(tables):
    return [
        (workbook.file_path, *row)
        for workbook in files.get_latest_usable_workbooks(tables["workbooks"])
        for row in files.get_cleaned_rows(workbook)
    ]


def assert_admitted_once(result_df, tables):
    queued = {
        (row.page_role, urls.canonicalize_url(row.url), row.request_id)
        for row in tables["crawl_requests"]
    }
    admissible = {
        row
        for row in queued
        if row[1] and tables.crawler.onsite(row[1]) and tables.crawler.permitted(row[1])
    }
    assert result_df.dtypes == [
        ("page_role", "string"),
        ("url_key", "string"),
        ("request_id", "bigint"),
    ]
    assert set(rows := collect_rows(result_df)) <= admissible
    assert_same_rows([row[:2] for row in rows], {row[:2] for row in admissible})


def test_stream_pages_to_phones(spark, sample_tables):
    schema = f"fetch_id bigint, {AD_SCHEMA}, piece_no int, phone string"
    assert_same_rows(
        stream_pages_to_phones(spark, str(sample_tables)),
        get_expected_phone_rows(sample_tables),
        schema,
    )


def test_stream_admit_requests(spark, sample_tables):
    assert_admitted_once(
        stream_admit_requests(spark, str(sample_tables)), sample_tables
    )


def test_phone_feed_survives_restart(run_with_a_stop, odd_tables):
    assert_same_rows(
        run_with_a_stop(
            stream_pages_to_phones, page_fetches=odd_tables["page_fetches"]
        ),
        get_expected_phone_rows(odd_tables),
    )


def test_deduplication_state_survives_restart(run_with_a_stop, odd_tables, new_tables):
    new_tables.add(
        page_fetches=odd_tables["page_fetches"],
        allowed_domains=odd_tables["allowed_domains"],
    )
    assert_admitted_once(
        run_with_a_stop(
            stream_admit_requests, crawl_requests=odd_tables["crawl_requests"]
        ),
        odd_tables,
    )


def test_phone_registry_survives_restart(run_with_a_stop, odd_tables):
    result_df = run_with_a_stop(
        stream_phone_registry, ad_records=odd_tables["ad_records"]
    )
    assert_same_rows(result_df, odd_tables.sql(streams_sql.STREAM_PHONE_REGISTRY))


def test_pending_requests_survive_restart(run_with_a_stop, odd_tables):
    result_df = run_with_a_stop(
        stream_request_fetch_match,
        crawl_requests=odd_tables["crawl_requests"],
        page_fetches=odd_tables["page_fetches"],
    )
    assert_same_rows(result_df, odd_tables.sql(streams_sql.STREAM_REQUEST_FETCH_MATCH))


def test_micro_batch_is_matched_without_rereading_it(spark, new_tables, monkeypatch):
    history_counts = []
    scans = []
    original_around = requests._around
    original_first_fetches = requests._first_fetches
    monkeypatch.setattr(
        requests,
        "_around",
        lambda batch_df, history_df: history_counts.append(history_df.count())
        or original_around(batch_df, history_df),
    )
    monkeypatch.setattr(
        requests,
        "_first_fetches",
        lambda df: scans.append(df.inputFiles()) or original_first_fetches(df),
    )
    for n in (1, 2):
        request = (n, SITE, "ad", timestamp_at_minute(n), timestamp_at_minute(n))
        new_tables.add(
            crawl_requests=[request] * 2,
            page_fetches=[make_fetch_row(n, SITE, at=timestamp_at_minute(5 - n))] * 2,
        )
    result_df = stream_request_fetch_match(spark, str(new_tables), files_per_batch=1)
    assert_same_rows(result_df, [(1, 2, 200, 120_000), (2, 2, 200, 60_000)])
    assert history_counts == [0, 2]
    assert not any("/events/" in file for scan in scans for file in scan)


def test_edge_case_rows_are_matched_after_failure_between_table_writes(
    spark, new_tables, output, monkeypatch
):
    queued = [
        (1, SITE),
        (1, SITE),
        (2, f"{SITE}/unserved"),
        (3, None),
        (4, "junk"),
        (None, SITE),
    ]
    fetches = [
        make_fetch_row(None, SITE),
        make_fetch_row(6, None),
        *[
            make_fetch_row(n, SITE, status=None, at=timestamp_at_minute(60))
            for n in (8, 7, 7)
        ],
    ]
    new_tables.add(
        crawl_requests=[
            (*row, "ad", timestamp_at_minute(0), timestamp_at_minute(0))
            for row in queued
        ],
        page_fetches=fetches,
    )

    def inject_failure(_):
        raise RuntimeError("stopped on purpose")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped on purpose"
    ):
        patch.setattr(requests, "_first_fetches", inject_failure)
        stream_request_fetch_match(spark, str(new_tables), str(output))
    result_df = stream_request_fetch_match(spark, str(new_tables), str(output))
    assert_same_rows(result_df, [(1, 7, None, 3_600_000), (2, None, None, None)])


def test_late_row_adds_only_its_own_and_adjacent_slots_to_scan(spark):
    events_df = materialize(
        spark.range(1000).selectExpr("'key' AS url_key", "id AS slot")
    )
    nearby_events_df = requests._around(events_df.filter("slot IN (5, 900)"), events_df)
    assert_same_rows(
        nearby_events_df.select("slot"), [(4,), (5,), (6,), (899,), (900,), (901,)]
    )
    assert "PushedFilters: [In(slot, [4,5,6,899,900,901])" in get_physical_plan(
        nearby_events_df
    )


def test_fetch_health_drops_no_rows_when_files_arrive_weeks_out_of_order(
    run_with_a_stop, output
):
    days = [40, 20, 0]
    fetches = [
        make_fetch_row(
            day + delay, SITE, at=timestamp_at_minute(day * 1440), delay=delay
        )
        for day in days
        for delay in (1, 100)
    ]
    health_df = run_with_a_stop(stream_fetch_health, page_fetches=fetches)
    assert_same_rows(
        health_df,
        [("ads.example", timestamp_at_minute(day * 1440), 1, 0, 0, 5) for day in days],
    )
    assert sorted(row[0] for row in collect_rows(output / "late")) == [100, 120, 140]


def test_fetch_health_counts_each_fetch_once_across_restart(
    run_with_a_stop, odd_tables, output
):
    fetches = sorted(odd_tables["page_fetches"] * 2, key=lambda row: row.stored_at)
    assert_same_rows(
        run_with_a_stop(stream_fetch_health, page_fetches=fetches),
        odd_tables.sql(streams_sql.STREAM_FETCH_HEALTH),
    )
    late_fetch_ids = {
        (row.fetch_id,)
        for row in fetches
        if (row.stored_at - row.fetched_at).total_seconds() > 3600
    }
    assert_same_rows([row[:1] for row in collect_rows(output / "late")], late_fetch_ids)


def test_late_fetch_merges_two_sessions_across_restart(run_with_a_stop):
    fetches = [
        make_fetch_row(
            minute, SITE, status=200 if minute else 500, at=timestamp_at_minute(minute)
        )
        for minute in (0, 60, 91, 60, 30, 0)
    ]
    expected = [
        ("ads.example", timestamp_at_minute(0), timestamp_at_minute(60), 3, 2),
        ("ads.example", timestamp_at_minute(91), timestamp_at_minute(91), 1, 1),
    ]
    assert_same_rows(
        run_with_a_stop(stream_crawl_sessions, page_fetches=fetches), expected
    )
