"""Test incremental compaction without earlier log files, and restoring the full log. All pages are synthetic."""

import pytest

from adsift.plans.stores import compact_page_store, restore_fetch_log
from adsift.plans.stores_sql import COMPACT_PAGE_STORE, RESTORE_FETCH_LOG
from tests.odd_rows import SITE, make_fetch_row, timestamp_at_minute
from tests.support import InputTables, assert_same_rows, get_physical_plan


@pytest.fixture
def take_in(spark, tmp_path, output):
    """Return a function that compacts a log of only the given fetches, as if all earlier files had expired."""

    def compact_batch(day, fetches):
        batch_tables = InputTables(tmp_path / f"day {day}").add(page_fetches=fetches)
        return compact_page_store(
            spark, str(batch_tables), str(output), buckets=2, incremental=True
        )

    return compact_batch


def test_out_of_order_batches_match_full_compaction(
    spark, odd_tables, take_in, output, like_a_cluster
):
    for day in range(3):
        versions_df = take_in(day, odd_tables["page_fetches"][day::3])
    assert_same_rows(versions_df, odd_tables.sql(COMPACT_PAGE_STORE))
    restored_df = restore_fetch_log(spark, "no tables needed", str(output / "store"))
    assert_same_rows(restored_df, odd_tables.sql(RESTORE_FETCH_LOG))


def test_restore_fetch_log_salts_skewed_bodies(spark, new_tables):
    fetches = [
        make_fetch_row(n, f"{SITE}/{n % 7}", ["removed", None, f"ad {n}"][n % 3])
        for n in range(90)
    ]
    restored_df = restore_fetch_log(spark, str(new_tables.add(page_fetches=fetches)))
    assert "_salt" in get_physical_plan(restored_df)
    assert_same_rows(restored_df, fetches)


def test_late_arriving_fetch_splits_stored_version(spark, take_in, output):
    responses = [("a", 200)] * 3 + [(None, 500)] * 2
    initial_rows = [
        make_fetch_row(
            2 * n, f"{SITE}/#{n}", *response, at=timestamp_at_minute(2 * n), elapsed=n
        )
        for n, response in enumerate(responses)
    ]
    late_rows = [
        make_fetch_row(n, SITE, "b", at=timestamp_at_minute(n)) for n in (3, 7)
    ]
    invalid_rows = [make_fetch_row(98, "junk", "x"), make_fetch_row(99, "", "y")]
    assert_same_rows(
        take_in(0, [*initial_rows, invalid_rows[0]]).select("fetch_id", "fetches"),
        [(4, 3), (8, 2)],
    )
    versions_df = take_in(1, [*late_rows, *invalid_rows, initial_rows[0]])
    assert_same_rows(
        versions_df.select("fetch_id", "fetches"),
        [(2, 2), (3, 1), (4, 1), (6, 1), (7, 1), (8, 1)],
    )
    stored_df = spark.read.parquet(str(output / "store/pages"))
    assert_same_rows(
        stored_df.select(stored_df.columns[:9]), initial_rows[1:] + late_rows
    )
    assert_same_rows(output / "rejected", invalid_rows)
