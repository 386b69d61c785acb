"""Search all stored data for the phone numbers of people who opted out."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from adsift.functions.phones import phone_keys
from adsift.operators import mentions
from adsift.operators.sizing import repartition_if_small
from adsift.sources.storage import materialize, resolve_output_folder, publish_table
from adsift.sources.tables import read_table
from adsift.sources.workbooks import sheet_rows

__all__ = ["trace_opt_outs"]


def trace_opt_outs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find the records, pages, feeds and workbooks, of any age, that still contain an opted-out phone number.

    ``findings`` has one row per source and phone: the source's location, how many of its text values contain the
    phone in any format, and whether it was created after the request. A cell also matches if Excel has dropped the
    leading zeros. Files that could not be fully searched are listed in ``incomplete``, and requests without a valid
    phone in ``unusable_requests``. The sources are not modified.
    """
    table_names = ("opt_outs", "ad_records", "page_fetches", "feed_files", "workbooks")
    requests, records, fetches, feed_files, workbooks = (
        read_table(spark, data_dir, name) for name in table_names
    )
    output = resolve_output_folder(spark, output_dir, "trace_opt_outs")
    feeds = materialize(
        mentions.parse_feed_numbers(repartition_if_small(feed_files, "feed_id"))
    )
    sheets = materialize(sheet_rows(repartition_if_small(workbooks, "workbook_id")))
    sources = [
        mentions.records_to_search_sources(records),
        mentions.pages_to_search_sources(repartition_if_small(fetches, "fetch_id")),
        mentions.feeds_to_search_sources(feeds),
        mentions.workbooks_to_search_sources(sheets),
    ]
    findings = mentions.find_opt_out_mentions(
        reduce(DataFrame.union, sources), mentions.build_opt_out_variants(requests)
    )
    publish_table(
        mentions.find_incompletely_searched_files(feeds, sheets), output / "incomplete"
    )
    publish_table(
        requests.filter(size(phone_keys("phone")) == 0), output / "unusable_requests"
    )
    return publish_table(findings, output / "findings").drop("location", "made_at")
