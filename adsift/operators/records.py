"""Operators for scraped ad records and their phone numbers. An ad is keyed by ``link``, with one record per scrape."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_set,
    concat_ws,
    count_distinct,
    explode,
    isnotnull,
    lit,
    posexplode,
    sort_array,
    struct,
)

from adsift.functions.phones import phone_key, phone_keys, split_phone_text
from adsift.operators.joins import lookup_join
from adsift.operators.versions import get_latest_per_key
from adsift.profiles import AD_FIELDS
from adsift.sources.storage import materialize

# Sort key for an ad's records; the latest record sorts last.
RECORD_ORDER = ("scraped_at", "record_id")

CONTACT_FIELDS = AD_FIELDS[1:]


def get_latest_per_link(records: DataFrame, *columns: str) -> DataFrame:
    """Return the link, ID, timestamp and ``columns`` of the latest record for each ad."""
    return get_latest_per_key(
        records.select("link", *RECORD_ORDER, *columns), ["link"], RECORD_ORDER
    )


def get_latest_per_run(records: DataFrame, *columns: str) -> DataFrame:
    """Return the latest record for each ad within each crawl run."""
    return get_latest_per_key(
        records.select("run_date", "link", *RECORD_ORDER, *columns),
        ["run_date", "link"],
        RECORD_ORDER,
    )


def all_run_dates(records: DataFrame) -> Column:
    """Return a sorted array of all run dates as a scalar subquery. It stays small, with at most one run per day."""
    return records.select(sort_array(collect_set("run_date"))).scalar()


def has_any_value() -> Column:
    """Return whether at least one ad field is neither null nor empty."""
    return concat_ws("", *AD_FIELDS) != ""


def explode_phone_pieces(df: DataFrame) -> DataFrame:
    """Split ``number`` and return one row per piece, adding ``piece_no`` and ``phone``.

    Rows without a number are kept, with ``piece_no`` 0 and a null ``phone``.
    """
    pieces = coalesce(split_phone_text("number"), array(lit(None)))
    return df.select("*", posexplode(pieces).alias("piece_no", "phone"))


def explode_phone_keys(df: DataFrame) -> DataFrame:
    """Explode ``number`` into one row per distinct ``phone_key``, dropping rows that have none."""
    return df.withColumn("phone_key", explode(phone_keys("number")))


def find_new_contacts(
    ads: DataFrame, previous_records: DataFrame, opt_outs: DataFrame
) -> DataFrame:
    """Return one row per ``phone_key`` in ``ads`` but not ``previous_records``, excluding ads with an opted-out phone.

    ``ads`` must be unique by ``link``. Both sides are deduplicated by phone key before the anti join, so a number
    shared by many ads does not cause skew.
    """
    phones = (
        explode_phone_pieces(ads)
        .withColumn("phone_key", phone_key("phone"))
        .drop("number")
    )
    phones = materialize(phones.filter(isnotnull("phone_key")))
    opt_out_keys = opt_outs.select(
        explode(phone_keys("phone")).alias("phone_key")
    ).distinct()
    opt_out_links = lookup_join(phones, opt_out_keys, "phone_key", "left_semi").select(
        "link"
    )
    first_occurrence = F.min(struct("link", "piece_no", "phone", "name", "category"))
    return (
        phones.join(opt_out_links, "link", "left_anti")
        .groupBy("phone_key")
        .agg(first_occurrence.alias("first"), count_distinct("link").alias("ads"))
        .join(
            explode_phone_keys(previous_records).select("phone_key").distinct(),
            "phone_key",
            "left_anti",
        )
        .select(
            "phone_key",
            "first.phone",
            "first.link",
            "first.name",
            "first.category",
            "ads",
        )
    )
