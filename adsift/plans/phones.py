"""Split and normalize the phone numbers in scraped records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_except, array_join, col, explode, isnull

from adsift.functions.phones import (
    phone_key,
    phone_keys,
    split_phone_text,
    normalize_phone_text,
)
from adsift.operators.numbering import with_row_index
from adsift.operators.records import explode_phone_pieces
from adsift.profiles import AD_FIELDS
from adsift.sources.tables import read_table

__all__ = [
    "split_phones",
    "explode_phones",
    "reset_row_index",
    "normalize_phones",
    "recover_missed_phones",
]


def split_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the array column ``phone`` by splitting ``number`` on commas and any whitespace after them."""
    records = read_table(spark, data_dir, "ad_records")
    return records.select(
        "record_id", *AD_FIELDS, split_phone_text("number").alias("phone")
    )


def explode_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each record into one row per piece of ``number``, keeping empty pieces and records with no number."""
    records = read_table(spark, data_dir, "ad_records")
    return explode_phone_pieces(records.select("record_id", *AD_FIELDS))


def reset_row_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a contiguous zero-based index to the phone rows of distinct records, ordered by record and piece."""
    records = read_table(spark, data_dir, "ad_records")
    records = records.select("record_id", "number").distinct()
    pieces = explode_phone_pieces(records).drop("number")
    return with_row_index(pieces, ["record_id", "piece_no"]).select(
        "row_index", *pieces.columns
    )


def normalize_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each non-empty piece with its ``phone_key``, which is null if the piece is not a valid phone number."""
    records = read_table(spark, data_dir, "ad_records")
    pieces = explode_phone_pieces(records.select("record_id", "number").distinct())
    return pieces.filter(col("phone") != "").select(
        "record_id", "piece_no", "phone", phone_key("phone").alias("phone_key")
    )


def recover_missed_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover the phones that splitting on commas misses: those with full-width digits or other delimiters.

    Only pieces without a phone key are reparsed. They are split on anything that cannot be part of a single
    number, such as ``;``, ``/`` or a word. Returns one row per record and newly found phone.
    """
    records = read_table(spark, data_dir, "ad_records")
    records = records.select("record_id", "number").distinct()
    invalid_pieces = F.filter(
        split_phone_text("number"), lambda piece: isnull(phone_key(piece))
    )
    recovered_keys = phone_keys(normalize_phone_text(array_join(invalid_pieces, ",")))
    return records.select(
        "record_id",
        explode(array_except(recovered_keys, phone_keys("number"))).alias("phone_key"),
    )
