"""Find opted-out phone numbers that are still stored in records, pages, feeds and workbooks.

Each source type is first normalized to a common *search source* schema: ``source``, ``source_id``, ``location``,
``made_at`` and ``spellings``, the phone variants found in each text value. A variant is either a phone key or its
numeric Excel form, without leading zeros.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    arrow_udf,
    col,
    collect_list,
    concat,
    count_distinct,
    explode,
    flatten,
    inline,
    isnotnull,
    lit,
    ltrim,
    posexplode,
    struct,
    transform,
    when,
    zip_with,
)

from adsift.functions.feed_text import feed_entries, salvaged_entries
from adsift.functions.markup import map_pages, extract_texts_and_comments
from adsift.functions.phones import MIN_DIGITS_RE, MAX_DIGITS, phone_keys
from adsift.operators.joins import lookup_join, thin_to_keys
from adsift.operators.sheets import is_data_row
from adsift.sources.storage import materialize

# Marks the digits of a cell that may have lost its leading zeros, so that only cells match the zero-stripped variant.
_NUMERIC_CELL_PREFIX = "="


def build_opt_out_variants(opt_outs: DataFrame) -> DataFrame:
    """Map each variant (``spelling``) to its opted-out phone keys (``barred``), each with its earliest request time."""
    keys = opt_outs.select(
        explode(phone_keys("phone")).alias("phone_key"), "requested_at"
    )
    keys = keys.groupBy("phone_key").agg(F.min("requested_at").alias("requested_at"))
    numeric_variant = concat(lit(_NUMERIC_CELL_PREFIX), ltrim("phone_key", lit("0")))
    variants = keys.withColumn("spelling", explode(array("phone_key", numeric_variant)))
    return variants.groupBy("spelling").agg(
        collect_list(struct("phone_key", "requested_at")).alias("barred")
    )


def find_opt_out_mentions(sources: DataFrame, opt_out_variants: DataFrame) -> DataFrame:
    """Return one row per source and opted-out ``phone_key``, with the number of text values that contain the key.

    Text values are reduced to phone variants at scan time, and only candidate matches are passed downstream. Each text
    value is identified by its ``part`` and position, so duplicate source rows are counted once.
    """
    opt_out_variants = materialize(opt_out_variants)
    source_columns = ["source", "source_id", "location", "made_at"]
    texts = sources.select(
        *source_columns, "part", posexplode("spellings").alias("place", "spellings")
    )
    variants = texts.select(
        *source_columns, "part", "place", explode("spellings").alias("spelling")
    )
    matches = lookup_join(
        materialize(thin_to_keys(variants, opt_out_variants.select("spelling"))),
        opt_out_variants,
        "spelling",
        "inner",
    )
    return (
        matches.select(*source_columns, "part", "place", inline("barred"))
        .groupBy(*source_columns, "phone_key", "requested_at")
        .agg(count_distinct("part", "place").alias("mentions"))
        .withColumn("after_request", col("made_at") > col("requested_at"))
        .select(
            *source_columns, "phone_key", "mentions", "requested_at", "after_request"
        )
    )


def records_to_search_sources(records: DataFrame) -> DataFrame:
    """Convert records to search sources, using only the ``number`` column."""
    return _to_search_sources(
        records,
        "record",
        "record_id",
        "link",
        "scraped_at",
        array(phone_keys("number")),
    )


def pages_to_search_sources(fetches: DataFrame) -> DataFrame:
    """Convert pages to search sources, using all text nodes (including scripts) and HTML comments."""

    @arrow_udf("array<string>")
    def extract_texts_with_digits(bodies: pa.Array) -> pa.Array:
        texts = map_pages(
            bodies,
            lambda: lambda html: list(
                filter(MIN_DIGITS_RE.match, extract_texts_and_comments(html))
            ),
        )
        return pa.array(texts, pa.list_(bodies.type))

    pages = fetches.withColumn(
        "texts", extract_texts_with_digits.asNondeterministic()("html")
    )
    return _to_search_sources(
        pages, "page", "fetch_id", "url", "fetched_at", transform("texts", phone_keys)
    )


def parse_feed_numbers(files: DataFrame) -> DataFrame:
    """Parse each ``file_text`` into the ``numbers`` of its accepted and salvaged items, and a list of ``problems``."""
    parsed = files.withColumn(
        "entries", feed_entries("file_text", "feed_format", ["number"])
    )
    parsed = parsed.withColumn(
        "salvaged", salvaged_entries("file_text", "feed_format", ["number"])
    )
    numbers = flatten(array_compact(concat("entries.values", "salvaged.values")))
    problems = array_distinct(array_compact("entries.reason"))
    return parsed.select(
        "feed_id",
        "file_path",
        "written_at",
        numbers.alias("numbers"),
        problems.alias("problems"),
    )


def feeds_to_search_sources(feeds: DataFrame) -> DataFrame:
    """Convert feeds to search sources, using the numbers extracted by ``parse_feed_numbers``."""
    return _to_search_sources(
        feeds,
        "feed",
        "feed_id",
        "file_path",
        "written_at",
        transform("numbers", phone_keys),
    )


def workbooks_to_search_sources(sheets: DataFrame) -> DataFrame:
    """Convert workbooks to search sources, using every data row cell that has a column header."""

    def get_cell_variants(header: Column, cell: Column) -> Column:
        numeric_variant = when(
            cell.rlike(rf"^[1-9][0-9]{{0,{MAX_DIGITS - 1}}}\z"),
            concat(lit(_NUMERIC_CELL_PREFIX), cell),
        )
        return when(
            isnotnull(header),
            array_compact(array_append(phone_keys(cell), numeric_variant)),
        )

    data_rows = sheets.filter(is_data_row())
    variants = zip_with("header", "cells", get_cell_variants)
    return _to_search_sources(
        data_rows,
        "workbook",
        "workbook_id",
        "file_path",
        "modified_at",
        variants,
        part="row_no",
    )


def find_incompletely_searched_files(feeds: DataFrame, sheets: DataFrame) -> DataFrame:
    """Return ``source``, ``source_id`` and ``location`` for each ``reason`` that a file was not fully searched."""
    feed_problems = feeds.select(
        lit("feed"), "feed_id", "file_path", explode("problems")
    )
    reason = when(isnotnull("error"), "unreadable").when(
        col("has_unheaded"), "cells_without_header"
    )
    workbook_problems = (
        sheets.select(lit("workbook"), "workbook_id", "file_path", reason)
        .dropna()
        .distinct()
    )
    return feed_problems.union(workbook_problems).toDF(
        "source", "source_id", "location", "reason"
    )


def _to_search_sources(
    df: DataFrame,
    source_type: str,
    id_col: str,
    location_col: str,
    timestamp_col: str,
    variants: Column,
    part: str = "",
) -> DataFrame:
    columns = [
        lit(source_type),
        id_col,
        location_col,
        timestamp_col,
        part or lit(0),
        variants,
    ]
    return df.select(columns).toDF(
        "source", "source_id", "location", "made_at", "part", "spellings"
    )
