"""Schemas of the input tables. Each table is a Parquet file or folder named ``<name>.parquet``.

A streaming source path must be a folder or a glob pattern. Streams therefore read the glob ``{<name>.parquet}``,
which also matches a single file.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

PAGE_FETCHES_SCHEMA = (
    "fetch_id bigint, host string, url string, html string, status int, location string, "
    "elapsed_ms int, fetched_at timestamp, stored_at timestamp"
)
START_URLS_SCHEMA = "url string, spider string"
CRAWL_REQUESTS_SCHEMA = "request_id bigint, url string, page_role string, queued_at timestamp, logged_at timestamp"
LINK_RECORDS_SCHEMA = "link_id bigint, page_url string, base_href string, href string, harvested_at timestamp"
AD_RECORDS_SCHEMA = (
    "record_id bigint, run_date date, link string, name string, category string, "
    "number string, scraped_at timestamp, received_at timestamp"
)
WORKBOOKS_SCHEMA = (
    "workbook_id bigint, file_path string, modified_at timestamp, file_bytes binary"
)
FEED_FILES_SCHEMA = "feed_id bigint, file_path string, feed_format string, written_at timestamp, file_text string"
MATCH_LABELS_SCHEMA = "pair_id bigint, left_record_id bigint, right_record_id bigint, same_advertiser boolean"
OPT_OUTS_SCHEMA = "opt_out_id bigint, phone string, requested_at timestamp"
ALLOWED_DOMAINS_SCHEMA = "domain_name string"
FIELD_SELECTORS_SCHEMA = (
    "field_name string, take_attr string, "
    "steps array<struct<tag: string, class_token: string, attr_name: string, attr_value: string>>"
)
RECORDED_RESPONSES_SCHEMA = (
    "response_id bigint, url string, status int, error string, location string, html string, "
    "elapsed_ms int"
)
PAGES_SCHEMA = "page_id bigint, url string, html string"

SCHEMAS = {
    "page_fetches": PAGE_FETCHES_SCHEMA,
    "start_urls": START_URLS_SCHEMA,
    "crawl_requests": CRAWL_REQUESTS_SCHEMA,
    "link_records": LINK_RECORDS_SCHEMA,
    "ad_records": AD_RECORDS_SCHEMA,
    "workbooks": WORKBOOKS_SCHEMA,
    "feed_files": FEED_FILES_SCHEMA,
    "match_labels": MATCH_LABELS_SCHEMA,
    "opt_outs": OPT_OUTS_SCHEMA,
    "allowed_domains": ALLOWED_DOMAINS_SCHEMA,
    "field_selectors": FIELD_SELECTORS_SCHEMA,
    "recorded_responses": RECORDED_RESPONSES_SCHEMA,
    "pages": PAGES_SCHEMA,
}

# Value for maxFileAge. By default Spark skips files over a week older than the newest, which would drop backfills.
UNLIMITED_FILE_AGE = "365000d"

# Value for maxFilesPerTrigger that processes all available files in one micro-batch.
UNLIMITED_FILES_PER_TRIGGER = 2**31 - 1

# (stored type, declared type) pairs that the Parquet reader converts losslessly.
_COMPATIBLE_TYPES = {
    ("timestamp_ntz", "timestamp"),
    ("int", "bigint"),
    ("smallint", "int"),
}


class SchemaError(ValueError):
    """Raised when a declared column is missing from an input or has an incompatible type."""


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Validate an input table with ``validate_table_schema``, then read it with its declared schema."""
    validate_table_schema(spark, data_dir, table_name)
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def validate_table_schema(spark: SparkSession, data_dir: str, table_name: str) -> None:
    """Raise ``SchemaError`` if the table does not match its declared schema. A table with no files yet passes.

    Spark fills missing columns with nulls, so without this check a job would silently return no results.
    """
    try:
        df = spark.read.parquet(f"{data_dir}/{table_name}.parquet")
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
    else:
        validate_columns(df, SCHEMAS[table_name], f"Table {table_name} in {data_dir}")


def validate_columns(df: DataFrame, schema: str, label: str) -> None:
    """Raise ``SchemaError`` listing every ``schema`` column that is missing from ``df`` or has an incompatible type."""
    actual_types, errors = dict(df.dtypes), []
    for field in StructType.fromDDL(schema):
        actual_type = actual_types.get(field.name)
        expected_type = field.dataType.simpleString()
        if actual_type is None:
            errors.append(f"column {field.name} is missing")
        elif (
            actual_type != expected_type
            and (actual_type, expected_type) not in _COMPATIBLE_TYPES
        ):
            errors.append(f"column {field.name} is {actual_type}, not {expected_type}")
    if errors:
        raise SchemaError(f"{label}: {'; '.join(errors)}")
