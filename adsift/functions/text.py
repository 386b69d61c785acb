"""Column functions for normalizing scraped text."""

import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    lit,
    lower,
    nullif,
    regexp_replace,
)
from pyspark.sql.types import StringType

from adsift.functions.expressions import ColumnOrName

# The characters with the Unicode property White_Space, for use inside a regex character class.
WHITESPACE = r"\t-\r\x85\p{Z}"

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def trim_whitespace(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace, including no-break spaces."""
    return regexp_replace(
        text, rf"^[{WHITESPACE}]+|(?<![{WHITESPACE}])[{WHITESPACE}]++\z", ""
    )


def null_if_empty(text: ColumnOrName) -> Column:
    """Replace the empty string with null."""
    return nullif(text, lit(""))


def is_blank(text: ColumnOrName) -> Column:
    """Return whether the text is null, empty or only whitespace."""
    return ~coalesce(text, lit("")).rlike(f"[^{WHITESPACE}]")


def strip_byte_order_mark(text: ColumnOrName) -> Column:
    """Remove a leading byte order mark (BOM) from the text."""
    return regexp_replace(text, f"^{BYTE_ORDER_MARK}", "")


def category_key(category: ColumnOrName) -> Column:
    """Trim and lowercase an advertiser category, mapping null to the empty string."""
    return coalesce(lower(trim_whitespace(category)), lit(""))


def normalize_nfc(text: ColumnOrName) -> Column:
    """Normalize text to Unicode NFC. Uses a UDF because Spark has no built-in equivalent."""

    @arrow_udf(StringType())
    def to_nfc(texts: pa.Array) -> pa.Array:
        normalized = [
            value and unicodedata.normalize("NFC", value) for value in texts.to_pylist()
        ]
        return pa.array(normalized, texts.type)

    # Mark the UDF nondeterministic so Catalyst doesn't copy it into filters on its result.
    return to_nfc.asNondeterministic()(text)
