"""Column functions for splitting phone text and normalizing each number to a match key."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    split,
    translate,
    when,
)

from adsift.functions.expressions import ColumnOrName
from adsift.functions.text import WHITESPACE

# A comma and any whitespace after it. The separators U+001C to U+001F count as whitespace here.
SEPARATOR_PATTERN = rf",[{WHITESPACE}\x1c-\x1f]*"

# Inclusive bounds on the digit count of a valid phone number.
MIN_DIGITS, MAX_DIGITS = 7, 15

# Matches at the start of any text with enough digits to contain a phone key.
MIN_DIGITS_RE = re.compile(f"(?:[^0-9]*+[0-9]){{{MIN_DIGITS}}}")


def split_phone_text(number: ColumnOrName) -> Column:
    """Split phone text on commas. Tokens are not trimmed, and empty and duplicate tokens are kept."""
    return split(number, SEPARATOR_PATTERN)


def phone_key(token: ColumnOrName) -> Column:
    """Return the ASCII digits of a token, or null if there are too few or too many for a phone number."""
    digits = regexp_replace(token, "[^0-9]+", "")
    return when(length(digits).between(MIN_DIGITS, MAX_DIGITS), digits)


def phone_keys(number: ColumnOrName) -> Column:
    """Return the distinct phone keys in the text in order of appearance, or an empty array for null."""
    digit_runs = regexp_replace(coalesce(number, lit("")), "[^0-9,]+", "")
    key_pattern = rf"\b[0-9]{{{MIN_DIGITS},{MAX_DIGITS}}}\b"
    return array_distinct(regexp_extract_all(digit_runs, lit(key_pattern), 0))


def normalize_phone_text(number: ColumnOrName) -> Column:
    """Convert full-width digits to ASCII and replace each run of non-phone characters with a comma."""
    translated = translate(number, "０１２３４５６７８９", "0123456789")
    return regexp_replace(translated, r"[^0-9().\p{Pd}\p{Zs}]+", ",")
