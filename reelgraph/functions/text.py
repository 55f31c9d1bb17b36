"""Strict parsers for text fields. Malformed values become null instead of failing the job."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Any number of up to 18 digits fits in a signed 64-bit integer.
MAX_DIGITS = 18

_MONTHS = "jan,feb,mar,apr,may,jun,jul,aug,sep,oct,nov,dec"
_DAY_MONTH_YEAR = "([0-9]{1,2})-([A-Za-z]{3})-((?!0000)[0-9]{4})"


def anchor_pattern(pattern: str) -> str:
    """Anchor a regex to match the entire string; ``$`` would allow a trailing line separator."""
    return rf"\A(?:{pattern})\z"


def parse_unsigned_int(text: Column, max_digits: int = MAX_DIGITS) -> Column:
    """Parse ASCII digits as a bigint, rejecting signs, whitespace and decimal points."""
    return F.when(
        text.rlike(anchor_pattern(f"[0-9]{{1,{max_digits}}}")), text.try_cast("bigint")
    )


def trim_to_null(text: Column) -> Column:
    """Trim spaces and return null if the result is empty."""
    return F.nullif(F.trim(text), F.lit(""))


def normalize_category(text: Column) -> Column:
    """Trim and lowercase a free-text label for grouping, defaulting to 'unknown' if null or blank."""
    return F.coalesce(F.lower(trim_to_null(text)), F.lit("unknown"))


def parse_day_month_year(text: Column) -> Column:
    """Parse a date such as ``7-Mar-2011``, regardless of the session's locale and time parser policy."""
    day, month, year = (
        F.regexp_extract(F.trim(text), anchor_pattern(_DAY_MONTH_YEAR), group)
        for group in (1, 2, 3)
    )
    month_number = F.find_in_set(
        F.translate(month, _MONTHS.upper(), _MONTHS), F.lit(_MONTHS)
    )
    return F.concat_ws("-", year, month_number.cast("string"), day).try_cast("date")
