"""Parse strings into typed values, returning null for invalid input.

Spark's casts accept formats the sources don't intend (`NaN`, `1d`, a bare year, a time zone suffix)
and depend on ANSI mode, so each parser validates the format before casting.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    concat_ws,
    lit,
    lower,
    regexp_like,
    regexp_replace,
    replace,
    substr,
    substring,
    substring_index,
    translate,
    trim,
    when,
)

_INTEGER_PATTERN = r"\A\s*+[+-]?\d++(?:\.\d*+)?\s*+\z"
_DOUBLE_PATTERN = r"\A\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"
_ISO_TIME_PATTERN = r"\A\s*+(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\s*+\z"
_SHEET_TIME_PATTERN = r"\A\d\d/\d\d/(?!0000)\d{4} \d\d?:\d\d:\d\d\z"

# Rupiah format: digits with an optional currency prefix and cents suffix; `rb` means thousand.
_RUPIAH_AFFIX_PATTERN = r"\Arp\.?|(?:,-|[.,]\d\d?)\z"
_RUPIAH_DIGITS_PATTERN = r"\A(?:\d{1,12}|\d{1,3}(?:[.,]\d{3}){1,3})(?:rb)?\z"


def _matches_pattern(text: Column | str, pattern: str) -> Column:
    return regexp_like(text, lit(pattern))


def parse_integer(text: Column | str) -> Column:
    """Parse a 32-bit integer, truncating any fraction: `50.9` and `50.000` both become 50."""
    integer_part = substring_index(text, ".", 1)
    return when(_matches_pattern(text, _INTEGER_PATTERN), integer_part.try_cast("int"))


def parse_double(text: Column | str) -> Column:
    """Parse a finite double, with a dot as the decimal separator and an optional exponent."""
    number = trim(text).try_cast("double")
    return when(
        _matches_pattern(text, _DOUBLE_PATTERN) & (F.abs(number) < float("inf")), number
    )


def parse_iso_time(text: Column | str) -> Column:
    """Parse `yyyy-MM-dd HH:mm:ss` as `timestamp_ntz`, treating `T` as a space and dropping `Z`."""
    normalized = replace(replace(text, lit("T"), lit(" ")), lit("Z"))
    return when(
        _matches_pattern(normalized, _ISO_TIME_PATTERN),
        normalized.try_cast("timestamp_ntz"),
    )


def parse_sheet_time(text: Column | str) -> Column:
    """Parse the exact format `dd/MM/yyyy H:mm:ss` as `timestamp_ntz`.

    The fields are rearranged into ISO order and cast. Parsing with a format pattern would apply
    the session time zone and shift timestamps that fall in its DST gap.
    """
    day = substring(text, 1, 2)
    month = substring(text, 4, 2)
    year = substring(text, 7, 4)
    iso_text = concat(concat_ws("-", year, month, day), substr(text, lit(11)))
    return when(
        _matches_pattern(text, _SHEET_TIME_PATTERN), iso_text.try_cast("timestamp_ntz")
    )


def parse_rupiah_amount(text: Column | str) -> Column:
    """Parse a manually entered amount: `50.000`, `Rp50.000,00` and `50rb` all become 50000."""
    normalized = replace(lower(text), lit(" "))
    amount_text = regexp_replace(normalized, _RUPIAH_AFFIX_PATTERN, "")
    multiplier = when(amount_text.endswith("rb"), 1000).otherwise(1)
    number = translate(amount_text, ".,rb", "").try_cast("bigint")
    return when(
        _matches_pattern(amount_text, _RUPIAH_DIGITS_PATTERN), number * multiplier
    )
