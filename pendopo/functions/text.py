"""Clean manually entered text. Trimming removes only leading and trailing spaces (U+0020)."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    initcap,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    substr,
    substring,
    transform,
    trim,
    upper,
    when,
)

# Splits text into runs of word characters, each with its trailing separators.
_WORD_WITH_SEPARATORS = r"[\p{L}\p{N}_]++[^\p{L}\p{N}_]*+"
_LEADING_SEPARATORS = r"\A[^\p{L}\p{N}_]*+"


def null_as_empty(value: Column) -> Column:
    """Cast to string and replace null with an empty string, as in a spreadsheet cell."""
    return coalesce(value.cast("string"), lit(""))


def blank_as_null(text: Column | str) -> Column:
    """Trim the text, returning null if the result is empty."""
    return nullif(trim(text), lit(""))


def is_blank(text: Column | str) -> Column:
    """Check whether the text is null, empty or only spaces. Never returns null."""
    return blank_as_null(text).isNull()


def lower_trimmed(text: Column | str) -> Column:
    return lower(trim(text))


def comparable(text: Column | str) -> Column:
    """Normalize a name or address for matching: trim, lowercase and collapse spaces. Null if blank."""
    return when(trim(text) != "", regexp_replace(lower_trimmed(text), " {2,}", " "))


def title_case_at_spaces(text: Column | str) -> Column:
    """Trim and title-case space-delimited words: `o'neil-bin` becomes `O'neil-bin`."""
    return initcap(trim(text))


def title_case_at_boundaries(text: Column | str) -> Column:
    """Trim and title-case at every word boundary: `o'neil-bin` becomes `O'Neil-Bin`."""
    lowercased = lower_trimmed(text)
    words = regexp_extract_all(lowercased, lit(_WORD_WITH_SEPARATORS), 0)
    title_cased = transform(
        words, lambda word: concat(upper(substring(word, 1, 1)), substr(word, lit(2)))
    )
    return concat(
        regexp_extract(lowercased, _LEADING_SEPARATORS, 0), array_join(title_cased, "")
    )
