"""Strict parsing of JSON text against a declared schema.

On its own, `from_json` ignores content after the first value and reformats numbers that it reads
as strings (`0.10` becomes `0.1`). Neither is acceptable in the raw layer.
"""

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    replace,
    size,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from pendopo.schemas import Columns, to_struct_ddl

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Matches the end of a member name followed by a number the parser would reformat. In JSON, a quote
# after a letter or digit always closes a string, so this never matches inside one.
_NUMERIC_MEMBER_PATTERN = (
    r'"(?<=\w")\s*+:\s*+'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++(?:[eE][+-]?\d++)?|[eE][+-]?\d++)|-0)(?=\s*+[,}])"
)
_CHECKSUM_FIELD = "_seal"


def parse_object(text: Column, fields: Columns) -> Column:
    """Parse `fields` into a struct. Return null unless the text is exactly one JSON object."""
    return _parse_with_checksum(text, xxhash64(text), fields)


def parse_text_fields(text: Column, fields: Columns) -> Column:
    """Like `parse_object`, but preserve number formatting. Leaf fields must be strings."""
    return _parse_with_checksum(quote_numbers(text), xxhash64(text), fields)


def parse_member_lenient(text: Column, name: str, data_type: str) -> Column:
    """Extract one member of a valid JSON object, nulling only parts that don't match `data_type`.

    `from_json` nulls a whole array if one element is mistyped. This is slower, but keeps the rest.
    """
    return try_variant_get(try_parse_json(text), f"$.{name}", data_type)


def quote_numbers(text: Column) -> Column:
    """Quote numeric member values that the JSON parser would otherwise reformat."""
    return regexp_replace(text, _NUMERIC_MEMBER_PATTERN, '":"$1"')


def _parse_with_checksum(text: Column, checksum: Column, fields: Columns) -> Column:
    """Wrap the text in a JSON array with a trailing checksum sentinel, then parse it.

    The parser reaches the sentinel only if the text isn't truncated and has no trailing content,
    so a single pass both validates and extracts.
    """
    sentinel = concat(lit(f'{{"{_CHECKSUM_FIELD}":'), checksum.cast("string"), lit("}"))
    wrapped_json = concat(lit("["), text, lit(","), sentinel, lit("]"))
    elements = from_json(
        wrapped_json,
        f"array<{to_struct_ddl({**fields, _CHECKSUM_FIELD: 'bigint'})}>",
        STRICT_JSON,
    )

    def extract_payload(parsed: Column) -> Column:
        is_valid = (size(parsed) == 2) & (get(parsed, 1)[_CHECKSUM_FIELD] == checksum)
        return when(is_valid, get(parsed, 0).dropFields(_CHECKSUM_FIELD))

    # Bind the array to a lambda variable so that it is parsed once rather than per reference.
    return transform(array(elements), extract_payload)[0]


def parse_members(text: Column) -> Column:
    """Parse all members into a variant map. Return null unless the text is exactly one JSON object."""
    checksum = xxhash64(text)
    wrapped_json = concat(lit("["), text, lit(","), checksum.cast("string"), lit("]"))

    def extract_payload(parsed: Column) -> Column:
        is_valid = (size(parsed) == 2) & (get(parsed, 1).try_cast("bigint") == checksum)
        return when(is_valid, get(parsed, 0).try_cast("map<string, variant>"))

    return transform(
        array(try_parse_json(wrapped_json).try_cast("array<variant>")), extract_payload
    )[0]


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Configure variant parsing to keep the last value of a duplicate key, as `from_json` does."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def to_single_line(text: Column | str) -> Column:
    """Replace line breaks in JSON text with tabs.

    JSON allows a tab exactly where it allows a line break, so valid documents keep their values
    and malformed ones remain malformed.
    """
    return replace(replace(text, lit("\n"), lit("\t")), lit("\r"), lit("\t"))
