"""Edge-case tests for column expressions. All input strings are synthetic."""

import hashlib
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from pendopo.functions import clock, json_text, keys, numbers, parsing, text
from pendopo.functions.flags import true_condition_names
from tests.support import parse_datetime, evaluate_expression, make_df, settings


def assert_parses(spark, expression, valid_cases: dict, invalid_inputs=()):
    expected = valid_cases | dict.fromkeys([None, *invalid_inputs])
    assert evaluate_expression(spark, expression, expected) == expected


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def any_cast_mode(spark, request):
    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


@pytest.mark.usefixtures("any_cast_mode")
class TestLenientTyping:
    def test_parse_integer_truncates_fraction(self, spark):
        valid = {" 12 ": 12, "\t+7\n": 7, "50.9": 50, "50.000": 50, "-0.9": 0, "007": 7}
        valid |= {"2147483647.9": 2**31 - 1, "-2147483648": -(2**31)}
        invalid = [
            "",
            "x",
            "1e5",
            "3,4",
            "85%",
            ".5",
            "1.000.000",
            "2147483648",
            "1 2",
            "١٢",
        ]
        assert_parses(spark, parsing.parse_integer("text"), valid, invalid)

    def test_parse_double_accepts_only_finite_values(self, spark):
        valid = {"0.10": 0.1, "1.0E-4": 0.0001, " -3\t": -3.0, ".5": 0.5, "5.": 5.0}
        invalid = [
            "",
            ".",
            "NaN",
            "Infinity",
            "inf",
            "1e999",
            "1d",
            "2f",
            "0x10",
            "3,4",
        ]
        assert_parses(spark, parsing.parse_double("text"), valid, invalid)

    def test_parse_iso_time_does_not_convert_time_zones(self, spark):
        valid = {
            "2025-05-11T03:00:00Z": parse_datetime("2025-05-11 03:00"),
            " 2026-03-08 02:30:00\n": parse_datetime("2026-03-08 02:30"),
            "2024-02-29 23:59:59": parse_datetime("2024-02-29 23:59:59"),
        }
        invalid = [
            "",
            "2025",
            "2025-05-11",
            "2025-02-29 10:00:00",
            "2025-05-11 24:00:00",
        ]
        invalid += [
            "2025-05-11T03:00:00+07:00",
            "2025-05-11 03:00:00.5",
            "2025-5-11 3:00:00",
        ]
        assert_parses(spark, parsing.parse_iso_time("text"), valid, invalid)

    def test_parse_sheet_time_requires_exact_format(self, spark):
        valid = {
            "01/02/2025 8:00:00": parse_datetime("2025-02-01 08:00"),
            "01/02/2025 08:05:00": parse_datetime("2025-02-01 08:05"),
            "08/03/2026 2:30:00": parse_datetime("2026-03-08 02:30"),
        }
        invalid = ["", "1/2/2025 8:00:00", "01/02/2025 8:00", " 01/02/2025 8:00:00"]
        invalid += ["31/04/2025 8:00:00", "01/02/2025 24:00:00", "01/02/2025 8:00:00\n"]
        assert_parses(spark, parsing.parse_sheet_time("text"), valid, invalid)

    def test_rupiah_notation(self, spark):
        valid = dict.fromkeys(
            ["50.000", "Rp50.000,00", "rp. 50,000,-", "50 RB"], 50_000
        )
        valid |= {"50000.0": 50_000, "999999999999rb": 999_999_999_999_000}
        invalid = [
            "",
            "rp",
            "rb",
            "-5000",
            "1e5",
            "kado",
            "1,5rb",
            "5.0000",
            "1234567890123",
        ]
        assert_parses(spark, parsing.parse_rupiah_amount("text"), valid, invalid)


def test_title_case_at_spaces_ignores_other_delimiters(spark):
    names = {
        "  siTI o'neil-bin  AHMAD ": "Siti O'neil-bin  Ahmad",
        "éA\tb\xa0c": "Éa\tb\xa0c",
    }
    assert_parses(spark, text.title_case_at_spaces("text"), names | {"": ""})


def test_title_case_at_boundaries_capitalizes_every_word(spark):
    names = {
        "  siTI o'neil-bin  AHMAD ": "Siti O'Neil-Bin  Ahmad",
        "(a_b) 3x rt.01/rw": "(A_b) 3x Rt.01/Rw",
        "éA\tb\xa0c🙏d": "Éa\tB\xa0C🙏D",
        " - ": "-",
        "": "",
    }
    assert_parses(spark, text.title_case_at_boundaries("text"), names)


def test_comparable_normalizes_only_case_and_spaces(spark):
    names = {" Siti   AMINAH ": "siti aminah", "A\t B\xa0": "a\t b\xa0"}
    assert_parses(spark, text.comparable("text"), names, ["", "   "])


def test_surrogate_key_hex_encodes_md5_hexdigest(spark):
    expected = hashlib.md5("éb".encode()).hexdigest().encode().hex()
    assert_parses(spark, keys.surrogate_key("text", lit("b")), {"é": expected})


def test_surrogate_key_supports_separator_and_normalization(spark):
    df = make_df(spark, "a string, b string", [("ab", "c"), ("a", "bc"), ("AB ", "c")])
    default_keys, normalized_keys = zip(
        *df.select(
            keys.surrogate_key("a", "b"),
            keys.surrogate_key("a", "b", separator="|", normalize=True),
        ).collect()
    )
    assert default_keys[0] == default_keys[1] != default_keys[2]
    assert normalized_keys[0] == normalized_keys[2] != normalized_keys[1]


def test_row_key_distinguishes_nulls_and_column_boundaries(spark):
    rows = [("a", None), (None, "a"), ("a", ""), ("", "a"), (None, None)]
    result_df = make_df(spark, "a string, b string", rows).select(
        F.hex(keys.row_key("a", "b"))
    )
    assert len(set(result_df.collect())) == len(rows)


def test_ratios_round_halves_away_from_zero(spark):
    pairs = [
        (num, denom) for num in [*range(-210, 211), 10**13 + 5] for denom in (3, 8, 200)
    ]
    df = make_df(spark, "top bigint, bottom bigint", [*pairs, (1, 0), (None, 2)])
    result_df = df.select(numbers.rounded_ratio(col("top"), col("bottom")))
    expected = [
        (Decimal(a) / b).quantize(Decimal("0.01"), ROUND_HALF_UP) for a, b in pairs
    ]
    assert [ratio for (ratio,) in result_df.collect()] == [
        *map(float, expected),
        None,
        None,
    ]


def test_clock_arithmetic_ignores_daylight_saving(spark):
    timestamp = clock.wall_clock_literal(parse_datetime("2026-03-08 02:30:15.25"))
    result_df = spark.range(1).select(
        clock.from_seconds(clock.to_seconds(timestamp)),
        clock.to_fractional_seconds(timestamp) - clock.to_seconds(timestamp),
        clock.hour_start(timestamp),
        clock.week_start(timestamp),
    )
    assert result_df.first() == (
        parse_datetime("2026-03-08 02:30:15"),
        0.25,
        parse_datetime("2026-03-08 02"),
        date(2026, 3, 2),
    )


def test_true_condition_names_are_sorted_and_skip_nulls(spark):
    conditions = {"b": True, "d": None, "a": True, "c": False}
    names = true_condition_names(
        {k: lit(v).cast("boolean") for k, v in conditions.items()}
    )
    assert spark.range(1).select(names).first()[0] == ["a", "b"]


def test_json_numbers_preserve_original_format(spark):
    literals = ["0.10", "1.0E-4", "1e5", "-0", "-0.0", "27", "1" * 30, "true"]
    documents = {
        f'{{"n" :\n{literal} , "other": 2.50}}': literal for literal in literals
    }
    documents |= {r'{"n":"x\":1.50,"}': 'x":1.50,', r'{"n":"é"}': "é"}
    parsed = json_text.parse_text_fields(col("text"), {"n": "string"})
    assert_parses(
        spark, parsed["n"], documents, ['{"N":1}', '{"n":null}', '{"n":01.5}']
    )


def test_parse_object_requires_exactly_one_json_object(spark):
    valid = {"{}": (None,), ' {"n":"1"}\n': ("1",), '{"_seal":"x","n":"2"}': ("2",)}
    invalid = [
        "",
        " ",
        "null",
        "7",
        "[]",
        '[{"n":"1"}]',
        '{"n":"1"',
        '{"n":"1"} x',
        "{}{}",
    ]
    invalid += [
        "{},{}",
        '{},{"_seal":0}]',
        "{'n':'1'}",
        '{"n":NaN}',
        '{"n":"1",}',
        '{"n":"a\nb"}',
    ]
    for source in (col("text"), json_text.to_single_line("text")):
        assert_parses(
            spark, json_text.parse_object(source, {"n": "string"}), valid, invalid
        )
