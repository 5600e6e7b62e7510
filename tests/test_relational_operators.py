"""Test joins, ranking, quantiles and sketches on data with skewed keys."""

import math
from collections import Counter
from datetime import date
from fractions import Fraction
from itertools import product
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, from_json, greatest, lit, when

from pendopo.operators.joins import lookup_join, cross_join_days
from pendopo.operators.nested import explode_levels
from pendopo.operators.quantiles import exact_quantiles
from pendopo.operators.ranking import greatest_per_key, most_frequent
from pendopo.operators.sketches import (
    build_bloom_filter,
    frequent_values,
    with_membership,
)
from pendopo.operators.skew import find_hot_keys, with_range_number
from pendopo.sources.files import store
from tests.support import assert_same_rows, get_file_mtimes, make_df, group_by_key


def test_lookup_join_is_null_safe_and_distinguishes_empty_strings(spark):
    keys = [("x", 1), (None, 1), ("", 1), (None, None), ("x", 1)]
    df = make_df(spark, "a string, b int", keys)
    lookup_df = make_df(
        spark, "a string, b int, found int", [("x", 1, 10), (None, 1, 20), ("", 0, 30)]
    )

    expected = [(*key, value) for key, value in zip(keys, [10, 20, None, None, 10])]
    assert_same_rows(lookup_join(df, lookup_df, ["a", "b"]), expected)
    assert_same_rows(
        lookup_join(df, lookup_df, ["a", "b"], "left_anti"), [("", 1), (None, None)]
    )


def test_lookup_join_rejects_key_types_that_hash_differently(spark):
    with pytest.raises(TypeError, match="bigint"):
        lookup_join(
            make_df(spark, "key int", [(1,)]),
            make_df(spark, "key bigint", [(1,)]),
            ["key"],
        )


def test_cross_join_days_returns_cartesian_product(spark):
    days = [date(2025, 1, 1), date(2026, 1, 5), date(2025, 12, 31), None]
    labels = ["a", "b"]
    joined_df = cross_join_days(
        make_df(spark, "day date", zip(days)),
        "day",
        make_df(spark, "label string", zip(labels)),
    )
    assert_same_rows(joined_df, product(days, labels))


def test_explode_levels_skips_null_and_empty_arrays_but_keeps_siblings(spark):
    json_strings = ['[[[{"n":1},null]],null,[[],null,[{"n":2}]]]', "[]", "[[[]]]", None]
    df = make_df(spark, "id int, text string", enumerate(json_strings))
    nested = from_json("text", "array<array<array<struct<n int>>>>")
    assert_same_rows(explode_levels(df, nested, 3, ["id"]), [(0, 1), (0, None), (0, 2)])


def test_greatest_per_key_preserves_entire_row(spark):
    rows = [
        (1, 5, None),
        (1, 4, 9),
        (1, None, 99),
        (2, 1, 1),
        (2, 1, 2),
        (2, 1, 2),
        (None, 0, 0),
    ]
    result_df = greatest_per_key(
        make_df(spark, "key int, a int, b int", rows), ["key"], ["a", "b"]
    )
    assert_same_rows(result_df, [(1, 5, None), (2, 1, 2), (None, 0, 0)])


def test_null_can_be_the_most_frequent_but_loses_ties(spark):
    counts = [(1, "b", 2), (1, "a", 2), (1, None, 2), (2, None, 3), (2, "a", 2)]
    df = make_df(spark, "key int, value string, times int", counts)
    modes_df = df.groupBy("key").agg(most_frequent("value", "times"))
    assert_same_rows(modes_df, [(1, "a"), (2, None)])


def test_exact_quantiles_over_the_whole_integer_range(spark):
    rng = Random(17)
    values = [("wide", rng.randrange(-(2**31), 2**31)) for _ in range(300)]
    values += [("edge", rng.choice([65535, 65536, 0, -1])) for _ in range(41)] + [
        (None, 7)
    ]
    quantiles = {"low": Fraction(1, 4), "middle": Fraction(1, 2), "top": Fraction(1)}
    histogram = [(*pair, count) for pair, count in Counter(values).items()]

    df = make_df(spark, "key string, value int, times bigint", histogram)
    expected = [
        (
            key,
            *[sorted(group)[math.ceil(q * len(group)) - 1] for q in quantiles.values()],
        )
        for key, group in group_by_key(values).items()
    ]
    assert_same_rows(
        exact_quantiles(df, ["key"], "value", "times", quantiles), expected
    )


def test_bloom_filter_is_compact_and_has_no_false_negatives(spark, tmp_path):
    members_df = spark.range(60_000).select((col("id") % 20_000).alias("id"))
    bloom_df = store(build_bloom_filter(members_df, ["id"]), str(tmp_path / "bloom"))

    result_df = with_membership(spark.range(120_000), ["id"], bloom_df, "maybe")
    positives = dict(
        result_df.groupBy(col("id") < 20_000).agg(count_if("maybe")).collect()
    )

    assert positives[True] == 20_000 and positives[False] < 0.002 * 100_000
    assert sum(path.stat().st_size for path in get_file_mtimes(tmp_path)) < 4 * 20_000


def test_frequent_values_finds_heavy_hitters_when_cardinality_exceeds_sketch_size(
    spark,
):
    row_id = col("id")
    value = (
        when(row_id % 3 == 0, "a third")
        .when(row_id % 99 == 1, "just enough")
        .when(row_id % 201 == 2, "too few")
        .otherwise(row_id.cast("string"))
    )
    df = spark.range(99_000, numPartitions=5).select(value.alias("value"))

    heavy_hitters = {
        row.value: row for row in frequent_values(df, "value", share=0.01).collect()
    }

    assert set(heavy_hitters) == {"a third", "just enough"}
    for name, exact_count in [("a third", 33_000), ("just enough", 1_000)]:
        assert heavy_hitters[name].total_rows == 99_000
        assert abs(heavy_hitters[name].estimated_rows - exact_count) < 99_000 * 0.01 / 4
    assert frequent_values(df.filter(lit(False)), "value", share=0.01).collect() == []


def test_find_hot_keys_applies_min_rows_threshold(spark):
    key = when(col("id") % 3 > 0, col("id")).alias("key")
    df = spark.range(30_000).select(key)

    assert find_hot_keys(df, ["key"], min_rows=20_000) is None
    assert find_hot_keys(df, ["key"], min_rows=5_000).collect() == [(None,)]


def test_find_hot_keys_ignores_relative_frequency(spark):
    df = spark.range(200_000).select(greatest("id", lit(19)).alias("key"))
    assert find_hot_keys(df, ["key"], min_rows=20).collect() == [(19,)]


def test_ranges_are_balanced_for_skewed_values(spark):
    df = with_range_number(
        spark.range(10_000), F.pow("id", 8), "part", rows_per_range=1_000
    )
    ranges = sorted(
        df.groupBy("part").agg(F.min("id"), F.max("id"), F.count("*")).collect()
    )

    assert all(
        previous[2] < current[1] for previous, current in zip(ranges, ranges[1:])
    )
    assert max(size for *_, size in ranges) < 1_300
