"""Tests for source mixing against hand-computed targets and schedule integrals."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from pendopo.llm import curriculum
from pendopo.llm.steps import with_prefix_sums
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text
from tests.support import assert_same_rows, group_by_key, settings

FLAT_SCHEDULES = [(5, 5), (2, 2), (1, 1)]


def build_plan(documents_df, schedules, **options):
    sizes_df = curriculum.measure_document_sizes(documents_df)
    targets_df = curriculum.compute_source_targets(
        sizes_df, curriculum.assign_schedules_round_robin(sizes_df, schedules)
    )
    return targets_df, curriculum.plan_epoch_samples(sizes_df, targets_df, **options)


def test_redistributes_excess_until_no_target_exceeds_its_cap(spark):
    # In code point order, the weights are 5, 2, 1, 5, 2. Of 1000 words, Z is capped at 30 and a at 0.
    # The excess raises the emoji to its cap of 450, and é and null split the remaining 520 at 1:2.
    source_sizes = {"Z": 10, "a": 0, "é": 640, "😀": 150, None: 200}
    rows = [
        (n, generate_text(n, size // 10), None, source)
        for source, size in source_sizes.items()
        for n in range(10)
    ]
    targets_df, samples_df = build_plan(make_documents_df(spark, rows), FLAT_SCHEDULES)

    expected = {"Z": 30, "a": 0, "é": 520 / 3, "😀": 450, None: 1040 / 3}
    assert {row.source: row.target for row in targets_df.collect()} == pytest.approx(
        expected
    )
    word_totals_df = samples_df.groupBy("source").sum("words")
    assert_same_rows(
        word_totals_df,
        [(source, round(target)) for source, target in expected.items() if target],
    )
    assert samples_df.agg(F.max("epoch")).first()[0] == 2


def test_cumulative_words_per_source_match_schedule_integral(spark):
    schedules = {"a": (4, 0), "b": (0, 0, 6, 0), "c": (0, 1, 6)}
    rows = [
        (n, generate_text(n, 1 + n % 9), None, "abc"[n % 7 % 3]) for n in range(1500)
    ]
    _, samples_df = build_plan(make_documents_df(spark, rows), list(schedules.values()))

    times = np.linspace(0, 1, 100_001)
    ordered_samples = samples_df.orderBy("position").collect()
    for source, samples in group_by_key(
        (row.source, row) for row in ordered_samples
    ).items():
        rates = np.interp(
            times, np.linspace(0, 1, len(schedules[source])), schedules[source]
        )
        word_counts = np.array([row.words for row in samples])
        schedule_cdf = np.interp(
            [row.position for row in samples], times, rates.cumsum() / rates.sum()
        )
        assert schedule_cdf * word_counts.sum() == pytest.approx(
            word_counts.cumsum() - word_counts / 2, abs=0.1
        )


def test_plan_depends_on_the_seed_but_not_on_partitioning(spark):
    rows = [
        (n, generate_text(n, 5), None, f"s{n % 4}") for n in range(200)
    ] + EDGE_CASE_ROWS
    single_partition, multi_partition, reseeded = (
        set(
            build_plan(
                make_documents_df(spark, rows, partitions), FLAT_SCHEDULES, seed=seed
            )[1].collect()
        )
        for partitions, seed in [(1, 0), (7, 0), (1, 1)]
    )
    assert single_partition == multi_partition != reseeded


def test_training_order_emits_edge_case_rows_once_per_sample_and_preserves_columns(
    spark,
):
    documents_df = make_documents_df(spark, EDGE_CASE_ROWS)
    _, samples_df = build_plan(documents_df, FLAT_SCHEDULES)
    ordered_df = curriculum.apply_training_order(documents_df, samples_df)

    counts_by_key = dict(
        curriculum.measure_document_sizes(documents_df).groupBy("key").count().collect()
    )
    samples = samples_df.orderBy("position", "key").collect()
    assert ordered_df.columns == documents_df.columns
    assert [row.doc_id for row in ordered_df.collect()] == [
        row.doc_id for row in samples for _ in range(counts_by_key[row.key])
    ]
    assert not {900, 901, 902} & {row.doc_id for row in samples}
    assert ordered_df.filter("doc_id = 907").count() == 9


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS[:3]], ids=["no rows", "no words"])
def test_empty_or_blank_input_produces_no_samples(spark, rows):
    assert build_plan(make_documents_df(spark, rows), FLAT_SCHEDULES)[1].isEmpty()


def test_source_without_schedule_has_zero_target(spark):
    sizes_df = curriculum.measure_document_sizes(
        make_documents_df(spark, [(1, "a b", None, "x"), (2, "c d", None, "y")])
    )
    schedules_df = spark.sql("SELECT 'x' AS source, array(1D, 1D) AS schedule")
    targets_df = curriculum.compute_source_targets(sizes_df, schedules_df)
    assert_same_rows(targets_df.select("source", "target"), [("x", 4.0), ("y", 0.0)])


def test_prefix_sums_handle_skewed_key_split_across_range_partitions(spark):
    skewed_df = spark.range(1000).withColumn("key", greatest("id", lit(600)))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result_df = with_prefix_sums(
            skewed_df, ["key", "id"], rank=lit(1), before=col("id")
        )
    assert len(result_df.inputFiles()) > 1
    assert_same_rows(
        result_df.drop("key"), [(n, n, n * (n - 1) // 2) for n in range(1000)]
    )
