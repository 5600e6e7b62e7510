"""Tests that approximate reports match exact results within their error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from pendopo.analytics import queries
from pendopo.layers import duckdb_sql as layers
from pendopo.schemas import MEASURES
from tests.support import run_reference_sql, group_by_key, run_query_concurrently


@pytest.fixture
def with_exact(spark, season_dir, larger_sample_dir, awkward_dir, empty_dir):
    """Return a function that pairs query results with reference SQL results for each dataset."""
    input_dirs = [season_dir, larger_sample_dir, awkward_dir, empty_dir]

    def run(query, sql: str):
        exact_results = [run_reference_sql(sql, input_dir) for input_dir in input_dirs]
        return zip(run_query_concurrently(spark, query, *input_dirs), exact_results)

    return run


def test_distinct_guest_counts_are_within_five_percent(with_exact):
    visits_sql = f"""
        FROM (
            SELECT {layers.parse_sheet_time("created_at")}::DATE,
                   {layers.normalize_text("nama")}, {layers.normalize_text("alamat")} FROM guest_rows
        ) WHERE COLUMNS(*) IS NOT NULL"""
    for rows, visits in with_exact(queries.approx_distinct_guests, visits_sql):
        guests_by_period = group_by_key(
            (period, (name, address))
            for day, name, address in visits
            for period in [("day", day), ("month", day.replace(day=1)), ("all", None)]
        )
        assert Counter(row[:2] for row in rows) == Counter(list(guests_by_period))
        for row in rows:
            exact_count = len(set(guests_by_period[row[:2]]))
            assert abs(row.persons - exact_count) <= max(0.05 * exact_count, 2)


def test_weather_quantiles_are_observed_values_within_one_percent_rank_error(
    with_exact,
):
    readings_sql = f"""
        SELECT lower(trim(provinsi, ' ')), date_trunc('month', local_datetime)::DATE,
               {", ".join(MEASURES)}
        FROM ({layers.typed_readings("FROM forecast_rows")}) WHERE local_datetime IS NOT NULL"""
    for rows, readings in with_exact(queries.approx_weather_quantiles, readings_sql):
        groups = group_by_key(
            ((province, month, measure), value)
            for province, month, *values in readings
            for measure, value in zip(MEASURES, values)
            if value is not None
        )
        assert Counter(row[:3] for row in rows) == Counter(list(groups))
        for row in rows:
            values = sorted(groups[row[:3]])
            assert row.readings == len(values)
            for quantile, estimate in [
                (0.05, row.p05),
                (0.5, row.p50),
                (0.95, row.p95),
            ]:
                low_rank = bisect_left(values, estimate)
                high_rank = bisect_right(values, estimate)
                assert low_rank < high_rank
                assert (
                    low_rank / len(values) - 0.01
                    <= quantile
                    <= high_rank / len(values) + 0.01
                )


def test_finds_all_frequent_addresses_and_excludes_rare_ones(with_exact):
    counts_sql = f"""
        SELECT {layers.normalize_text("alamat")} AS address, count(*) FROM guest_rows
        WHERE address IS NOT NULL GROUP BY ALL"""
    for rows, counts in with_exact(queries.approx_frequent_addresses, counts_sql):
        exact_counts, total = dict(counts), sum(count for _, count in counts)
        frequent = {address for address, count in counts if count >= 0.002 * total}
        assert frequent <= {row.alamat for row in rows}
        for row in rows:
            assert row.total_rows == total and exact_counts[row.alamat] >= 0.001 * total
            assert abs(row.estimated_rows - exact_counts[row.alamat]) <= 0.001 * total


def test_invitation_check_has_no_false_negatives_and_few_false_positives(with_exact):
    codes_sql = f"""
        SELECT book_id, kode_undangan, count(i.row_no) > 0 FROM ({layers.CLEAN_GUEST_ROWS})
        LEFT JOIN ({layers.CLEAN_INVITATION_ROWS}) AS i USING (book_id, kode_undangan)
        WHERE kode_undangan <> '' GROUP BY ALL"""
    for rows, codes in with_exact(queries.approx_invitation_check, codes_sql):
        maybe_invited = {row[:2] for row in rows if row.maybe_invited}
        invited = {code[:2] for code in codes if code[2]}
        assert Counter(row[:2] for row in rows) == Counter(code[:2] for code in codes)
        assert invited <= maybe_invited
        assert len(maybe_invited - invited) <= 0.01 * (len(codes) - len(invited)) + 3
