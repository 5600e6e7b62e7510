"""Test model accuracy on the holdout set and check that it does not leak into training."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter
from statistics import fmean, median

import numpy as np
import pytest

from pendopo import schemas
from pendopo.analytics.duckdb_sql import ARRIVAL_CURVE, INVITATION_STATUS
from pendopo.defaults import HOLDOUT_FROM
from pendopo.layers.duckdb_sql import (
    CURRENT_FORECASTS,
    LATEST_GUESTS,
    SLOT_KEY,
    VILLAGE_KEY,
)
from pendopo.models import condition, queries
from tests import season
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    make_df,
    group_by_key,
    run_query_concurrently,
    write_tables,
)


@pytest.fixture(scope="module")
def other_future_dir(tmp_path_factory) -> str:
    """Write the season dataset with identical training data but different holdout outcomes."""
    tables = season.tables()
    for row in tables["forecast_rows"]:
        if row["ingested_at"].date() >= HOLDOUT_FROM:
            row["weather_desc"] = "Salju"
    for row in tables["guest_rows"]:
        if row["landed_at"].date() >= HOLDOUT_FROM:
            row |= {"nominal": "999000", "kode_undangan": f"U{row['book_id']}-1"}
    return write_tables(tmp_path_factory.mktemp("other_future"), **tables)


@pytest.fixture
def backtest(
    spark, season_dir, other_future_dir, larger_sample_dir, awkward_dir, empty_dir
):
    """Check shared model invariants and return results for datasets large enough to evaluate."""

    def run(query, expected_sql: str, is_valid) -> list[list]:
        data_dirs = [
            season_dir,
            other_future_dir,
            larger_sample_dir,
            awkward_dir,
            empty_dir,
        ]
        synthetic, altered, sample, edge_cases, empty = run_query_concurrently(
            spark, query, *data_dirs
        )
        assert_same_rows(
            [row[:-1] for row in edge_cases],
            run_reference_sql(expected_sql, awkward_dir),
        )
        assert (
            all(is_valid(row[-1]) for row in synthetic + sample + edge_cases)
            and empty == []
        )
        assert predictions_by_key(altered) == pytest.approx(
            predictions_by_key(synthetic)
        )
        return [synthetic, sample]

    return run


def predictions_by_key(rows) -> dict:
    return {row[:-2]: row[-1] for row in rows}


def split(rows) -> tuple[list, list]:
    splits = group_by_key((row.is_holdout, row) for row in rows)
    return splits[False], splits[True]


def area_under_roc_curve(rows) -> float:
    scores = group_by_key((row.attended, row.probability) for row in rows)
    negatives = sorted(scores[False])
    doubled_ranks = [
        bisect_left(negatives, score) + bisect_right(negatives, score)
        for score in scores[True]
    ]
    return fmean(doubled_ranks) / 2 / len(negatives)


def test_attendance_model_meets_minimum_auc(backtest):
    expected_sql = f"""
        SELECT book_id, kode_undangan, held_on >= '{HOLDOUT_FROM}', status = 'arrived'
        FROM ({INVITATION_STATUS}) JOIN receptions USING (book_id)
        WHERE held_on IS NOT NULL AND book_id IN (SELECT book_id FROM guest_rows)"""
    for rows in backtest(
        queries.attendance_model, expected_sql, lambda score: 0 <= score <= 1
    ):
        assert area_under_roc_curve(split(rows)[1]) >= 0.60


def test_gift_amount_model_beats_median_baseline(backtest):
    expected_sql = f"""
        SELECT book_id, row_no, created_at >= '{HOLDOUT_FROM}', nominal
        FROM ({LATEST_GUESTS}) WHERE created_at IS NOT NULL"""
    for rows in backtest(
        queries.gift_amount_model, expected_sql, lambda gift: 0 < gift < math.inf
    ):
        training, holdout = split(row for row in rows if (row.nominal or 0) >= 1000)
        baseline = median(row.nominal for row in training)
        error = fmean(
            abs(math.log(row.predicted_nominal / row.nominal)) for row in holdout
        )
        assert error <= 0.95 * fmean(
            abs(math.log(baseline / row.nominal)) for row in holdout
        )


def test_condition_model_beats_majority_class_baseline(backtest):
    expected_sql = f"""
        SELECT {SLOT_KEY}, local_datetime >= '{HOLDOUT_FROM}', nullif(lower(trim(weather_desc)), '')
        FROM ({CURRENT_FORECASTS})"""
    for rows in backtest(
        queries.condition_model, expected_sql, lambda label: label is not None
    ):
        training, holdout = split(row for row in rows if row.label)
        label_counts = Counter(row.label for row in training)
        majority_label = max(label_counts, key=label_counts.get)
        accuracy = fmean(row.predicted_label == row.label for row in holdout)
        assert accuracy >= fmean(row.label == majority_label for row in holdout) + 0.15
        assert {row.predicted_label for row in rows} <= set(label_counts)


def test_condition_model_learns_common_labels_despite_many_singletons(spark, tmp_path):
    def make_slots(split_name: str):
        common = [(20 + 5 * (n % 3), f"common {n % 3}") for n in range(600)]
        singletons = [(18 + n % 15, f"{split_name} {n}") for n in range(900)]
        rows = [
            {"temperature": degrees, "label": label}
            for degrees, label in common + singletons
        ]
        return make_df(
            spark, {**schemas.CURRENT_FORECASTS_SCHEMA, "label": "string"}, rows
        )

    condition.train(make_slots("training"), str(tmp_path))
    scored_df = condition.score(make_slots("held out"), str(tmp_path))
    assert scored_df.filter("predicted_label = label").count() == 600


def test_condition_model_supports_high_cardinality_labels(spark, tmp_path):
    rows = [
        {"temperature": n // 10, "humidity": n % 10, "label": str(n)}
        for n in range(100)
    ] * 20
    df = make_df(spark, {**schemas.CURRENT_FORECASTS_SCHEMA, "label": "string"}, rows)
    condition.train(df, str(tmp_path))
    assert (
        condition.score(df, str(tmp_path)).filter("predicted_label = label").count()
        == 2000
    )


def test_arrival_forecast_beats_mean_baseline(backtest):
    expected_sql = f"""
        SELECT book_id, jam, date_key >= '{HOLDOUT_FROM}', arrivals
        FROM (SELECT book_id, held_on AS date_key, unnest(range(24)) AS jam FROM receptions)
        LEFT JOIN ({ARRIVAL_CURVE}) USING (book_id, date_key, jam) WHERE date_key IS NOT NULL"""
    for rows in backtest(
        queries.arrival_load_forecast, expected_sql, lambda n: 0 <= n < math.inf
    ):
        training, holdout = split(row for row in rows if row.arrivals is not None)
        baseline = fmean(row.arrivals for row in training)
        error = fmean(abs(row.predicted_arrivals - row.arrivals) for row in holdout)
        assert error <= 0.6 * fmean(abs(baseline - row.arrivals) for row in holdout)


def assert_tight_clusters(rows):
    features = np.array([row[4:8] for row in rows])
    clusters = [row.cluster for row in rows]
    scaled = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(clusters) == {0, 1, 2, 3}
    centroids = np.array(
        [scaled[np.equal(clusters, cluster)].mean(axis=0) for cluster in range(4)]
    )
    squared_distances = ((scaled[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(squared_distances.argmin(axis=1) == clusters) >= 0.95
    assert (
        squared_distances[range(len(rows)), clusters].sum() <= 0.6 * (scaled**2).sum()
    )


def test_climate_clusters_are_accurate_and_deterministic(
    spark, season_dir, larger_sample_dir, empty_dir
):
    data_dirs = [season_dir, larger_sample_dir, larger_sample_dir, empty_dir]
    synthetic, sample, rerun, empty = run_query_concurrently(
        spark, queries.village_climate_clusters, *data_dirs
    )
    profiles_sql = f"""
        FROM (
            SELECT {VILLAGE_KEY}, avg(temperature), avg(humidity), avg(wind_speed), avg(precipitation)
            FROM ({CURRENT_FORECASTS}) GROUP BY ALL
        ) WHERE COLUMNS(*) IS NOT NULL"""

    assert_same_rows(
        [row[:-1] for row in sample], run_reference_sql(profiles_sql, larger_sample_dir)
    )
    assert_same_rows(rerun, sample)
    assert_tight_clusters(sample)
    assert_tight_clusters(synthetic)
    assert len({(row.kecamatan, row.cluster) for row in synthetic}) == len(
        season.CLIMATES
    )
    assert empty == []


def test_single_village_with_constant_features_is_clustered(spark, tmp_path):
    reading = season.tables()["forecast_rows"][0] | {
        "t": "20",
        "hu": "80",
        "ws": "0.1",
        "tp": "0",
    }
    data_dir = write_tables(
        tmp_path, forecast_rows=[reading, reading | {"desa": "X", "t": None}]
    )
    (village,) = queries.village_climate_clusters(spark, data_dir).collect()
    assert village.cluster == 0
