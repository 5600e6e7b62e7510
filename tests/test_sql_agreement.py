"""Compare every SQL-expressible query with DuckDB on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from pendopo.analytics import duckdb_sql as analytics_sql
from pendopo.analytics import queries as analytics
from pendopo.concurrency import submit
from pendopo.layers import duckdb_sql as layers_sql
from pendopo.maintenance import duckdb_sql as maintenance_sql
from pendopo.maintenance import queries as maintenance
from pendopo.plans import duckdb_sql as plans_sql
from pendopo.plans import queries as plans
from pendopo.quality import duckdb_sql as quality_sql
from pendopo.quality import queries as quality
from pendopo.streaming import duckdb_sql as streaming_sql
from pendopo.streaming import queries as streaming
from tests.support import assert_same_rows, connect_duckdb

PARALLELISM = 8

REFERENCE_SQL = {
    plans.land_forecast_documents: layers_sql.LANDED_RESPONSES,
    plans.ingest_sheets_incremental: layers_sql.NEW_SHEET_ROWS,
    plans.bronze_weather: layers_sql.BRONZE_WEATHER,
    plans.bronze_guests: layers_sql.BRONZE_GUESTS,
    plans.bronze_invitations: layers_sql.BRONZE_INVITATIONS,
    plans.silver_weather: layers_sql.SILVER_WEATHER,
    plans.silver_locations: layers_sql.SILVER_LOCATIONS,
    plans.silver_guests: layers_sql.SILVER_GUESTS,
    plans.silver_invitations: layers_sql.SILVER_INVITATIONS,
    plans.gold_dim_weather: layers_sql.WEATHER_DIMENSION,
    plans.gold_dim_locations: layers_sql.LOCATION_DIMENSION,
    plans.gold_dim_guests: layers_sql.GUEST_DIMENSION,
    plans.gold_dim_invitations: layers_sql.INVITATION_DIMENSION,
    plans.gold_attendance: layers_sql.ATTENDANCE,
    plans.gold_hourly_arrivals: layers_sql.HOURLY_ARRIVALS,
    plans.gold_gift_finance: layers_sql.GIFT_FINANCE,
    plans.gold_daily_weather: layers_sql.DAILY_WEATHER,
    plans.weather_end_to_end: plans_sql.REFRESHED_DAILY_WEATHER,
    plans.reception_end_to_end: plans_sql.REFRESHED_RECEPTION_FACTS,
    plans.refresh_all_layers: plans_sql.REFRESHED_ROW_COUNTS,
    plans.sql_daily_weather: layers_sql.ANALYST_DAILY_WEATHER,
    plans.sql_arrival_dates: layers_sql.ARRIVAL_DATES,
    plans.sql_clean_guests: layers_sql.ANALYST_GUESTS,
    plans.sql_clean_invitations: layers_sql.ANALYST_INVITATIONS,
    quality.json_field_inventory: quality_sql.JSON_FIELD_INVENTORY,
    quality.forecast_document_audit: quality_sql.DOCUMENT_STATUSES,
    quality.guest_validation: quality_sql.GUEST_VALIDATION_ERRORS,
    quality.forecast_validation: quality_sql.FORECAST_RULE_FAILURES,
    quality.forecast_coverage_gaps: quality_sql.FORECAST_GAPS,
    quality.column_profile: quality_sql.COLUMN_PROFILE,
    quality.landing_audit: quality_sql.LANDING_AUDIT,
    quality.surrogate_key_audit: quality_sql.LOCATION_KEY_AUDIT,
    quality.join_fanout_audit: quality_sql.JOIN_FANOUT,
    quality.sql_reconcile_marts: quality_sql.FACT_DIFFERENCES,
    quality.calendar_gap_audit: quality_sql.DATES_OUTSIDE_CALENDAR,
    maintenance.latest_forecasts: layers_sql.CURRENT_FORECASTS,
    maintenance.forecast_upsert: maintenance_sql.MERGED_FORECASTS,
    maintenance.forecast_revision_history: maintenance_sql.FORECAST_VERSIONS,
    maintenance.village_dimension_upsert: maintenance_sql.VILLAGE_DIMENSION,
    maintenance.guest_upsert: maintenance_sql.GUEST_REGISTER,
    maintenance.invitation_upsert: maintenance_sql.INVITATION_REGISTER,
    maintenance.sheet_change_sync: maintenance_sql.SHEET_CHANGES,
    maintenance.bronze_weather_compaction: maintenance_sql.COMPACTED_BRONZE_WEATHER,
    maintenance.late_rows_backfill: maintenance_sql.BACKFILLED_FINANCE,
    analytics.attendance_by_reception: analytics_sql.ATTENDANCE_BY_RECEPTION,
    analytics.invitation_status: analytics_sql.INVITATION_STATUS,
    analytics.walk_in_matching: analytics_sql.WALK_IN_MATCHES,
    analytics.arrival_curve: analytics_sql.ARRIVAL_CURVE,
    analytics.peak_arrival_window: analytics_sql.PEAK_ARRIVAL_WINDOWS,
    analytics.gift_amount_repair: analytics_sql.REPAIRED_GIFT_AMOUNTS,
    analytics.corrected_gift_totals: analytics_sql.CORRECTED_GIFT_TOTALS,
    analytics.gift_calendar_rollup: analytics_sql.GIFT_CALENDAR_ROLLUP,
    analytics.gift_distribution: analytics_sql.GIFT_DISTRIBUTION,
    analytics.top_gift_addresses: analytics_sql.TOP_GIFT_ADDRESSES,
    analytics.returning_guests: analytics_sql.RETURNING_GUESTS,
    analytics.guest_circles: analytics_sql.GUEST_CIRCLES,
    analytics.daily_dashboard: analytics_sql.DAILY_DASHBOARD,
    analytics.activity_calendar: analytics_sql.ACTIVITY_CALENDAR,
    analytics.village_daily_weather: analytics_sql.VILLAGE_DAILY_WEATHER,
    analytics.condition_ranking: analytics_sql.CONDITION_RANKING,
    analytics.regional_weather_rollup: analytics_sql.REGIONAL_WEATHER_ROLLUP,
    analytics.hourly_forecast_grid: analytics_sql.HOURLY_FORECAST_GRID,
    analytics.forecast_drift_by_lead: analytics_sql.FORECAST_DRIFT,
    analytics.rain_spells: analytics_sql.RAIN_SPELLS,
    analytics.rain_areas: analytics_sql.RAIN_AREAS,
    analytics.venue_matching: analytics_sql.VENUE_MATCHES,
    analytics.arrival_weather: analytics_sql.ARRIVAL_WEATHER,
    analytics.reception_eve_forecast: analytics_sql.EVE_FORECASTS,
    analytics.turnout_by_weather: analytics_sql.TURNOUT_BY_WEATHER,
    streaming.stream_bronze_weather: layers_sql.DOCUMENT_READINGS,
    streaming.stream_silver_weather: layers_sql.WEATHER_DIMENSION,
    streaming.stream_daily_weather: streaming_sql.DAILY_WEATHER_OF_DOCUMENTS,
    streaming.stream_rain_alerts: streaming_sql.RAIN_ALERTS,
    streaming.stream_silver_guests: streaming_sql.LATEST_GUEST_DELIVERIES,
    streaming.stream_hourly_arrivals: streaming_sql.ARRIVALS_BY_PUNCTUALITY,
    streaming.stream_attendance: streaming_sql.CODE_STATUSES,
    streaming.stream_arrival_waves: streaming_sql.ARRIVAL_WAVES,
    streaming.stream_gift_finance: streaming_sql.GIFT_FINANCE_OF_LINES,
    maintenance.guest_data_expiry: maintenance_sql.PEOPLE_AFTER_EXPIRY,
    maintenance.sheet_cursor_recovery: maintenance_sql.RECOVERED_CURSORS,
}

# These queries share the session catalog, so they can't run concurrently.
CATALOG_REFERENCE_SQL = {
    plans.catalog_bronze_tables: plans_sql.BRONZE_TABLE_COLUMNS,
    plans.catalog_silver_tables: plans_sql.SILVER_TABLE_COLUMNS,
    plans.catalog_gold_tables: plans_sql.GOLD_TABLE_COLUMNS,
    streaming.catalog_stream_tables: streaming_sql.LIVE_TABLE_COLUMNS,
}


@pytest.fixture(scope="module")
def data_dirs(sample_dir, awkward_dir, empty_dir):
    return [sample_dir, awkward_dir, empty_dir]


def assert_agrees(spark, query, sql, data_dir):
    result_df = query(spark, data_dir)
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        assert result_df.columns == expected.columns
        try:
            assert_same_rows(result_df, expected.fetchall())
        except AssertionError as error:
            error.add_note(f"on the tables in {data_dir}")
            raise


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dirs):
    """Run the comparisons for all selected tests concurrently, as each leaves most cores idle."""
    selected_queries = [
        item.callspec.params["query"]
        for item in request.session.items
        if item.function is test_query_agrees_with_sql
    ]
    pool = ThreadPoolExecutor(PARALLELISM)

    def submit_comparison(query, data_dir):
        return submit(
            spark, pool, assert_agrees, spark, query, REFERENCE_SQL[query], data_dir
        )

    yield {
        query: [submit_comparison(query, data_dir) for data_dir in data_dirs]
        for query in selected_queries
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_agrees_with_sql(comparisons, query):
    for future in comparisons[query]:
        future.result()


@pytest.mark.parametrize(
    "query", CATALOG_REFERENCE_SQL, ids=lambda query: query.__name__
)
def test_catalog_agrees_with_sql(spark, data_dirs, query):
    for data_dir in data_dirs:
        assert_agrees(spark, query, CATALOG_REFERENCE_SQL[query], data_dir)
