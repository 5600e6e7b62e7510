"""DuckDB reference queries that tests use to verify the lake's contents after end-to-end runs."""

from pendopo.layers import duckdb_sql as layers

_BRONZE_WEATHER = layers.HISTORY_AND_DOCUMENT_READINGS
_GUESTS = layers.clean_guests(
    f"FROM guest_rows UNION ALL BY NAME FROM ({layers.NEW_SHEET_ROWS}) WHERE sheet = 'Tamu'"
)
_INVITATIONS = layers.clean_invitations(
    f"FROM invitation_rows UNION ALL BY NAME FROM ({layers.NEW_SHEET_ROWS}) WHERE sheet <> 'Tamu'"
)

REFRESHED_DAILY_WEATHER = layers.daily_weather(_BRONZE_WEATHER)

REFRESHED_RECEPTION_FACTS = f"""
WITH hours AS ({layers.hourly_arrivals(_GUESTS)})
SELECT *, (SELECT count(*) FROM hours WHERE hours.date_key = a.date_key) AS arrival_hours
FROM ({layers.attendance(_INVITATIONS, _GUESTS)}) AS a
LEFT JOIN ({layers.gift_finance(_GUESTS)}) USING (date_key)"""

# Maps each query to the datasets expected to have the same row count.
_DATASETS_BY_COUNT_QUERY = {
    _BRONZE_WEATHER: ["bronze_weather"],
    _GUESTS: ["bronze_guests", "silver_guests", "gold_dim_guests"],
    _INVITATIONS: ["bronze_invitations", "silver_invitations", "gold_dim_invitations"],
    layers.distinct_readings(_BRONZE_WEATHER): ["silver_weather", "gold_dim_weather"],
    layers.distinct_locations(_BRONZE_WEATHER): [
        "silver_locations",
        "gold_dim_locations",
    ],
    layers.CALENDAR: ["gold_calendar"],
    layers.attendance(_INVITATIONS, _GUESTS): ["gold_attendance"],
    layers.hourly_arrivals(_GUESTS): ["gold_hourly_arrivals"],
    layers.gift_finance(_GUESTS): ["gold_gift_finance"],
    REFRESHED_DAILY_WEATHER: ["gold_daily_weather"],
}
REFRESHED_ROW_COUNTS = " UNION ALL ".join(
    f"""
    SELECT dataset, split_part(dataset, '_', 1) AS layer, row_count
    FROM (SELECT unnest({datasets}) AS dataset, (SELECT count(*) FROM ({query})) AS row_count)"""
    for query, datasets in _DATASETS_BY_COUNT_QUERY.items()
)


def describe_tables_sql(table_queries: dict[str, str]) -> str:
    return " UNION ALL ".join(f"""
        SELECT '{name}' AS table_name, column_name, position, data_type, row_count,
               filled[position] AS filled_count,
               try_cast(if(data_type IN ('int', 'bigint'), totals[position], NULL) AS BIGINT)
                   AS total
        FROM (
            SELECT column_name, (row_number() OVER ())::INTEGER AS position,
                   CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
                        WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(column_type)
                   END AS data_type
            FROM (DESCRIBE {query})
        ) LEFT JOIN (
            WITH stored AS MATERIALIZED ({query}),
                 counts AS (SELECT count(COLUMNS(*)) FROM stored),
                 sums AS (SELECT sum(try_cast(COLUMNS(*)::VARCHAR AS BIGINT)) FROM stored)
            SELECT (SELECT count(*) FROM stored) AS row_count,
                   (SELECT list_value(*COLUMNS(*)) FROM counts) AS filled,
                   (SELECT list_value(*COLUMNS(*)) FROM sums) AS totals
        ) ON position <= len(filled)""" for name, query in table_queries.items())


def _select_guest_code_first(guests_query: str) -> str:
    return f"SELECT kode_tamu, * EXCLUDE (kode_tamu) FROM ({guests_query})"


_BRONZE_TABLES = {
    "tamu": "SELECT * EXCLUDE (book_id, row_no, landed_at) FROM guest_rows",
    "undangan": "SELECT * EXCLUDE (book_id, row_no, landed_at) FROM invitation_rows",
    "cuaca": "SELECT * EXCLUDE (ingested_at) FROM forecast_rows",
}
_SILVER_TABLES = {
    "undangan": layers.SILVER_INVITATIONS,
    "tamu": _select_guest_code_first(layers.SILVER_GUESTS),
    "lokasi": layers.SILVER_LOCATIONS,
    "cuaca": layers.SILVER_WEATHER,
}
_GOLD_TABLES = {
    "dim_time": layers.CALENDAR,
    "dim_kalender": layers.CALENDAR,
    "cuaca": layers.WEATHER_DIMENSION,
    "lokasi": layers.LOCATION_DIMENSION,
    "tamu": _select_guest_code_first(layers.GUEST_DIMENSION),
    "undangan": layers.INVITATION_DIMENSION,
    "fact_kehadiran": layers.ATTENDANCE,
    "fact_grafik_kehadiran_perjam": layers.HOURLY_ARRIVALS,
    "fact_keuangan": f"""
        SELECT date_key, COLUMNS('_laki'), total_nominal_perempuan, total_amplop_perempuan,
               COLUMNS('_semua_'), rata_rata_nominal
        FROM ({layers.GIFT_FINANCE})""",
    "fact_cuaca_harian": layers.DAILY_WEATHER,
}
BRONZE_TABLE_COLUMNS = (
    f"SELECT * EXCLUDE (total) FROM ({describe_tables_sql(_BRONZE_TABLES)})"
)
SILVER_TABLE_COLUMNS = (
    f"SELECT * EXCLUDE (total) FROM ({describe_tables_sql(_SILVER_TABLES)})"
)
GOLD_TABLE_COLUMNS = describe_tables_sql(_GOLD_TABLES)
