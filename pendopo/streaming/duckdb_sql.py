"""Batch DuckDB queries that compute the expected final output of the streaming jobs for tests."""

from pendopo.analytics.duckdb_sql import sessionize
from pendopo.layers import duckdb_sql as layers
from pendopo.layers.duckdb_sql import CLEAN_GUEST_ROWS, SLOT_KEY
from pendopo.plans.duckdb_sql import describe_tables_sql

DAILY_WEATHER_OF_DOCUMENTS = layers.village_daily_weather(layers.DOCUMENT_READINGS)

GIFT_FINANCE_OF_LINES = layers.gift_finance(layers.clean_guests(layers.BRONZE_GUESTS))

RAIN_ALERTS = f"""
SELECT {SLOT_KEY}, ingested_at, if(precipitation >= 10, 'raised', 'cleared') AS alert, precipitation
FROM (
    SELECT {SLOT_KEY}, ingested_at, max(precipitation) AS precipitation
    FROM ({layers.SLOT_FORECASTS}) WHERE precipitation IS NOT NULL GROUP BY ALL
)
QUALIFY (precipitation >= 10)
     <> lag(precipitation >= 10, 1, false) OVER (PARTITION BY {SLOT_KEY} ORDER BY ingested_at)"""

LATEST_GUEST_DELIVERIES = f"""
SELECT book_id, row_no, kode_undangan, kode_tamu, created_at, nama, alamat, nominal, pihak,
       landed_at AS updated_at
FROM ({layers.LATEST_GUESTS})"""

ARRIVALS_BY_PUNCTUALITY = f"""
SELECT book_id, created_at::DATE AS date_key, hour(created_at)::INTEGER AS jam,
       count(*) FILTER (landed_at < closes_at) AS on_time,
       count(*) FILTER (landed_at >= closes_at) AS late
FROM (
    SELECT *, date_trunc('hour', created_at) + INTERVAL 3 HOURS AS closes_at
    FROM ({CLEAN_GUEST_ROWS})
    QUALIFY row_number() OVER (PARTITION BY book_id, row_no ORDER BY landed_at) = 1
)
WHERE created_at IS NOT NULL AND kode_tamu IS NOT NULL GROUP BY ALL"""

CODE_STATUSES = f"""
SELECT book_id, kode_undangan,
       CASE WHEN count(guest_row) = 0 THEN 'absent' WHEN count(invitation_row) = 0 THEN 'uninvited'
            ELSE 'arrived' END AS status,
       count(DISTINCT invitation_row) AS invitations, count(DISTINCT guest_row) AS guests,
       min(created_at) AS first_arrival
FROM (
    SELECT *, row_no AS invitation_row FROM ({layers.CLEAN_INVITATION_ROWS})
    UNION ALL BY NAME SELECT *, row_no AS guest_row FROM ({CLEAN_GUEST_ROWS})
)
WHERE kode_undangan <> '' GROUP BY book_id, kode_undangan"""

_DISTINCT_ARRIVALS = f"""
SELECT DISTINCT book_id, row_no, created_at FROM ({CLEAN_GUEST_ROWS})
WHERE created_at IS NOT NULL"""

ARRIVAL_WAVES = f"""
SELECT book_id, min(created_at) AS first_arrival, max(created_at) AS last_arrival,
       count(*) AS arrivals
FROM ({sessionize(_DISTINCT_ARRIVALS, "book_id", "created_at", "10 MINUTES")})
GROUP BY book_id, run"""

_LIVE_TABLES = {
    "tamu": LATEST_GUEST_DELIVERIES,
    "cuaca": layers.WEATHER_DIMENSION,
    "fact_kehadiran": CODE_STATUSES,
    "fact_grafik_kehadiran_perjam": ARRIVALS_BY_PUNCTUALITY,
    "fact_keuangan": GIFT_FINANCE_OF_LINES,
    "fact_cuaca_harian": DAILY_WEATHER_OF_DOCUMENTS,
}
LIVE_TABLE_COLUMNS = f"""
SELECT stage, table_name, column_name, row_count, filled_count,
       if(column_name = 'book_id', NULL, total) AS total
FROM (
    (
        WITH guest_rows AS (FROM main.guest_rows WHERE landed_at < '2026-02-01'),
             invitation_rows AS (FROM main.invitation_rows WHERE landed_at < '2026-02-01'),
             landed_lines AS (FROM main.landed_lines WHERE landed_at < '2026-02-01'),
             forecast_rows AS (FROM main.forecast_rows WHERE ingested_at < '2026-02-01'),
             forecast_docs AS (FROM main.forecast_docs WHERE fetched_at < '2026-02-01')
        SELECT 1 AS stage, * FROM ({describe_tables_sql(_LIVE_TABLES)})
    )
    UNION ALL SELECT 2, * FROM ({describe_tables_sql(_LIVE_TABLES)})
)"""
