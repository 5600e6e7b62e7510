"""DuckDB reference queries that give tests the expected final state of the maintained tables."""

from pendopo.layers import duckdb_sql as layers
from pendopo.layers.duckdb_sql import SLOT_KEY, VALUE_COLUMNS, VILLAGE_KEY

MERGED_FORECASTS = f"""
SELECT merged.*,
       CASE WHEN stored.ingested_at IS NULL THEN 'inserted'
            WHEN merged IS DISTINCT FROM stored THEN 'updated' ELSE 'kept' END AS outcome
FROM ({layers.current_forecasts(layers.HISTORY_AND_DOCUMENT_READINGS)}) AS merged
LEFT JOIN ({layers.CURRENT_FORECASTS}) AS stored USING ({SLOT_KEY})"""

FORECAST_VERSIONS = f"""
SELECT {SLOT_KEY}, (row_number() OVER slot)::INTEGER AS version_no, {VALUE_COLUMNS},
       ingested_at AS valid_from, lead(ingested_at) OVER slot AS valid_to
FROM (
    FROM ({layers.FORECAST_PER_LOAD})
    QUALIFY ({VALUE_COLUMNS}) IS DISTINCT FROM
        lag(({VALUE_COLUMNS})) OVER (PARTITION BY {SLOT_KEY} ORDER BY ingested_at)
)
WINDOW slot AS (PARTITION BY {SLOT_KEY} ORDER BY ingested_at)"""


def _last_non_blank_sql(column: str) -> str:
    trimmed = f"trim({column}, ' ')"
    return f"last({trimmed} ORDER BY ingested_at, {trimmed}) FILTER ({trimmed} <> '')"


VILLAGE_DIMENSION = f"""
SELECT md5(concat_ws('|', {VILLAGE_KEY})) AS village_id, {VILLAGE_KEY},
       {_last_non_blank_sql("lon")} AS longitude, {_last_non_blank_sql("lat")} AS latitude,
       {_last_non_blank_sql("zone_name")} AS timezone,
       min(ingested_at) AS created_at, max(ingested_at) AS updated_at
FROM (
    SELECT {layers.CLEAN_VILLAGE}, lon, lat, timezone AS zone_name, ingested_at
    FROM ({layers.HISTORY_AND_DOCUMENT_READINGS})
)
WHERE provinsi <> '' AND kabupaten <> '' AND kecamatan <> '' AND desa <> ''
GROUP BY {VILLAGE_KEY}"""

GUEST_REGISTER = f"""
SELECT book_id, kode_tamu, row_no, kode_undangan, created_at, nama, alamat, nominal, pihak,
       count(DISTINCT row_no) OVER code AS entries, min(landed_at) OVER code AS first_landed_at
FROM ({layers.CLEAN_GUEST_ROWS}) WHERE kode_tamu <> ''
WINDOW code AS (PARTITION BY book_id, kode_tamu)
QUALIFY row_number() OVER (code ORDER BY row_no DESC, landed_at DESC) = 1"""

INVITATION_REGISTER = f"""
SELECT book_id, kode_undangan, nama, alamat, jenis_kelamin,
       min(landed_at) OVER code AS created_at, landed_at AS updated_at
FROM ({layers.CLEAN_INVITATION_ROWS}) WHERE kode_undangan <> ''
WINDOW code AS (PARTITION BY book_id, kode_undangan)
QUALIFY row_number() OVER (code ORDER BY row_no DESC, landed_at DESC) = 1"""


def _sheet_changes_sql(
    sheet: str, live_table: str, landed_table: str, columns: str
) -> str:
    change_exprs = ", ".join(
        f"if(ifnull(live.{column}, '') <> ifnull(old.{column}, ''), '{column}', NULL)"
        for column in columns.split()
    )
    return f"""
    SELECT book_id, '{sheet}' AS sheet, row_no,
           CASE WHEN old.row_no IS NULL THEN 'insert' WHEN live.row_no IS NULL THEN 'delete'
                ELSE 'update' END AS change_type,
           if(change_type = 'update', list_sort(list_distinct([{change_exprs}])), []) AS changed_columns
    FROM {live_table} AS live FULL JOIN ({layers.latest_deliveries(landed_table)}) AS old USING (book_id, row_no)
    WHERE book_id IN (SELECT book_id FROM {live_table})
      AND (change_type <> 'update' OR len(changed_columns) > 0)"""


_SHARED_CELLS = "kode_undangan nama alamat"
SHEET_CHANGES = (
    _sheet_changes_sql(
        "Tamu",
        "guest_sheet",
        "guest_rows",
        f"{_SHARED_CELLS} kode_tamu created_at nominal pihak",
    )
    + " UNION ALL "
    + _sheet_changes_sql(
        "Undangan",
        "invitation_sheet",
        "invitation_rows",
        f"{_SHARED_CELLS} jenis_kelamin",
    )
)

COMPACTED_BRONZE_WEATHER = """
SELECT * EXCLUDE (ingested_at), min(ingested_at) AS first_ingested_at,
       max(ingested_at) AS last_ingested_at, count(*) AS copies
FROM forecast_rows GROUP BY ALL"""

BACKFILLED_FINANCE = f"""
SELECT * FROM ({layers.GIFT_FINANCE}) JOIN (
    SELECT created_at::DATE AS date_key,
           count(*) FILTER (landed_at::DATE > created_at::DATE) AS late_rows
    FROM ({layers.CLEAN_GUEST_ROWS}) GROUP BY ALL
) USING (date_key)"""


def _erase_expired_pii_sql(landed_table: str) -> str:
    return f"""
    SELECT {landed_table}.* REPLACE (if(expired, NULL, nama) AS nama, if(expired, NULL, alamat) AS alamat)
    FROM main.{landed_table} LEFT JOIN receptions USING (book_id),
         LATERAL (SELECT coalesce(held_on, landed_at::DATE) < '2026-01-01' AS expired)"""


PEOPLE_AFTER_EXPIRY = f"""
WITH guest_rows AS ({_erase_expired_pii_sql("guest_rows")}), invitation_rows AS ({_erase_expired_pii_sql("invitation_rows")})
SELECT *, count(*) AS row_count FROM (
    SELECT unnest(['raw', 'bronze']) AS layer, 'Tamu' AS sheet, nama, alamat FROM guest_rows
    UNION ALL SELECT unnest(['raw', 'bronze']), 'Undangan', nama, alamat FROM invitation_rows
    UNION ALL SELECT unnest(['silver', 'gold']), 'Tamu', nama, alamat FROM ({layers.SILVER_GUESTS})
    UNION ALL SELECT unnest(['silver', 'gold']), 'Undangan', nama, alamat
    FROM ({layers.SILVER_INVITATIONS})
) GROUP BY ALL"""

RECOVERED_CURSORS = """
WITH landed AS (
    SELECT book_id, 'Tamu' AS sheet, row_no FROM guest_rows
    UNION SELECT book_id, 'Undangan', row_no FROM invitation_rows
), live AS (
    SELECT book_id, 'Tamu' AS sheet, row_no FROM guest_sheet
    UNION SELECT book_id, 'Undangan', row_no FROM invitation_sheet
), ever AS (
    SELECT *, false AS now FROM landed UNION ALL SELECT *, true FROM (FROM live EXCEPT FROM landed)
)
SELECT book_id, sheet, old AS old_last_row, coalesce(max(row_no), 0) AS last_row,
       count(*) FILTER (now AND row_no <= old) AS recovered_rows,
       count(*) FILTER (now AND row_no > old) AS new_rows,
       greatest(max(row_no), 0) - count(*) FILTER (row_no > 0) AS missing_rows
FROM (
    SELECT *, coalesce(last_row, 0) AS old FROM ever FULL JOIN sheet_cursors USING (book_id, sheet)
) GROUP BY book_id, sheet, old"""
