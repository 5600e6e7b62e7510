"""DuckDB SQL reference implementations of the audits, used for comparison in tests."""

from pendopo.layers import duckdb_sql as layers

JSON_FIELD_INVENTORY = f"""
WITH RECURSIVE documents AS (
    SELECT 'forecast' AS source, 'd' || doc_id AS id, fetched_at AS seen_at, body AS text
    FROM forecast_docs
    UNION ALL SELECT sheet, 'l' || line_id, landed_at, line FROM landed_lines
), nodes AS (
    SELECT source, id, seen_at, NULL::VARCHAR AS path,
           ({layers.json_object_or_null("text")})::JSON AS node
    FROM documents
    UNION ALL
    SELECT source, id, seen_at, if(is_list, path || '[]', concat_ws('.', path, name)), child
    FROM (
        SELECT source, id, seen_at, path, json_type(node) = 'ARRAY' AS is_list,
               unnest(json_keys(node)) AS name,
               unnest(json_extract(node, '$.*') || json_extract(node, '$[*]')) AS child
        FROM nodes
    )
)
SELECT source, path,
       CASE WHEN json_type(node) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN json_type(node) = 'VARCHAR' THEN 'string'
            ELSE lower(coalesce(json_type(node), 'null')) END AS json_type,
       count(*) AS occurrences, count(DISTINCT id) AS documents,
       min(seen_at) AS first_seen, max(seen_at) AS last_seen
FROM nodes WHERE path IS NOT NULL GROUP BY ALL"""

DOCUMENT_STATUSES = f"""
SELECT doc_id,
       CASE WHEN doc IS NULL THEN 'malformed'
            WHEN entries = 0 THEN 'no_data'
            WHEN len(kinds) = 0 THEN 'no_readings'
            WHEN coalesce(json_type(doc, '$.lokasi'), 'NULL') = 'NULL' THEN 'no_location'
            WHEN len(days) < entries OR 0 IN days OR 0 IN slots THEN 'partial'
            WHEN list_distinct(kinds) <> ['OBJECT'] THEN 'partial'
            ELSE 'ok' END AS status,
       coalesce(len(kinds), 0) AS readings
FROM (
    SELECT doc_id, doc, coalesce(json_array_length(doc, '$.data'), 0) AS entries,
           json_array_length(doc, '$.data[*].cuaca') AS days,
           json_array_length(doc, '$.data[*].cuaca[*]') AS slots,
           json_type(doc, '$.data[*].cuaca[*][*]') AS kinds
    FROM (SELECT doc_id, {layers.json_object_or_null("body")} AS doc FROM forecast_docs)
)"""

GUEST_VALIDATION_ERRORS = f"""
SELECT * FROM (
    SELECT book_id, row_no, landed_at, list_filter([
        if(trim(raw_amount, ' ') <> '' AND (nominal IS NULL OR nominal < 0), 'bad_amount', NULL),
        if(pihak IN ('Laki-laki', 'Perempuan'), NULL, 'bad_side'),
        if(created_at IS NULL, 'bad_time', NULL),
        if(created_at > landed_at, 'future_time', NULL),
        if(kode_tamu <> '', NULL, 'no_guest_code'),
        if(nama <> '', NULL, 'no_name'),
        if(kode_undangan <> '' AND NOT EXISTS (
            FROM invitation_rows AS i
            WHERE i.book_id = g.book_id AND trim(i.kode_undangan, ' ') = g.kode_undangan
        ), 'unknown_invitation', NULL)
    ], lambda fault: fault IS NOT NULL) AS faults
    FROM ({layers.clean_guests("SELECT *, nominal AS raw_amount FROM guest_rows")}) AS g
) WHERE len(faults) > 0"""

FORECAST_RULE_FAILURES = f"""
WITH checks AS (
    SELECT ingested_at::DATE AS load_date,
           trim(provinsi, ' ') <> '' AND trim(kotkab, ' ') <> '' AND trim(kecamatan, ' ') <> ''
               AND trim(desa, ' ') <> '' AS village,
           trim(weather_desc, ' ') <> '' AS condition,
           datetime IS NOT NULL AND local_datetime IS NOT NULL AS time,
           datetime IS NULL OR local_datetime IS NULL OR local_datetime = datetime + to_hours(
               6 + list_position(
                   ['Asia/Jakarta', 'Asia/Makassar', 'Asia/Jayapura'], trim(timezone, ' ')
               )
           ) AS zone,
           temperature BETWEEN -20 AND 60 AS temperature, humidity BETWEEN 0 AND 100 AS humidity,
           wind_speed >= 0 AS wind_speed, precipitation >= 0 AS precipitation
    FROM ({layers.typed_readings("FROM forecast_rows")})
)
SELECT load_date, rule_name, count(*) AS checked, count(*) FILTER (passed IS NOT TRUE) AS failed
FROM checks UNPIVOT INCLUDE NULLS (passed FOR rule_name IN (COLUMNS(* EXCLUDE (load_date))))
GROUP BY ALL"""

FORECAST_GAPS = f"""
SELECT *, ceil(epoch(slot_after - slot_before) / 10800)::BIGINT - 1 AS missing_slots
FROM (
    SELECT {layers.VILLAGE_KEY}, local_datetime AS slot_before,
           lead(local_datetime) OVER (PARTITION BY {layers.VILLAGE_KEY} ORDER BY local_datetime)
               AS slot_after
    FROM ({layers.CURRENT_FORECASTS})
)
WHERE missing_slots > 0"""

_TEXT_COLUMNS = {
    "forecast_rows": "provinsi kotkab kecamatan desa lon lat timezone datetime local_datetime t "
    "weather_desc hu ws tp",
    "guest_rows": "kode_tamu kode_undangan created_at nama alamat nominal pihak",
    "invitation_rows": "kode_undangan nama alamat jenis_kelamin",
}
COLUMN_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
           count(*) - count(v) AS null_count,
           count(*) FILTER (regexp_full_match(v, ' *')) AS blank_count,
           count(*) FILTER (regexp_matches(v, '[^ ]') AND (v LIKE ' %' OR v LIKE '% '))
               AS padded_count,
           count(DISTINCT v) AS distinct_count, max(length(v))::INTEGER AS max_length
    FROM (SELECT {column} AS v FROM {table})"""
    for table, columns in _TEXT_COLUMNS.items()
    for column in columns.split()
)

LANDING_AUDIT = """
SELECT book_id, sheet, count(row_no) AS landed_rows,
       count(row_no) - count(DISTINCT row_no) AS replayed_rows,
       coalesce(max(row_no), 0) AS highest_row,
       greatest(highest_row, 0) - count(DISTINCT row_no) FILTER (row_no > 0) AS missing_rows,
       coalesce(max(saved), 0) AS last_row,
       ['behind', 'level', 'ahead'][2 + sign(last_row - highest_row)] AS cursor_state,
       max(landed_at) AS last_landed_at
FROM (
    SELECT book_id, 'Tamu' AS sheet, row_no, landed_at FROM guest_rows
    UNION ALL SELECT book_id, 'Undangan', row_no, landed_at FROM invitation_rows
) FULL JOIN (SELECT book_id, sheet, last_row AS saved FROM sheet_cursors) USING (book_id, sheet)
GROUP BY book_id, sheet"""

LOCATION_KEY_AUDIT = f"""
WITH keyed AS (
    SELECT hex(md5(raw.provinsi || raw.kotkab)) AS lokasi_id,
           [raw.provinsi, raw.kotkab] AS raw_pair, {layers.CLEAN_VILLAGE}
    FROM forecast_rows AS raw WHERE lokasi_id IS NOT NULL
), regencies AS (SELECT DISTINCT lokasi_id, provinsi, kabupaten FROM keyed)
SELECT * FROM (
    SELECT lokasi_id, count(*) AS row_count, count(DISTINCT [{layers.VILLAGE_KEY}]) AS villages,
           count(DISTINCT raw_pair) AS raw_pairs
    FROM keyed GROUP BY ALL
) JOIN (
    SELECT a.lokasi_id, count(DISTINCT b.lokasi_id) - 1 AS twin_ids
    FROM regencies AS a JOIN regencies AS b USING (provinsi, kabupaten) GROUP BY ALL
) USING (lokasi_id)"""

JOIN_FANOUT = f"""
SELECT *, invitations * guests AS pairs, pairs - invitations AS extra_invitations,
       pairs - guests AS extra_guests
FROM (
    SELECT kode_undangan, count(*) AS invitations FROM ({layers.CLEAN_INVITATION_ROWS}) GROUP BY 1
)
JOIN (SELECT kode_undangan, count(*) AS guests FROM ({layers.CLEAN_GUEST_ROWS}) GROUP BY 1)
USING (kode_undangan)
WHERE pairs > 1"""


def _fact_measures_sql(predicate: str) -> str:
    guests_sql = layers.clean_guests(f"FROM guest_rows WHERE {predicate}")
    invitations_sql = layers.clean_invitations(
        f"FROM invitation_rows WHERE {predicate}"
    )
    fact_queries = {
        "attendance": f"SELECT *, NULL::INT AS jam FROM ({layers.attendance(invitations_sql, guests_sql)})",
        "finance": f"SELECT *, NULL::INT AS jam FROM ({layers.gift_finance(guests_sql)})",
        "hourly": layers.hourly_arrivals(guests_sql),
    }
    return " UNION ALL ".join(
        f"""
        SELECT {{'mart': '{mart}', 'date_key': date_key, 'jam': jam, 'measure': measure}} AS cell,
               amount
        FROM ({fact_sql}) UNPIVOT (amount FOR measure IN (COLUMNS('^total_|^tamu_')))"""
        for mart, fact_sql in fact_queries.items()
    )


FACT_DIFFERENCES = f"""
SELECT unnest(coalesce(old.cell, new.cell)), old.amount AS stored, new.amount AS restated
FROM ({_fact_measures_sql("landed_at < TIMESTAMP '2026-02-01'")}) AS old
FULL JOIN ({_fact_measures_sql("true")}) AS new ON old.cell IS NOT DISTINCT FROM new.cell
WHERE old.amount IS DISTINCT FROM new.amount"""

DATES_OUTSIDE_CALENDAR = f"""
SELECT fact, date_key, count(*) AS fact_rows
FROM (
    SELECT 'gold_attendance' AS fact, date_key FROM ({layers.ATTENDANCE})
    UNION ALL SELECT 'gold_hourly_arrivals', date_key FROM ({layers.HOURLY_ARRIVALS})
    UNION ALL SELECT 'gold_gift_finance', date_key FROM ({layers.GIFT_FINANCE})
)
WHERE (year(date_key) BETWEEN 2025 AND 2030) IS NOT TRUE GROUP BY ALL"""
