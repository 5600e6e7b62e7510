"""Reference implementation of the layer transformations in straightforward DuckDB SQL.

Tests compare the Spark jobs against these queries, which read views named after the input tables.
Functions take their input as SQL so the same transformation can be applied to other sources.
"""

RUN_TIME = "TIMESTAMP '2026-03-01 00:00:00'"
VILLAGE_KEY = "provinsi, kabupaten, kecamatan, desa"
SLOT_KEY = f"{VILLAGE_KEY}, local_datetime"
VALUE_COLUMNS = "temperature, humidity, wind_speed, precipitation, weather_desc"
VALUES_DESC_ORDER = ", ".join(
    f"{name} DESC NULLS LAST" for name in VALUE_COLUMNS.split(", ")
)
CLEAN_VILLAGE = """
    lower(trim(provinsi, ' ')) AS provinsi, lower(trim(kotkab, ' ')) AS kabupaten,
    lower(trim(kecamatan, ' ')) AS kecamatan, lower(trim(desa, ' ')) AS desa"""


def parse_integer(expr: str) -> str:
    return (
        rf"try_cast(regexp_extract({expr}, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1) AS INTEGER)"
    )


def parse_double(expr: str) -> str:
    number_expr = (
        rf"regexp_extract({expr}, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1)"
    )
    return f"list_filter([try_cast({number_expr} AS DOUBLE)], lambda x: isfinite(x))[1]"


def parse_iso_time(expr: str) -> str:
    pattern = r"^\s*(\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)\s*$"
    normalized = f"regexp_extract(translate({expr}, 'TZ', ' '), '{pattern}', 1)"
    return f"try_strptime({normalized}, '%Y-%m-%d %H:%M:%S')"


def parse_sheet_time(expr: str) -> str:
    pattern = r"^\d\d/\d\d/\d{4} ([01]?\d|2[0-3]):[0-5]\d:[0-5]\d$"
    return f"try_strptime(regexp_extract({expr}, '{pattern}'), '%d/%m/%Y %H:%M:%S')"


def normalize_text(expr: str) -> str:
    return f"nullif(regexp_replace(lower(trim({expr}, ' ')), ' +', ' ', 'g'), '')"


def rounded_ratio(numerator: str, denominator: str) -> str:
    return f"round(100.0 * ({numerator})::DOUBLE / nullif({denominator}, 0)) / 100"


def _mean(expr: str) -> str:
    return rounded_ratio(f"sum({expr})", f"count({expr})")


def _title_case(expr: str, token_pattern: str) -> str:
    tokens = f"regexp_extract_all(lower(trim({expr}, ' ')), '{token_pattern}')"
    return (
        f"array_to_string(list_transform({tokens}, lambda w: upper(w[1]) || w[2:]), '')"
    )


def json_object_or_null(expr: str) -> str:
    return f"if(json_type(try_cast({expr} AS JSON)) = 'OBJECT', {expr}, NULL)"


def _quote_numbers(expr: str) -> str:
    tokens = (
        rf"""regexp_extract_all({expr}, '"(?:[^"\\]|\\.)*"|-?\d[-+.\deE]*|[^-"\d]+')"""
    )
    quote_fn = r"""lambda token: if(regexp_matches(token, '^[-\d]'), '"' || token || '"', token)"""
    return f"array_to_string(list_transform({tokens}, {quote_fn}), '')"


def latest_deliveries(source: str) -> str:
    return f"""
    SELECT * FROM {source}
    QUALIFY row_number() OVER (PARTITION BY book_id, row_no ORDER BY landed_at DESC) = 1"""


LANDED_RESPONSES = f"""
SELECT doc_id, fetched_at, doc IS NOT NULL AS landed,
       if(json_type(doc, '$.lokasi.desa') = 'VARCHAR', doc ->> '$.lokasi.desa', NULL) AS desa,
       if(json_type(doc, '$.data') = 'ARRAY', json_array_length(doc, '$.data'), NULL)::INTEGER
           AS data_entries
FROM (SELECT *, {json_object_or_null("body")} AS doc FROM forecast_docs)"""

NEW_SHEET_ROWS = """
SELECT book_id, sheet, row_no, kode_tamu, kode_undangan, created_at, nama, alamat, nominal, pihak,
       jenis_kelamin
FROM (
    SELECT book_id, row_no, 'Tamu' AS sheet,
           coalesce(COLUMNS(* EXCLUDE (book_id, row_no)), '') FROM guest_sheet
    UNION ALL BY NAME
    SELECT book_id, row_no, 'Undangan' AS sheet,
           coalesce(COLUMNS(* EXCLUDE (book_id, row_no)), '') FROM invitation_sheet
) LEFT JOIN sheet_cursors USING (book_id, sheet)
WHERE row_no > coalesce(last_row, 0)"""

DOCUMENT_READINGS = f"""
SELECT doc_id, fetched_at AS ingested_at,
       place ->> 'provinsi' AS provinsi, place ->> 'kotkab' AS kotkab,
       place ->> 'kecamatan' AS kecamatan, place ->> 'desa' AS desa, place ->> 'lon' AS lon,
       place ->> 'lat' AS lat, place ->> 'timezone' AS timezone,
       reading ->> 'datetime' AS datetime, reading ->> 'local_datetime' AS local_datetime,
       reading ->> 't' AS t, reading ->> 'weather_desc' AS weather_desc, reading ->> 'hu' AS hu,
       reading ->> 'ws' AS ws, reading ->> 'tp' AS tp
FROM (
    SELECT doc_id, fetched_at, json_extract(doc, '$.lokasi') AS place,
           unnest(json_extract(doc, '$.data[*].cuaca[*][*]')) AS reading
    FROM (SELECT *, {_quote_numbers(json_object_or_null("body"))} AS doc FROM forecast_docs)
)"""

BRONZE_WEATHER = f"""
SELECT * EXCLUDE (doc_id) REPLACE ({RUN_TIME} AS ingested_at) FROM ({DOCUMENT_READINGS})"""

HISTORY_AND_DOCUMENT_READINGS = f"""
SELECT * FROM forecast_rows
UNION ALL BY NAME SELECT * EXCLUDE (doc_id) FROM ({DOCUMENT_READINGS})"""


def _bronze_sheet(sheet: str, fields: str) -> str:
    return f"""
    SELECT {", ".join(f"record ->> '{field}' AS {field}" for field in fields.split())}
    FROM (
        SELECT {_quote_numbers(json_object_or_null("line"))} AS record FROM landed_lines
        WHERE sheet = '{sheet}' AND regexp_matches(line, '[^[:space:]]')
    )"""


BRONZE_GUESTS = _bronze_sheet(
    "Tamu", "kode_tamu kode_undangan created_at nama alamat nominal pihak"
)
BRONZE_INVITATIONS = _bronze_sheet(
    "Undangan", "kode_undangan nama alamat jenis_kelamin"
)


def typed_readings(bronze_sql: str) -> str:
    """Build SQL that adds the key and parses timestamps and measures, leaving locations raw."""
    return f"""
    SELECT * EXCLUDE (datetime, local_datetime),
           hex(md5(raw.local_datetime || raw.weather_desc)) AS cuaca_id,
           {parse_iso_time("raw.datetime")} AS datetime,
           {parse_iso_time("raw.local_datetime")} AS local_datetime,
           {parse_integer("t")} AS temperature, {parse_integer("hu")} AS humidity,
           {parse_double("ws")} AS wind_speed, {parse_double("tp")} AS precipitation
    FROM ({bronze_sql}) AS raw"""


def distinct_readings(bronze_sql: str) -> str:
    return f"""
    SELECT cuaca_id, datetime, local_datetime, temperature, weather_desc, humidity, wind_speed,
           precipitation
    FROM ({typed_readings(bronze_sql)}) GROUP BY ALL"""


def distinct_locations(bronze_sql: str) -> str:
    return f"""
    SELECT DISTINCT * FROM (
        SELECT hex(md5(raw.provinsi || raw.kotkab)) AS lokasi_id, {CLEAN_VILLAGE},
               trim(lon, ' ') AS longitude, trim(lat, ' ') AS latitude,
               trim(timezone, ' ') AS timezone
        FROM ({bronze_sql}) AS raw
    )"""


_SPACE_SPLIT_PATTERN = "[^ ]+| +"
_BOUNDARY_SPLIT_PATTERN = r"[\pL\pN_]+|[^\pL\pN_]+"


def clean_guests(source_sql: str, token_pattern: str = _SPACE_SPLIT_PATTERN) -> str:
    return f"""
    SELECT * REPLACE (
        trim(kode_tamu, ' ') AS kode_tamu, trim(kode_undangan, ' ') AS kode_undangan,
        {parse_sheet_time("created_at")} AS created_at, {_title_case("nama", token_pattern)} AS nama,
        {_title_case("alamat", token_pattern)} AS alamat, {parse_integer("nominal")} AS nominal,
        trim(pihak, ' ') AS pihak
    ) FROM ({source_sql})"""


def clean_invitations(
    source_sql: str, token_pattern: str = _SPACE_SPLIT_PATTERN
) -> str:
    return f"""
    SELECT * REPLACE (
        trim(kode_undangan, ' ') AS kode_undangan, {_title_case("nama", token_pattern)} AS nama,
        {_title_case("alamat", token_pattern)} AS alamat, trim(jenis_kelamin, ' ') AS jenis_kelamin
    ) FROM ({source_sql})"""


CLEAN_GUEST_ROWS = clean_guests("FROM guest_rows")
CLEAN_INVITATION_ROWS = clean_invitations("FROM invitation_rows")
LATEST_GUESTS = clean_guests(latest_deliveries("guest_rows"))
LATEST_INVITATIONS = clean_invitations(latest_deliveries("invitation_rows"))

_AUDIT_TIMESTAMPS = f"{RUN_TIME} AS created_at, {RUN_TIME} AS updated_at"
WEATHER_DIMENSION = distinct_readings("FROM forecast_rows")
LOCATION_DIMENSION = distinct_locations("FROM forecast_rows")
INVITATION_DIMENSION = f"""
SELECT * EXCLUDE (book_id, row_no, landed_at) FROM ({CLEAN_INVITATION_ROWS})"""
SILVER_WEATHER = f"SELECT *, {_AUDIT_TIMESTAMPS} FROM ({WEATHER_DIMENSION})"
SILVER_LOCATIONS = f"SELECT *, {_AUDIT_TIMESTAMPS} FROM ({LOCATION_DIMENSION})"
SILVER_INVITATIONS = f"SELECT *, {_AUDIT_TIMESTAMPS} FROM ({INVITATION_DIMENSION})"
SILVER_GUESTS = f"""
SELECT kode_undangan, kode_tamu, created_at, nama, alamat, nominal, pihak, {RUN_TIME} AS updated_at
FROM ({CLEAN_GUEST_ROWS})"""
GUEST_DIMENSION = f"SELECT * EXCLUDE (created_at, updated_at) FROM ({SILVER_GUESTS})"


def attendance(invitations_sql: str, guests_sql: str) -> str:
    """Build the attendance query using the row-level full outer join that the Spark job avoids."""
    return f"""
    WITH issued AS (SELECT kode_undangan AS issued, {RUN_TIME} AS built FROM ({invitations_sql})),
         shown AS (SELECT kode_undangan AS shown, kode_tamu, created_at FROM ({guests_sql}))
    SELECT ifnull(created_at, built)::DATE AS date_key,
           count(issued) AS total_kuota_undangan,
           count(kode_tamu) AS total_tamu_hadir,
           count(*) - count(shown) AS total_tamu_undangan_belum_hadir,
           count(*) - count(issued) AS total_tamu_non_undangan
    FROM issued FULL JOIN shown ON issued.issued = shown.shown
    GROUP BY ALL"""


def hourly_arrivals(guests_sql: str) -> str:
    return f"""
    SELECT created_at::DATE AS date_key, hour(created_at)::INTEGER AS jam,
           count(kode_tamu) AS tamu_datang
    FROM ({guests_sql}) WHERE created_at IS NOT NULL GROUP BY ALL"""


def gift_finance(guests_sql: str) -> str:
    return f"""
    SELECT created_at::DATE AS date_key,
           count(*) FILTER (pihak = 'Laki-laki') AS total_amplop_laki,
           sum(if(pihak = 'Laki-laki', nominal, 0))::BIGINT AS total_nominal_laki,
           count(*) FILTER (pihak = 'Perempuan') AS total_amplop_perempuan,
           sum(if(pihak = 'Perempuan', nominal, 0))::BIGINT AS total_nominal_perempuan,
           count(kode_tamu) AS total_semua_amplop, sum(nominal)::BIGINT AS total_semua_nominal,
           mean(nominal) AS rata_rata_nominal
    FROM ({guests_sql}) WHERE created_at IS NOT NULL GROUP BY ALL"""


def _summarize_days(readings_sql: str, keys: str) -> str:
    return f"""
    SELECT {keys}, count(*) AS slots,
           min(temperature) AS suhu_minimum, max(temperature) AS suhu_maksimum,
           {_mean("temperature")} AS rata_rata_suhu, {_mean("humidity")} AS rata_rata_kelembapan,
           first(weather_desc ORDER BY alike DESC, weather_desc NULLS LAST) AS kondisi_cuaca_dominan
    FROM (
        SELECT *, count(*) OVER (PARTITION BY {keys}, weather_desc) AS alike
        FROM (SELECT *, local_datetime::DATE AS date_key FROM ({readings_sql}))
    )
    WHERE date_key IS NOT NULL GROUP BY ALL"""


def _cross_join_ids(daily_sql: str, ids_sql: str, id_column: str) -> str:
    return f"""
    SELECT date_key, unnest((SELECT list(DISTINCT id) FROM ({ids_sql}) WHERE id IS NOT NULL)) AS {id_column},
           suhu_minimum, suhu_maksimum, rata_rata_suhu, rata_rata_kelembapan, kondisi_cuaca_dominan
    FROM ({daily_sql})"""


def daily_weather(bronze_sql: str) -> str:
    ids_sql = f"SELECT lokasi_id AS id FROM ({distinct_locations(bronze_sql)}) WHERE desa = 'tapanrejo'"
    return _cross_join_ids(
        _summarize_days(distinct_readings(bronze_sql), "date_key"), ids_sql, "lokasi_id"
    )


ATTENDANCE = attendance(CLEAN_INVITATION_ROWS, CLEAN_GUEST_ROWS)
HOURLY_ARRIVALS = hourly_arrivals(CLEAN_GUEST_ROWS)
GIFT_FINANCE = gift_finance(CLEAN_GUEST_ROWS)
DAILY_WEATHER = daily_weather("FROM forecast_rows")


def calendar(years_sql: str) -> str:
    return f"""
    SELECT d::DATE AS date_key, year(d)::INTEGER AS year, quarter(d)::INTEGER AS quarter,
           month(d)::INTEGER AS month, day(d)::INTEGER AS day_of_month,
           dayofweek(d)::INTEGER + 1 AS day_of_week, strftime(d, '%B') AS month_name,
           strftime(d, '%b') AS month_name_short, strftime(d, '%A') AS day_name,
           strftime(d, '%a') AS day_name_short,
           if(isodow(d) > 5, 'Weekend', 'Weekday') AS weekend_flag
    FROM (
        SELECT unnest(range(make_date(y, 1, 1), make_date(y + 1, 1, 1), INTERVAL 1 DAY)) AS d
        FROM ({years_sql}) AS years(y)
    )"""


CALENDAR = calendar("FROM range(2025, 2031)")

ANALYST_DAILY_WEATHER = _cross_join_ids(
    f"""
    SELECT date_key, min(temperature)::DOUBLE AS suhu_minimum,
           max(temperature)::DOUBLE AS suhu_maksimum, {_mean("temperature")} AS rata_rata_suhu,
           {_mean("humidity")} AS rata_rata_kelembapan, max(weather_desc) AS kondisi_cuaca_dominan
    FROM (
        SELECT local_datetime::DATE AS date_key, weather_desc, temperature, humidity
        FROM ({WEATHER_DIMENSION}) GROUP BY ALL
    ) GROUP BY ALL""",
    f"SELECT upper(md5(desa)) AS id FROM ({LOCATION_DIMENSION}) WHERE contains(desa, 'tapanrejo')",
    "id_lokasi",
)

ARRIVAL_DATES = f"""
SELECT d AS key_tanggal, year(d)::INTEGER AS tahun, month(d)::INTEGER AS bulan,
       monthname(d) AS nama_bulan, day(d)::INTEGER AS tanggal
FROM (SELECT DISTINCT created_at::DATE AS d FROM ({CLEAN_GUEST_ROWS})) WHERE d IS NOT NULL"""

ANALYST_GUESTS = f"""
SELECT kode_undangan, kode_tamu, created_at, nama AS name, alamat, nominal, pihak
FROM ({clean_guests("FROM guest_rows", _BOUNDARY_SPLIT_PATTERN)})"""

ANALYST_INVITATIONS = f"""
SELECT * EXCLUDE (book_id, row_no, landed_at)
FROM ({clean_invitations("FROM invitation_rows", _BOUNDARY_SPLIT_PATTERN)})"""


def slot_forecasts(bronze_sql: str) -> str:
    return f"""
    SELECT * FROM (
        SELECT {CLEAN_VILLAGE}, local_datetime, {VALUE_COLUMNS}, ingested_at, datetime
        FROM ({typed_readings(bronze_sql)})
    )
    WHERE provinsi <> '' AND kabupaten <> '' AND kecamatan <> '' AND desa <> ''
      AND local_datetime IS NOT NULL"""


def current_forecasts(bronze_sql: str) -> str:
    return f"""
    SELECT * EXCLUDE (datetime) FROM ({slot_forecasts(bronze_sql)})
    QUALIFY row_number() OVER (
        PARTITION BY {SLOT_KEY} ORDER BY ingested_at DESC, {VALUES_DESC_ORDER}
    ) = 1"""


def village_daily_weather(bronze_sql: str) -> str:
    return _summarize_days(current_forecasts(bronze_sql), f"{VILLAGE_KEY}, date_key")


SLOT_FORECASTS = slot_forecasts("FROM forecast_rows")
CURRENT_FORECASTS = current_forecasts("FROM forecast_rows")
FORECAST_PER_LOAD = f"""
SELECT * FROM ({SLOT_FORECASTS})
QUALIFY row_number() OVER (
    PARTITION BY {SLOT_KEY}, ingested_at ORDER BY {VALUES_DESC_ORDER}, datetime DESC NULLS LAST
) = 1"""
