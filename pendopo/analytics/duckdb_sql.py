"""DuckDB reference queries for testing the reports, using brute force where it is clearer."""

from pendopo.layers import duckdb_sql as layers
from pendopo.layers.duckdb_sql import (
    CURRENT_FORECASTS,
    LATEST_GUESTS,
    LATEST_INVITATIONS,
    SLOT_KEY,
    VILLAGE_KEY,
)

_ARRIVALS = f"""
SELECT book_id, row_no, created_at FROM ({LATEST_GUESTS}) WHERE created_at IS NOT NULL"""
_VENUES = f"SELECT book_id, held_on, {layers.CLEAN_VILLAGE} FROM receptions"


def _normalized_rows(table: str) -> str:
    return f"""
    SELECT * REPLACE (
        {layers.normalize_text("nama")} AS nama, {layers.normalize_text("alamat")} AS alamat,
        trim(kode_undangan, ' ') AS kode_undangan
    ) FROM ({layers.latest_deliveries(table)})"""


ATTENDANCE_BY_RECEPTION = f"""
WITH i AS (SELECT DISTINCT book_id, nullif(kode_undangan, '') AS code FROM ({LATEST_INVITATIONS})),
     g AS (SELECT book_id, kode_undangan AS code FROM ({LATEST_GUESTS})),
     used AS (FROM i SEMI JOIN g USING (book_id, code)),
     uninvited AS (FROM g ANTI JOIN i USING (book_id, code))
SELECT book_id, invited, attended, invited - attended AS absent, guests, walk_ins,
       attended / nullif(invited, 0) AS turnout
FROM (
    SELECT book AS book_id,
           (SELECT count(code) FROM i WHERE i.book_id = book) AS invited,
           (SELECT count(*) FROM used WHERE used.book_id = book) AS attended,
           (SELECT count(*) FROM g WHERE g.book_id = book) AS guests,
           (SELECT count(*) FROM uninvited WHERE uninvited.book_id = book) AS walk_ins
    FROM (SELECT book_id AS book FROM i UNION SELECT book_id FROM g)
)"""

INVITATION_STATUS = f"""
SELECT book_id, kode_undangan, i.nama, i.alamat,
       if(count(g.row_no) > 0, 'arrived', 'absent') AS status, count(g.row_no) AS guests,
       min(created_at) AS first_arrival, sum(nominal)::BIGINT AS total_nominal
FROM (
    FROM ({LATEST_INVITATIONS}) WHERE kode_undangan <> ''
    QUALIFY row_no = max(row_no) OVER (PARTITION BY book_id, kode_undangan)
) AS i LEFT JOIN ({LATEST_GUESTS}) AS g USING (book_id, kode_undangan)
GROUP BY ALL"""


def _edit_distance(left: str, right: str) -> str:
    """Return a SQL expression for the Levenshtein distance in code points.

    DuckDB's `levenshtein` counts bytes, so each code point is first mapped to an ASCII character.
    """
    alphabet = f"array_to_string(list_sort(list_distinct(string_split({left} || {right}, ''))), '')"
    ascii_chars = (
        "array_to_string(list_transform(range(1, 128), lambda n: chr(n::INTEGER)), '')"
    )
    left, right = (
        f"translate({expr}, {alphabet}, {ascii_chars})" for expr in (left, right)
    )
    return f"levenshtein({left}, {right})::INTEGER"


WALK_IN_MATCHES = f"""
WITH i AS ({_normalized_rows("invitation_rows")}),
walk_ins AS (
    FROM ({_normalized_rows("guest_rows")})
    ANTI JOIN (FROM i WHERE kode_undangan <> '') USING (book_id, kode_undangan)
), pairs AS MATERIALIZED (
    SELECT book_id, w.row_no, i.row_no AS invitation_row_no, i.kode_undangan,
           {_edit_distance("w.nama", "i.nama")} AS distance
    FROM walk_ins AS w JOIN i USING (book_id, alamat)
    WHERE abs(length(w.nama) - length(i.nama)) <= 2
), candidates AS (FROM pairs WHERE distance <= 2)
SELECT * FROM (SELECT book_id, row_no FROM walk_ins) LEFT JOIN candidates USING (book_id, row_no)
QUALIFY row_number() OVER (PARTITION BY book_id, row_no ORDER BY distance, invitation_row_no) = 1"""

ARRIVAL_CURVE = f"""
SELECT book_id, created_at::DATE AS date_key, jam::INTEGER AS jam,
       count(*) FILTER (hour(created_at) = jam) AS arrivals,
       count(*) FILTER (hour(created_at) <= jam) AS running_arrivals,
       count(*) FILTER (hour(created_at) <= jam) / count(*) AS running_share
FROM (SELECT *, unnest(range(24)) AS jam FROM ({_ARRIVALS})) GROUP BY 1, 2, 3"""

PEAK_ARRIVAL_WINDOWS = f"""
SELECT * FROM (
    SELECT book_id, created_at AS window_start,
           count(*) OVER (
               PARTITION BY book_id ORDER BY created_at
               RANGE BETWEEN CURRENT ROW AND INTERVAL 899 SECONDS FOLLOWING
           ) AS peak_arrivals,
           count(*) OVER (PARTITION BY book_id) AS total_arrivals
    FROM ({_ARRIVALS})
)
QUALIFY row_number() OVER (PARTITION BY book_id ORDER BY peak_arrivals DESC, window_start) = 1"""

_PARSED_RUPIAH_AMOUNTS = rf"""
WITH stripped AS (
    SELECT *, regexp_replace(
        regexp_replace(replace(lower(nominal), ' ', ''), '^rp\.?', ''), '(,-|[.,]\d\d?)$', ''
    ) AS bare, regexp_replace(bare, '\D', '', 'g') AS digits
    FROM ({layers.latest_deliveries("guest_rows")})
)
SELECT book_id, row_no, nominal AS raw_nominal, {layers.parse_integer("nominal")} AS silver_amount,
       CASE WHEN regexp_full_match(bare, '(\d+|\d\d?\d?([.,]\d\d\d)+)(rb)?') AND len(digits) <= 12
            THEN digits::BIGINT * if(bare LIKE '%rb', 1000, 1) END AS repaired_amount
FROM stripped"""

REPAIRED_GIFT_AMOUNTS = f"""
SELECT * FROM ({_PARSED_RUPIAH_AMOUNTS}) WHERE silver_amount IS DISTINCT FROM repaired_amount"""

CORRECTED_GIFT_TOTALS = rf"""
WITH delivered AS (
    SELECT created_at::DATE AS date_key, nominal, coalesce(repaired_amount, nominal) AS repaired,
           row_no = max(row_no) OVER (PARTITION BY book_id, kode_tamu)
               OR regexp_matches(kode_tamu, '\w') IS NOT TRUE AS stands
    FROM ({LATEST_GUESTS}) JOIN ({_PARSED_RUPIAH_AMOUNTS}) USING (book_id, row_no)
)
SELECT date_key, ifnull(total_semua_nominal, 0) AS published,
       ifnull(sum(nominal), 0)::BIGINT AS without_replays,
       ifnull(sum(nominal) FILTER (stands), 0)::BIGINT AS with_corrections,
       ifnull(sum(repaired) FILTER (stands), 0)::BIGINT AS with_notation
FROM ({layers.GIFT_FINANCE}) LEFT JOIN delivered USING (date_key) GROUP BY 1, 2"""

GIFT_CALENDAR_ROLLUP = f"""
SELECT CASE WHEN month IS NOT NULL THEN 'month' WHEN quarter IS NOT NULL THEN 'quarter'
            WHEN year IS NOT NULL THEN 'year' WHEN weekend_flag IS NOT NULL THEN 'weekend'
            ELSE 'all' END AS level,
       year, quarter, month, weekend_flag, count(*) AS days,
       sum(total_semua_amplop)::BIGINT AS total_amplop,
       sum(total_semua_nominal)::BIGINT AS total_nominal,
       sum(total_nominal_laki)::BIGINT AS nominal_laki,
       sum(total_nominal_perempuan)::BIGINT AS nominal_perempuan
FROM ({layers.GIFT_FINANCE}) JOIN ({layers.CALENDAR}) USING (date_key)
GROUP BY GROUPING SETS (ROLLUP (year, quarter, month), (weekend_flag))"""

GIFT_DISTRIBUTION = f"""
SELECT * EXCLUDE (amounts),
       len(list_filter(amounts, lambda x: x > q3::BIGINT * 4 - q1::BIGINT * 3)) AS outliers
FROM (
    SELECT *, amounts[ceil(gifts / 4)::INT] AS q1, amounts[ceil(gifts / 2)::INT] AS median,
           amounts[ceil(3 * gifts / 4)::INT] AS q3, amounts[-1] AS largest
    FROM (
        SELECT book_id, if(pihak IN ('Laki-laki', 'Perempuan'), pihak, 'other') AS side,
               count(*) AS gifts, list(nominal ORDER BY nominal) AS amounts
        FROM ({LATEST_GUESTS}) WHERE nominal > 0 GROUP BY ALL
    )
)"""

TOP_GIFT_ADDRESSES = f"""
SELECT book_id,
       (row_number() OVER (book ORDER BY total_nominal DESC, alamat))::INTEGER AS place,
       alamat, gifts, total_nominal, total_nominal / sum(total_nominal) OVER book AS share
FROM (
    SELECT book_id, alamat, count(*) AS gifts, sum(nominal)::BIGINT AS total_nominal
    FROM ({LATEST_GUESTS}) WHERE nominal > 0 AND alamat <> '' GROUP BY ALL
)
WINDOW book AS (PARTITION BY book_id) QUALIFY place <= 10"""

RETURNING_GUESTS = f"""
SELECT nama, alamat, count(DISTINCT book_id) AS receptions, count(*) AS visits,
       sum({layers.parse_integer("nominal")})::BIGINT AS total_nominal,
       min({layers.parse_sheet_time("created_at")}) AS first_arrival,
       max({layers.parse_sheet_time("created_at")}) AS last_arrival
FROM ({_normalized_rows("guest_rows")}) WHERE nama IS NOT NULL AND alamat IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT book_id) >= 2"""

# Requires the preceding CTEs `nodes` (id) and `links` (a, b, in both directions). Defines `groups`,
# which maps each id to its minimum reachable id by running label propagation until convergence.
_CONNECTED_COMPONENTS_CTE = """
groups(id, least_id) USING KEY (id) AS (
    SELECT id, id FROM nodes
    UNION ALL
    SELECT links.b, min(fallen.least_id)
    FROM groups AS fallen JOIN links ON links.a = fallen.id
    JOIN recurring.groups AS known ON known.id = links.b
    WHERE fallen.least_id < known.least_id GROUP BY links.b
)"""

GUEST_CIRCLES = f"""
WITH RECURSIVE mentions AS MATERIALIZED (
    SELECT *, dense_rank() OVER (ORDER BY nama, alamat) AS id
    FROM (
        SELECT *, true AS invited FROM ({_normalized_rows("invitation_rows")})
        UNION ALL BY NAME SELECT *, false AS invited FROM ({_normalized_rows("guest_rows")})
    ) WHERE nama IS NOT NULL AND alamat IS NOT NULL
), nodes AS MATERIALIZED (SELECT DISTINCT id, nama, alamat FROM mentions),
links AS MATERIALIZED (
    SELECT DISTINCT one.id AS a, other.id AS b
    FROM mentions AS one JOIN mentions AS other USING (book_id, kode_undangan)
    WHERE kode_undangan <> '' AND one.invited <> other.invited
), {_CONNECTED_COMPONENTS_CTE}
SELECT nodes.nama, nodes.alamat, head.nama AS circle_nama, head.alamat AS circle_alamat,
       count(*) OVER (PARTITION BY least_id) AS circle_size
FROM nodes JOIN groups USING (id) JOIN nodes AS head ON head.id = least_id"""

DAILY_DASHBOARD = f"""
SELECT date_key, weekend_flag, ifnull(a.total_tamu_hadir, 0) AS total_tamu_hadir,
       ifnull(a.total_tamu_non_undangan, 0) AS total_tamu_non_undangan,
       ifnull(f.total_semua_nominal, 0) AS total_semua_nominal,
       (sum(ifnull(f.total_semua_nominal, 0)) OVER (ORDER BY date_key))::BIGINT AS running_nominal,
       peak_hour, rata_rata_suhu, kondisi_cuaca_dominan
FROM ({layers.CALENDAR})
LEFT JOIN ({layers.ATTENDANCE}) AS a USING (date_key)
LEFT JOIN ({layers.GIFT_FINANCE}) AS f USING (date_key)
LEFT JOIN (
    SELECT date_key, first(jam ORDER BY tamu_datang DESC, jam) AS peak_hour
    FROM ({layers.HOURLY_ARRIVALS}) GROUP BY ALL
) USING (date_key)
LEFT JOIN (SELECT DISTINCT * EXCLUDE (lokasi_id) FROM ({layers.DAILY_WEATHER})) USING (date_key)"""

ACTIVITY_CALENDAR = layers.calendar(f"""
    SELECT year(created_at) FROM ({layers.CLEAN_GUEST_ROWS})
    UNION SELECT year(local_datetime) FROM ({layers.WEATHER_DIMENSION})
    UNION SELECT year(held_on) FROM receptions""")

VILLAGE_DAILY_WEATHER = layers.village_daily_weather("FROM forecast_rows")

CONDITION_RANKING = f"""
SELECT *, (row_number() OVER (area ORDER BY slots DESC, weather_desc NULLS LAST))::INT AS place,
       slots / sum(slots) OVER area AS share
FROM (
    SELECT provinsi, kabupaten, local_datetime::DATE AS date_key, weather_desc, count(*) AS slots
    FROM ({CURRENT_FORECASTS}) GROUP BY ALL
)
WINDOW area AS (PARTITION BY provinsi, kabupaten, date_key)"""

REGIONAL_WEATHER_ROLLUP = f"""
SELECT CASE WHEN kecamatan IS NOT NULL THEN 'district' WHEN kabupaten IS NOT NULL THEN 'regency'
            WHEN provinsi IS NOT NULL THEN 'province' ELSE 'all' END AS level,
       provinsi, kabupaten, kecamatan, date_key, count(DISTINCT village) AS villages,
       count(*) AS slots, count(*) FILTER (precipitation > 0) AS rainy_slots,
       min(temperature) AS min_temperature, max(temperature) AS max_temperature,
       avg(temperature) AS mean_temperature
FROM (SELECT *, [{VILLAGE_KEY}] AS village, local_datetime::DATE AS date_key FROM ({CURRENT_FORECASTS}))
GROUP BY date_key, ROLLUP (provinsi, kabupaten, kecamatan)"""


def sessionize(events_sql: str, keys: str, time_col: str, max_gap: str) -> str:
    """Return SQL that adds a session ID, `run`, incremented after each gap exceeding `max_gap`."""
    return f"""
    SELECT *, count(*) FILTER (pause > INTERVAL {max_gap}) OVER (PARTITION BY {keys} ORDER BY {time_col})
        AS run
    FROM (
        SELECT *, {time_col} - lag({time_col}) OVER (PARTITION BY {keys} ORDER BY {time_col}) AS pause
        FROM ({events_sql})
    )"""


_RAINY_SLOTS = f"FROM ({CURRENT_FORECASTS}) WHERE precipitation > 0"
RAIN_SPELLS = f"""
SELECT {VILLAGE_KEY}, min(local_datetime) AS first_slot, max(local_datetime) AS last_slot,
       count(*) AS slots, sum(precipitation) AS total_precipitation,
       max(precipitation) AS peak_precipitation
FROM ({sessionize(_RAINY_SLOTS, VILLAGE_KEY, "local_datetime", "3 HOURS")})
GROUP BY {VILLAGE_KEY}, run"""

RAIN_AREAS = f"""
WITH RECURSIVE positions AS (
    SELECT {VILLAGE_KEY}, radians(min(x) FILTER (abs(x) <= 180)) AS east,
           radians(min(y) FILTER (abs(y) <= 90)) AS north
    FROM (
        SELECT {layers.CLEAN_VILLAGE},
               {layers.parse_double("lon")} AS x, {layers.parse_double("lat")} AS y
        FROM forecast_rows
    ) GROUP BY ALL
), nodes AS MATERIALIZED (
    SELECT *, row_number() OVER () AS id
    FROM (
        SELECT DISTINCT local_datetime::DATE AS date_key, {VILLAGE_KEY}
        FROM ({CURRENT_FORECASTS}) WHERE precipitation >= 5
    ) JOIN positions USING ({VILLAGE_KEY})
), links AS MATERIALIZED (
    SELECT p.id AS a, q.id AS b FROM nodes AS p JOIN nodes AS q USING (date_key)
    WHERE sin((p.north - q.north) / 2) ** 2
        + cos(p.north) * cos(q.north) * sin((p.east - q.east) / 2) ** 2 <= sin(10 / 6371 / 2) ** 2
), {_CONNECTED_COMPONENTS_CTE}
SELECT date_key, {VILLAGE_KEY}, min(concat_ws('|', {VILLAGE_KEY})) OVER area AS area_name,
       count(*) OVER area AS area_size
FROM nodes JOIN groups USING (id) WINDOW area AS (PARTITION BY least_id)"""

_INTERPOLATED_TEMPERATURE = layers.rounded_ratio(
    "t0 * epoch(until - local_hour) + t1 * epoch(local_hour - since)",
    "epoch(until - since)",
)
HOURLY_FORECAST_GRID = f"""
WITH known AS (
    SELECT {VILLAGE_KEY}, weather_desc, local_datetime AS since, temperature AS t0,
           lead(local_datetime) OVER village AS until, lead(temperature) OVER village AS t1
    FROM ({CURRENT_FORECASTS}) WHERE temperature IS NOT NULL
    WINDOW village AS (PARTITION BY {VILLAGE_KEY} ORDER BY local_datetime)
)
SELECT {VILLAGE_KEY}, local_hour, if(local_hour = since, t0, {_INTERPOLATED_TEMPERATURE}) AS temperature,
       weather_desc, local_hour <> since AS interpolated
FROM (SELECT *, date_trunc('hour', since) + to_hours(unnest(range(7))) AS local_hour FROM known)
WHERE local_hour = since
   OR (local_hour > since AND local_hour < until AND until <= since + INTERVAL 6 HOURS)"""

FORECAST_DRIFT = f"""
SELECT provinsi,
       ((epoch_us(early.datetime) - epoch_us(early.ingested_at)) // 43200000000 * 12)::INTEGER
           AS lead_hours,
       count(*) AS forecasts,
       avg(early.temperature::BIGINT - final.temperature) AS temperature_bias,
       avg(abs(early.temperature::BIGINT - final.temperature)) AS temperature_mae,
       count(*) FILTER (early.weather_desc IS DISTINCT FROM final.weather_desc) AS condition_changes
FROM ({layers.FORECAST_PER_LOAD}) AS early JOIN ({CURRENT_FORECASTS}) AS final USING ({SLOT_KEY})
WHERE early.ingested_at < final.ingested_at AND early.datetime >= early.ingested_at
GROUP BY ALL"""

_FULL_NAME = f"array_to_string(list_transform([{VILLAGE_KEY}], lambda part: ifnull(part, '')), '|')"
VENUE_MATCHES = f"""
WITH typed AS (SELECT book_id, {_FULL_NAME} AS venue FROM ({_VENUES})),
known AS (SELECT DISTINCT {VILLAGE_KEY}, {_FULL_NAME} AS village FROM (
    SELECT {layers.CLEAN_VILLAGE} FROM forecast_rows GROUP BY ALL
) WHERE provinsi <> '' AND kabupaten <> '' AND kecamatan <> '' AND desa <> ''),
pairs AS MATERIALIZED (
    SELECT book_id, {_edit_distance("venue", "village")} AS distance, {VILLAGE_KEY}
    FROM typed JOIN known ON abs(length(venue) - length(village)) <= 2
)
SELECT book_id,
       CASE WHEN distance = 0 THEN 'exact' WHEN distance > 0 THEN 'corrected' ELSE 'unknown' END
           AS status,
       distance, {VILLAGE_KEY}
FROM typed LEFT JOIN (FROM pairs WHERE distance <= 2) USING (book_id)
QUALIFY row_number() OVER (PARTITION BY book_id ORDER BY distance, {VILLAGE_KEY}) = 1"""

ARRIVAL_WEATHER = f"""
SELECT book_id, row_no, created_at, local_datetime, temperature, precipitation, weather_desc
FROM ({_ARRIVALS}) LEFT JOIN ({_VENUES}) AS v USING (book_id)
LEFT JOIN ({CURRENT_FORECASTS}) AS f
    ON v.provinsi = f.provinsi AND v.kabupaten = f.kabupaten AND v.kecamatan = f.kecamatan
   AND v.desa = f.desa
   AND local_datetime <= created_at AND created_at < local_datetime + INTERVAL 3 HOURS
QUALIFY row_number() OVER (PARTITION BY book_id, row_no ORDER BY local_datetime DESC) = 1"""

EVE_FORECASTS = f"""
WITH known AS (
    SELECT * EXCLUDE (held_on) FROM ({_VENUES}) JOIN ({layers.SLOT_FORECASTS}) USING ({VILLAGE_KEY})
    WHERE local_datetime::DATE = held_on AND ingested_at < held_on - INTERVAL 1 DAY
    QUALIFY row_number() OVER (
        PARTITION BY book_id, local_datetime
        ORDER BY ingested_at DESC, {layers.VALUES_DESC_ORDER}
    ) = 1
)
SELECT book_id, held_on, count(local_datetime) AS slots,
       count(*) FILTER (precipitation > 0) AS rainy_slots, min(temperature) AS min_temperature,
       max(temperature) AS max_temperature, max(ingested_at) AS known_at
FROM receptions LEFT JOIN known USING (book_id) WHERE held_on IS NOT NULL GROUP BY ALL"""

TURNOUT_BY_WEATHER = f"""
SELECT kondisi_cuaca_dominan AS weather,
       if(isodow(held_on) > 5, 'Weekend', 'Weekday') AS weekend_flag, count(*) AS receptions,
       sum(a.invited)::BIGINT AS invited, sum(a.attended)::BIGINT AS attended,
       sum(a.walk_ins)::BIGINT AS walk_ins, sum(a.attended) / sum(a.invited) AS turnout
FROM ({_VENUES}) JOIN ({ATTENDANCE_BY_RECEPTION}) AS a USING (book_id)
LEFT JOIN (SELECT *, date_key AS held_on FROM ({VILLAGE_DAILY_WEATHER})) USING ({VILLAGE_KEY}, held_on)
WHERE held_on IS NOT NULL AND a.invited > 0 AND a.guests > 0 GROUP BY ALL"""
