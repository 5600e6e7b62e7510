"""Small input tables dominated by edge cases: malformed rows, ties and boundary values.

All data is synthetic, including the people and the corrupted documents.
"""

import json
from datetime import date, datetime, timedelta
from random import Random

from pendopo.schemas import (
    GUEST_FIELDS,
    INVITATION_FIELDS,
    LOCATION_FIELDS,
    READING_FIELDS,
)

# One date on each side of the holdout date. The second is the day before New York's DST gap, and
# its data extends into a Monday, the boundary for weekly partitions and blocks.
DAYS = [datetime(2026, 1, 30), datetime(2026, 3, 7)]

PLACES = [
    ("Jawa", "Kota A", "Satu", "Tapanrejo", "114.30", "-8.40", "Asia/Jakarta"),
    ("JAWA ", "kota a", "SATU", " tapanrejo", " 114.31", "-8.4", "Asia/Jakarta "),
    ("Jawa", "Kota A", "Dua", "Tapanrejo Baru", "114.38", "-8.40", "Asia/Makassar"),
    ("JawaKota", " A", "Dua", "Émas", "114.46", "-8.4e0", "Asia/Jayapura"),
    ("Jawa", "Kota B", "Tiga", "Jauh", "114.60", "-8.40", "waktu setempat"),
    ("Timur", "Ujung", "Barat", "Batas", "179.98", "0", None),
    ("Timur", "Ujung", "Timur", "Batas", "-179.98", "0.01", "Asia/Jakarta"),
    ("Timur", "Ujung", "Timur", "Hilang", "200", "", ""),
    ("Timur", None, "Timur", "Tapanrejo", None, None, None),
    ("Timur", "Ujung", " ", "", "1", "1", "Asia/Jakarta"),
]
WHOLE_NUMBERS = [
    "20",
    "21",
    "21",
    "27",
    "27.6",
    " 30\t",
    "+5",
    "-99",
    "-0.9",
    "0",
    "100",
    "61",
]
DECIMALS = [
    "0",
    "0",
    "0.10",
    "1.0E-4",
    "5",
    "9.99",
    "10",
    "12.5",
    " 3 ",
    "-1",
    ".5",
    "-0.0",
]
UNPARSABLE_NUMBERS = [
    None,
    "",
    "n/a",
    "85%",
    "3,4",
    "1e999",
    "NaN",
    "1d",
    "2147483648",
    "0x10",
]
CONDITIONS = [
    "Cerah",
    "Cerah",
    "Hujan",
    "Hujan",
    "hujan ",
    "Berawan",
    "Ébun",
    "",
    " ",
    None,
]
BAD_TIMES = [None, "", "-", "2026-02-30 10:00:00", "2026-01-30", "2026-01-30 24:00:00"]

NAMES = [
    "Siti Aminah",
    "siti  aminah ",
    "Siti Amniah",
    "Hj. Siti Amina",
    "BUDI O'NEIL-bin",
    "Budi O'Neil-bi",
    "Ébo Dé 🙏",
    "Ebo De 🙏",
    "ibu\xa0ani\tdua\nbaris",
    "(a_b) 3x",
    "Al",
    "Tanpa Nama",
    "Rombongan " + "beserta keluarga " * 40,
    "Rombongn " + "beserta keluarga " * 40,
    "",
    "  ",
    None,
]
ADDRESSES = [
    "Dsn. Satu RT 01/RW 02",
    " dsn.  satu rt 01/rw 02",
    "KOTA A",
    "Kota A",
    "-",
    "",
    None,
]
CODES = [f"U{number}" for number in range(25)] + [" U1 ", "u1", "", "", " ", "-", None]
AMOUNTS = [
    *[
        "50000",
        "50000",
        "75000",
        "100000",
        " 20000 ",
        "50000.0",
        "2147483647",
        "70000",
        "131072",
    ],
    *[
        "50.000",
        "Rp 50.000",
        "rp. 1.250.000,-",
        "Rp50.000,00",
        "50rb",
        "1,5rb",
        "1e5",
        "kado",
    ],
    *["0", "-5000", "9999999999", "1234567890123", "1.234.567.890.123", "", " ", None],
]
SIDES = ["Laki-laki", "Laki-laki", "Perempuan", "  Perempuan", "laki-laki", "", None]
BAD_ARRIVALS = [
    *[None, "", "1/2/2026 8:00:00", "31/02/2026 8:00:00", "30/01/2026 24:00:00"],
    *[
        "30/01/2026 10:00",
        "30/01/2026 10:00:00 ",
        "30/01/2026 10:00:00\n",
        "2026-01-30 10:00:00",
    ],
    *["30/01/2052 10:00:00", "30/01/2024 09:00:00"],
]
MALFORMED_JSON = [
    *[
        "",
        "  ",
        "<html>\n</html>",
        '{"lokasi":{"desa":"Cut',
        "[]",
        '[{"data":[]}]',
        "null",
        "7",
    ],
    *[
        '{"nama":"x"} and more',
        '{"nama":"x"}{"nama":"y"}',
        "{'nama':'x'}",
        '{"nama":"a\nb"}',
    ],
]
EDGE_CASE_DOCUMENTS = [
    "{}",
    '{"status":429,"ulang":true}',
    '{"lokasi":{"desa":7},"data":null}',
    '{"lokasi":"x","data":"[1]"}',
    '{"lokasi":{"desa":null},"data":{"cuaca":[]}}',
    '{"data":[]}',
    '{"data":[5]}',
    '{"data":[null,{},{"cuaca":null},{"cuaca":[]},{"cuaca":[[],null]}]}',
    '{"data":[{"cuaca":[[{"t":27,"tp":0.10,"ws":1E+2,"hu":true,"T":1}]]}]}',
    '\n{"lokasi":{},\r\n"data":[{"cuaca":[[null,{"weather_desc":"x\\":1.50,"}],[]]},null]} ',
]


def _random_reading(rng: Random) -> dict:
    slot_time = rng.choice(DAYS) + timedelta(hours=3 * rng.randrange(20))
    slot_time += timedelta(minutes=rng.choice([0] * 12 + [30, 120]))
    reading = {
        "datetime": f"{slot_time - timedelta(hours=7):%Y-%m-%dT%H:%M:%SZ}",
        "local_datetime": rng.choice(
            [f"{slot_time}"] * 5 + [f" {slot_time:%Y-%m-%dT%H:%M:%SZ}"]
        ),
        "t": rng.choice(
            WHOLE_NUMBERS * 4 + UNPARSABLE_NUMBERS + ["2147483647", "-2147483648"]
        ),
        "weather_desc": rng.choice(CONDITIONS),
        "hu": rng.choice(WHOLE_NUMBERS * 4 + UNPARSABLE_NUMBERS),
        "ws": rng.choice(DECIMALS * 4 + UNPARSABLE_NUMBERS),
        "tp": rng.choice(DECIMALS * 4 + UNPARSABLE_NUMBERS),
    }
    if rng.random() < 0.08:
        reading[rng.choice(["datetime", "local_datetime"])] = rng.choice(BAD_TIMES)
    return reading


def _random_load_time(rng: Random) -> datetime:
    load_time = rng.choice(DAYS) + timedelta(hours=12 * rng.randrange(-30, 4))
    return load_time + timedelta(microseconds=rng.choice([0, 0, 1]))


def _forecast_rows(rng: Random) -> list[dict]:
    rows = []
    for _ in range(700):
        row = dict(zip(LOCATION_FIELDS, rng.choice(PLACES))) | _random_reading(rng)
        rows += [
            row | {"ingested_at": _random_load_time(rng)}
            for _ in range(rng.randint(1, 4))
        ]
    return rows + rows[:20]


def _forecast_docs(rng: Random, forecast_rows: list[dict]) -> list[dict]:
    def build_body(location: dict, daily_readings: list[list[dict]]) -> str:
        document = {"lokasi": location, "data": [{"cuaca": daily_readings}]}
        return json.dumps(document, indent=rng.choice([None, None, 1]))

    bodies = [None, *MALFORMED_JSON, *EDGE_CASE_DOCUMENTS]
    for _ in range(40):
        daily_readings = [
            [_random_reading(rng) for _ in range(rng.randrange(6))] for _ in range(3)
        ]
        bodies.append(
            build_body(dict(zip(LOCATION_FIELDS, rng.choice(PLACES))), daily_readings)
        )
    responses = [(_random_load_time(rng), body) for body in bodies + bodies[-3:]]
    for row in forecast_rows[:40]:
        location = {name: row[name] for name in LOCATION_FIELDS}
        reading = {name: row[name] for name in READING_FIELDS}
        responses.append((row["ingested_at"], build_body(location, [[reading]])))
    return [
        {"doc_id": doc_id, "fetched_at": fetched_at, "body": body}
        for doc_id, (fetched_at, body) in enumerate(responses)
    ]


def _cells(rng: Random) -> dict:
    arrival = rng.choice(DAYS) + timedelta(
        hours=rng.choice([9, 26, 47]),
        seconds=300 * rng.randrange(20) + rng.choice([0, 0, 1]),
    )
    created_at = f"{arrival:%d/%m/%Y} {arrival.hour}:{arrival:%M:%S}"
    delay = timedelta(hours=rng.choice([0, 1, 1, 3, 30, 900]))
    return {
        "landed_at": arrival.replace(minute=0, second=0) + delay,
        "kode_tamu": rng.choice([f"T{rng.randrange(40)}"] * 5 + ["", " T1", None]),
        "kode_undangan": rng.choice(CODES),
        "created_at": created_at if rng.random() < 0.85 else rng.choice(BAD_ARRIVALS),
        "nama": rng.choice(NAMES),
        "alamat": rng.choice(ADDRESSES + [f"Gang {rng.randrange(14)}"] * 4),
        "nominal": rng.choice(AMOUNTS),
        "pihak": rng.choice(SIDES),
        "jenis_kelamin": rng.choice(SIDES),
    }


def _landed_rows(rng: Random, book_sizes: dict[int, int]) -> list[dict]:
    records_by_key = {}
    for book_id, size in book_sizes.items():
        for _ in range(size):
            row = _cells(rng) | {"book_id": book_id, "row_no": rng.randint(0, size)}
            replayed_row = row | {"landed_at": row["landed_at"] + timedelta(days=40)}
            for record in [row, replayed_row][: rng.choice([1, 1, 2])]:
                records_by_key[book_id, row["row_no"], record["landed_at"]] = record
    rows = list(records_by_key.values())
    return rows + rows[::15]


def _live_sheet(rng: Random, landed_rows: list[dict]) -> list[dict]:
    rows = {
        (row["book_id"], row["row_no"]): row
        for row in landed_rows
        if row["book_id"] in (1, 2)
    }
    for key in rng.sample(sorted(rows), 20):
        del rows[key]
    for key in rng.sample(sorted(rows), 20):
        rows[key] = {
            name: None if cell == "" else cell for name, cell in rows[key].items()
        }
    for book_id, row_no in [(1, 500), (1, 501), (2, 1), (7, 1)]:
        rows[book_id, row_no] = _cells(rng) | {"book_id": book_id, "row_no": row_no}
    return [*rows.values(), {"book_id": 7, "row_no": 2}]


def _landed_lines(rng: Random) -> list[dict]:
    lines = []
    for sheet, fields in [
        ("Tamu", GUEST_FIELDS),
        ("Undangan", INVITATION_FIELDS),
        ("tamu", ["nama"]),
    ]:
        records = [_cells(rng) for _ in range(50)]
        payloads = [
            json.dumps({name: record[name] for name in fields}) for record in records
        ]
        payloads += [*MALFORMED_JSON, *payloads[:3]]
        payloads += ["{}", '{"Nama":"x","no meja":{"a":[[1]]},"nominal":5.50}']
        lines += [(sheet, payload) for payload in payloads]
    return [
        {
            "line_id": line_id,
            "sheet": sheet,
            "landed_at": _random_load_time(rng),
            "line": payload,
        }
        for line_id, (sheet, payload) in enumerate(lines)
    ]


def generate_tables(seed: int = 1) -> dict[str, list]:
    rng = Random(seed)
    forecast_rows = _forecast_rows(rng)
    guest_rows = _landed_rows(rng, {1: 200, 2: 60, 3: 60, 4: 5, 5000: 30, -(2**62): 10})
    invitation_rows = _landed_rows(rng, {1: 150, 2: 30, 3: 20, 5: 5, 5000: 10})
    return {
        "forecast_rows": forecast_rows,
        "forecast_docs": _forecast_docs(rng, forecast_rows),
        "guest_rows": guest_rows,
        "invitation_rows": invitation_rows,
        "guest_sheet": _live_sheet(rng, guest_rows),
        "invitation_sheet": _live_sheet(rng, invitation_rows),
        "sheet_cursors": [
            (1, "Tamu", 150),
            (2, "Tamu", 999),
            (2, "Undangan", 10),
            (9, "tamu", 3),
        ],
        "landed_lines": _landed_lines(rng),
        "receptions": [
            (1, date(2026, 1, 30), *PLACES[1][:4]),
            (2, date(2026, 3, 8), *PLACES[2][:4]),
            (3, None, *PLACES[0][:4]),
            (4, date(2026, 1, 31), *PLACES[8][:4]),
            (5, date(2026, 3, 8), *PLACES[2][:4]),
            (6, date(2026, 3, 9), None, None, None, None),
            (5000, date(2026, 1, 31), "Jawa", "Kota A", "Satu", "Tapanrjo"),
        ],
    }
