"""Synthetic input tables with known patterns for the models to learn, plus some invalid values.

All data is fictional, including the people and places.
"""

from datetime import datetime, timedelta
from random import Random

# The days are split evenly around the holdout date.
DAYS = [datetime(2026, 1, 28) + timedelta(days=offset) for offset in range(8)]

# District -> (typical temperature, humidity, wind speed, rain probability).
CLIMATES = {
    "pantai": (31, 70, 20, 0.1),
    "gunung": (18, 85, 6, 0.5),
    "lembah": (27, 90, 3, 0.7),
    "padang": (33, 50, 10, 0.05),
}
VILLAGES = [
    ("Jawa", "Kota", district, f"Desa {n}") for district in CLIMATES for n in range(6)
]


def _corrupt_cells(rng: Random, cells: dict) -> dict:
    return {
        name: rng.choice([None, "", "n/a"]) if rng.random() < 0.02 else str(value)
        for name, value in cells.items()
    }


def _random_reading(rng: Random, village: tuple, slot: datetime) -> dict:
    temperature, humidity, wind_speed, rain_probability = CLIMATES[village[2]]
    humidity += rng.randint(-8, 8)
    rainfall = round(rng.uniform(0.5, 12), 1) if rng.random() < rain_probability else 0
    measures = {
        "t": temperature + rng.randint(-2, 2),
        "hu": humidity,
        "ws": wind_speed + rng.randint(0, 3),
        "tp": rainfall,
        "weather_desc": (
            "Hujan" if rainfall else "Berawan" if humidity > 70 else "Cerah"
        ),
    }
    location = dict(zip(["provinsi", "kotkab", "kecamatan", "desa"], village))
    return (
        location
        | _corrupt_cells(rng, measures)
        | {"ingested_at": slot, "local_datetime": str(slot)}
    )


def _generate_workbook(
    rng: Random, book_id: int, day: datetime
) -> tuple[list[dict], list[dict]]:
    """Generate invitation and guest rows for one workbook.

    Villagers attend more often than town residents, pilgrims give more, and arrivals peak at noon.
    """
    invitations, guests = [], []
    for row_no in range(1, rng.randint(60, 160)):
        from_town = rng.random() < 0.4
        is_pilgrim = rng.random() < 0.3
        person = {
            "kode_undangan": f"U{book_id}-{row_no}",
            "nama": f"{'H. ' if is_pilgrim else ''}Orang {rng.randrange(900)}",
            "alamat": (
                "Kota Besar" if from_town else f"Dsn. Nomor {rng.randrange(1500)}"
            ),
        }
        metadata = {"book_id": book_id, "row_no": row_no, "landed_at": day}
        invitations.append(
            metadata | _corrupt_cells(rng, person | {"jenis_kelamin": "Perempuan"})
        )
        if rng.random() < (0.3 if from_town else 0.85):
            visit = {
                "kode_tamu": f"T{row_no}",
                "created_at": f"{day:%d/%m/%Y} {rng.choice([11, 12, 12, 19])}:15:00",
                "nominal": (200_000 if is_pilgrim else 50_000)
                + 5_000 * rng.randint(-2, 2),
                "pihak": "Laki-laki",
            }
            guests.append(metadata | _corrupt_cells(rng, person | visit))
    return invitations + invitations[:3], guests + guests[:3]


def tables(seed: int = 1) -> dict[str, list]:
    rng = Random(seed)
    slots = [day + timedelta(hours=hour) for day in DAYS for hour in range(0, 24, 3)]
    day_by_book = dict(enumerate(DAYS * 3))
    workbooks = [
        _generate_workbook(rng, book_id, day) for book_id, day in day_by_book.items()
    ]
    receptions = [
        (book_id, day.date(), *VILLAGES[book_id])
        for book_id, day in day_by_book.items()
    ]
    return {
        "forecast_rows": [
            _random_reading(rng, village, slot)
            for village in VILLAGES
            for slot in slots
        ],
        "invitation_rows": [row for invitations, _ in workbooks for row in invitations],
        "guest_rows": [row for _, guests in workbooks for row in guests],
        "receptions": [*receptions, (98, DAYS[-1].date()), (99, None, *VILLAGES[0])],
    }
