"""Tests for guest identity resolution. All names and addresses are synthetic."""

import random
from collections import Counter
from functools import partial
from math import comb

import pytest

from pendopo.analytics import identity
from pendopo.analytics.queries import guest_identity_resolution
from pendopo.operators import joins, skew
from pendopo.operators.slips import with_deletion_variants
from pendopo.schemas import GUEST_SHEET, INVITATION_SHEET
from tests.support import (
    assert_same_rows,
    parse_datetime,
    executed_plan,
    make_df,
    group_by_key,
    write_tables,
)

NOTE = "Titipan dari keluarga " * 1000
HOME = "Dsn. Wetan RT 01/RW 02, Sukorejo"
ELSEWHERE = "Kota Lama"

# Row layout: ground-truth label, workbook, invitation code, name, address and optional gender.
SHEETS = {
    INVITATION_SHEET: [
        ("aminah", 1, "U1", "Hj. Siti Aminah", HOME),
        ("aminah", 2, "V1", "Siti Aminah", HOME),
        ("namesake", 2, "V2", "Siti Aminah", ELSEWHERE),
        ("darmi", 1, "U2", "Darmi", HOME),
        ("darmo", 1, "U3", "Darmo", HOME),
        ("joko", 1, "U4", "Bpk. Joko Susilo", HOME),
        ("rene", 1, "U5", "René Ma'ruf", ELSEWHERE),
        ("joko's wife", 1, "U6", "Ibu Joko Susilo", HOME, "Perempuan"),
        ("dian", 2, "V3", "Dian Lestari", HOME, "P"),
        ("dion", 3, "W1", "Dion Lestari", HOME, "Laki-laki"),
        ("karmi", 5, "X1", "Karmi", ELSEWHERE),
        ("karmo", 5, "X2", "Karmo", ELSEWHERE),
    ],
    GUEST_SHEET: [
        (
            "aminah",
            1,
            "U1",
            "ibu  SITI AMINAH (Mina) 🙏",
            "dusun wetan rt 1/rw 2 sukorejo",
        ),
        ("aminah", 3, "", "Siti Amniah", HOME),
        ("darmi", 1, "U2", "Darmi beserta " + "keluarga besar " * 300, HOME),
        ("stand-in", 1, "U3", "Wahyu Pratama", HOME),
        ("joko", 1, " U4", "Joko Susilo", "Sukorejo"),
        ("rene", 3, None, "Rene\xa0Maruf", "-"),
        ("rene", 4, None, "Rene Mrauf sekeluarga", ""),
        ("darmo", 4, None, "Darmo", ""),
        ("unplaced", 3, "", "Siti Aminah", None),
        ("namesake", 2, "V2", "Siti Aminah", None),
        ("aminah", 2, "V1", "Siti Aminah", None),
        ("joko's wife", 1, "U6", "Joko Susilo", HOME),
        ("aminah", 6, "", "Siti Aminah", HOME.replace("Sukorejo", "Sukorjo")),
        ("neighbour", 6, "", "Siti Aminah", HOME.replace("01", "03")),
        *[("karma", book_id, "", "Karma", ELSEWHERE) for book_id in (6, 7)],
        ("note", 6, "", NOTE + "Harjo", HOME),
        ("note", 7, "", NOTE + "Hrajo", HOME),
        ("other note", 7, "", NOTE + "Sastro", HOME),
        (None, 3, "", "Tanpa Nama", "-"),
        (None, 3, "U1", None, HOME),
    ],
}


def resolve_sheet_identities(
    spark, folder, sheets: dict[str, list[tuple]]
) -> list[tuple]:
    """Return (ground-truth label, resolved row) pairs. Each input row is ingested twice."""

    def build_bronze_rows(sheet: str) -> list[dict]:
        return [
            dict(
                zip(
                    ["book_id", "kode_undangan", "nama", "alamat", "jenis_kelamin"],
                    cells,
                )
            )
            | {"row_no": row_no, "landed_at": parse_datetime(day)}
            for row_no, (_, *cells) in enumerate(sheets[sheet])
            for day in ("2026-01-01", "2026-01-02")
        ]

    tables = {
        "invitation_rows": build_bronze_rows(INVITATION_SHEET),
        "guest_rows": build_bronze_rows(GUEST_SHEET),
    }
    rows = guest_identity_resolution(spark, write_tables(folder, **tables)).collect()
    return [(sheets[row.sheet][row.row_no][0], row) for row in rows]


@pytest.fixture(scope="module")
def resolved(spark, tmp_path_factory) -> dict[str | None, list]:
    return group_by_key(
        resolve_sheet_identities(spark, tmp_path_factory.mktemp("people"), SHEETS)
    )


def test_every_sheet_row_is_listed_once(resolved):
    assert sum(map(len, resolved.values())) == sum(map(len, SHEETS.values()))


def test_titles_typos_and_address_variants_resolve_to_same_person(resolved):
    split_labels = [
        label
        for label, rows in resolved.items()
        if len({row.person_id for row in rows}) > 1
    ]
    assert split_labels == []


def test_namesakes_relatives_and_proxy_guests_are_not_merged(resolved):
    labels_by_id = group_by_key(
        (rows[0].person_id, label) for label, rows in resolved.items()
    )
    assert [labels for labels in labels_by_id.values() if len(labels) > 1] == []


def test_rows_without_name_have_null_person_id(resolved):
    assert [row.person_id for row in resolved[None]] == [None, None]


def test_canonical_name_and_address_use_most_frequent_spelling(resolved):
    profiles = {
        (r.person_nama, r.person_alamat, r.person_rows) for r in resolved["aminah"]
    }
    assert profiles == {("siti aminah", "wetan rt 1 rw 2 sukorejo", 6)}


def generate_sheets(num_people: int) -> dict[str, list[tuple]]:
    """Generate sheets with shared names and addresses, titles, typos and missing values."""
    rng = random.Random(1)

    def random_word() -> str:
        return "".join(
            rng.choice("bdgjklmnprstw") + rng.choice("aeiou") for _ in range(3)
        )

    def add_typo(text: str, probability: float) -> str:
        index = rng.choice([n for n, letter in enumerate(text) if letter.islower()])
        typo = rng.choice(["", "x", 2 * text[index]])
        return (
            text[:index] + typo + text[index + 1 :]
            if rng.random() < probability
            else text
        )

    names = [f"{random_word()} {random_word()}" for _ in range(num_people)]
    addresses = [
        f"{random_word()} RT {n % 9}/RW {n % 4}, {random_word()}"
        for n in range(num_people // 3)
    ]
    sheets = {INVITATION_SHEET: [], GUEST_SHEET: []}
    for label in range(num_people):
        name = rng.choice(names)
        address = rng.choice(addresses)
        title, gender = rng.choice([("Bpk. ", "Laki-laki"), ("Ibu ", "Perempuan")])
        for book_id in rng.sample(range(20), 3):
            invitation = (
                f"U{label}",
                add_typo(name, 0.05),
                add_typo(address, 0.05),
                gender,
            )
            sheets[INVITATION_SHEET].append((label, book_id, *invitation))
            guest_name = rng.choice(["", title]) + add_typo(name, 0.15)
            guest_address = add_typo(address, 0.15) if rng.random() < 0.9 else ""
            sheets[GUEST_SHEET].append(
                (
                    label,
                    book_id,
                    rng.choice([f"U{label}", ""]),
                    guest_name,
                    guest_address,
                )
            )
    return sheets


def test_pairwise_precision_and_recall_meet_thresholds(spark, tmp_path):
    assignments = [
        (label, row.person_id)
        for label, row in resolve_sheet_identities(
            spark, tmp_path, generate_sheets(600)
        )
    ]
    true_positives, actual_pairs, predicted_pairs = (
        sum(comb(size, 2) for size in Counter(labels).values())
        for labels in (assignments, *zip(*assignments))
    )
    assert (
        true_positives / predicted_pairs >= 0.99
        and true_positives / actual_pairs >= 0.92
    )


def test_deletion_variant_keys_match_iff_variant_strings_match(spark):
    texts = ["a", "b", "ab", "ba", "aab", "abc", "acb", "bca", "😀b", "abcd"]
    df = make_df(spark, "id int, text string", enumerate(texts))
    actual = (
        with_deletion_variants(df, "text", ["id"]).select("remainder", "id").collect()
    )
    expected = [
        (t[:i] + t[i + 1 :], n) for n, t in enumerate(texts) for i in range(len(t) + 1)
    ]
    assert sorted(map(sorted, group_by_key(actual).values())) == sorted(
        group_by_key(expected).values()
    )


def test_deletion_variants_are_not_shuffled_for_unskewed_addresses(spark):
    rows = [(1, 7, "darmi"), (2, 7, "dramo"), (3, 7, "drami"), (4, 8, "darmi")]
    texts_df = make_df(spark, "rank int, setting bigint, text string", rows)
    matches_df = identity._match_typos(
        texts_df.selectExpr("*", "array('perempuan') AS genders"), tasks=2
    )
    assert set(matches_df.filter("rank != best").collect()) == {(3, 1), (3, 2)}
    _, before_shuffle = executed_plan(matches_df).split("Exchange")
    assert "Generate" not in before_shuffle


def test_hot_keys_and_saturated_join_filter_preserve_identities(
    spark, tmp_path, resolved, monkeypatch
):
    monkeypatch.setattr(
        identity, "split_crowded", partial(skew.split_crowded, min_rows=2)
    )
    monkeypatch.setattr(joins, "_SIEVE_WORDS", 1)
    actual = [row for _, row in resolve_sheet_identities(spark, tmp_path, SHEETS)]
    assert_same_rows(actual, [row for rows in resolved.values() for row in rows])
