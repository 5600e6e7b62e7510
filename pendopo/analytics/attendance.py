"""Attendance reports over deduplicated invitations and guests.

Invitation codes are matched exactly and only within a workbook. Null and empty codes never match.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    lit,
    trim,
    try_divide,
    when,
)

from pendopo.functions.text import blank_as_null, comparable
from pendopo.layers.current import (
    PERSON_KEY,
    latest_deliveries,
    with_known_code,
    with_person_key,
)
from pendopo.layers.silver import clean_guests, clean_invitations
from pendopo.operators.fuzzy import nearest_candidate
from pendopo.operators.joins import lookup_join
from pendopo.operators.ranking import greatest_per_key
from pendopo.sources.scratch import materialize

INVITATION_KEY = ["book_id", "kode_undangan"]


def _latest_with_clean_code(raw_rows: DataFrame) -> DataFrame:
    return latest_deliveries(raw_rows).withColumn(
        "kode_undangan", blank_as_null("kode_undangan")
    )


def attendance_by_reception(
    invitation_rows: DataFrame, guest_rows: DataFrame
) -> DataFrame:
    """Summarize used and unused invitations, guests, walk-ins and turnout per workbook."""
    issued_codes = _latest_with_clean_code(invitation_rows).select(
        *INVITATION_KEY,
        isnotnull("kode_undangan").alias("issued"),
        lit(0).alias("guests")
    )
    guest_codes = _latest_with_clean_code(guest_rows).select(
        *INVITATION_KEY, lit(False), lit(1)
    )
    per_code = (
        issued_codes.union(guest_codes)
        .groupBy(*INVITATION_KEY)
        .agg(F.max("issued").alias("issued"), F.sum("guests").alias("party"))
    )
    is_issued = col("issued")
    party_size = col("party")
    return (
        per_code.groupBy("book_id")
        .agg(
            count_if(is_issued).alias("invited"),
            count_if(is_issued & (party_size > 0)).alias("attended"),
            count_if(is_issued & (party_size == 0)).alias("absent"),
            F.sum(party_size).alias("guests"),
            F.sum(when(is_issued, 0).otherwise(party_size)).alias("walk_ins"),
        )
        .withColumn("turnout", try_divide("attended", "invited"))
    )


def current_invitations(invitation_rows: DataFrame) -> DataFrame:
    """Clean and deduplicate invitations by workbook and code, keeping the highest `row_no`."""
    with_code = _latest_with_clean_code(invitation_rows).dropna(
        subset=["kode_undangan"]
    )
    return clean_invitations(greatest_per_key(with_code, INVITATION_KEY, ["row_no"]))


def with_attendance_status(invitations: DataFrame, guest_rows: DataFrame) -> DataFrame:
    """Add attendance status, guest count, first arrival time and gift total to each invitation."""
    guest_stats = (
        clean_guests(latest_deliveries(guest_rows))
        .groupBy(*INVITATION_KEY)
        .agg(
            count("*").alias("guests"),
            F.min("created_at").alias("first_arrival"),
            F.sum("nominal").alias("total_nominal"),
        )
    )
    status = when(col("guests") > 0, "arrived").otherwise("absent")
    joined = invitations.join(guest_stats, INVITATION_KEY, "left").fillna({"guests": 0})
    return joined.select(
        *invitations.columns,
        status.alias("status"),
        "guests",
        "first_arrival",
        "total_nominal"
    )


def invitation_status(invitation_rows: DataFrame, guest_rows: DataFrame) -> DataFrame:
    """Label each invitation as `arrived` or `absent`, for follow-up and thank-you notes."""
    invitations = current_invitations(invitation_rows).select(
        *INVITATION_KEY, *PERSON_KEY
    )
    return with_attendance_status(invitations, guest_rows)


def match_walk_ins(
    invitation_rows: DataFrame, guest_rows: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Fuzzy-match guests without a valid code by name to invitations at the same address.

    The closest name is selected, with ties broken by lowest `row_no`. Unmatched walk-ins are
    returned with null match columns.
    """
    columns = [*INVITATION_KEY, "row_no", *PERSON_KEY]
    invitations = latest_deliveries(invitation_rows).select(*columns)
    invitations = materialize(
        invitations.withColumn("kode_undangan", trim("kode_undangan"))
    )
    guests = with_known_code(latest_deliveries(guest_rows), invitations)
    walk_ins = materialize(
        guests.filter(~col("code_is_known")).select(
            "book_id", "row_no", *[comparable(name).alias(name) for name in PERSON_KEY]
        )
    )
    join_keys = ["book_id", "alamat"]
    addresses = walk_ins.select(*join_keys).distinct()
    candidates = materialize(
        lookup_join(with_person_key(invitations), addresses, join_keys, "left_semi")
    )
    matched = nearest_candidate(
        walk_ins,
        candidates,
        join_keys,
        "nama",
        ["row_no", "kode_undangan"],
        max_distance,
    )
    return matched.select(
        "book_id",
        "row_no",
        col("match.row_no").alias("invitation_row_no"),
        "match.kode_undangan",
        "match.distance",
    )
