"""Cross-reception guest analytics. People are keyed by name and address, ignoring case and spacing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from pendopo.analytics.attendance import INVITATION_KEY
from pendopo.functions.keys import row_key
from pendopo.functions.parsing import parse_sheet_time, parse_integer
from pendopo.functions.text import blank_as_null
from pendopo.layers.current import PERSON_KEY, latest_deliveries, with_person_key
from pendopo.operators.components import with_component, with_first_member
from pendopo.operators.joins import lookup_join
from pendopo.sources.scratch import materialize


def returning_guests(guest_rows: DataFrame) -> DataFrame:
    """Aggregate visits, arrival times and gifts for people who appear in at least two guest books."""
    arrival_time = parse_sheet_time("created_at")
    per_reception = (
        with_person_key(latest_deliveries(guest_rows))
        .groupBy(*PERSON_KEY, "book_id")
        .agg(
            count("*").alias("visits"),
            F.sum(parse_integer("nominal")).alias("total_nominal"),
            F.min(arrival_time).alias("first_arrival"),
            F.max(arrival_time).alias("last_arrival"),
        )
    )
    return (
        per_reception.groupBy(*PERSON_KEY)
        .agg(
            count("*").alias("receptions"),
            F.sum("visits").alias("visits"),
            F.sum("total_nominal").alias("total_nominal"),
            F.min("first_arrival").alias("first_arrival"),
            F.max("last_arrival").alias("last_arrival"),
        )
        .filter(col("receptions") >= 2)
    )


def guest_circles(invitation_rows: DataFrame, guest_rows: DataFrame) -> DataFrame:
    """Assign each person to a circle: a connected component of people linked by invitation codes.

    When a code has both invitees and guests, they all belong to one component, so linking each to
    a single invitee avoids generating every invitee-guest pair.
    """

    def extract_mentions(raw_rows: DataFrame, is_invited: bool) -> DataFrame:
        return with_person_key(latest_deliveries(raw_rows)).select(
            *PERSON_KEY,
            row_key(*PERSON_KEY).alias("node"),
            "book_id",
            blank_as_null("kode_undangan").alias("kode_undangan"),
            lit(is_invited).alias("invited"),
        )

    mentions = materialize(
        extract_mentions(invitation_rows, True).union(
            extract_mentions(guest_rows, False)
        )
    )
    mentions_with_code = mentions.dropna(subset=["kode_undangan"])
    is_invited = col("invited")
    used_codes = (
        mentions_with_code.groupBy(*INVITATION_KEY)
        .agg(
            F.min(when(is_invited, col("node"))).alias("src"),
            F.max(~is_invited).alias("shown"),
        )
        .filter(col("shown") & col("src").isNotNull())
    )
    links = lookup_join(mentions_with_code, used_codes, INVITATION_KEY, "inner").filter(
        col("src") != col("node")
    )
    persons = mentions.select(*PERSON_KEY, "node").distinct()
    members = with_component(persons, links.select("src", col("node").alias("dst")))
    return with_first_member(members, PERSON_KEY).select(
        *PERSON_KEY,
        *[col("first")[name].alias(f"circle_{name}") for name in PERSON_KEY],
        col("size").alias("circle_size"),
    )
