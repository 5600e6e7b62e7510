"""Entity resolution for people across all invitation lists and guest books.

Names and addresses are normalized, and gender is inferred from the title or the invitation list.
Spellings are then linked by these match rules:

* the same name and invitation code on the invitation list and in the guest book, at any address;
* a name within one typo of a more frequent name at the same address;
* an address within one typo of a more frequent address, with the same name and the same numbers;
* a name without an address that matches, exactly or within one typo, names at only one address.

The first rule is deterministic; the others only produce candidate links. Candidate links must not
transitively merge a man and a woman, or two people invited separately to the same reception, as
those are relatives.

A shared code alone is not a match, so substitutes and companions keep their own identities. Neither
is a shared name alone, so people with the same name at different addresses remain distinct.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    struct,
    translate,
    trim,
    when,
    xxhash64,
)

from pendopo.analytics.attendance import INVITATION_KEY
from pendopo.functions.keys import row_key
from pendopo.functions.text import blank_as_null
from pendopo.layers.current import PERSON_KEY, latest_deliveries
from pendopo.operators.components import connected_components, with_component
from pendopo.operators.joins import lookup_join, bitmap_semi_join
from pendopo.operators.projection import with_costly_columns
from pendopo.operators.skew import split_crowded
from pendopo.operators.slips import with_deletion_variants
from pendopo.schemas import GUEST_SHEET, INVITATION_SHEET
from pendopo.sources.scratch import materialize

# Honorifics and academic titles that may precede a name: male, female and gender-neutral.
MALE_TITLES = "bapak bpk bp pak h haji drs".split()
FEMALE_TITLES = "ibu bu sdri hj hajjah dra".split()
TITLES = [*MALE_TITLES, *FEMALE_TITLES, "sdr", "dr", "ir", "prof"]
# Placeholders entered instead of a name for anonymous gifts.
PLACEHOLDER_NAMES = ["tanpa nama", "hamba allah", "anonim", "nn"]
# Words that start a companion suffix after a name: "together with", "and family".
COMPANION_WORDS = ["beserta", "sekeluarga"]
# Address stop words that only indicate the type of place (hamlet, village, street).
PLACE_KINDS = "dusun dsn desa ds jalan jln jl".split()

# Typo matching explodes strings into one row per character; each task sorts about this many rows.
CHARS_PER_TASK = 500_000

_ACCENTED = "àáâäèéêëìíîïòóôöùúûüñç'’"
_PLAIN = "aaaaeeeeiiiioooouuuunc"
_NICKNAME_OR_COMPANIONS = rf"\([^()]*+\)|\b(?:{'|'.join(COMPANION_WORDS)})\b(?s:.*)"
_DIRECTIONS = r",\s*+lewat\b(?s:.*)"
_SEPARATORS = r"[^\p{L}\p{N}]++"
_MALE, _FEMALE = "laki-laki", "perempuan"


def _tokenize(text: Column | str, strip_pattern: str) -> Column:
    """Return lowercase words with `strip_pattern` matches, accents and punctuation removed."""
    unaccented = translate(
        regexp_replace(lower(text), strip_pattern, " "), _ACCENTED, _PLAIN
    )
    return trim(regexp_replace(unaccented, _SEPARATORS, " "))


def normalize_name(name: Column | str) -> Column:
    """Strip titles, nicknames and companions from a name. Placeholders become empty strings."""
    prefix_pattern = rf"\A(?:(?:{'|'.join(TITLES)})(?: |\z))*+(?:(?:{'|'.join(PLACEHOLDER_NAMES)})\z)?"
    return regexp_replace(_tokenize(name, _NICKNAME_OR_COMPANIONS), prefix_pattern, "")


def normalize_address(address: Column | str) -> Column:
    """Strip directions, place types and leading zeros from an address."""
    noise_pattern = rf"\b(?:(?:{'|'.join(PLACE_KINDS)}) |0+(?=\d))"
    return regexp_replace(_tokenize(address, _DIRECTIONS), noise_pattern, "")


def infer_gender(name: Column | str, jenis_kelamin: Column) -> Column:
    """Infer gender from titles, then from the possibly abbreviated gender column; null if unknown."""
    tokens = _tokenize(name, _NICKNAME_OR_COMPANIONS)
    stated_gender = lower(trim(jenis_kelamin))

    def has_title(titles: list[str]) -> Column:
        return tokens.rlike(
            rf"\A(?:(?:{'|'.join(TITLES)}) ){{0,8}}(?:{'|'.join(titles)}) "
        )

    return (
        when(has_title(FEMALE_TITLES), _FEMALE)
        .when(
            has_title(MALE_TITLES)
            | stated_gender.startswith("l")
            | (stated_gender == "pria"),
            _MALE,
        )
        .when(stated_gender.startswith("p") | (stated_gender == "wanita"), _FEMALE)
    )


def resolve_identities(invitation_rows: DataFrame, guest_rows: DataFrame) -> DataFrame:
    """Map each sheet row to a `person_id` and that person's canonical name, address and row count.

    All four columns are null for rows without a usable name.
    """
    invitees = _extract_mentions(
        invitation_rows, INVITATION_SHEET, col("jenis_kelamin")
    )
    guests = _extract_mentions(guest_rows, GUEST_SHEET, lit(None).cast("string"))
    mentions = _impute_genders(materialize(invitees.union(guests))).withColumn(
        "lone_row", when(isnull("alamat"), row_key("sheet", "book_id", "row_no"))
    )
    named_mentions = mentions.dropna(subset=["nama"])
    spelling_counts = named_mentions.groupBy(*PERSON_KEY, "gender", "lone_row").agg(
        F.count("*").alias("uses")
    )
    nodes = spelling_counts.select(_node_key(), *PERSON_KEY, "gender", "uses")
    deterministic_groups = with_component(nodes, _invitation_links(named_mentions))
    spellings = materialize(
        deterministic_groups.withColumnRenamed("component", "group")
    )

    candidate_links = materialize(_best_candidate_links(spellings))
    conflicts = _find_conflicting_groups(candidate_links, spellings, named_mentions)
    members = _assign_components(
        candidate_links.join(conflicts.toDF("src"), "src", "left_anti"), spellings
    )

    canonical_order = struct(isnull("alamat"), -col("uses"), *PERSON_KEY, "node")
    persons = members.groupBy("component").agg(
        F.min(canonical_order).alias("usual"), F.sum("uses").alias("person_rows")
    )
    identities = lookup_join(members, persons, ["component"]).select(
        "node",
        col("usual.node").alias("person_id"),
        *[col("usual")[name].alias(f"person_{name}") for name in PERSON_KEY],
        "person_rows",
    )
    rows = mentions.select("sheet", "book_id", "row_no", _node_key())
    resolved = lookup_join(rows, identities, ["node"]).drop("node")
    return resolved.withColumn("person_id", lower(F.hex("person_id")))


def _extract_mentions(
    landed: DataFrame, sheet: str, jenis_kelamin: Column
) -> DataFrame:
    normalized_columns = {
        "nama": normalize_name("nama"),
        "alamat": normalize_address("alamat"),
        "gender": infer_gender("nama", jenis_kelamin),
    }
    return with_costly_columns(latest_deliveries(landed), normalized_columns).select(
        lit(sheet).alias("sheet"),
        "book_id",
        "row_no",
        *[blank_as_null(name).alias(name) for name in ("kode_undangan", *PERSON_KEY)],
        "gender",
    )


def _impute_genders(mentions: DataFrame) -> DataFrame:
    """Impute `gender`, shuffling only the rows where it is still null.

    A row without a gender inherits it from its invitation, or falls back to the mode for its
    spelling, which is then propagated to the other rows of its invitation.
    """
    invitee_key = [*INVITATION_KEY, "nama"]
    has_gender = isnotnull("gender")
    by_invitation = _with_modal_gender(
        mentions.filter(~has_gender), mentions, invitee_key
    )
    resolved = mentions.unionByName(by_invitation).filter(has_gender)
    by_spelling = _with_modal_gender(
        by_invitation.filter(~has_gender), resolved, PERSON_KEY
    )
    # An invitation that still has a null gender has no rows in `resolved`.
    propagated = _with_modal_gender(
        by_spelling.filter(~has_gender), by_spelling, invitee_key
    )
    return resolved.unionByName(by_spelling.filter(has_gender)).unionByName(propagated)


def _with_modal_gender(
    rows: DataFrame, reference_rows: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Set `gender` to its most frequent value per key in `reference_rows`. Ties resolve to male."""
    has_key = reduce(operator.and_, map(isnotnull, key))
    key_hash = when(has_key, xxhash64(*key)).alias("key")
    votes = (
        reference_rows.dropna(subset=[*key, "gender"])
        .groupBy(key_hash)
        .agg(F.sum(when(col("gender") == _MALE, 1).otherwise(-1)).alias("lead"))
    )
    modal_gender = when(col("lead") >= 0, _MALE).when(col("lead") < 0, _FEMALE)
    joined = lookup_join(rows.select("*", key_hash), votes, ["key"])
    return materialize(joined.withColumn("gender", modal_gender).select(*rows.columns))


def _node_key() -> Column:
    """Build a key from name, address and gender; unique per row if no address, null if no name."""
    node = coalesce("lone_row", row_key(*PERSON_KEY, "gender"))
    return when(isnotnull("nama"), node).alias("node")


def _invitation_links(mentions: DataFrame) -> DataFrame:
    mentions_with_code = mentions.dropna(subset=["kode_undangan"]).select(
        xxhash64(*INVITATION_KEY, "nama", "gender").alias("key"),
        (col("sheet") == INVITATION_SHEET).alias("is_invitation"),
        _node_key(),
    )
    invitee_node = F.min(when(col("is_invitation"), col("node")))
    non_skewed, skewed = split_crowded(mentions_with_code, ["key"])
    matched = non_skewed.withColumn("src", invitee_node.over(Window.partitionBy("key")))
    if skewed is not None:
        invitees = skewed.groupBy("key").agg(invitee_node.alias("src"))
        matched = matched.unionByName(lookup_join(skewed, invitees, ["key"]))
    return matched.filter(col("src") != col("node")).select(
        "src", col("node").alias("dst")
    )


def _best_candidate_links(spellings: DataFrame) -> DataFrame:
    """Link each group (`src`) to at most one other group (`dst`), its most likely match.

    Each connected component therefore has at most one group without an outgoing link, so removing
    the outgoing links of a set of groups disconnects them all from each other.
    """
    ranked = spellings.withColumns(
        {
            "rank": struct(-col("uses"), "node", "group"),
            "address": xxhash64("alamat"),
            "genders": when(isnull("gender"), lit([_MALE, _FEMALE])).otherwise(
                array("gender")
            ),
        }
    )
    with_address = ranked.dropna(subset=["alamat"])
    address_numbers = regexp_extract_all("alamat", lit(r"(\d+)"))
    char_counts = spellings.agg(
        *[F.sum(length(column) + 1) for column in PERSON_KEY]
    ).first()
    name_tasks, address_tasks = [
        (count or 0) // CHARS_PER_TASK + 2 for count in char_counts
    ]
    names = _rank_spellings(with_address, "nama", col("address"))
    addresses = _rank_spellings(
        with_address, "alamat", xxhash64("nama", address_numbers)
    )
    without_address = _rank_spellings(
        ranked.filter(isnull("alamat")), "nama", col("address")
    )
    typo_matches = _match_typos(names, name_tasks).union(
        _match_typos(addresses, address_tasks)
    )
    candidates = typo_matches.union(
        _match_unique_addresses(without_address, names, name_tasks)
    )
    return (
        candidates.filter(col("rank.group") != col("best.group"))
        .groupBy(col("rank.group").alias("src"))
        .agg(F.min("best")["group"].alias("dst"))
    )


def _rank_spellings(spellings: DataFrame, text: str, blocking_key: Column) -> DataFrame:
    """Select the columns to match on. Lower `rank` is more frequent; `setting` is the blocking key."""
    return spellings.select(
        "rank", "genders", blocking_key.alias("setting"), col(text).alias("text")
    )


def _deletion_variants(spellings: DataFrame) -> DataFrame:
    variants = with_deletion_variants(spellings, "text", ["setting", "rank"])
    return variants.withColumn("gender", explode("genders")).drop("genders")


def _match_typos(spellings: DataFrame, tasks: int) -> DataFrame:
    """Find the `best` spelling per deletion variant, avoiding pairwise comparisons.

    Spellings are partitioned by blocking key, so their variants need no further shuffle. Only
    variants of skewed blocks are shuffled; the number of spellings that share a variant is bounded
    by alphabet size and string length.
    """

    def with_best_match(partitioned: DataFrame) -> DataFrame:
        best_rank = F.min("rank").over(
            Window.partitionBy("remainder", "setting", "gender")
        )
        return _deletion_variants(partitioned).select("rank", best_rank.alias("best"))

    non_skewed, skewed = split_crowded(spellings, ["setting"])
    block_size = F.count("*").over(Window.partitionBy("setting"))
    blocks = non_skewed.repartition(tasks, "setting").withColumn("company", block_size)
    matches = with_best_match(blocks.filter(col("company") > 1).drop("company"))
    return (
        matches
        if skewed is None
        else matches.union(with_best_match(skewed.repartition(tasks, "rank")))
    )


def _match_unique_addresses(
    without_address: DataFrame, names: DataFrame, tasks: int
) -> DataFrame:
    """Match names that lack an address to names found at exactly one address.

    Typo matching applies only to names with no exact match at any address.
    """
    exact_keys = {"remainder": xxhash64("text"), "gender": explode("genders")}
    exact = materialize(
        _match_similar_names(
            without_address.withColumns(exact_keys), names.withColumns(exact_keys)
        )
    )
    unmatched = lookup_join(without_address, exact, ["rank"], "left_anti")
    fuzzy = _match_similar_names(
        *[
            _deletion_variants(df.repartition(tasks, "rank"))
            for df in (unmatched, names)
        ]
    )
    return exact.union(fuzzy).filter("one_address").select("rank", "best")


def _match_similar_names(without_address: DataFrame, names: DataFrame) -> DataFrame:
    """Find the `best` name that shares a variant, and flag whether all matches have `one_address`."""
    join_key = ["remainder", "gender"]
    probes = materialize(without_address.select(*join_key, "rank"))
    candidates = (
        bitmap_semi_join(names, probes, join_key)
        .groupBy(*join_key)
        .agg(
            F.min("rank").alias("best"),
            F.min("setting").alias("first_address"),
            F.max("setting").alias("last_address"),
        )
    )
    has_unique_address = F.min("first_address") == F.max("last_address")
    return (
        lookup_join(probes, candidates, join_key, "inner")
        .groupBy("rank")
        .agg(F.min("best").alias("best"), has_unique_address.alias("one_address"))
    )


def _assign_components(candidate_links: DataFrame, spellings: DataFrame) -> DataFrame:
    """Label each spelling with the connected `component` of its group."""
    groups = spellings.withColumnsRenamed({"node": "spelling", "group": "node"})
    return with_component(groups, candidate_links).withColumnsRenamed(
        {"node": "group", "spelling": "node"}
    )


def _find_conflicting_groups(
    candidate_links: DataFrame, spellings: DataFrame, mentions: DataFrame
) -> DataFrame:
    """Find groups linked to a different gender, or to a different code on the same invitation list."""
    components = connected_components(candidate_links).withColumnRenamed(
        "node", "group"
    )
    groups = spellings.select("node", "group", "gender")
    members = materialize(lookup_join(groups, components, ["group"], "inner"))
    invitees = mentions.filter(col("sheet") == INVITATION_SHEET).select(
        _node_key(), *INVITATION_KEY
    )
    codes = lookup_join(invitees, members, ["node"], "inner").select(
        "component", "group", "book_id", col("kode_undangan").alias("trait")
    )
    genders = members.select("component", "group", lit(None), "gender")
    attributes = materialize(codes.union(genders).dropna(subset=["trait"]))
    conflict_key = ["component", "book_id"]

    def has_multiple_values(name: str) -> Column:
        return F.min(name) != F.max(name)

    conflicts = attributes.groupBy(*conflict_key).agg(
        (has_multiple_values("group") & has_multiple_values("trait")).alias("clash")
    )
    return (
        lookup_join(attributes, conflicts.filter("clash"), conflict_key, "left_semi")
        .select("group")
        .distinct()
    )
