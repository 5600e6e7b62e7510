"""Small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

DOCUMENT_SCHEMA = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
}

# Two synthetic languages with disjoint syllable sets.
SYLLABLES = {
    "ka": "ka ki ku ta ti tu na ni nu ma mi mu ra ri ru sa si su".split(),
    "zo": "zor vel dro pél gho bré ost ech lod vöz dez old erg obz".split(),
}

# Column names the operators use internally, added to test inputs to catch name collisions.
INTERNAL_COLUMN_NAMES = """
block node component key row rank part starts slot order size count score held_out shard vector
digest payload matches toxic same_id position _hash
""".split()


def generate_text(seed: int, num_words: int, lang: str = "ka") -> str:
    """Generate seeded random text with twenty words per line."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    return "\n".join(" ".join(words[i : i + 20]) + "." for i in range(0, num_words, 20))


EDGE_CASE_ROWS = [
    (900, None, None, None),
    (901, "", "ka", ""),
    (902, " \t\r\n\x0b\x0c ", "ka", "web"),
    (903, "12 345 ... !!! ́", None, "web"),
    (904, "Ünï cödé 😀 İ 漢字\x00\x1c \u0085 end ", "zo", None),
    (905, generate_text(905, 40_000), "ka", "web"),
    (906, "x" * 50_000, None, "books"),
    (907, generate_text(907, 30), "ka", "books"),
    (907, generate_text(907, 30), "ka", "books"),
    (907, generate_text(908, 30), "ka", "books"),
    (None, generate_text(909, 30), "ka", "web"),
    (-(2**63), "a", None, "web"),
    (2**63 - 1, "A", None, "web"),
]


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    return with_clashing_columns(
        make_df(spark, DOCUMENT_SCHEMA, rows).repartition(partitions)
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(INTERNAL_COLUMN_NAMES, lit("the caller's")))
