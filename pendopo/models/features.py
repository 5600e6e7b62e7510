"""Binary features extracted from free-text fields that describe a person."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column
from pyspark.sql.functions import array, col

from pendopo.functions.text import lower_trimmed


def person_feature_flags() -> list[Column]:
    """Return boolean features for the honorific in a name and the locality type in an address."""
    name = lower_trimmed("nama")
    address = lower_trimmed("alamat")
    return [
        name.rlike(r"\A(?:h|hj|haji|hajjah)\b"),
        name.rlike(r"\A(?:dr|dra|drs|ir|prof)\b"),
        name.rlike(r"\A(?:bpk|bapak|ibu)\b"),
        address.rlike(r"\Akota\b"),
        address.rlike(r"\A(?:dsn|dusun)\b"),
    ]


def is_female(column_name: str) -> Column:
    """Match `Perempuan` (female) in a gender or family-side column, in any case or abbreviation."""
    return lower_trimmed(column_name).startswith("p")


def to_indicator_array(flags: Sequence[Column]) -> Column:
    """Encode boolean columns as an array of doubles: 1 for true, 0 for false or null."""
    return array(*[flag.eqNullSafe(True).cast("double") for flag in flags])


def to_feature_vector(values: Column | str) -> Column:
    """Convert an array of doubles to the `features` vector that MLlib expects."""
    return array_to_vector(col(values) if isinstance(values, str) else values).alias(
        "features"
    )
