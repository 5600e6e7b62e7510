"""Hash-based surrogate keys, computed per row without a lookup or shuffle."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit, md5, struct, to_json, unhex

from pendopo.functions.text import lower_trimmed


def digest(*cols: Column | str, separator: str = "", normalize: bool = False) -> Column:
    """Return the lowercase MD5 of the concatenated columns, or null if any of them is null.

    Without a `separator`, `ab` + `c` collides with `a` + `bc`. Without `normalize`, values that
    differ only in case or padding produce different keys.
    """
    first, *rest = [lower_trimmed(col) for col in cols] if normalize else cols
    return md5(concat(first, *[concat(lit(separator), col) for col in rest]))


def surrogate_key(
    *cols: Column | str, separator: str = "", normalize: bool = False
) -> Column:
    """Build the silver layer's 64-character key by hex-encoding the `digest` string."""
    return F.hex(digest(*cols, separator=separator, normalize=normalize))


def row_key(*cols: Column | str) -> Column:
    """Return a compact, null-safe 128-bit hash of the columns."""
    return unhex(md5(to_json(struct(*cols))))
