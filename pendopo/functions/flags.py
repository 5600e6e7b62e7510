"""Named condition flags for validation and change detection."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, array_remove, when


def true_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return the names of the true conditions as a sorted array. Null is treated as false."""
    names = [when(conditions[name], name).otherwise("") for name in sorted(conditions)]
    # Dropping nulls with `array_compact` would disable codegen for all the conditions.
    return array_remove(array(*names), "")
