"""Exact arithmetic for published metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, lit, when


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, truncating towards zero. Stays exact beyond a double's 53-bit precision."""
    return call_function("div", dividend, lit(divisor))


def rounded_ratio(numerator: Column, denominator: Column) -> Column:
    """Return the ratio of two integers to 2 decimal places, or null unless denominator > 0.

    Ties round away from zero. Uses integer arithmetic because floating-point error can round a
    tie the wrong way.
    """
    abs_numerator = F.abs(numerator)
    fraction = integer_divide(
        abs_numerator % denominator * 200 + denominator, denominator * 2
    )
    hundredths = integer_divide(abs_numerator, denominator) * 100 + fraction
    return when(
        denominator > 0, when(numerator < 0, -hundredths).otherwise(hundredths) / 100
    )
