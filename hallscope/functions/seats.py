"""Seat number features that players consider significant."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col


def unit_last_digit() -> Column:
    """Return the last decimal digit of ``unit_no``."""
    return F.abs(col("unit_no") % 10)


def has_repeated_last_digits() -> Column:
    """Return whether ``unit_no`` has at least two digits and its last two are equal."""
    unit_no = col("unit_no")
    return ~unit_no.between(-9, 9) & (unit_no % 100 % 11 == 0)
