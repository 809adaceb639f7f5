"""Numeric-to-text helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def reversed_digits(value: Column) -> Column:
    """Decimal text of an integer value, reversed character by character.

    1600 becomes '0061'; leading zeros of the result are kept.
    """
    return F.reverse(value.cast("decimal(38,0)").cast("string"))
