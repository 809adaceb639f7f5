"""The company roster: one login per line, as typed by people."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import clean_login


def clean_members(roster: DataFrame, column: str = "login") -> DataFrame:
    """Distinct logins trimmed of U+0000..U+0020, empty ones dropped.

    Case is kept: 'Abc' and 'abc' stay two members.
    """
    return (
        roster.select(clean_login(F.col(column)).alias("login"))
        .where(F.col("login").isNotNull())
        .distinct()
    )
