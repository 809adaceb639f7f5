"""Column expressions shared by the jobs; all stay inside Spark's JVM codegen."""

from quarry.functions.text import strip_control, clean_login, split_tokens
from quarry.functions.time import (
    utc_hour,
    utc_date,
    sale_timestamp,
    hour_of_day,
    archive_file_start,
    archive_file_rank,
)
from quarry.functions.hashing import unit_hash
from quarry.functions.numeric import reversed_digits

__all__ = [
    "strip_control",
    "clean_login",
    "split_tokens",
    "utc_hour",
    "utc_date",
    "sale_timestamp",
    "hour_of_day",
    "archive_file_start",
    "archive_file_rank",
    "unit_hash",
    "reversed_digits",
]
