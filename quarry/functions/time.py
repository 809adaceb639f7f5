"""Time helpers that do not depend on the session time zone.

Instants are reduced through epoch microseconds, so a UTC hour or day is the
same whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 86_400_000_000


def parse_date(text: Column, fmt: str = "yyyy-MM-dd") -> Column:
    """Date from text in ``fmt``; null (not an error) when the text does not parse."""
    return F.try_to_timestamp(text, F.lit(fmt)).cast("date")


def utc_hour(ts: Column) -> Column:
    """Start of the UTC hour holding the instant ``ts``."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(_MICROS_PER_HOUR)))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of the instant ``ts``."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int")
    )


_TWELVE_HOUR = r"^(1[0-2]|0?[1-9]):([0-5][0-9]) (AM|PM)\z"


def hour_of_day(time_text: Column) -> Column:
    """Hour 0..23 of a 'h:mm AM' / 'h:mm PM' string; null if it does not parse.

    12 AM is hour 0 and 12 PM is hour 12.
    """
    matched = time_text.rlike(_TWELVE_HOUR)
    h = F.regexp_extract(time_text, r"^(1[0-2]|0?[1-9]):", 1).try_cast("int")
    pm = F.regexp_extract(time_text, r" (AM|PM)\z", 1) == F.lit("PM")
    hour = F.pmod(h, F.lit(12)) + F.when(pm, F.lit(12)).otherwise(F.lit(0))
    return F.when(matched, hour.cast("int"))


def sale_timestamp(date_text: Column, time_text: Column) -> Column:
    """Local sale time (timestamp_ntz) from 'yyyy-MM-dd' and 'h:mm AM|PM'."""
    minute = F.regexp_extract(time_text, r":([0-5][0-9]) (AM|PM)\z", 1).try_cast("int")
    day = parse_date(date_text)
    return F.make_timestamp_ntz(
        F.year(day),
        F.month(day),
        F.dayofmonth(day),
        hour_of_day(time_text),
        minute,
        F.lit(0),
    )


_ARCHIVE_NAME = r"^(\d{4}-\d{2}-\d{2})-(\d{1,2})\.json\.gz\z"


def archive_file_start(name: Column) -> Column:
    """UTC start instant of an hourly archive file 'YYYY-MM-DD-H.json.gz'."""
    day = parse_date(F.regexp_extract(name, _ARCHIVE_NAME, 1))
    hour = F.regexp_extract(name, _ARCHIVE_NAME, 2).try_cast("long")
    micros = (
        F.unix_date(day).cast("long") * F.lit(_MICROS_PER_DAY)
        + hour * F.lit(_MICROS_PER_HOUR)
    )
    return F.timestamp_micros(micros)


def archive_file_rank(name: Column) -> Column:
    """Sortable number for an archive file: hours since the epoch.

    Orders files by date and then by the hour read as a number, so hour 10
    sorts after hour 9 (string order would not).
    """
    return F.unix_micros(archive_file_start(name)) / F.lit(_MICROS_PER_HOUR)
