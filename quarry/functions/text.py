"""String helpers that match JVM string semantics rather than SQL ones."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020: the set java.lang.String.trim() removes.
_EDGE_CONTROL = r"^[\x{0}-\x{20}]+|[\x{0}-\x{20}]+\z"


def strip_control(col: Column | str) -> Column:
    """Remove leading and trailing U+0000..U+0020 (spaces, tabs, CR, controls).

    ``F.trim`` strips only spaces, so a roster line padded with a tab would
    otherwise keep it.
    """
    return F.regexp_replace(F.col(col) if isinstance(col, str) else col, _EDGE_CONTROL, "")


def clean_login(col: Column | str) -> Column:
    """Trimmed login, or null when nothing is left after trimming."""
    trimmed = strip_control(col)
    return F.when(F.length(trimmed) > 0, trimmed)


def split_tokens(col: Column, sep: str) -> Column:
    """Split on a literal separator, keeping every empty field (limit -1)."""
    import re

    return F.split(col, re.escape(sep), -1)
