"""Deterministic pseudo-random numbers derived from data, not from partitions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_32 = 4294967296.0


def unit_hash(seed: int | str, key: Column) -> Column:
    """Uniform number in [0, 1) for ``key``: MD5 of '<seed>:<key>'.

    The first eight hexadecimal digits of the digest are read as an unsigned
    32-bit integer and divided by 2^32. Because it depends only on the seed
    and the key, a sample built on it is the same under any partitioning.
    """
    text = F.concat(F.lit(f"{seed}:"), key.cast("string"))
    head = F.substring(F.md5(text), 1, 8)
    return F.conv(head, 16, 10).cast("double") / F.lit(_TWO_POW_32)
