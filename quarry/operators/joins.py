"""Join helpers: checked broadcasts, co-groups and divisibility pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest number of rows a side may have to be shipped to every executor.
DEFAULT_BROADCAST_ROWS = 2_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it is proven to hold at most ``max_rows``.

    The row count is checked with a job on ``df`` alone (a small dimension
    such as a roster or catalog). A larger side is returned unmarked, so the
    planner falls back to a shuffled join instead of exhausting memory.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def semi_join(big: DataFrame, keys: DataFrame, on: str | list[str], max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Rows of ``big`` whose key occurs in ``keys``; duplicates of ``big`` kept."""
    return big.join(bounded_broadcast(keys, max_rows), on, "left_semi").select(*big.columns)


def null_safe_anti_join(left: DataFrame, right: DataFrame, columns: list[str]) -> DataFrame:
    """Left rows with no equal right row, nulls equal to nulls; left repeats kept.

    This is RDD ``subtract`` semantics: neither ``EXCEPT`` (which collapses
    repeats) nor ``EXCEPT ALL`` (which subtracts counts).
    """
    r = right.select([F.col(c).alias(f"__r_{c}") for c in columns]).distinct()
    cond = None
    for c in columns:
        term = F.col(c).eqNullSafe(F.col(f"__r_{c}"))
        cond = term if cond is None else cond & term
    return left.join(r, cond, "left_anti")


def cogroup(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_value: Column,
    right_value: Column,
    left_name: str,
    right_name: str,
) -> DataFrame:
    """Per key from either side, the list of values of each side.

    A missing side is an empty list, never null. Each side is aggregated
    before the join, so the full join sees one row per key and side.
    """
    lg = left.groupBy(key).agg(F.collect_list(left_value).alias(left_name))
    rg = right.groupBy(key).agg(F.collect_list(right_value).alias(right_name))
    joined = lg.join(rg, key, "full")
    empty_l = F.array_compact(F.array(F.lit(None).cast(lg.schema[left_name].dataType.elementType)))
    empty_r = F.array_compact(F.array(F.lit(None).cast(rg.schema[right_name].dataType.elementType)))
    return joined.select(
        key,
        F.coalesce(F.col(left_name), empty_l).alias(left_name),
        F.coalesce(F.col(right_name), empty_r).alias(right_name),
    )
