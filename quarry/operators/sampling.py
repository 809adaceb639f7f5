"""Reproducible sampling keyed on data values.

Every decision depends only on a seed and the row's key (through
``unit_hash``), so samples are identical under any partitioning or order.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.hashing import unit_hash
from quarry.operators.positional import with_row_index


def sample_fraction(keys: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Keep each key with probability ``fraction`` (no replacement)."""
    return keys.where(unit_hash(seed, F.col(key)) < F.lit(float(fraction)))


def poisson_quantiles(mean: float, tolerance: float = 1e-12) -> list[float]:
    """Cumulative Poisson probabilities F(0), F(1), ... until 1 - tolerance.

    The mean must lie between 0 and 100: beyond, the comparisons that a draw
    needs outgrow one expression.
    """
    if not 0 <= mean <= 100:
        raise ValueError(f"mean {mean} is not between 0 and 100")
    out, term, k = [], math.exp(-mean), 0
    total = term
    out.append(total)
    while total < 1.0 - tolerance and term > 0:
        k += 1
        term *= mean / k
        total += term
        out.append(total)
    return out


def _copies(u: Column, cdf: list[float]) -> Column:
    """Smallest k with F(k) > u, as a chain of comparisons on the column."""
    expr = F.lit(len(cdf))
    for k in range(len(cdf) - 1, -1, -1):
        expr = F.when(u < F.lit(cdf[k]), F.lit(k)).otherwise(expr)
    return expr


def sample_fraction_replace(keys: DataFrame, key: str, mean: float, seed: int) -> DataFrame:
    """Repeat each key a Poisson(``mean``) number of times (with replacement)."""
    k = _copies(unit_hash(seed, F.col(key)), poisson_quantiles(mean))
    return keys.select(key, k.alias("__k")).where(F.col("__k") > 0).select(
        F.explode(F.array_repeat(F.col(key), F.col("__k"))).alias(key)
    )


def sample_exact(keys: DataFrame, key: str, n: int, seed: int) -> DataFrame:
    """The ``n`` keys with the smallest hash value (ties by key); a top-k, no full sort."""
    return keys.orderBy(unit_hash(seed, F.col(key)), F.col(key)).limit(n).select(key)


def draw_positions(spark, n: int, population: int, seed: int) -> DataFrame:
    """Positions floor(v(j) * N) for draws j = 0..n-1, v from MD5 of '<seed>:draw:<j>'."""
    draws = spark.range(n).withColumnRenamed("id", "draw")
    v = unit_hash(f"{seed}:draw", F.col("draw"))
    return draws.select("draw", F.floor(v * F.lit(population)).cast("long").alias("position"))


def sample_exact_replace(keys: DataFrame, key: str, n: int, seed: int) -> DataFrame:
    """``n`` draws with replacement, each picking the key at a hashed position."""
    population = keys.count()
    if population == 0:
        return keys.sparkSession.createDataFrame([], f"draw bigint, {key} {keys.schema[key].dataType.simpleString()}")
    indexed = with_row_index(keys, [F.col(key)], "position")
    picks = draw_positions(keys.sparkSession, n, population, seed)
    # ``picks`` has exactly n rows, the number of draws asked for.
    return indexed.join(F.broadcast(picks), "position").select("draw", key)
