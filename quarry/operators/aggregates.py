"""Statistics and histograms expressed as single-pass aggregates."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def summary_stats(value: Column, prefix: str = "") -> list[Column]:
    """Count, min, max, sum, mean, population variance and deviation.

    Returned as aggregate expressions for one ``agg`` call, so all seven come
    from one pass. Variance divides by n (population form).
    """
    d = value.cast("double")
    return [
        F.count(value).alias(f"{prefix}n"),
        F.min(value).alias(f"{prefix}min"),
        F.max(value).alias(f"{prefix}max"),
        F.sum(value).alias(f"{prefix}sum"),
        F.avg(d).alias(f"{prefix}mean"),
        F.var_pop(d).alias(f"{prefix}variance"),
        F.stddev_pop(d).alias(f"{prefix}stddev"),
    ]


def histogram_edges(df: DataFrame, value: str, edges: list, edge_type: str = "double") -> DataFrame:
    """Counts per caller-supplied bucket [edges[i], edges[i+1]); the last is closed.

    Values outside the edges and nulls are ignored; empty buckets count 0.
    The bucket table is built from the edges parameter (len(edges) - 1 rows).
    """
    if len(edges) < 2 or list(edges) != sorted(edges):
        raise ValueError("edges must be ascending and at least two")
    v = F.col(value)
    bucket = None
    last = len(edges) - 2
    for i in range(last, -1, -1):
        lo, hi = F.lit(edges[i]).cast(edge_type), F.lit(edges[i + 1]).cast(edge_type)
        cond = (v >= lo) & ((v <= hi) if i == last else (v < hi))
        bucket = F.when(cond, F.lit(i)) if bucket is None else F.when(cond, F.lit(i)).otherwise(bucket)
    counts = df.select(bucket.alias("bucket")).where(F.col("bucket").isNotNull()).groupBy("bucket").count()
    spark = df.sparkSession
    conv = (lambda x: Decimal(str(x))) if edge_type.startswith("decimal") else float
    schema = T.StructType(
        [
            T.StructField("bucket", T.IntegerType()),
            T.StructField("lower", T._parse_datatype_string(edge_type)),
            T.StructField("upper", T._parse_datatype_string(edge_type)),
        ]
    )
    table = spark.createDataFrame([(i, conv(edges[i]), conv(edges[i + 1])) for i in range(last + 1)], schema)
    # ``counts`` has at most one row per bucket.
    return table.join(F.broadcast(counts), "bucket", "left").select(
        "bucket", "lower", "upper", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")
    )


def histogram_equal_width(df: DataFrame, value: str, n: int) -> DataFrame:
    """``n`` equal-width buckets from the smallest to the largest value.

    Bucket i covers [min + i*w, min + (i+1)*w) with the maximum in the last
    bucket. When min equals max there is one bucket holding everything; no
    values give no rows. min and max are computed first as two numbers.
    """
    spark = df.sparkSession
    v = F.col(value).cast("double")
    vals = df.select(v.alias("v")).where(F.col("v").isNotNull() & ~F.isnan("v"))
    lo, hi = vals.agg(F.min("v"), F.max("v")).first()
    schema = "bucket int, lower double, upper double, count bigint"
    if lo is None:
        return spark.createDataFrame([], schema)
    nb = 1 if lo == hi else n
    width = (hi - lo) / nb
    # Compare against the same edge values that are reported, so a value on
    # an edge lands in the bucket the edges say, free of division rounding.
    bucket = F.lit(0)
    for i in range(1, nb):
        bucket = F.when(F.col("v") >= F.lit(lo + i * width), F.lit(i)).otherwise(bucket)
    counts = vals.groupBy(bucket.alias("bucket")).count()
    bounds = [(i, lo + i * width, hi if i == nb - 1 else lo + (i + 1) * width) for i in range(nb)]
    table = spark.createDataFrame(bounds, "bucket int, lower double, upper double")
    # ``counts`` has at most one row per bucket.
    return table.join(F.broadcast(counts), "bucket", "left").select(
        "bucket", "lower", "upper", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")
    )


def argmax(df: DataFrame, key: str, measure: str) -> DataFrame:
    """The one row with the largest ``measure``; ties go to the smallest ``key``."""
    return df.where(F.col(measure).isNotNull()).orderBy(F.desc(measure), F.asc(key)).limit(1)
