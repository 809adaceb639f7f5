"""Distinct accounts over a moving span of days, from one stored sketch per day."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.time import utc_date

_SCHEMA = "day date, accounts binary"
_PRECISION = 14  # 2^14 registers: a standard error below 1 %


def _stored(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.schema(_SCHEMA).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], _SCHEMA)


def add_days(events: DataFrame, path: str) -> None:
    """Append a sketch of each day's accounts to the table at ``path``.

    Only events of days after the latest stored one are read, so call this once a
    day is complete. A sketch has a few kilobytes, however many accounts it saw.
    """
    newest = _stored(events.sparkSession, path).agg(F.max("day")).first()[0]
    if newest is not None:
        midnight = F.timestamp_micros(F.unix_date(F.date_add(F.lit(newest), 1)).cast("long") * 86_400_000_000)
        events = events.where(F.col("created_at") >= midnight)
    daily = events.groupBy(utc_date(F.col("created_at")).alias("day")).agg(F.hll_sketch_agg("actor.id", _PRECISION).alias("accounts"))
    daily.write.mode("append").parquet(path)


def rolling_distinct(spark: SparkSession, path: str, days: int = 28) -> DataFrame:
    """Estimated accounts of each day and the ``days - 1`` before it, from the stored sketches."""
    sketches = _stored(spark, path)
    span = sketches.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first is not null")
    calendar = span.select(F.explode(F.sequence("first", "last")).alias("day"))
    counted = sketches.select(F.explode(F.sequence("day", F.date_add("day", days - 1))).alias("day"), "accounts")
    merged = counted.groupBy("day").agg(F.hll_sketch_estimate(F.hll_union_agg("accounts")).alias("n"))
    return calendar.join(merged, "day", "left").select("day", F.coalesce("n", F.lit(0)).cast("double").alias("accounts_est"))
