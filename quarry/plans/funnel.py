"""How far accounts get on the way from starring to forking to pushing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.plans.activity import PUSH

STEPS = ["WatchEvent", "ForkEvent", PUSH]
_HOUR = 3_600_000_000


def account_funnel(history: DataFrame, within_days: int = 7) -> DataFrame:
    """Accounts that star, then fork, then push, all within ``within_days`` of the star.

    Any star may begin the sequence, and each step needs a later time than the
    one before. An account's events are first reduced to a few times per hour:
    the latest star, the latest star that a fork follows, the first fork, the
    first push and the first push after a fork. These decide every sequence that
    crosses hours, so the busiest account brings one row per hour.
    """
    at = F.unix_micros("created_at")
    events = history.where(F.col("actor.id").isNotNull() & F.col("type").isin(STEPS)).select(
        F.col("actor.id").alias("account"), F.floor(at / _HOUR).alias("hour"),
        *[F.when(F.col("type") == kind, at).alias(name) for kind, name in zip(STEPS, ("star", "fork", "push"))],
    )
    hour = Window.partitionBy("account", "hour")
    events = events.withColumn("first_star", F.min("star").over(hour)).withColumn("first_fork", F.min("fork").over(hour))
    events = events.withColumn("last_fork", F.max("fork").over(hour))
    events = events.withColumn("starred_fork", F.min(F.when(F.col("fork") > F.col("first_star"), F.col("fork"))).over(hour))
    hours = events.groupBy("account", "hour").agg(
        F.max("star").alias("star"),
        F.max(F.when(F.col("star") < F.col("last_fork"), F.col("star"))).alias("forked_star"),
        F.min("fork").alias("fork"),
        F.min("push").alias("push"),
        F.min(F.when(F.col("push") > F.col("first_fork"), F.col("push"))).alias("push_after_fork"),
        F.count("starred_fork").alias("forks"),
        F.count_if(F.col("push") > F.col("starred_fork")).alias("pushes"),
    )
    earlier = Window.partitionBy("account").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.withColumn("star_before", F.max("star").over(earlier))
    usable = F.greatest("forked_star", F.when(F.col("fork").isNotNull(), F.col("star_before")))
    hours = hours.withColumn("forked_star_before", F.max(usable).over(earlier))

    def in_time(end: str, start: str):
        return F.coalesce(F.col(end) - F.col(start) <= within_days * 24 * _HOUR, F.lit(False))

    reached = hours.groupBy("account").agg(
        F.bool_or(F.col("star").isNotNull()).alias("s1"),
        F.bool_or((F.col("forks") > 0) | in_time("fork", "star_before")).alias("s2"),
        F.bool_or((F.col("pushes") > 0) | in_time("push", "forked_star_before") | in_time("push_after_fork", "star_before")).alias("s3"),
    )
    totals = reached.agg(*[F.count_if(s).alias(s) for s in ("s1", "s2", "s3")])
    rows = F.array(*[F.struct(F.lit(i + 1).alias("step"), F.lit(kind).alias("type"), F.col(f"s{i + 1}").alias("accounts")) for i, kind in enumerate(STEPS)])
    return totals.select("s1", F.explode(rows).alias("row")).select("row.*", F.try_divide("row.accounts", "s1").alias("share"))


ACCOUNT_FUNNEL_SQL = """
WITH e AS (
  SELECT DISTINCT actor.id AS a, type, created_at AS t FROM event_history WHERE actor.id IS NOT NULL
), s AS (SELECT * FROM e WHERE type = 'WatchEvent'), f AS (SELECT * FROM e WHERE type = 'ForkEvent'),
p AS (SELECT * FROM e WHERE type = 'PushEvent'), sf AS (
  SELECT s.a, s.t AS star, f.t AS fork FROM s JOIN f ON s.a = f.a AND f.t > s.t AND f.t <= s.t + INTERVAL 168 HOUR
), n AS (
  SELECT 1 AS step, 'WatchEvent' AS type, (SELECT count(DISTINCT a) FROM s) AS accounts
  UNION ALL SELECT 2, 'ForkEvent', (SELECT count(DISTINCT a) FROM sf)
  UNION ALL SELECT 3, 'PushEvent', (
    SELECT count(DISTINCT sf.a) FROM sf JOIN p ON p.a = sf.a AND p.t > fork AND p.t <= star + INTERVAL 168 HOUR)
)
SELECT step, type, accounts::BIGINT AS accounts,
       accounts / nullif((SELECT accounts FROM n WHERE step = 1), 0) AS share FROM n
"""
