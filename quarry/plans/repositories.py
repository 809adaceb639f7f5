"""Repositories that gain stars, and those that depend on few people."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.time import utc_date
from quarry.plans.activity import PUSH


def trending_repositories(history: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` repositories whose stars in the latest week most exceed their usual number.

    The week ends with the day of the latest event; usual is a quarter of the stars
    in the four weeks before. An account counts once in either period.
    """
    last_day = history.agg(utc_date(F.max("created_at"))).scalar()
    ago = F.date_diff(F.col("last_day"), utc_date(F.col("created_at")))
    stars = history.where(F.col("type") == "WatchEvent").withColumn("last_day", last_day).select(
        F.col("repo.id").alias("repo_id"), F.col("actor.id").alias("fan"), ago.alias("ago")
    )
    stars = stars.where("ago < 35 and repo_id is not null and fan is not null")
    stars = stars.select("repo_id", "fan", (F.col("ago") < 7).alias("latest")).distinct()
    growth = (F.col("stars") - F.col("stars_before") / 4).alias("growth")
    counted = stars.groupBy("repo_id").agg(F.count_if("latest").alias("stars"), F.count_if(~F.col("latest")).alias("stars_before"))
    top = counted.select("*", growth).where("growth > 0").orderBy(F.desc("growth"), "repo_id").limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("growth"), "repo_id")).cast("int")
    return top.select(rank.alias("rank"), "repo_id", "stars", "stars_before", "growth")


TRENDING_REPOSITORIES_SQL = """
WITH s AS (
  SELECT repo.id AS repo_id, actor.id AS a,
         (SELECT max(created_at AT TIME ZONE 'UTC')::DATE FROM event_history) - (created_at AT TIME ZONE 'UTC')::DATE AS ago
  FROM event_history WHERE type = 'WatchEvent' AND repo.id IS NOT NULL
), c AS (
  SELECT repo_id, count(DISTINCT a) FILTER (WHERE ago < 7) AS stars, count(DISTINCT a) FILTER (WHERE ago BETWEEN 7 AND 34) AS stars_before
  FROM s GROUP BY 1
)
SELECT (row_number() OVER (ORDER BY stars - stars_before / 4 DESC, repo_id))::INTEGER AS rank, repo_id,
       stars::BIGINT AS stars, stars_before::BIGINT AS stars_before, stars - stars_before / 4 AS growth
FROM c WHERE stars > stars_before / 4 ORDER BY rank LIMIT 20
"""


def repository_bus_factor(events: DataFrame) -> DataFrame:
    """The fewest accounts that made more than half of each repository's pushes.

    Accounts are counted by their number of pushes before these are ordered, so
    the busiest repository has no more rows to order than there are such numbers.
    """
    pushes = events.where((F.col("type") == PUSH) & F.col("actor.id").isNotNull() & F.col("repo.id").isNotNull())
    by_account = pushes.groupBy(F.col("repo.id").alias("repo_id"), F.col("actor.id").alias("account")).agg(F.count_distinct("event_id").alias("n"))
    levels = by_account.groupBy("repo_id", "n").agg(F.count(F.lit(1)).alias("accounts"))
    repository = Window.partitionBy("repo_id")
    busier = repository.orderBy(F.desc("n")).rowsBetween(Window.unboundedPreceding, -1)
    made = F.col("n") * F.col("accounts")
    levels = levels.select(
        "*", F.sum(made).over(repository).alias("all_pushes"),
        F.coalesce(F.sum(made).over(busier), F.lit(0)).alias("pushes_before"),
        F.coalesce(F.sum("accounts").over(busier), F.lit(0)).alias("accounts_before"),
    )
    # Of the first level that passes half, as many accounts as it takes.
    needed = F.expr("accounts_before + (all_pushes - 2 * pushes_before) div (2 * n) + 1")
    passing = 2 * (F.col("pushes_before") + made) > F.col("all_pushes")
    return levels.groupBy("repo_id").agg(
        F.first("all_pushes").alias("pushes"), F.sum("accounts").alias("pushers"),
        F.min_by(F.when(passing, needed), F.when(passing, F.col("accounts_before"))).alias("bus_factor"),
    )


REPOSITORY_BUS_FACTOR_SQL = """
WITH p AS (
  SELECT repo.id AS repo_id, actor.id AS a, count(DISTINCT event_id) AS n FROM repo_events
  WHERE type = 'PushEvent' AND actor.id IS NOT NULL AND repo.id IS NOT NULL GROUP BY 1, 2
), c AS (
  SELECT *, sum(n) OVER (PARTITION BY repo_id ORDER BY n DESC, a ROWS UNBOUNDED PRECEDING) AS done,
         row_number() OVER (PARTITION BY repo_id ORDER BY n DESC, a) AS i, sum(n) OVER (PARTITION BY repo_id) AS pushes
  FROM p
)
SELECT repo_id, any_value(pushes)::BIGINT AS pushes, count(*)::BIGINT AS pushers,
       (min(i) FILTER (WHERE 2 * done > pushes))::BIGINT AS bus_factor
FROM c GROUP BY 1
"""
