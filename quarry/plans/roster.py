"""Membership over time, from dated copies of the company roster."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.text import clean_login
from quarry.functions.time import utc_date
from quarry.operators.joins import bounded_broadcast
from quarry.plans.activity import PUSH
from quarry.plans.history import roster_churn


def pushes_while_member(history: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Pushes of everyone ever listed, counted only while the roster listed them.

    A copy of the roster holds from its day until the next one begins, the latest
    without end. Pushes are added up by login and day first, so the day, not a
    range, finds the copy that held, and no login's pushes meet in one task.
    """
    lines = snapshots.select(clean_login("login").alias("login"), "snapshot_date")
    listed = lines.where("login is not null").distinct()
    # One row per copy of the roster, so ordering them all together is bounded.
    next_copy = F.lead("snapshot_date").over(Window.orderBy("snapshot_date"))
    copies = lines.select("snapshot_date").distinct().withColumn("until", F.date_sub(next_copy, 1))
    last_day = history.agg(utc_date(F.max("created_at"))).scalar()
    held = copies.withColumn("last_day", last_day).withColumn("until", F.greatest("snapshot_date", F.coalesce("until", "last_day")))
    days = held.select("snapshot_date", F.explode(F.sequence("snapshot_date", "until")).alias("day"))

    pushes = history.where(F.col("type") == PUSH).select(F.col("actor.login").alias("login"), utc_date(F.col("created_at")).alias("day"), "event_id")
    daily = pushes.where("login is not null").groupBy("login", "day").agg(F.count_distinct("event_id").alias("n"))
    counted = daily.join(bounded_broadcast(days), "day").groupBy("login", "snapshot_date").agg(F.sum("n").alias("n"))
    return listed.join(counted, ["login", "snapshot_date"], "left").groupBy("login").agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("pushes")
    )


PUSHES_WHILE_MEMBER_SQL = """
WITH l AS (
  SELECT DISTINCT regexp_replace(login, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS login, snapshot_date
  FROM roster_snapshots
), d AS (
  SELECT snapshot_date, lead(snapshot_date) OVER (ORDER BY snapshot_date) AS next_date
  FROM (SELECT DISTINCT snapshot_date FROM roster_snapshots)
), p AS (
  SELECT DISTINCT event_id, actor.login AS login, created_at AT TIME ZONE 'UTC' AS at
  FROM event_history WHERE type = 'PushEvent'
)
SELECT l.login, count(DISTINCT p.event_id)::BIGINT AS pushes
FROM l JOIN d USING (snapshot_date)
LEFT JOIN p ON p.login = l.login AND p.at >= d.snapshot_date AND (d.next_date IS NULL OR p.at < d.next_date)
WHERE l.login <> '' GROUP BY 1
"""


def member_survival(snapshots: DataFrame) -> DataFrame:
    """Share of members still there after a number of days (Kaplan-Meier).

    Stays that were open at the latest copy count as at risk for as long as they
    were seen. Stays that begin with the earliest copy are left out: nobody knows
    when they began. One row per length of stay, of which there are no more than
    pairs of copies.
    """
    first, last = (snapshots.agg(f("snapshot_date")).scalar() for f in (F.min, F.max))
    stays = roster_churn(snapshots).withColumn("first", first).withColumn("last", last).where("joined_on > first")
    lengths = stays.groupBy(F.date_diff(F.coalesce("left_on", "last"), F.col("joined_on")).alias("days")).agg(
        F.count("left_on").alias("ended"), F.count_if(F.col("left_on").isNull()).alias("open")
    )
    by_days = Window.orderBy("days")
    at_risk = F.sum(F.col("ended") + F.col("open")).over(by_days.rowsBetween(0, Window.unboundedFollowing))
    staying = F.product(1 - F.col("ended") / F.col("at_risk")).over(by_days.rowsBetween(Window.unboundedPreceding, 0))
    return lengths.withColumn("at_risk", at_risk).select("days", "at_risk", "ended", "open", staying.alias("survival"))


MEMBER_SURVIVAL_SQL = """
WITH d AS (
  SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS number,
         lead(snapshot_date) OVER (ORDER BY snapshot_date) AS next_date
  FROM (SELECT DISTINCT snapshot_date FROM roster_snapshots)
), l AS (
  SELECT DISTINCT regexp_replace(login, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS login, snapshot_date
  FROM roster_snapshots
), r AS (
  SELECT *, number - row_number() OVER (PARTITION BY login ORDER BY number) AS run
  FROM l JOIN d USING (snapshot_date) WHERE login <> ''
), s AS (
  SELECT min(snapshot_date) AS joined_on, CASE WHEN max(number) < (SELECT max(number) FROM d) THEN max(next_date) END AS left_on
  FROM r GROUP BY login, run HAVING min(number) > 1
), n AS (
  SELECT coalesce(left_on, (SELECT max(snapshot_date) FROM d)) - joined_on AS days,
         count(left_on) AS ended, count(*) - count(left_on) AS open
  FROM s GROUP BY 1
), k AS (
  SELECT *, sum(ended + open) OVER (ORDER BY days DESC) AS at_risk FROM n
)
SELECT days::INTEGER AS days, at_risk::BIGINT AS at_risk, ended::BIGINT AS ended, open::BIGINT AS open,
       product(1 - ended / at_risk) OVER (ORDER BY days) AS survival
FROM k
"""
