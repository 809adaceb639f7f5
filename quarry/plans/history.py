"""Reports over the long-term event history and the dated copies of the roster.

Weeks are ISO weeks in UTC and are named by their Monday. Every job reduces the
history to weeks, or to changes of a login, before anything is ordered, so the
busiest account never fills one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.text import clean_login
from quarry.functions.time import utc_date, utc_hour
from quarry.operators.joins import bounded_broadcast, semi_join
from quarry.plans.activity import PUSH
from quarry.sources.members import clean_members


def _monday(ts: Column) -> Column:
    return F.trunc(utc_date(ts), "week")


def member_weekly_trend(history: DataFrame, members: DataFrame) -> DataFrame:
    """Per member and week, distinct pushes and the change since the week before.

    A member's weeks run from the first one with a push to the latest week of
    the whole history; weeks in between without a push count 0.
    """
    last_week = history.agg(_monday(F.max("created_at"))).scalar()
    pushes = history.where(F.col("type") == PUSH).select(
        F.col("actor.login").alias("login"), _monday(F.col("created_at")).alias("week"), "event_id"
    )
    weekly = semi_join(pushes, clean_members(members), "login").groupBy("login", "week").agg(
        F.count_distinct("event_id").alias("n")
    )
    weeks = Window.partitionBy("login").orderBy("week")
    until = F.coalesce(F.date_sub(F.lead("week").over(weeks), 7), F.col("last_week"))
    filled = (
        weekly.withColumn("last_week", last_week)
        .withColumn("until", until)
        .select("login", "week", "n", F.explode(F.expr("sequence(week, until, interval 7 days)")).alias("week_start"))
        .withColumn("pushes", F.when(F.col("week_start") == F.col("week"), F.col("n")).otherwise(0))
    )
    before = F.lag("pushes").over(Window.partitionBy("login").orderBy("week_start"))
    return filled.select("login", "week_start", "pushes", (F.col("pushes") - before).alias("change"))


MEMBER_WEEKLY_TREND_SQL = """
WITH m AS (
  SELECT DISTINCT regexp_replace(login, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS login FROM members
), p AS (
  SELECT actor.login AS login, date_trunc('week', created_at AT TIME ZONE 'UTC')::DATE AS week,
         count(DISTINCT event_id) AS n
  FROM event_history WHERE type = 'PushEvent' AND actor.login IN (SELECT login FROM m WHERE login <> '')
  GROUP BY 1, 2
), span AS (
  SELECT login, min(week) AS first,
         (SELECT date_trunc('week', max(created_at AT TIME ZONE 'UTC'))::DATE FROM event_history) AS last
  FROM p GROUP BY 1
), grid AS (
  SELECT login, unnest(generate_series(first, last, INTERVAL 7 DAY))::DATE AS week_start FROM span
)
SELECT g.login, g.week_start, coalesce(p.n, 0)::BIGINT AS pushes,
       (coalesce(p.n, 0) - lag(coalesce(p.n, 0)) OVER (PARTITION BY g.login ORDER BY g.week_start))::BIGINT AS change
FROM grid g LEFT JOIN p ON p.login = g.login AND p.week = g.week_start
"""


def account_login_history(history: DataFrame) -> DataFrame:
    """Periods in which an account used one login, each ending where the next begins.

    Of events at the same instant the one with the largest id decides. Changes
    are found within each account's hours first; only the first event of an
    hour and those changes are then ordered per account.
    """
    seen = (
        history.where("actor.id is not null and actor.login is not null")
        .groupBy(F.col("actor.id").alias("account_id"), "created_at")
        .agg(F.max(F.struct("event_id", "actor.login"))["login"].alias("login"))
    )
    in_hour = Window.partitionBy("account_id", "hour").orderBy("created_at")
    per_account = Window.partitionBy("account_id").orderBy("created_at")
    changed = ~F.col("login").eqNullSafe(F.col("before"))
    periods = (
        seen.withColumn("hour", utc_hour(F.col("created_at")))
        .withColumn("before", F.lag("login").over(in_hour))
        .where(changed)
        .withColumn("before", F.lag("login").over(per_account))
        .where(changed)
    )
    return periods.select(
        "account_id",
        "login",
        F.col("created_at").alias("valid_from"),
        F.lead("created_at").over(per_account).alias("valid_to"),
    )


ACCOUNT_LOGIN_HISTORY_SQL = """
WITH e AS (
  SELECT actor.id AS account_id, created_at, arg_max(actor.login, event_id) AS login
  FROM event_history WHERE actor.id IS NOT NULL AND actor.login IS NOT NULL GROUP BY 1, 2
), c AS (
  SELECT *, lag(login) OVER (PARTITION BY account_id ORDER BY created_at) AS before FROM e
)
SELECT account_id, login, created_at AS valid_from,
       lead(created_at) OVER (PARTITION BY account_id ORDER BY created_at) AS valid_to
FROM c WHERE before IS DISTINCT FROM login
"""


def account_retention(history: DataFrame) -> DataFrame:
    """Per week of first activity, the accounts active again in each later week.

    Every account is reduced to the set of its active weeks, so one shuffle by
    account gives both its cohort and its returns.
    """
    rows = history.where("actor.id is not null")
    last_week = rows.agg(_monday(F.max("created_at"))).scalar()
    active_weeks = rows.groupBy("actor.id").agg(F.collect_set(_monday(F.col("created_at"))).alias("weeks"))
    returns = (
        active_weeks.select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week"))
        .groupBy("cohort_week", "week")
        .count()
    )
    # One row per cohort, with as many entries as there are weeks.
    cohorts = returns.groupBy("cohort_week").agg(
        F.map_from_entries(F.collect_list(F.struct("week", "count"))).alias("active")
    )
    grid = cohorts.withColumn("last_week", last_week).select(
        "cohort_week", "active", F.explode(F.expr("sequence(cohort_week, last_week, interval 7 days)")).alias("week")
    )
    accounts = F.col("active")[F.col("cohort_week")]
    active = F.coalesce(F.try_element_at("active", F.col("week")), F.lit(0))
    return grid.select(
        "cohort_week",
        (F.date_diff("week", "cohort_week") / 7).cast("int").alias("weeks_later"),
        accounts.alias("accounts"),
        active.cast("bigint").alias("active"),
        (active / accounts).alias("share"),
    )


ACCOUNT_RETENTION_SQL = """
WITH a AS (
  SELECT DISTINCT actor.id AS id, date_trunc('week', created_at AT TIME ZONE 'UTC')::DATE AS week
  FROM event_history WHERE actor.id IS NOT NULL
), f AS (
  SELECT id, min(week) AS cohort_week FROM a GROUP BY 1
), c AS (
  SELECT cohort_week, count(*) AS accounts FROM f GROUP BY 1
), g AS (
  SELECT *, unnest(generate_series(cohort_week, (SELECT max(week) FROM a), INTERVAL 7 DAY))::DATE AS week FROM c
), r AS (
  SELECT cohort_week, week, count(*) AS active FROM a JOIN f USING (id) GROUP BY 1, 2
)
SELECT cohort_week, ((week - cohort_week) / 7)::INTEGER AS weeks_later, accounts::BIGINT AS accounts,
       coalesce(active, 0)::BIGINT AS active, coalesce(active, 0) / accounts AS share
FROM g LEFT JOIN r USING (cohort_week, week)
"""


def roster_churn(snapshots: DataFrame) -> DataFrame:
    """When each member joined and left the roster; a return is a stay of its own.

    ``snapshots`` holds one line per ``login`` and ``snapshot_date``. A stay
    ends at the first snapshot without the member.
    """
    # One row per snapshot, so ordering them all together is bounded.
    in_order = Window.orderBy("snapshot_date")
    calendar = snapshots.select("snapshot_date").distinct().select(
        "snapshot_date",
        F.row_number().over(in_order).alias("number"),
        F.lead("snapshot_date").over(in_order).alias("next_date"),
    )
    listed = (
        snapshots.select(clean_login("login").alias("login"), "snapshot_date").where("login is not null").distinct()
    )
    run = F.col("number") - F.row_number().over(Window.partitionBy("login").orderBy("number"))
    return (
        listed.join(bounded_broadcast(calendar), "snapshot_date")
        .withColumn("run", run)
        .groupBy("login", "run")
        .agg(F.min("snapshot_date").alias("joined_on"), F.max_by("next_date", "number").alias("left_on"))
        .drop("run")
    )


ROSTER_CHURN_SQL = """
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
)
SELECT login, min(snapshot_date) AS joined_on,
       CASE WHEN max(number) < (SELECT max(number) FROM d) THEN max(next_date) END AS left_on
FROM r GROUP BY login, run
"""
