"""Activity-archive jobs bound to a folder of Parquet tables.

Each function takes a session and the folder holding ``repo_events.parquet``,
``event_history.parquet`` and the rosters and returns the job's result DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.time import utc_date
from quarry.plans import activity as A
from quarry.plans import cores, funnel, history, influence, reach, repositories, roster, similarity
from quarry.session import read_table, scratch_path


def _events(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "repo_events")


def _members(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "members")


def member_leaderboard(spark: SparkSession, base: str) -> DataFrame:
    return A.member_leaderboard(_events(spark, base), _members(spark, base))


def top_pushers_per_hour(spark: SparkSession, base: str) -> DataFrame:
    return A.top_pushers_per_hour(_events(spark, base))


def push_event_share(spark: SparkSession, base: str) -> DataFrame:
    return A.push_event_share(_events(spark, base))


def event_type_counts(spark: SparkSession, base: str) -> DataFrame:
    return A.event_type_counts(_events(spark, base))


def members_without_activity(spark: SparkSession, base: str) -> DataFrame:
    return A.members_without_activity(_events(spark, base), _members(spark, base))


def login_case_conflicts(spark: SparkSession, base: str) -> DataFrame:
    return A.login_case_conflicts(_events(spark, base), _members(spark, base))


def member_daily_commits(spark: SparkSession, base: str) -> DataFrame:
    return A.member_daily_commits(_events(spark, base), _members(spark, base))


def repo_push_leaderboard(spark: SparkSession, base: str) -> DataFrame:
    return A.repo_push_leaderboard(_events(spark, base))


def hourly_event_type_counts(spark: SparkSession, base: str) -> DataFrame:
    return A.hourly_event_type_counts(_events(spark, base))


def dedup_repo_events(spark: SparkSession, base: str) -> DataFrame:
    """De-duplicate the archive, write it as a Parquet table, read it back."""
    out = scratch_path(spark, "dedup_repo_events")
    A.dedup_events(_events(spark, base)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def late_event_report(spark: SparkSession, base: str) -> DataFrame:
    return A.late_event_report(_events(spark, base))


def member_filter_udf(spark: SparkSession, base: str) -> DataFrame:
    name = A.register_membership_function(spark, _members(spark, base))
    return A.member_rows_via_function(_events(spark, base), name)


def approx_top_actors(spark: SparkSession, base: str) -> DataFrame:
    return A.heavy_actors(_events(spark, base))


def approx_distinct_actors_per_hour(spark: SparkSession, base: str) -> DataFrame:
    return A.approx_distinct_actors_per_hour(_events(spark, base))


def redelivered_events(spark: SparkSession, base: str) -> DataFrame:
    return A.redelivered_events(_events(spark, base))


def actor_sessions(spark: SparkSession, base: str) -> DataFrame:
    return A.actor_sessions(_events(spark, base), 30)


def member_weekly_trend(spark: SparkSession, base: str) -> DataFrame:
    return history.member_weekly_trend(read_table(spark, base, "event_history"), _members(spark, base))


def account_login_history(spark: SparkSession, base: str) -> DataFrame:
    return history.account_login_history(read_table(spark, base, "event_history"))


def account_retention(spark: SparkSession, base: str) -> DataFrame:
    return history.account_retention(read_table(spark, base, "event_history"))


def roster_churn(spark: SparkSession, base: str) -> DataFrame:
    return history.roster_churn(read_table(spark, base, "roster_snapshots"))


def account_influence(spark: SparkSession, base: str) -> DataFrame:
    return influence.account_influence(_events(spark, base))


def pushes_while_member(spark: SparkSession, base: str) -> DataFrame:
    return roster.pushes_while_member(read_table(spark, base, "event_history"), read_table(spark, base, "roster_snapshots"))


def member_survival(spark: SparkSession, base: str) -> DataFrame:
    return roster.member_survival(read_table(spark, base, "roster_snapshots"))


def account_funnel(spark: SparkSession, base: str) -> DataFrame:
    return funnel.account_funnel(read_table(spark, base, "event_history"), within_days=7)


def rolling_distinct_accounts(spark: SparkSession, base: str) -> DataFrame:
    """Store the sketches of all days but the last, add the last day, then merge them."""
    events, path = read_table(spark, base, "event_history"), scratch_path(spark, "daily-accounts")
    last_day = events.agg(utc_date(F.max("created_at"))).scalar()
    reach.add_days(events.where(utc_date(F.col("created_at")) < last_day), path)
    reach.add_days(events, path)
    return reach.rolling_distinct(spark, path, days=28)


def collaboration_cores(spark: SparkSession, base: str) -> DataFrame:
    return cores.collaboration_cores(_events(spark, base))


def similar_repositories(spark: SparkSession, base: str) -> DataFrame:
    return similarity.similar_repositories(_events(spark, base), min_similarity=0.5, min_fans=2)


def trending_repositories(spark: SparkSession, base: str) -> DataFrame:
    return repositories.trending_repositories(read_table(spark, base, "event_history"), k=20)


def repository_bus_factor(spark: SparkSession, base: str) -> DataFrame:
    return repositories.repository_bus_factor(_events(spark, base))
