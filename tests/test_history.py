"""Event history, roster copies and influence: reference SQL and small made-up inputs."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.plans import history as H
from quarry.plans import influence
from quarry.session import read_table
from tests.oracle import assert_matches_sql, duck

EVENT = "event_id long, type string, actor struct<id:long,login:string>, created_at timestamp"


def at(day: str, hour: int = 12) -> dt.datetime:
    return dt.datetime.fromisoformat(day).replace(hour=hour, tzinfo=dt.timezone.utc)


def date(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_against_sql(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    events, con = read_table(spark, base, "event_history"), duck(base)
    assert_matches_sql(H.member_weekly_trend(events, read_table(spark, base, "members")), con, H.MEMBER_WEEKLY_TREND_SQL)
    assert_matches_sql(H.account_login_history(events), con, H.ACCOUNT_LOGIN_HISTORY_SQL)
    assert_matches_sql(H.account_retention(events), con, H.ACCOUNT_RETENTION_SQL)
    assert_matches_sql(H.roster_churn(read_table(spark, base, "roster_snapshots")), con, H.ROSTER_CHURN_SQL)


def test_weekly_trend_over_the_turn_of_the_year(spark):
    events = spark.createDataFrame(
        [
            (1, "PushEvent", (1, "ann"), at("2025-12-22")),
            (2, "PushEvent", (1, "ann"), at("2025-12-28", 23)),
            (2, "PushEvent", (1, "ann"), at("2025-12-28", 23)),
            (3, "PushEvent", (1, "ann"), at("2026-01-05", 0)),
            (4, "PushEvent", (2, "Ann"), at("2026-01-05")),
            (5, "ForkEvent", None, at("2026-01-12")),
        ],
        EVENT,
    )
    members = spark.createDataFrame([(" ann\t",), ("ann",), ("bob",), (" ",)], "login string")
    got = [tuple(r) for r in H.member_weekly_trend(events, members).orderBy("week_start").collect()]
    weeks = ["2025-12-22", "2025-12-29", "2026-01-05", "2026-01-12"]
    assert got == [("ann", date(w), n, c) for w, n, c in zip(weeks, [2, 0, 1, 0], [None, -2, 1, -1])]


def test_login_periods_with_returns_and_ties(spark):
    events = spark.createDataFrame(
        [
            (1, "PushEvent", (1, "old"), at("2026-03-01", 1)),
            (2, "PushEvent", (1, "old"), at("2026-03-01", 2)),
            (3, "PushEvent", (1, "mid"), at("2026-03-02", 2)),
            (4, "PushEvent", (1, "New"), at("2026-03-02", 2)),
            (5, "PushEvent", (1, "old"), at("2026-03-04", 2)),
            (5, "PushEvent", (1, "old"), at("2026-03-04", 2)),
            (6, "PushEvent", (1, None), at("2026-03-05", 2)),
            (7, "PushEvent", (2, "old"), at("2026-03-01", 1)),
        ],
        EVENT,
    )
    got = H.account_login_history(events).orderBy("account_id", "valid_from")
    days = got.select("account_id", "login", F.dayofmonth("valid_from"), F.dayofmonth("valid_to"))
    assert [tuple(r) for r in days.collect()] == [(1, "old", 1, 2), (1, "New", 2, 4), (1, "old", 4, None), (2, "old", 1, None)]


def test_retention_lists_weeks_without_activity(spark):
    events = spark.createDataFrame(
        [
            (1, "PushEvent", (1, "a"), at("2026-03-02")),
            (2, "PushEvent", (2, None), at("2026-03-08")),
            (3, "PushEvent", (1, "b"), at("2026-03-16")),
            (4, "PushEvent", (3, "c"), at("2026-03-16")),
            (5, "PushEvent", None, at("2026-03-30")),
        ],
        EVENT,
    )
    got = [tuple(r) for r in H.account_retention(events).orderBy("cohort_week", "weeks_later").collect()]
    first, third = date("2026-03-02"), date("2026-03-16")
    assert got == [(first, 0, 2, 2, 1.0), (first, 1, 2, 0, 0.0), (first, 2, 2, 1, 0.5), (third, 0, 1, 1, 1.0)]


def test_roster_stays_end_at_an_empty_snapshot(spark):
    lines = [("2026-01-01", " ann\r"), ("2026-01-01", "ann"), ("2026-01-01", "bob"), ("2026-02-01", " "), ("2026-03-01", "ann")]
    snapshots = spark.createDataFrame([(date(d), login) for d, login in lines], "snapshot_date date, login string")
    got = {tuple(r) for r in H.roster_churn(snapshots).collect()}
    assert got == {
        ("ann", date("2026-01-01"), date("2026-02-01")),
        ("ann", date("2026-03-01"), None),
        ("bob", date("2026-01-01"), date("2026-02-01")),
    }


def test_empty_history(spark):
    events = spark.createDataFrame([], EVENT)
    assert H.account_retention(events).isEmpty()
    assert H.account_login_history(events).isEmpty()
    assert H.member_weekly_trend(events, spark.createDataFrame([("ann",)], "login string")).isEmpty()


LINK = "type string, actor struct<login:string>, repo struct<name:string>"


def exact_influence(links: set[tuple[str, str]], damping: float) -> dict[str, float]:
    """PageRank from its linear equations."""
    names = sorted({end for link in links for end in link})
    n = len(names)
    follows = np.zeros((n, n))
    for fan, owner in links:
        follows[names.index(owner), names.index(fan)] = 1
    out = follows.sum(axis=0)
    moves = np.where(out > 0, follows / np.maximum(out, 1), 1 / n)
    return dict(zip(names, np.linalg.solve(np.eye(n) - damping * moves, np.full(n, (1 - damping) / n))))


def test_influence_matches_the_exact_solution(spark):
    # A ring of three, a chain that leads into it, two accounts that only follow
    # each other, and rows that are no links.
    links = {("a", "b"), ("b", "c"), ("c", "a"), ("d", "a"), ("e", "d"), ("f", "e"), ("f", "z"), ("x", "y"), ("y", "x")}
    rows = [("WatchEvent", (fan,), (f"{owner}/repo/x",)) for fan, owner in links]
    rows += [("ForkEvent", ("a",), ("b/other",)), ("WatchEvent", ("a",), ("a/own",)), ("PushEvent", ("a",), ("q/q",))]
    rows += [("WatchEvent", ("a",), ("no-owner",)), ("WatchEvent", None, ("b/r",)), ("WatchEvent", ("",), ("b/r",)), ("ForkEvent", ("a",), ("/r",))]
    got = {r.login: r for r in influence.account_influence(spark.createDataFrame(rows, LINK), damping=0.5).collect()}
    want = exact_influence(links, damping=0.5)
    assert set(got) == set(want)
    for login, value in want.items():
        assert got[login].influence == pytest.approx(value, rel=1e-3)
        assert got[login].followers == sum(owner == login for _, owner in links)


def test_influence_without_links(spark):
    assert influence.account_influence(spark.createDataFrame([], LINK)).isEmpty()
