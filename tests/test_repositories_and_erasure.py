"""Trending repositories, bus factor and erasure: SQL and small made-up tables."""

from __future__ import annotations

import pytest

from quarry.plans import erasure, repositories
from quarry.session import read_table, scratch_path
from tests.oracle import assert_matches_sql, duck
from tests.test_trends import events


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_against_sql(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    con, table = duck(base), lambda name: read_table(spark, base, name)
    assert_matches_sql(repositories.trending_repositories(table("event_history")), con, repositories.TRENDING_REPOSITORIES_SQL)
    assert_matches_sql(repositories.repository_bus_factor(table("repo_events")), con, repositories.REPOSITORY_BUS_FACTOR_SQL)
    tables = [table(name) for name in ("purchases", "purchase_records", "id_log")]
    report = erasure.erase_customers(*tables, [1000], scratch_path(spark, "erased"))
    assert_matches_sql(report, con, erasure.CUSTOMER_ERASURE_SQL)


def test_stars_count_once_per_period(spark):
    day = 24
    rows = [(a, "WatchEvent", 1, 40 * day) for a in (1, 2, 3)] + [(1, "WatchEvent", 1, 39 * day), (1, "WatchEvent", 1, 33 * day + 23)]
    rows += [(a, "WatchEvent", 2, 34 * day) for a in (1, 2)] + [(a, "WatchEvent", 3, 20 * day) for a in range(9)] + [(None, "WatchEvent", 2, 40 * day), (5, "PushEvent", 9, 40 * day)]
    got = [tuple(r) for r in repositories.trending_repositories(events(spark, rows)).collect()]
    assert got == [(1, 1, 3, 1, 2.75), (2, 2, 2, 0, 2.0)]
    assert repositories.trending_repositories(events(spark, rows).limit(0)).count() == 0


def test_exactly_half_of_the_pushes_is_not_enough(spark):
    made = {1: [5], 2: [3, 3], 3: [4, 2, 2], 4: [5, 2, 2], 5: [1] * 9, 6: [6, 2, 2, 2, 2, 2]}
    rows = [(a, "PushEvent", repo, i) for repo, counts in made.items() for a, n in enumerate(counts) for i in range(n)]
    table = events(spark, rows)
    got = {r.repo_id: (r.pushes, r.pushers, r.bus_factor) for r in repositories.repository_bus_factor(table.union(table)).collect()}
    assert {repo: factor for repo, (_, _, factor) in got.items()} == {1: 1, 2: 2, 3: 2, 4: 1, 5: 5, 6: 3}
    assert all(got[repo][:2] == (sum(n), len(n)) for repo, n in made.items())


def test_only_mentions_are_erased(spark):
    # Made-up customers and records.
    sales = spark.createDataFrame([(1, 7), (2, 7), (2, 8), (1, 7)], "customer_id long, product_id long")
    lines = ["d#t#0001#5", "d#t#C-2 #5", "d#t#1 2#5", "d#t#12#5", "short", "", "d#t##1"]
    records = spark.createDataFrame([("f", x) for x in lines * 2], "file_name string, line string")
    logged = ["1, 2,3", "n/a,,03 ,", "01", "", "1 1,11", "1, 2,3"]
    log = spark.createDataFrame([(x,) for x in logged], "line string")
    out = scratch_path(spark, "erased")
    got = {r.table_name: tuple(r)[1:] for r in erasure.erase_customers(sales, records, log, [1, 2, 2], out).collect()}
    assert got == {"purchases": (4, 4, 0), "purchase_records": (14, 4, 10), "id_log": (6, 5, 6)}
    assert sorted(r.line for r in spark.read.parquet(f"{out}/id_log").collect()) == sorted(["3", "n/a,,03 ,", "", "", "1 1,11", "3"])
    assert sorted(r.line for r in spark.read.parquet(f"{out}/purchase_records").collect()) == sorted((lines[2:]) * 2)
    none = erasure.erase_customers(sales.limit(0), records, log.limit(0), [], scratch_path(spark, "erased")).collect()
    assert [r.mentions for r in none] == [0, 0, 0]
