"""Membership, funnels, reach, cores, sequences, shifts and roll-ups: SQL, brute force and made-up rows."""

from __future__ import annotations

import datetime as dt
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.plans import cores, funnel, levels, reach, rollup, roster, sequences, similarity
from quarry.session import read_table, scratch_path
from tests.oracle import assert_matches_sql, duck

EVENT = "event_id long, type string, actor struct<id:long,login:string>, repo struct<id:long,name:string>, created_at timestamp"
START = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def events(spark, rows):
    """Rows (account, type, repository, hours after the start)."""
    made = [
        (i, kind, None if a is None else (a, f"u{a}"), None if r is None else (r, f"o/{r}"), START + dt.timedelta(hours=h))
        for i, (a, kind, r, h) in enumerate(rows)
    ]
    return spark.createDataFrame(made, EVENT)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_against_sql(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    con, table = duck(base), lambda name: read_table(spark, base, name)
    assert_matches_sql(roster.pushes_while_member(table("event_history"), table("roster_snapshots")), con, roster.PUSHES_WHILE_MEMBER_SQL)
    assert_matches_sql(roster.member_survival(table("roster_snapshots")), con, roster.MEMBER_SURVIVAL_SQL)
    assert_matches_sql(funnel.account_funnel(table("event_history")), con, funnel.ACCOUNT_FUNNEL_SQL)
    assert_matches_sql(similarity.similar_repositories(table("repo_events")), con, similarity.SIMILAR_REPOSITORIES_SQL)
    assert_matches_sql(rollup.sales_rollup(table("purchases"), table("products")), con, rollup.SALES_ROLLUP_SQL)


def test_pushes_between_two_stays_do_not_count(spark):
    lines = [("2026-01-01", " ann\t"), ("2026-01-01", "ann"), ("2026-01-03", ""), ("2026-01-05", "ann"), ("2026-01-05", "bob")]
    snapshots = spark.createDataFrame([(dt.date.fromisoformat(d), login) for d, login in lines], "snapshot_date date, login string")
    hours = [-1, 0, 47, 48, 95, 96, 5000]
    rows = [(i, "PushEvent", (1, "ann"), None, START + dt.timedelta(hours=h)) for i, h in enumerate(hours)]
    history = spark.createDataFrame(rows + rows[2:3], EVENT)
    got = {r.login: r.pushes for r in roster.pushes_while_member(history, snapshots).collect()}
    assert got == {"ann": 4, "bob": 0}
    assert roster.pushes_while_member(history.limit(0), snapshots).where("pushes > 0").count() == 0


def test_survival_with_open_stays(spark):
    days = [dt.date(2026, 1, 1) + dt.timedelta(days=10 * i) for i in range(5)]
    listed = {"old": [0, 1, 2, 3, 4], "a": [1], "b": [1, 2], "c": [1, 2, 3, 4], "d": [3, 4], "e": [2]}
    snapshots = spark.createDataFrame([(days[i], login) for login, at in listed.items() for i in at], "snapshot_date date, login string")
    got = [tuple(r) for r in roster.member_survival(snapshots).orderBy("days").collect()]
    assert [r[:4] for r in got] == [(10, 5, 2, 1), (20, 2, 1, 0), (30, 1, 0, 1)]
    assert [r[4] for r in got] == pytest.approx([3 / 5, 3 / 10, 3 / 10])


def plain_funnel(rows):
    reached = [set(), set(), set()]
    for a in {r[0] for r in rows} - {None}:
        star, fork, push = ([h for b, k, _, h in rows if b == a and k == kind] for kind in funnel.STEPS)
        pairs = [(s, f) for s, f in product(star, fork) if s < f <= s + 168]
        triples = [1 for (s, f), p in product(pairs, push) if f < p <= s + 168]
        for found, names in zip((star, pairs, triples), reached):
            names |= {a} if found else set()
    return [len(names) for names in reached]


def test_funnel_matches_all_triples(spark):
    rng = np.random.default_rng(4)
    for scale in (0.2, 3, 90):
        hours = np.round(rng.exponential(scale, 900), 1).tolist()
        rows = [(int(a), str(k), 1, h) for a, k, h in zip(rng.integers(0, 150, 900), rng.choice(funnel.STEPS, 900), hours)]
        got = funnel.account_funnel(events(spark, rows + [(None, "WatchEvent", 1, 0)])).orderBy("step").collect()
        assert [r.accounts for r in got] == plain_funnel(rows)
    empty = funnel.account_funnel(events(spark, rows).limit(0)).orderBy("step").collect()
    assert [(r.step, r.accounts, r.share) for r in empty] == [(1, 0, None), (2, 0, None), (3, 0, None)]


def test_days_are_added_without_reading_earlier_ones(spark):
    rng = np.random.default_rng(2)
    rows = [(int(a), "PushEvent", 1, int(h)) for a, h in zip(rng.integers(0, 3000, 20000), rng.integers(0, 24 * 60, 20000)) if not 24 * 5 <= h < 24 * 39]
    table = events(spark, rows + [(None, "PushEvent", 1, 1)])
    path = scratch_path(spark, "reach")
    day = lambda n: F.lit(START + dt.timedelta(days=n))
    reach.add_days(table.where(F.col("created_at") < day(50)), path)
    before = {r.day: r.accounts_est for r in reach.rolling_distinct(spark, path).collect()}
    # Earlier days hold other events now; they must not count.
    later = table.where(F.col("created_at") >= day(50)).union(events(spark, [(10_000 + i, "PushEvent", 1, 5) for i in range(500)]))
    reach.add_days(later, path)
    got = {r.day: r.accounts_est for r in reach.rolling_distinct(spark, path).collect()}
    assert len(got) == 60 and before.items() <= got.items()
    for n in range(60):
        exact = len({a for a, _, _, h in rows if n - 27 <= h // 24 <= n})
        assert got[(START + dt.timedelta(days=n)).date()] == pytest.approx(exact, rel=0.05)


def plain_cores(links):
    """Peel nodes of too few links for k = 1, 2, ..."""
    core, k, left = {}, 0, set(links)
    while left:
        k += 1
        while True:
            degree = {}
            for link in left:
                for node in link:
                    degree[node] = degree.get(node, 0) + 1
            weak = {node for node, d in degree.items() if d < k}
            if not weak:
                break
            left = {link for link in left if not weak & set(link)}
        for link in left:
            core.update({node: k for node in link})
    return core


def test_cores_match_peeling(spark):
    rng = np.random.default_rng(7)
    pairs = [(int(a), int(r)) for a, r in zip(rng.zipf(1.5, 700) % 60, rng.integers(0, 50, 700))] + [(100 + i // 2, 200 + (i + 1) // 2) for i in range(30)]
    rows = [(a, "PushEvent" if i % 2 else "PullRequestEvent", r, i) for i, (a, r) in enumerate(pairs + pairs[:50])]
    got = cores.collaboration_cores(events(spark, rows + [(None, "PushEvent", 1, 0), (1, "PushEvent", None, 0), (999, "ForkEvent", 1, 0)])).collect()
    links = {(("account", a), ("repository", r)) for a, r in pairs}
    assert {(r.kind, r.id): r.core for r in got} == plain_cores(links)
    assert all(r.links == sum((r.kind, r.id) in link for link in links) for r in got)
    assert cores.collaboration_cores(events(spark, rows).limit(0)).count() == 0


def test_one_busy_account_makes_no_repositories_similar(spark):
    rows = [(a, "WatchEvent", r, 0) for r in range(400) for a in (1, 1000 + r)] + [(a, "ForkEvent", r, 0) for r in (900, 901) for a in range(50, 90)]
    table = events(spark, rows)
    got = [tuple(r) for r in similarity.similar_repositories(table).collect()]
    assert got == [(900, 901, 40, 1.0)]
    fans = table.select(F.col("repo.id").alias("repo"), F.col("actor.id").alias("fan"))
    sizes = fans.groupBy("repo").agg(F.count(F.lit(1)).alias("fans"))
    assert similarity._candidates(fans, sizes, 0.5, 64).count() == 1


def test_sequences_match_all_tuples(spark):
    rng = np.random.default_rng(3)
    sales = [(int(c), int(p), f"2026-01-{d:02d}") for c, p, d in zip(rng.integers(1, 40, 900), rng.zipf(1.6, 900) % 9, rng.integers(1, 29, 900))]
    table = spark.createDataFrame(sales + [(1000, 3, "2026-01-05")] * 5, "customer_id long, product_id long, tx_date string")
    got = {tuple(r.products): (r.customers, r.share) for r in sequences.purchase_sequences(table, 0.4).collect()}

    def follows(basket, wanted):
        done = ""
        for p in wanted:
            done = min((d for q, d in basket if q == p and d > done), default=None)
            if done is None:
                return False
        return True

    baskets = {}
    for c, p, d in sales:
        baskets.setdefault(c, set()).add((p, d))
    want, level = {}, [()]
    while level:
        counts = {s + (p,): sum(follows(b, s + (p,)) for b in baskets.values()) for s in level for p in range(9)}
        level = [s for s, n in counts.items() if n / len(baskets) >= 0.4]
        want |= {s: (counts[s], counts[s] / len(baskets)) for s in level if len(s) > 1}
    assert got == want and max(map(len, want)) >= 4
    assert sequences.purchase_sequences(table.limit(0)).count() == 0


def test_shifts_of_made_up_sales():
    rng = np.random.default_rng(1)
    right = wrong = 0
    for i in range(100):
        at = int(rng.integers(28, 63))
        draw = [rng.normal, lambda m, s, n: m + s * (rng.exponential(1, n) - 1)][i % 2]
        found = levels.shifts(np.concatenate([draw(100, 10, at), draw(130 if i % 3 else 70, 10, 90 - at)]))
        right += len(found) == 1 and abs(found[0] - at) <= 2
        wrong += bool(levels.shifts(rng.lognormal(0, 2, 90)))
    assert right >= 90 and wrong <= 5
    assert levels.shifts(np.repeat([5.0, 6.0], [30, 60])) == [30] and levels.shifts(np.full(90, 3.0)) == []
    assert levels.shifts(np.tile([0, 0, 1, 5, 9, 30, 2.0], 13)[:90]) == []


def test_shifts_of_a_ledger(spark):
    rows = [(7, str(dt.date(2026, 1, 1) + dt.timedelta(days=i)), 10.0 if i < 40 else 20.0) for i in range(80)] + [(8, "2026-01-05", None), (9, "2026-03-21", 5.0)]
    table = spark.createDataFrame(rows, "product_id long, tx_date string, amount double")
    assert [tuple(r) for r in levels.spend_change_points(table).collect()] == [(7, dt.date(2026, 2, 10), 10.0, 20.0)]
    assert levels.spend_change_points(table.limit(0)).count() == 0


def test_rollup_levels_add_up(spark):
    sales = spark.createDataFrame(
        [("2026-01-05", 1, 1, 2.0, "1.50"), ("2026-02-05", 1, 1, None, None), ("2026-02-06", 1, 5, 1.0, "2.00")],
        "tx_date string, customer_id long, product_id long, quantity double, amount string",
    ).withColumn("amount", F.col("amount").cast("decimal(18,2)"))
    names = spark.createDataFrame([(1, "one"), (2, "two")], "product_id long, name string")
    got = {(r.level, r.month, r.product_id, r.name): (r.sales, r.customers, r.units, float(r.amount)) for r in rollup.sales_rollup(sales, names).collect()}
    assert len(got) == 8 and got["total", None, None, None] == (3, 1, 3.0, 3.5)
    assert got["product", None, 1, "one"] == (2, 1, 2.0, 1.5) and got["month_product", "2026-02", 1, "one"] == (1, 1, 0.0, 0.0)
    assert rollup.sales_rollup(sales.limit(0), names).count() == 0
