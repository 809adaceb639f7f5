"""Physical-plan checks: pushdown, pruning, join strategy, no Python per row."""

from __future__ import annotations

import re

import pytest

from quarry.plans import activity as A
from quarry.plans import catalog as C
from quarry.plans import cores, influence
from quarry.plans import ledger as L
from quarry.plans import promotions as PR
from quarry.plans import queries_activity as QA
from quarry.plans import queries_ledger as QL
from quarry.session import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON = re.compile(r"ArrowEvalPython|BatchEvalPython|MapInPandas|MapInArrow|FlatMapGroupsInPandas")


@pytest.mark.parametrize(
    "fn",
    [
        QA.member_leaderboard,
        QA.top_pushers_per_hour,
        QA.member_daily_commits,
        QA.dedup_repo_events,
        QA.actor_sessions,
        QL.customer_spend_totals,
        QL.rank_pairs_by_month,
        QL.customer_baskets,
        QL.product_sales_report,
        QL.divisible_id_pairs,
        QL.sample_exact_replace,
    ],
    ids=lambda f: f.__name__,
)
def test_no_python_in_plans(spark, sf0001, fn):
    assert not PYTHON.search(_plan(fn(spark, sf0001)))


def test_member_filter_function_is_a_broadcast_semi_join(spark, sf0001):
    plan = _plan(QA.member_filter_udf(spark, sf0001))
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan
    assert not PYTHON.search(plan)


def test_leaderboard_pushes_filter_and_prunes_columns(spark, sf0001):
    events, members = read_table(spark, sf0001, "repo_events"), read_table(spark, sf0001, "members")
    plan = _plan(A.member_leaderboard(events, members))
    assert "EqualTo(type,PushEvent)" in plan
    assert re.search(r"ReadSchema: struct<type:string,actor:struct<login:string>>", plan) or (
        "actor:struct<login:string>" in plan and "payload" not in plan
    )
    assert "TakeOrderedAndProject" in plan
    assert "BroadcastHashJoin" in plan


def test_sales_aggregate_before_catalog_join(spark, sf0001):
    ledger, products = read_table(spark, sf0001, "purchases"), read_table(spark, sf0001, "products")
    plan = _plan(C.product_sales_report(ledger, products))
    join_at = plan.find("Join")
    agg_at = plan.find("HashAggregate", join_at)
    assert join_at >= 0 and agg_at > join_at  # the aggregate sits below the join


def test_partial_aggregation_for_hot_keys(spark, sf0001):
    plan = _plan(L.customer_spend_totals(read_table(spark, sf0001, "purchases")))
    assert plan.count("HashAggregate") >= 2  # partial before the shuffle, final after


def test_promotion_ledger_scans_once_for_sales_and_gifts(spark, sf0001):
    plan = _plan(PR.sales_and_gifts(read_table(spark, sf0001, "purchases")))
    assert plan.count("Scan parquet") == 1 and "Generate inline" in plan


def test_promotions_scan_the_ledger_twice(spark, sf0001):
    ledger = read_table(spark, sf0001, "purchases")
    for job in (PR.promotion_ledger, PR.new_gift_recipients):
        assert len(re.findall(r"FileScan parquet", _plan(job(ledger)))) == 2


def test_cores_are_joined_without_sending_them_to_all_executors(spark):
    links = spark.createDataFrame([(1, 2)], "account long, repository long")
    found = spark.createDataFrame([(2, 2)], "repository long, core long")
    assert "Broadcast" not in _plan(cores._supported(links, "account", "repository", found))


def test_influence_is_passed_on_without_sending_it_to_all_executors(spark):
    weighted = spark.createDataFrame([("a", "b", 0.5)], "fan string, owner string, weight double")
    received = spark.createDataFrame([("a", 1.0)], "fan string, received double")
    assert "Broadcast" not in _plan(influence._pass_on(received, weighted))


def test_sessions_take_the_events_once(spark, sf0001):
    assert "Join" not in _plan(QA.actor_sessions(spark, sf0001))


def test_single_events_are_kept_where_they_lie(spark, sf0001):
    events = read_table(spark, sf0001, "repo_events")
    plan = _plan(A.dedup_events(events))
    assert re.search(r"BroadcastHashJoin .*LeftAnti", plan)
    copies = events.limit(5).union(events.limit(5))
    assert A.dedup_events(copies).count() == copies.select("event_id").distinct().count()


def test_ids_kept_in_memory_are_not_read_again_to_find_repeats(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(row):
        read.add(1)
        return row

    rows = spark.sparkContext.parallelize([(1, "2026-03-14-1.json.gz"), (1, "2026-03-14-0.json.gz"), (2, "x")]).map(counted)
    events = spark.createDataFrame(rows, "event_id long, archive_file string")
    ids = events.select("event_id").persist()
    assert (ids.count(), read.value) == (3, 3)
    found = A.dedup_events(events)
    assert read.value == 3
    assert sorted(tuple(r) for r in found.collect()) == [(1, "2026-03-14-0.json.gz"), (2, "x")]
    ids.unpersist()
