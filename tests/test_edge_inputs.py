"""Inputs that sample tables rarely hold; all rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from quarry.operators.sampling import poisson_quantiles
from quarry.plans import activity, ledger, ledger_tables, profiling
from quarry.session import scratch_path

GOOD = '{"id": "7", "type": "PushEvent", "created_at": "2026-01-01T00:00:00Z"%s}'


def test_id_log_with_windows_line_ends(spark):
    log = spark.createDataFrame([("16,17\r",), ("4",)], "line string")
    assert sorted((r.token, r.id) for r in profiling.id_tokens(log).where("id is not null").collect()) == [("16", 16), ("4", 4)]


def test_divisors_of_large_ids(spark):
    big = 2**62 + 2**61
    log = spark.createDataFrame([(f"2,4,{big},97,0",)], "line string")
    got = {(r.dividend, r.divisor) for r in profiling.divisible_id_pairs(log).collect()}
    assert got == {(4, 2), (big, 2), (big, 4), (0, 2), (0, 4), (0, big), (0, 97)}
    small = spark.createDataFrame([(",".join(map(str, range(1, 200))),)], "line string")
    got = {(r.dividend, r.divisor) for r in profiling.divisible_id_pairs(small, block=3).collect()}
    assert got == {(n, d) for n in range(1, 200) for d in range(1, n) if n % d == 0}
    # Large ids alone have small quotients, which are all that is tried.
    far = 10**17
    large = spark.createDataFrame([(",".join(str(far * n) for n in range(3, 60)),)], "line string")
    got = {(r.dividend // far, r.divisor // far) for r in profiling.divisible_id_pairs(large).collect()}
    assert got == {(n, d) for n in range(3, 60) for d in range(3, n) if n % d == 0}


def test_rows_without_load_time_are_loaded_once(spark):
    schema = "tx_date string, tx_time string, customer_id long, product_id long, quantity double, amount decimal(18,2), loaded_at timestamp"
    day = dt.datetime(2026, 1, 2)
    rows = spark.createDataFrame([("2026-01-01", "1:00 AM", i, 1, 1.0, None, day if i < 5 else None) for i in range(7)], schema)
    for job, total in ((ledger_tables.incremental_load, lambda df: df.count()), (ledger_tables.upsert_loads, lambda df: df.selectExpr("sum(copies)").first()[0])):
        root = scratch_path(spark, "loads")
        assert total(job(rows, root)) == 7
        assert total(job(rows, root)) == 7
        assert job(rows.limit(0), scratch_path(spark, "loads")).count() == 0


def test_quantiles_of_nothing_are_null(spark):
    rows = spark.createDataFrame([], "amount decimal(18,2)")
    assert [tuple(r) for r in ledger.approx_amount_quantiles(rows).collect()] == [(0.5, None), (0.9, None), (0.99, None)]


def test_poisson_means_are_exact_or_rejected():
    assert poisson_quantiles(100.0)[-1] == pytest.approx(1)
    with pytest.raises(ValueError):
        poisson_quantiles(800.0)


def test_events_from_unreadable_file_names_survive(spark):
    rows = [(1, "2026-01-01-5.json.gz"), (1, "other"), (2, "other"), (3, None)]
    got = activity.dedup_events(spark.createDataFrame(rows, "event_id long, archive_file string")).collect()
    assert {(r.event_id, r.archive_file) for r in got} == {(1, "2026-01-01-5.json.gz"), (2, "other"), (3, None)}
