"""Backfills from raw files, stock cover and demand: reference SQL and made-up inputs."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest

from quarry.plans import backfill as B
from quarry.plans import stock
from quarry.session import read_table
from tests.oracle import assert_matches_sql, duck

LINE = "file_name string, line string"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_against_sql(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    ledger, con = read_table(spark, base, "purchases"), duck(base)
    assert_matches_sql(B.missing_sales(read_table(spark, base, "purchase_records"), ledger), con, B.LEDGER_BACKFILL_SQL)
    assert_matches_sql(stock.stock_cover(ledger, read_table(spark, base, "products")), con, stock.STOCK_COVER_SQL)


def event(event_id: object, **fields: object) -> str:
    return json.dumps({"id": event_id, "type": "PushEvent", "created_at": "2026-03-14T09:00:00Z", **fields})


def sales(spark, rows):
    return spark.createDataFrame([(d.isoformat(), p, q) for d, p, q in rows], "tx_date string, product_id long, quantity double")


def test_stock_cover_of_unusual_products(spark):
    ledger = sales(spark, [(dt.date(2026, 3, 1), 1, 3.0), (dt.date(2026, 3, 1), 1, None), (dt.date(2026, 3, 10), 9, 1.0), (dt.date(2026, 3, 2), 3, 5.0)])
    products = spark.createDataFrame([(1, "a", 6), (2, "b", 6), (3, "c", None), (4, "d", 0)], "product_id long, name string, stock long")
    got = [tuple(r)[3:] for r in stock.stock_cover(ledger, products).orderBy("product_id").collect()]
    assert got == [(3.0, 0.3, pytest.approx(20.0)), (0.0, 0.0, None), (5.0, 0.5, None), (0.0, 0.0, None)]
    assert [r.daily_units for r in stock.stock_cover(ledger.limit(0), products).collect()] == [0.0] * 4


@pytest.mark.parametrize("days", [28, 33])
def test_forecast_continues_a_weekly_pattern(spark, days):
    start, pattern = dt.date(2026, 3, 2), [5.0, 0.0, 1.0, 2.0, 8.0, 0.0, 3.0]
    rows = [(start + dt.timedelta(i), 1, pattern[i % 7]) for i in range(days) if pattern[i % 7]]
    rows += [(start, 2, None), (start + dt.timedelta(days - 1), 3, 7.0), (start, 4, float("nan")), (start, 5, -4.0)]
    got = {(r.product_id, r.day): r.units for r in stock.demand_forecast(sales(spark, rows)).collect()}
    assert len(got) == 5 * 14
    for i in range(days, days + 14):
        day = start + dt.timedelta(i)
        assert got[1, day] == pytest.approx(pattern[i % 7])
        assert (got[2, day], got[4, day], got[5, day]) == (0.0, 0.0, 0.0)
        assert (got[3, day] > 0) == ((i - days + 1) % 7 == 0)


def test_forecast_from_a_short_or_empty_history(spark):
    rows = [(dt.date(2026, 3, 1), 1, 2.0), (dt.date(2026, 3, 2), 1, 4.0)]
    units = [r.units for r in stock.demand_forecast(sales(spark, rows)).orderBy("day").collect()]
    assert units == [3.0, 3.0, 3.0, 3.0, 3.0, 2.0, 4.0] * 2
    assert stock.demand_forecast(sales(spark, rows).limit(0)).isEmpty()
