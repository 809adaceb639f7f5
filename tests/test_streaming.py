"""Streaming jobs on test-built arriving files, including a stop and restart."""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import functions as F

import pytest

from quarry.session import scratch_path
from quarry.streaming import jobs

UTC = dt.timezone.utc


def _event(eid, etype, login, created, file):
    return (eid, etype, (1, login), (5, "o/r"), (2, 2, "refs/heads/main", None), True, created, None, file)


def _files():
    """Made-up archive files in arrival order; some rows are hours late."""

    def t(h, m=0):
        return dt.datetime(2026, 3, 14, 0, 0, tzinfo=UTC) + dt.timedelta(hours=h, minutes=m)

    return [
        ("2026-03-14-0.json.gz", [_event(1, "PushEvent", "a", t(0, 5), ""), _event(2, "PushEvent", "b", t(0, 50), "")]),
        ("2026-03-14-1.json.gz", [_event(3, "PushEvent", "a", t(1, 10), ""), _event(1, "PushEvent", "a", t(0, 5), "")]),
        ("2026-03-14-2.json.gz", [_event(9, "PushEvent", "c", t(2, 40), "")]),
        ("2026-03-14-5.json.gz", [_event(4, "WatchEvent", "c", t(5, 30), ""), _event(5, "PushEvent", "b", t(5, 1), "")]),
        ("2026-03-14-9.json.gz", [_event(6, "PushEvent", "a", t(2, 15), ""), _event(7, "PushEvent", "a", t(4, 10), "")]),
        ("2026-03-14-10.json.gz", [_event(8, "PushEvent", "b", t(10, 0), ""), _event(6, "PushEvent", "a", t(2, 15), "")]),
    ]


def _expected_hourly(files):
    seen_max = None
    out: dict = {}
    for _, rows in files:
        wm = None if seen_max is None else seen_max - dt.timedelta(hours=2)
        for r in rows:
            created = r[6]
            start = created.replace(minute=0, second=0, microsecond=0)
            late = wm is not None and start + dt.timedelta(hours=1) <= wm
            if r[1] == "PushEvent":
                p, c, d = out.get(start, (0, 0, 0))
                out[start] = (p, c, d + 1) if late else (p + 1, c + r[4][0], d)
        batch_max = max(r[6] for r in rows)
        seen_max = batch_max if seen_max is None else max(seen_max, batch_max)
    return {k.replace(tzinfo=None): v for k, v in out.items() if v[0] > 0}


def _hourly_rows(df):
    return {r.window_start: (r.pushes, r.commits, r.dropped) for r in df.collect()}


def test_event_dedup_skips_earlier_files_by_their_ids(spark):
    sink = scratch_path(spark, "t_stream_passed")
    for batch_id in range(3):
        spark.range(10 * batch_id, 10 * batch_id + 10).toDF("event_id").write.parquet(f"{sink}/batch_id={batch_id}")
    earlier = jobs._passed_within(sink, spark.createDataFrame([(8,), (None,), (12,)], "event_id long"), 2)
    assert sorted(r.event_id for r in earlier.collect()) == [8, 9, 10, 11, 12]
    plan = earlier._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(event_id,8), LessThanOrEqual(event_id,12)" in plan


def test_daily_spend_with_loads_split_over_batches(spark):
    from decimal import Decimal

    from quarry.streaming.jobs import LOAD_SCHEMA

    # Made-up ledger loads, each written as two files; some sales are old.
    loads = {
        "2026-01-02": [("2026-01-01", "10.00"), ("2026-01-01", "5.50")],
        "2026-01-03": [("2026-01-02", "7.00"), ("2025-12-20", "1.00")],
        "2026-01-09": [("2026-01-08", "3.00"), ("2026-01-02", "2.00")],
        "2026-01-10": [("2026-01-09", None), ("2026-01-05", "4.00"), ("2026-01-02", "9.00"), ("2026-01-06", "1.25")],
    }
    root = scratch_path(spark, "t_stream_spend")
    for load, rows in loads.items():
        for half in (rows[: len(rows) // 2], rows[len(rows) // 2 :]):
            data = [
                (d, "9:00 AM", 1, 1, 1.0, None if a is None else Decimal(a), None, load)
                for d, a in half
            ]
            spark.createDataFrame(data, LOAD_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/src")
            time.sleep(1.1)

    seen_max, want = None, {}
    for load, rows in loads.items():
        wm = None if seen_max is None else seen_max - dt.timedelta(days=3)
        for d, a in rows:
            day = dt.date.fromisoformat(d)
            late = wm is not None and day + dt.timedelta(days=1) <= wm
            r, s, x = want.get(d, (0, Decimal("0"), 0))
            want[d] = (r, s, x + 1) if late else (r + 1, s + (Decimal(a) if a else 0), x)
        m = max(dt.date.fromisoformat(d) for d, _ in rows)
        seen_max = m if seen_max is None else max(seen_max, m)
    want = {d: v for d, v in want.items() if v[0] > 0}
    assert any(v[2] > 0 for v in want.values())

    for per_batch in (1, 3):
        out = jobs.stream_daily_spend(
            spark, f"{root}/src", f"{root}/sink{per_batch}", f"{root}/ckpt{per_batch}", files_per_batch=per_batch
        )
        got = {r.tx_date: (r.rows, r.spend, r.dropped) for r in out.collect()}
        assert got == want


def test_promotion_and_ingest_streams_append_once_across_restart(spark, sf0001):
    from quarry.plans import promotions
    from quarry.session import read_table
    from quarry.streaming.jobs import EVENT_LINE_SCHEMA, LOAD_SCHEMA

    ledger = read_table(spark, sf0001, "purchases").withColumn(
        "load_date", F.date_format(F.to_date("loaded_at"), "yyyy-MM-dd")
    )
    dates = sorted(r.load_date for r in ledger.select("load_date").distinct().collect())
    half = dates[len(dates) // 2]
    root = scratch_path(spark, "t_stream_promo")
    ledger.where(F.col("load_date") < half).select(*LOAD_SCHEMA.fieldNames()).write.parquet(f"{root}/src")
    jobs.stream_promotion_ledger(spark, f"{root}/src", f"{root}/sink", f"{root}/ckpt", files_per_batch=3)
    time.sleep(1.1)
    ledger.where(F.col("load_date") >= half).select(*LOAD_SCHEMA.fieldNames()).write.mode("append").parquet(f"{root}/src")
    out = jobs.stream_promotion_ledger(spark, f"{root}/src", f"{root}/sink", f"{root}/ckpt", files_per_batch=3)
    want = promotions.sales_and_gifts(ledger.drop("load_date")).select(*promotions.LEDGER_OUT)
    assert out.count() == want.count()
    assert out.exceptAll(want).count() == 0 and want.exceptAll(out).count() == 0

    lines = read_table(spark, sf0001, "event_lines")
    files = sorted(r.file_name for r in lines.select("file_name").distinct().collect())
    cut = files[len(files) // 2]
    root = scratch_path(spark, "t_stream_lines")
    lines.where(F.col("file_name") < cut).select(*EVENT_LINE_SCHEMA.fieldNames()).write.parquet(f"{root}/src")
    jobs.stream_ingest_event_lines(spark, f"{root}/src", f"{root}/sink", f"{root}/ckpt", files_per_batch=2)
    time.sleep(1.1)
    lines.where(F.col("file_name") >= cut).select(*EVENT_LINE_SCHEMA.fieldNames()).write.mode("append").parquet(f"{root}/src")
    got = jobs.stream_ingest_event_lines(spark, f"{root}/src", f"{root}/sink", f"{root}/ckpt", files_per_batch=2)
    bad = jobs.streamed_quarantine(spark, f"{root}/sink")
    assert got.count() + bad.count() == lines.count()
