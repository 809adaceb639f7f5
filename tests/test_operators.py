"""Operators on small made-up inputs with known answers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quarry.functions.time import hour_of_day, sale_timestamp
from quarry.operators.aggregates import histogram_edges, histogram_equal_width, summary_stats
from quarry.operators.positional import even_batches, pad_zip_groups, with_row_index, with_running_total, zip_by_position
from quarry.operators.sampling import sample_exact, sample_fraction, sample_fraction_replace
from quarry.plans.profiling import client_ids, divisible_id_pairs

IDS = [3, 4, 7, 7, 12, 40, 41, 41, 60, 63, 90, 90, 90, 102]


def _ids(spark):
    return spark.createDataFrame([(v,) for v in IDS], "id bigint")


def test_summary_stats_population(spark):
    r = _ids(spark).agg(*summary_stats(F.col("id"))).first()
    assert (r.n, r.min, r.max, r.sum) == (14, 3, 102, 650)
    assert abs(r.mean - 46.428571) < 1e-6
    assert abs(r.variance - 1237.387755) < 1e-6
    assert abs(r.stddev - 35.176523) < 1e-6


def test_histograms(spark):
    got = [(r.bucket, r["count"]) for r in histogram_edges(_ids(spark), "id", [1, 50, 100]).orderBy("bucket").collect()]
    assert got == [(0, 8), (1, 5)]
    eq = histogram_equal_width(_ids(spark), "id", 3).orderBy("bucket").collect()
    assert [r["count"] for r in eq] == [5, 5, 4]
    assert [round(r.lower, 6) for r in eq] == [3.0, 36.0, 69.0]
    const = histogram_equal_width(spark.createDataFrame([(5,), (5,)], "id long"), "id", 3).collect()
    assert [(r.lower, r.upper, r["count"]) for r in const] == [(5.0, 5.0, 2)]
    assert histogram_equal_width(spark.createDataFrame([], "id long"), "id", 3).count() == 0


def test_row_index_is_dense_and_ordered(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("v")).repartition(13)
    idx = with_row_index(df, [F.col("v")], "i", partitions=7).collect()
    assert sorted(r.i for r in idx) == list(range(5000))
    assert all(r.i == r.v for r in idx)


def test_zip_by_position(spark):
    a = spark.createDataFrame([(7,), (8,), (9,)], "n int")
    b = spark.createDataFrame([("a1",), ("a2",), ("a3",)], "s string")
    rows = zip_by_position(a, b, [F.col("n")], [F.col("s")]).orderBy("position").collect()
    assert [(r.l_n, r.r_s) for r in rows] == [(7, "a1"), (8, "a2"), (9, "a3")]


def test_padded_zip_keeps_real_nulls(spark):
    left = spark.createDataFrame([(1, 5), (1, None), (2, 3)], "g int, v int")
    right = spark.createDataFrame([(1, 9), (3, 4)], "g int, v int")
    rows = pad_zip_groups(left, right, "g", [F.col("v").desc_nulls_last()], [F.col("v").desc_nulls_last()], "v")
    got = sorted(tuple(r) for r in rows.collect())
    assert got == [
        (1, 1, 5, 9, True, True),
        (1, 2, None, None, True, False),
        (2, 1, 3, None, True, False),
        (3, 1, None, 4, False, True),
    ]


def test_even_batches(spark):
    df = spark.range(1, 501).withColumnRenamed("id", "v")
    rows = even_batches(df, [F.col("v")], "v", 30).orderBy("batch_id").collect()
    sizes = [r.size for r in rows]
    assert len(rows) == 30 and sum(sizes) == 500 and max(sizes) - min(sizes) <= 1
    flat = [x for r in rows for x in r.vs]
    assert flat == list(range(1, 501))


def test_sampling_is_layout_independent(spark):
    df = spark.range(0, 3000).withColumnRenamed("id", "k")
    a = {r.k for r in sample_fraction(df.repartition(3), "k", 0.3, 42).collect()}
    b = {r.k for r in sample_fraction(df.repartition(11), "k", 0.3, 42).collect()}
    assert a == b and 700 < len(a) < 1100
    assert sample_fraction(df, "k", 0.0, 42).count() == 0
    assert sample_fraction(df, "k", 1.0, 42).count() == 3000
    n = sample_fraction_replace(df, "k", 0.75, 42).count()
    assert 2000 < n < 2500
    assert sample_exact(df, "k", 5000, 42).count() == 3000


def test_twelve_hour_times(spark):
    df = spark.createDataFrame(
        [("2026-01-01", "12:05 AM"), ("2026-01-01", "1:00 AM"), ("2026-01-01", "12:00 PM"), ("2026-01-01", "11:59 PM"), ("2026-01-01", "13:00 PM")],
        "d string, t string",
    )
    rows = df.select(hour_of_day(F.col("t")).alias("h"), sale_timestamp(F.col("d"), F.col("t")).alias("ts")).collect()
    assert [r.h for r in rows] == [0, 1, 12, 23, None]
    assert str(rows[3].ts) == "2026-01-01 23:59:00"


def test_id_tokens_and_divisors(spark):
    # Made-up log lines with empty tokens, padding, junk and leading zeros.
    log = spark.createDataFrame([("3, 5,5,,n/a",), (" 0006 ,12, 99999999999999999999",), ("",), ("0,7",)], "line string")
    ids = sorted(r.id for r in client_ids(log).collect())
    assert ids == [0, 3, 5, 5, 6, 7, 12]
    pairs = {(r.dividend, r.divisor) for r in divisible_id_pairs(log).collect()}
    distinct = {0, 3, 5, 6, 7, 12}
    want = {(a, b) for a in distinct for b in distinct if a != b and b != 0 and a % b == 0}
    assert pairs == want


def test_group_row_index_splits_hot_group(spark):
    from quarry.operators.positional import with_group_row_index

    # One group holds most rows; positions must still be 1..n per group.
    rows = [(0, i) for i in range(3000)] + [(g, i) for g in range(1, 40) for i in range(g)]
    df = spark.createDataFrame(rows, "g int, v int").repartition(5)
    out = with_group_row_index(df, "g", [F.col("v").desc()], "pos", partitions=8).collect()
    by = {}
    for r in out:
        by.setdefault(r.g, []).append((r.pos, r.v))
    for g, items in by.items():
        items.sort()
        assert [p for p, _ in items] == list(range(1, len(items) + 1))
        assert [v for _, v in items] == sorted((v for _, v in items), reverse=True)


def test_running_totals_over_several_partitions(spark):
    rows = [(k, f"v{k}", k % 5, 1) for k in range(200)]
    df = spark.createDataFrame(rows, "k int, v string, a int, b int").repartition(7)
    got = with_running_total(df, [F.col("k").desc()], {"before_a": "a", "before_b": "b"}, partitions=6)
    assert got.columns == ["k", "v", "a", "b", "before_a", "before_b"]
    want = [(*r, sum(x[2] for x in rows[r[0] + 1 :]), 199 - r[0]) for r in rows]
    assert sorted(tuple(r) for r in got.collect()) == want
    few = with_running_total(df, [F.col("k").desc()], {"before_b": "b"}, keep=["k"])
    assert sorted(tuple(r) for r in few.collect()) == [(r[0], r[5]) for r in want]


def test_cluster_settings_scale_with_input():
    from quarry.session import cluster_settings

    small = cluster_settings(10 * 2**20, 8)
    big = cluster_settings(100 * 2**40, 8000)
    assert int(small["spark.sql.shuffle.partitions"]) == 16
    assert int(big["spark.sql.shuffle.partitions"]) == 409600
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_malformed_text_gives_nulls_not_failures(spark):
    from quarry.functions.time import archive_file_start, parse_date

    # Made-up malformed values of the kind dirty files contain.
    df = spark.createDataFrame(
        [("2026-01-01", "9:00 AM", "2026-03-14-5.json.gz"), ("garbage", "25:99 XM", "weird-name"), ("2026/01/02", "9:00", "")],
        "d string, t string, f string",
    )
    rows = df.select(
        parse_date(F.col("d")).alias("day"),
        hour_of_day(F.col("t")).alias("h"),
        sale_timestamp(F.col("d"), F.col("t")).alias("ts"),
        archive_file_start(F.col("f")).alias("start"),
    ).collect()
    assert rows[0].day is not None and rows[0].h == 9 and rows[0].start is not None
    assert all(r.day is None and r.h is None and r.ts is None and r.start is None for r in rows[1:])
