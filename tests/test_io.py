"""File-producing jobs: round trips, ingest, layouts and restartable loads."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from quarry.plans import layout, ledger_tables
from quarry.plans import queries_io as Q
from quarry.session import read_table, scratch_path
from tests.oracle import assert_matches_sql, duck


def _files(path):
    return [f for f in os.listdir(path) if f.startswith("part-")]


def test_layout_file_counts(spark, sf001):
    ledger = read_table(spark, sf001, "purchases")
    out = scratch_path(spark, "t_compact")
    layout.compact(ledger.repartition(7), out, 2)
    assert 1 <= len(_files(out)) <= 2
    out = scratch_path(spark, "t_rebalance")
    layout.rebalance(ledger.repartition(3, "customer_id"), out, 5)
    counts = [r.rows for r in layout.file_row_counts(spark, out).collect()]
    n = ledger.count()
    assert len(counts) == 5 and all(0.9 * n / 5 <= c <= 1.1 * n / 5 for c in counts)
    out = scratch_path(spark, "t_cluster")
    layout.cluster_by(ledger, out, 200, "customer_id")
    assert len(_files(out)) <= 200
    assert layout.files_per_key(spark, out, "customer_id").where("files > 1").count() == 0


def test_layout_profile(spark, sf001):
    prof = Q.layout_profile(spark, sf001)
    con = duck(sf001)
    want = dict(con.execute(Q.LAYOUT_PROFILE_ROWS_SQL).fetchall())
    got = {r.tx_date: (r.rows, r.files) for r in prof.collect()}
    assert {k: v[0] for k, v in got.items()} == want
    assert all(v[1] >= 1 for v in got.values())


def test_incremental_load_survives_restart(spark, sf001):
    ledger = read_table(spark, sf001, "purchases")
    root = scratch_path(spark, "t_loads")
    ledger_tables.incremental_load(ledger, root, max_loads=3)
    # A stop after data was written but before it was recorded: write the
    # next load's partition by hand without a commit record.
    pending = ledger_tables._pending_loads(ledger, ledger_tables._commits(spark, root), 1)[0]
    half = ledger.withColumn("load_date", F.to_date(F.lit(str(pending))))
    half.where(F.to_date(F.col("loaded_at")) == F.lit(pending)).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("load_date").parquet(f"{root}/ledger")
    ledger_tables.incremental_load(ledger, root)
    again = ledger_tables.incremental_load(ledger, root)
    assert again.count() == ledger.count()
    assert again.groupBy(*ledger.columns).count().exceptAll(ledger.groupBy(*ledger.columns).count()).count() == 0


def test_upsert_in_steps_equals_one_run(spark, sf001):
    ledger = read_table(spark, sf001, "purchases")
    root = scratch_path(spark, "t_upsert")
    ledger_tables.upsert_loads(ledger, root, max_loads=5)
    ledger_tables.upsert_loads(ledger, root, max_loads=40)
    stepped = ledger_tables.upsert_loads(ledger, root)
    rerun = ledger_tables.upsert_loads(ledger, root)
    con = duck(sf001)
    assert_matches_sql(stepped, con, ledger_tables.LEDGER_DEDUP_UPSERT_SQL)
    assert_matches_sql(rerun, con, ledger_tables.LEDGER_DEDUP_UPSERT_SQL)


def _json_kind(v):
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, int):
        return "bigint" if -(2**63) <= v < 2**63 else "number"
    if isinstance(v, float):
        return "number"
    if isinstance(v, str):
        return "string"
    if isinstance(v, dict):
        return "object"
    return "array"


def _brute_force_schema(lines):
    kinds: dict[str, set] = {}

    def walk(path, v):
        k = _json_kind(v)
        kinds.setdefault(path, set()).add(k)
        if k == "object":
            for key, x in v.items():
                walk(f"{path}.{key}" if path else key, x)
        elif k == "array":
            for x in v:
                walk(path + "[]", x)

    for line in lines:
        try:
            obj = json.loads(line)
        except ValueError:
            continue
        if isinstance(obj, dict):
            for key, x in obj.items():
                walk(key, x)
    out = {}
    mixed = set()
    for p, ks in kinds.items():
        containers = ks & {"object", "array"}
        scalars = ks - {"object", "array", "null"}
        if (containers and scalars) or containers == {"object", "array"}:
            mixed.add(p)
            out[p] = "string"
        elif containers:
            continue
        elif not scalars:
            out[p] = "string"
        elif scalars == {"bigint"}:
            out[p] = "bigint"
        elif scalars <= {"bigint", "number"}:
            out[p] = "double"
        elif scalars == {"boolean"}:
            out[p] = "boolean"
        else:
            out[p] = "string"
    for p in list(out):
        if any(p != m and (p.startswith(m + ".") or p.startswith(m + "[]")) for m in mixed):
            del out[p]
    return out


def test_upsert_redo_after_stop_before_commit(spark, sf001):
    ledger = read_table(spark, sf001, "purchases")
    root = scratch_path(spark, "t_upsert_stop")
    ledger_tables.upsert_loads(ledger, root, max_loads=10)
    # A run stopped before its commit: further loads are kept and merged, but no
    # commit record of the merged table names them.
    record = ledger_tables._record

    def stop(spark, root, version, loads):
        if root.endswith("merged"):
            raise InterruptedError
        record(spark, root, version, loads)

    with pytest.MonkeyPatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(ledger_tables, "_record", stop)
        ledger_tables.upsert_loads(ledger, root, max_loads=20)
    out = ledger_tables.upsert_loads(ledger, root)
    assert_matches_sql(out, duck(sf001), ledger_tables.LEDGER_DEDUP_UPSERT_SQL)


def test_map_batches_runs_setup_once_per_partition(spark, sf001):
    from quarry.operators.udfs import map_partitions_with_index

    calls = spark.sparkContext.accumulator(0)

    def setup(index):
        calls.add(1)
        return f"s{index}"

    def fn(index, state, batches):
        import pandas as pd

        for b in batches:
            yield pd.DataFrame({"product_id": b["product_id"], "part": index, "state": state})

    products = read_table(spark, sf001, "products").repartition(5)
    out = map_partitions_with_index(products, fn, "product_id bigint, part int, state string", setup=setup)
    rows = out.collect()
    assert sorted(r.product_id for r in rows) == sorted(r.product_id for r in products.collect())
    assert all(r.state == f"s{r.part}" for r in rows)
    assert calls.value == 5
    tagged = Q.map_batches(spark, sf001).collect()
    by_part: dict = {}
    for r in tagged:
        by_part.setdefault(r.partition_index, []).append(r.row_in_partition)
    assert all(sorted(v) == list(range(len(v))) for v in by_part.values())


@pytest.mark.parametrize("fmt", ["json", "csv", "parquet", "orc"])
def test_leaderboard_export_formats_and_existing_path(spark, fmt):
    from quarry.plans.exports import leaderboard_export

    root = scratch_path(spark, f"t_export_{fmt}")
    # Made-up archive lines: good pushes, a lower-case type, a padded login,
    # a null actor, a truncated line and a blank line.
    lines = [
        '{"id":"1","type":"PushEvent","actor":{"id":1,"login":"ann"},"created_at":"2026-03-14T00:00:01Z"}',
        '{"id":"2","type":"PushEvent","actor":{"id":1,"login":"ann"},"created_at":"2026-03-14T00:00:02Z"}',
        '{"id":"3","type":"PushEvent","actor":{"id":2,"login":"bob"},"created_at":"2026-03-14T00:00:03Z"}',
        '{"id":"4","type":"pushevent","actor":{"id":2,"login":"bob"},"created_at":"2026-03-14T00:00:04Z"}',
        '{"id":"5","type":"PushEvent","actor":{"id":3,"login":" cy "},"created_at":"2026-03-14T00:00:05Z"}',
        '{"id":"6","type":"PushEvent","actor":null,"created_at":"2026-03-14T00:00:06Z"}',
        '{"id":"7","type":"PushEvent","actor":{"id":2,"lo',
        "",
    ]
    spark.createDataFrame([(x,) for x in lines], "value string").write.text(f"{root}/archive")
    spark.createDataFrame([(" ann",), ("bob\t",), ("cy",), ("dee",)], "value string").write.text(f"{root}/roster")
    out = leaderboard_export(spark, f"{root}/archive", f"{root}/roster", f"{root}/out", fmt)
    assert [tuple(r) for r in out.orderBy(F.desc("count"), "login").collect()] == [("ann", 2), ("bob", 1)]
    with pytest.raises(Exception):
        leaderboard_export(spark, f"{root}/archive", f"{root}/roster", f"{root}/out", fmt)
