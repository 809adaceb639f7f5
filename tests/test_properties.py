"""Property-based checks of core operators on generated inputs."""

from __future__ import annotations

from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quarry.operators.aggregates import histogram_edges, histogram_equal_width
from quarry.operators.positional import with_row_index
from quarry.operators.sampling import sample_exact, sample_fraction

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(st.integers(min_value=-50, max_value=150), max_size=60))
def test_edge_histogram_counts_values_in_range(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v int")
    got = {r.bucket: r["count"] for r in histogram_edges(df, "v", [1, 50, 100]).collect()}
    assert got == {0: sum(1 for v in values if 1 <= v < 50), 1: sum(1 for v in values if 50 <= v <= 100)}


@SETTINGS
@given(st.lists(st.integers(min_value=0, max_value=10**6), min_size=1, max_size=60), st.integers(1, 5))
def test_equal_width_counts_sum_to_n(spark, values, n):
    df = spark.createDataFrame([(v,) for v in values], "v long")
    rows = histogram_equal_width(df, "v", n).collect()
    assert sum(r["count"] for r in rows) == len(values)
    assert len(rows) == (1 if min(values) == max(values) else n)


@SETTINGS
@given(st.lists(st.integers(0, 1000), min_size=1, max_size=80, unique=True), st.integers(1, 9), st.integers(1, 6))
def test_row_index_dense_under_any_layout(spark, values, parts, ranges):
    df = spark.createDataFrame([(v,) for v in values], "v int").repartition(parts)
    rows = with_row_index(df, [F.col("v")], "i", partitions=ranges).collect()
    assert sorted((r.i, r.v) for r in rows) == list(enumerate(sorted(values)))


@SETTINGS
@given(st.lists(st.integers(0, 10**9), min_size=1, max_size=80, unique=True), st.integers(1, 7))
def test_samples_ignore_layout(spark, keys, parts):
    base = spark.createDataFrame([(k,) for k in keys], "k long")
    a = {r.k for r in sample_fraction(base, "k", 0.4, 7).collect()}
    b = {r.k for r in sample_fraction(base.repartition(parts), "k", 0.4, 7).collect()}
    assert a == b
    assert {r.k for r in sample_exact(base.repartition(parts), "k", 3, 7).collect()} == {
        r.k for r in sample_exact(base, "k", 3, 7).collect()
    }


record = st.tuples(
    st.dates().map(lambda d: d.isoformat()),
    st.tuples(st.integers(1, 12), st.integers(0, 59), st.sampled_from(["AM", "PM"])).map(lambda t: f"{t[0]}:{t[1]:02d} {t[2]}"),
    st.integers(0, 2**63 - 1),
    st.integers(0, 2**63 - 1),
    st.integers(0, 10**6),
    st.decimals(min_value=0, max_value=10**9, places=2),
)


def _reference_event(line: str):
    """Independent reading of the line rules: typed tuple for a good line, else None."""
    import datetime as dt
    import json
    import re

    try:
        obj = json.loads(line)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None

    def is_int(v):
        return isinstance(v, int) and not isinstance(v, bool) and -(2**63) <= v < 2**63

    eid = obj.get("id")
    if not (isinstance(eid, str) and re.fullmatch(r"[0-9]+", eid) and int(eid) < 2**63):
        return None
    etype = obj.get("type")
    if not (isinstance(etype, str) and etype):
        return None
    created = obj.get("created_at")
    if not (isinstance(created, str) and re.fullmatch(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z", created)):
        return None
    try:
        ts = dt.datetime.strptime(created, "%Y-%m-%dT%H:%M:%SZ")
    except ValueError:
        return None
    for key, name in (("actor", "login"), ("repo", "name")):
        v = obj.get(key)
        if v is None:
            continue
        if not isinstance(v, dict):
            return None
        if v.get("id") is not None and not is_int(v["id"]):
            return None
        if v.get(name) is not None and not isinstance(v[name], str):
            return None
    payload = obj.get("payload")
    size = payload.get("size") if isinstance(payload, dict) else None
    if size is not None and not is_int(size):
        return None
    public = obj.get("public")
    if public is not None and not isinstance(public, bool):
        return None
    actor = obj.get("actor") or {}
    repo = obj.get("repo") or {}
    return (int(eid), etype, actor.get("id"), actor.get("login"), repo.get("id"), repo.get("name"), size, public, ts)


json_value = st.one_of(
    st.none(), st.booleans(), st.integers(-(2**70), 2**70), st.text(max_size=4), st.floats(allow_nan=False, allow_infinity=False)
)
event_obj = st.fixed_dictionaries(
    {},
    optional={
        "id": st.one_of(st.integers(0, 10**20).map(str), st.integers(0, 10**6), st.just("x1")),
        "type": st.one_of(st.sampled_from(["PushEvent", "pushevent", ""]), st.integers(0, 3)),
        "created_at": st.one_of(
            st.just("2026-03-14T01:02:03Z"), st.just("2026-02-30T01:02:03Z"), st.just("2026-03-14 01:02:03")
        ),
        "actor": st.one_of(
            st.none(),
            st.integers(0, 5),
            st.fixed_dictionaries({}, optional={"id": json_value, "login": json_value}),
        ),
        "repo": st.one_of(st.none(), st.fixed_dictionaries({}, optional={"id": json_value, "name": json_value})),
        "payload": st.one_of(st.none(), st.fixed_dictionaries({}, optional={"size": json_value})),
        "public": json_value,
    },
)
