"""Restartable ledger tables: exactly-once incremental loads and upserts.

Both jobs keep a durable record of the loads they have applied in a small
``_commits`` table beside the data. Data is written first and the commit
record last, so a job stopped at any point either left no record (and the
rerun redoes that work, replacing what was half-written) or a complete one
(and the rerun skips it). A load is the set of rows sharing the UTC date of
``loaded_at``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from quarry.functions.time import utc_date
from quarry.operators.joins import bounded_broadcast

SALE_KEY = ["tx_date", "tx_time", "customer_id", "product_id", "quantity", "amount"]


def _commits(spark: SparkSession, root: str) -> DataFrame | None:
    try:
        return spark.read.parquet(f"{root}/_commits")
    except AnalysisException:
        return None


def _record(spark: SparkSession, root: str, version: int, loads: list[dt.date]) -> None:
    rows = [(version, d) for d in loads]
    spark.createDataFrame(rows, "version bigint, load_date date").coalesce(1).write.mode("append").parquet(
        f"{root}/_commits"
    )


def _pending_loads(ledger: DataFrame, done: DataFrame | None, limit: int | None) -> list[dt.date]:
    """Load dates present in ``ledger`` and absent from the commit record, oldest first."""
    dates = ledger.select(utc_date(F.col("loaded_at")).alias("load_date")).distinct()
    if done is not None:
        known = done.select(F.col("load_date").alias("known"))
        dates = dates.join(known, F.col("load_date").eqNullSafe(F.col("known")), "left_anti")
    ordered = dates.orderBy("load_date")
    if limit is not None:
        ordered = ordered.limit(limit)
    return [r.load_date for r in ordered.collect()]


def _loaded_on(dates: list[dt.date | None]) -> Column:
    """Whether a row belongs to one of these loads; rows without load time form one load."""
    day = utc_date(F.col("loaded_at"))
    known = day.isin([d for d in dates if d is not None])
    return F.coalesce(known, F.lit(None in dates))


def incremental_load(ledger: DataFrame, root: str, max_loads: int | None = None) -> DataFrame:
    """Append every load not yet in the ledger table at ``<root>/ledger``, once.

    Pending loads are written in one job into their own ``load_date``
    partitions with dynamic partition overwrite, so re-running after a stop
    replaces a half-written load instead of appending it twice. Returns the
    ledger table.
    """
    spark = ledger.sparkSession
    done = _commits(spark, root)
    pending = _pending_loads(ledger, done, max_loads)
    if pending:
        rows = ledger.withColumn("load_date", utc_date(F.col("loaded_at"))).where(_loaded_on(pending))
        (
            rows.hint("rebalance", F.col("load_date")).write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("load_date")
            .parquet(f"{root}/ledger")
        )
        version = 0 if done is None else (done.agg(F.max("version")).first()[0] or 0) + 1
        _record(spark, root, version, pending)
    return read_loaded_ledger(spark, root, ledger.select(*SALE_KEY, "loaded_at").schema)


def read_loaded_ledger(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The ledger table restricted to committed loads."""
    done = _commits(spark, root)
    schema = T.StructType([*schema, T.StructField("load_date", T.DateType())])
    if done is None:
        return spark.createDataFrame([], schema)
    data = spark.read.schema(schema).parquet(f"{root}/ledger")
    committed = done.select(F.col("load_date").alias("committed")).distinct()
    # The commit record holds one row per loaded day, a small bounded side.
    return data.join(F.broadcast(committed), F.col("load_date").eqNullSafe(F.col("committed")), "left_semi").select(
        "tx_date", "tx_time", "customer_id", "product_id", "quantity", "amount", "loaded_at", "load_date"
    )


STATE_COLUMNS = SALE_KEY + ["first_loaded_at", "last_loaded_at", "copies"]


def _state_schema(ledger: DataFrame) -> str:
    types = {f.name: f.dataType.simpleString() for f in ledger.schema.fields}
    cols = [f"{c} {types[c]}" for c in SALE_KEY]
    return ", ".join(cols + ["first_loaded_at timestamp", "last_loaded_at timestamp", "copies bigint"])


def upsert_loads(ledger: DataFrame, root: str, max_loads: int | None = None) -> DataFrame:
    """Merge pending loads into the keyed ledger at ``<root>/merged``.

    The key is the six sale fields with null equal to null. A known key keeps
    its first load time, takes the newest last load time and adds copies; a new
    key is inserted. Loads are kept by :func:`incremental_load`; a run groups all
    loaded rows of the sale dates that its loads touch and replaces the partitions
    of these dates, and no others. So a run that was stopped can simply be
    repeated: nothing is added to what is already there.
    """
    spark, merged = ledger.sparkSession, f"{root}/merged"
    loads = incremental_load(ledger, f"{root}/loads", max_loads)
    done = _commits(spark, merged)
    pending = _pending_loads(loads, done, None)
    if pending:
        # Named so that a null and an empty date have partitions of their own.
        rows = loads.withColumn("sale_day", F.concat(F.lit("on "), "tx_date"))
        touched = bounded_broadcast(rows.where(_loaded_on(pending)).select(F.col("sale_day").alias("touched")).distinct())
        rows = rows.join(touched, F.col("sale_day").eqNullSafe(F.col("touched")), "left_semi")
        sales = rows.groupBy("sale_day", *SALE_KEY).agg(
            F.min("loaded_at").alias("first_loaded_at"), F.max("loaded_at").alias("last_loaded_at"), F.count(F.lit(1)).alias("copies")
        )
        (
            sales.hint("rebalance", F.col("sale_day")).write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("sale_day")
            .parquet(f"{merged}/sales")
        )
        version = 0 if done is None else (done.agg(F.max("version")).first()[0] or 0) + 1
        _record(spark, merged, version, pending)
    return read_upserted(spark, root, _state_schema(ledger))


def read_upserted(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """The keyed ledger; empty before the first load."""
    try:
        return spark.read.schema(schema).parquet(f"{root}/merged/sales").select(*STATE_COLUMNS)
    except AnalysisException:
        return spark.createDataFrame([], schema)


LEDGER_DEDUP_UPSERT_SQL = """
SELECT tx_date, tx_time, customer_id, product_id, quantity, amount,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at, count(*)::BIGINT AS copies
FROM purchases GROUP BY ALL
"""

LEDGER_INCREMENTAL_LOAD_SQL = """
SELECT *, (loaded_at AT TIME ZONE 'UTC')::DATE AS load_date FROM purchases
"""
