"""File-producing jobs bound to a folder of Parquet tables.

Each job writes below a fresh folder in the session's shared checkpoint
location (``spark.checkpoint.dir``) and returns what it wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from quarry.operators.udfs import map_partitions_with_index, partition_label, tag_partition_rows
from quarry.plans import backfill, erasure, layout, ledger_tables, promotions
from quarry.session import read_table, scratch_path
from quarry.sources.members import clean_members


def scan_member_list(spark: SparkSession, base: str) -> DataFrame:
    return clean_members(read_table(spark, base, "members"))


def layout_profile(spark: SparkSession, base: str) -> DataFrame:
    out = scratch_path(spark, "ledger_by_date")
    ledger = read_table(spark, base, "purchases")
    layout.write_partitioned_by(ledger, out, "tx_date")
    return layout.partition_profile(spark, out, "tx_date", ledger.schema)


def layout_compact(spark: SparkSession, base: str) -> DataFrame:
    return layout.compact(read_table(spark, base, "purchases"), scratch_path(spark, "ledger_compact"), 2)


def layout_rebalance(spark: SparkSession, base: str) -> DataFrame:
    return layout.rebalance(read_table(spark, base, "purchases"), scratch_path(spark, "ledger_rebalance"), 5)


def layout_cluster_by(spark: SparkSession, base: str) -> DataFrame:
    return layout.cluster_by(
        read_table(spark, base, "purchases"), scratch_path(spark, "ledger_clustered"), 200, "customer_id"
    )


PROMOTED_SCHEMA = T.StructType(
    [
        T.StructField("tx_date", T.StringType()),
        T.StructField("tx_time", T.StringType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("quantity", T.DoubleType()),
        T.StructField("amount", T.DecimalType(38, 4)),
        T.StructField("line_kind", T.StringType()),
    ]
)


def ledger_incremental_load(spark: SparkSession, base: str) -> DataFrame:
    return ledger_tables.incremental_load(read_table(spark, base, "purchases"), scratch_path(spark, "ledger_loads"))


def ledger_dedup_upsert(spark: SparkSession, base: str) -> DataFrame:
    return ledger_tables.upsert_loads(read_table(spark, base, "purchases"), scratch_path(spark, "ledger_upsert"))


def customer_erasure(spark: SparkSession, base: str) -> DataFrame:
    """Erase the walk-in account from copies of the ledger, its raw files and the id log."""
    tables = [read_table(spark, base, name) for name in ("purchases", "purchase_records", "id_log")]
    return erasure.erase_customers(*tables, [1000], scratch_path(spark, "customer-erasure"))


def archive_backfill(spark: SparkSession, base: str) -> DataFrame:
    """Add the events of the raw files that the parsed archive lacks; the added rows."""
    lines, archive = read_table(spark, base, "event_lines"), read_table(spark, base, "repo_events")
    return backfill.backfill(backfill.missing_events, lines, archive, scratch_path(spark, "archive_backfill"))


def ledger_backfill(spark: SparkSession, base: str) -> DataFrame:
    """Add the records of the raw files that the ledger lacks; the added rows."""
    lines, ledger = read_table(spark, base, "purchase_records"), read_table(spark, base, "purchases")
    return backfill.backfill(backfill.missing_sales, lines, ledger, scratch_path(spark, "ledger_backfill"))


def map_batches(spark: SparkSession, base: str) -> DataFrame:
    products = read_table(spark, base, "products")
    return map_partitions_with_index(
        products,
        tag_partition_rows,
        "product_id bigint, partition_index int, row_in_partition bigint, label string",
        setup=partition_label,
    )
CATALOG_ROUND_TRIP_SQL = "SELECT product_id, name, unit_price, stock FROM products"
SCAN_MEMBER_LIST_SQL = """
SELECT DISTINCT regexp_replace(login, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS login FROM members
WHERE regexp_replace(login, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') <> ''
"""
LAYOUT_PROFILE_ROWS_SQL = "SELECT tx_date, count(*)::BIGINT AS rows FROM purchases GROUP BY 1"
