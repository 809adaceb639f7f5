"""Fill gaps of a table from the raw files that it was loaded from.

What a run adds goes into a folder of its own below ``root``, and the run is
listed in ``<root>/_runs`` last. Readers use listed runs only, so a run that was
stopped half-way is done again in full, and a further run finds nothing to add.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from quarry.functions.time import archive_file_rank
from quarry.plans.ingest import INGEST_PURCHASE_RECORDS_SQL, classify_sale_records, spread
from quarry.sources.events import nested_events
from quarry.sources.schemas import REPO_EVENT_SCHEMA, SALE_RECORD_SCHEMA

SALE_FIELDS = SALE_RECORD_SCHEMA.fieldNames()


def missing_events(lines: DataFrame, archive: DataFrame) -> DataFrame:
    """Events of raw archive lines whose id ``archive`` lacks, each once.

    Of several lines with one id, that of the earliest archive file counts, then
    the smaller file name and the smaller line.
    """
    columns = REPO_EVENT_SCHEMA.fieldNames()
    place = F.struct(
        F.coalesce(archive_file_rank(F.col("archive_file")).cast("bigint"), F.lit(2**62)), "archive_file", "line"
    )
    return (
        nested_events(spread(lines))
        .join(archive.select("event_id"), "event_id", "left_anti")
        .groupBy("event_id")
        .agg(F.min_by(F.struct(*columns), place).alias("event"))
        .select("event.*")
    )


def missing_sales(lines: DataFrame, ledger: DataFrame) -> DataFrame:
    """Good raw records with no equal ledger row in all six fields; repeats are kept."""
    good = classify_sale_records(lines).where("reason is null").select(*SALE_FIELDS, "file_name")
    return good.join(ledger.select(*SALE_FIELDS), SALE_FIELDS, "left_anti").select(*good.columns)


def _runs(spark: SparkSession, root: str) -> list[int]:
    try:
        return [r.run for r in spark.read.schema("run int").parquet(f"{root}/_runs").collect()]
    except AnalysisException:
        return []


def backfill(
    missing: Callable[[DataFrame, DataFrame], DataFrame], lines: DataFrame, table: DataFrame, root: str
) -> DataFrame:
    """Add to ``root`` what ``missing`` finds in ``lines`` but not in ``table``; return those rows.

    Rows that earlier runs added count as part of the table, whose full content
    is ``table`` together with :func:`added_rows`.
    """
    spark = lines.sparkSession
    runs = _runs(spark, root)
    known = table
    if runs:
        known = known.unionByName(added_rows(spark, root), allowMissingColumns=True)
    run = max(runs, default=0) + 1
    path = f"{root}/run={run}"
    found = missing(lines, known)
    found.write.mode("overwrite").parquet(path)
    added = spark.read.schema(found.schema).parquet(path)
    if not added.isEmpty():
        spark.createDataFrame([(run,)], "run int").coalesce(1).write.mode("append").parquet(f"{root}/_runs")
    return added


def added_rows(spark: SparkSession, root: str) -> DataFrame:
    """All rows that finished runs added; there must be one."""
    return spark.read.parquet(*[f"{root}/run={run}" for run in sorted(_runs(spark, root))])


LEDGER_BACKFILL_SQL = f"""
WITH good AS ({INGEST_PURCHASE_RECORDS_SQL})
SELECT * FROM good g WHERE NOT EXISTS (
  SELECT 1 FROM purchases p
  WHERE p.tx_date = g.tx_date AND p.tx_time = g.tx_time AND p.customer_id = g.customer_id
    AND p.product_id = g.product_id AND p.quantity = g.quantity AND p.amount = g.amount)
"""
