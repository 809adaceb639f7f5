"""Erasing customers from the ledger, its raw files and the client id log."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.joins import bounded_broadcast


def named_id(text: Column) -> Column:
    """The id that a text names: its only run of digits without leading zeros; null if it has none or several."""
    only = F.regexp_extract(text, r"^[^0-9]*0*([0-9]+)[^0-9]*\z", 1)
    return F.when(only != "", only)


def _without_tokens(log: DataFrame, erased: DataFrame) -> DataFrame:
    """``line`` of every log line without the tokens that name somebody, and how many ``mentions`` went.

    Each different line is judged once, however often it was logged.
    """
    tokens = log.select("line").distinct().select("line", F.posexplode(F.split("line", ",", -1)).alias("place", "token"))
    judged = tokens.withColumn("id", named_id(F.col("token"))).join(erased.withColumn("gone", F.lit(True)), "id", "left")
    left = F.sort_array(F.collect_list(F.when(F.col("gone").isNull(), F.struct("place", "token"))))
    changed = judged.groupBy(F.col("line").alias("old")).agg(F.count("gone").alias("n"), F.array_join(left["token"], ",").alias("new")).where("n > 0")
    rows = log.join(changed, F.col("line") == F.col("old"), "left")
    return rows.select(F.coalesce("new", "line").alias("line"), F.coalesce("n", F.lit(0)).alias("mentions"))


def _mentions(purchases: DataFrame, records: DataFrame, log: DataFrame, erased: DataFrame) -> dict[str, tuple[DataFrame, DataFrame]]:
    """Per table, its rows without the erased customers, and the number of mentions."""
    third = named_id(F.get(F.split("line", "#", -1), F.lit(2)))
    keyed = {"purchases": purchases.withColumn("named", F.col("customer_id").cast("string")), "purchase_records": records.withColumn("named", third)}
    found = {}
    for name, rows in keyed.items():
        same = F.col("named") == F.col("id")
        found[name] = (rows.join(erased, same, "left_anti").drop("named"), rows.join(erased, same, "left_semi").agg(F.count(F.lit(1)).alias("mentions")))
    tokens = _without_tokens(log, erased)
    return found | {"id_log": (tokens.select("line"), tokens.agg(F.coalesce(F.sum("mentions"), F.lit(0)).alias("mentions")))}


def erase_customers(purchases: DataFrame, records: DataFrame, log: DataFrame, customers: list[int] | DataFrame, out: str) -> DataFrame:
    """Write copies of three tables without ``customers`` below ``out`` and report what went.

    ``customers`` is a list or a table with a column ``customer_id``. Rows of the
    ledger and lines of its raw files go as a whole; the id log loses only the
    tokens. The copies are searched again, and the job fails if anybody is left.
    Returns ``table_name``, ``rows_read``, ``mentions`` and ``rows_left``.
    """
    spark = purchases.sparkSession
    if not isinstance(customers, DataFrame):
        customers = spark.createDataFrame([(c,) for c in customers], "customer_id long")
    erased = bounded_broadcast(customers.select(F.col("customer_id").cast("string").alias("id")).where("id is not null").distinct())
    tables, report = {"purchases": purchases, "purchase_records": records, "id_log": log}, []
    cleaned = _mentions(purchases, records, log, erased)
    for name, (rows, _) in cleaned.items():
        rows.write.parquet(f"{out}/{name}")
    copies = {name: spark.read.schema(cleaned[name][0].schema).parquet(f"{out}/{name}") for name in tables}
    for name, (_, left) in _mentions(*copies.values(), erased).items():
        if left.first()[0]:
            raise RuntimeError(f"the copy of {name} still names an erased customer")
        counts = [F.lit(name).alias("table_name"), F.lit(tables[name].count()).alias("rows_read"), "mentions", F.lit(copies[name].count()).alias("rows_left")]
        report.append(cleaned[name][1].select(*counts))
    return reduce(DataFrame.union, report)


CUSTOMER_ERASURE_SQL = """
WITH n AS (
  SELECT 'purchases' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE customer_id = 1000) AS mentions FROM purchases
  UNION ALL
  SELECT 'purchase_records', count(*), count(*) FILTER (WHERE regexp_full_match(split_part(line, '#', 3), '[^0-9]*0*1000[^0-9]*')) FROM purchase_records
)
SELECT table_name, rows_read::BIGINT AS rows_read, mentions::BIGINT AS mentions, (rows_read - mentions)::BIGINT AS rows_left FROM n
UNION ALL
SELECT 'id_log', count(*)::BIGINT,
       sum(len(list_filter(string_split(line, ','), lambda t: regexp_full_match(t, '[^0-9]*0*1000[^0-9]*'))))::BIGINT, count(*)::BIGINT
FROM id_log
"""
