"""Sales by month and product with all subtotals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.time import parse_date
from quarry.operators.joins import bounded_broadcast

_LEVELS = ["month_product", "month", "product", "total"]  # by grouping id


def sales_rollup(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """One row per month and product, per month, per product and for everything.

    ``customers`` are distinct on each level. The ledger is reduced to one row per
    month, product and customer before it is added up four times.
    """
    sales = purchases.groupBy(F.date_format(parse_date(F.col("tx_date")), "yyyy-MM").alias("month"), "product_id", "customer_id").agg(
        F.count(F.lit(1)).alias("sales"), F.sum("quantity").alias("units"), F.sum("amount").alias("amount")
    )
    totals = sales.cube("month", "product_id").agg(
        F.grouping_id().alias("grouped"),
        F.sum("sales").alias("sales"),
        F.count_distinct("customer_id").alias("customers"),
        F.coalesce(F.sum("units"), F.lit(0.0)).alias("units"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(38,2)").alias("amount"),
    )
    # Without any sales there is no row for everything either.
    totals = totals.where("sales > 0")
    level = F.element_at(F.array(*map(F.lit, _LEVELS)), (F.col("grouped") + 1).cast("int"))
    return totals.join(bounded_broadcast(products.select("product_id", "name")), "product_id", "left").select(
        level.alias("level"), "month", "product_id", "name", "sales", "customers", "units", "amount"
    )


SALES_ROLLUP_SQL = """
WITH t AS (
  SELECT grouping_id(month, product_id) AS g, month, product_id, count(*) AS sales, count(DISTINCT customer_id) AS customers,
         coalesce(sum(quantity), 0) AS units, coalesce(sum(amount), 0) AS amount
  FROM (SELECT *, left(tx_date, 7) AS month FROM purchases) GROUP BY CUBE (month, product_id)
)
SELECT CASE g WHEN 0 THEN 'month_product' WHEN 1 THEN 'month' WHEN 2 THEN 'product' ELSE 'total' END AS level,
       month, product_id, name, sales::BIGINT AS sales, customers::BIGINT AS customers,
       units::DOUBLE AS units, amount::DECIMAL(38,2) AS amount
FROM t LEFT JOIN products USING (product_id)
"""
