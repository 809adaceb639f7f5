"""Product sales reconciled with the catalog.

Sales are aggregated per product before any join, so each join sees one row
per product id on the ledger side. The catalog is a dimension table; joins
to it are left to the planner (broadcast when its statistics are small,
sort-merge otherwise) rather than forced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.numeric import reversed_digits
from quarry.functions.time import parse_date
from quarry.operators.joins import cogroup
from quarry.plans.ledger import MONEY, money_sum


def sales_per_product(ledger: DataFrame) -> DataFrame:
    """Rows, sales total and units per sold product id."""
    return ledger.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("rows"),
        money_sum("amount").alias("total_sales"),
        F.coalesce(F.sum("quantity"), F.lit(0.0)).cast("double").alias("units"),
    )


def product_sales_report(ledger: DataFrame, products: DataFrame) -> DataFrame:
    """Sold products present in the catalog, with catalog details and totals."""
    return products.join(sales_per_product(ledger), "product_id").select(
        "product_id", "name", "unit_price", "stock", "rows", "total_sales", "units"
    )


PRODUCT_SALES_REPORT_SQL = """
SELECT p.product_id, p.name, p.unit_price, p.stock, count(*)::BIGINT AS rows,
       coalesce(sum(s.amount), 0)::DECIMAL(38,2) AS total_sales, coalesce(sum(s.quantity), 0)::DOUBLE AS units
FROM products p JOIN purchases s ON p.product_id = s.product_id
GROUP BY p.product_id, p.name, p.unit_price, p.stock
"""


def sold_ids(ledger: DataFrame) -> DataFrame:
    return ledger.select("product_id").distinct()


def unsold_products(ledger: DataFrame, products: DataFrame) -> DataFrame:
    """Catalog rows whose id has no ledger row at all (a 0.00 sale still counts)."""
    return products.join(sold_ids(ledger), "product_id", "left_anti")


def unsold_products_by_route(ledger: DataFrame, products: DataFrame, route: str) -> DataFrame:
    """Unsold catalog products through one of five equivalent join routes.

    ``left`` (left outer join, no match), ``right`` (right outer join with the
    sides swapped), ``full`` (full outer join, catalog side only), ``anti``
    (left anti join) and ``cogroup`` (empty sales list). All give the same
    rows; ``anti`` is the cheapest and is what :func:`unsold_products` uses.
    """
    sold = sold_ids(ledger).withColumn("__sold", F.lit(True))
    cols = ["product_id", "name", "unit_price", "stock"]
    if route == "left":
        return products.join(sold, "product_id", "left").where(F.col("__sold").isNull()).select(*cols)
    if route == "right":
        return sold.join(products, "product_id", "right").where(F.col("__sold").isNull()).select(*cols)
    if route == "full":
        joined = products.withColumn("__listed", F.lit(True)).join(sold, "product_id", "full")
        return joined.where(F.col("__listed") & F.col("__sold").isNull()).select(*cols)
    if route == "anti":
        return unsold_products(ledger, products)
    if route == "cogroup":
        grouped = cogroup(
            products, sold, "product_id", F.struct("name", "unit_price", "stock"), F.col("__sold"), "catalog", "sales"
        )
        return grouped.where((F.size("sales") == 0) & (F.size("catalog") > 0)).select(
            "product_id", F.inline("catalog")
        )
    raise ValueError(f"unknown route {route!r}")


UNSOLD_PRODUCTS_SQL = """
SELECT * FROM products p WHERE NOT EXISTS (SELECT 1 FROM purchases s WHERE s.product_id = p.product_id)
"""


def catalog_sales_reconciliation(ledger: DataFrame, products: DataFrame) -> DataFrame:
    """Every product id from either side with its name, sales total and status."""
    sales = ledger.groupBy("product_id").agg(money_sum("amount").alias("total_sales"))
    cat = products.select("product_id", "name", F.lit(True).alias("__listed"))
    joined = cat.join(sales.withColumn("__sold", F.lit(True)), "product_id", "full")
    status = (
        F.when(F.col("__listed") & F.col("__sold"), "sold")
        .when(F.col("__listed"), "unsold")
        .otherwise("unknown")
    )
    return joined.select("product_id", "name", "total_sales", status.alias("status"))


CATALOG_SALES_RECONCILIATION_SQL = """
WITH s AS (SELECT product_id, coalesce(sum(amount), 0)::DECIMAL(38,2) AS total_sales FROM purchases GROUP BY 1)
SELECT coalesce(p.product_id, s.product_id) AS product_id, p.name, s.total_sales,
       CASE WHEN p.product_id IS NOT NULL AND s.product_id IS NOT NULL THEN 'sold'
            WHEN p.product_id IS NOT NULL THEN 'unsold' ELSE 'unknown' END AS status
FROM products p FULL JOIN s ON p.product_id = s.product_id
"""


def catalog_coverage(ledger: DataFrame, products: DataFrame) -> DataFrame:
    """Listed, sold and unsold catalog products, and sold ids missing from it."""
    per_id = ledger.groupBy("product_id").agg(F.count(F.lit(1)).alias("rows"))
    cat = products.select("product_id", F.lit(True).alias("__listed"))
    joined = cat.join(per_id, "product_id", "full")
    listed = F.coalesce(F.col("__listed"), F.lit(False))
    out = joined.agg(
        F.count_if(listed).alias("listed"),
        F.count_if(listed & F.col("rows").isNotNull()).alias("sold"),
        F.count_if(~listed).alias("unknown_ids"),
        F.coalesce(F.sum(F.when(~listed, F.col("rows"))), F.lit(0)).cast("bigint").alias("unknown_rows"),
    )
    return out.select(
        "listed", "sold", (F.col("listed") - F.col("sold")).alias("unsold"), "unknown_ids", "unknown_rows"
    )


CATALOG_COVERAGE_SQL = """
WITH s AS (SELECT product_id, count(*) AS rows FROM purchases GROUP BY 1)
SELECT (SELECT count(*) FROM products)::BIGINT AS listed,
       (SELECT count(*) FROM products p JOIN s USING (product_id))::BIGINT AS sold,
       (SELECT count(*) FROM products p ANTI JOIN s USING (product_id))::BIGINT AS unsold,
       (SELECT count(*) FROM s ANTI JOIN products USING (product_id))::BIGINT AS unknown_ids,
       (SELECT coalesce(sum(rows), 0) FROM s ANTI JOIN products USING (product_id))::BIGINT AS unknown_rows
"""


def sales_without_catalog(ledger: DataFrame, products: DataFrame) -> DataFrame:
    """Sold product ids the catalog lacks, with rows and sales totals."""
    sales = ledger.groupBy("product_id").agg(F.count(F.lit(1)).alias("rows"), money_sum("amount").alias("total_sales"))
    return sales.join(products.select("product_id"), "product_id", "left_anti")


SALES_WITHOUT_CATALOG_SQL = """
SELECT product_id, count(*)::BIGINT AS rows, coalesce(sum(amount), 0)::DECIMAL(38,2) AS total_sales
FROM purchases WHERE product_id NOT IN (SELECT product_id FROM products) GROUP BY 1
"""


def product_sales_cogroup(ledger: DataFrame, products: DataFrame) -> DataFrame:
    """Per product id, catalog entries and sales totals side by side (never null)."""
    totals = ledger.groupBy("product_id").agg(money_sum("amount").alias("total"))
    return cogroup(
        products,
        totals,
        "product_id",
        F.struct("name", "unit_price", "stock"),
        F.col("total"),
        "catalog",
        "totals",
    )


PRODUCT_SALES_COGROUP_SQL = """
WITH s AS (SELECT product_id, coalesce(sum(amount), 0)::DECIMAL(38,2) AS total FROM purchases GROUP BY 1),
c AS (SELECT product_id, list({'name': name, 'unit_price': unit_price, 'stock': stock}) AS catalog FROM products GROUP BY 1),
t AS (SELECT product_id, list(total) AS totals FROM s GROUP BY 1)
SELECT coalesce(c.product_id, t.product_id) AS product_id,
       coalesce(c.catalog, []) AS catalog, coalesce(t.totals, []::DECIMAL(38,2)[]) AS totals
FROM c FULL JOIN t ON c.product_id = t.product_id
"""


def daily_product_sales_grid(ledger: DataFrame, products: DataFrame) -> DataFrame:
    """Dense day-by-product grid of rows, units and amount, zeros where none.

    The ledger's first and last sale date are computed first (two values);
    every catalog row then explodes the day sequence between them, so the
    grid needs no join, and sales join it on (day, product_id).
    """
    day = parse_date(F.col("tx_date"))
    lo, hi = ledger.agg(F.min(day), F.max(day)).first()
    schema = "day date, product_id bigint, rows bigint, units double, amount decimal(38,2)"
    if lo is None:
        return ledger.sparkSession.createDataFrame([], schema)
    grid = products.select(F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias("day"), "product_id")
    sales = ledger.groupBy(day.alias("day"), "product_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum("quantity"), F.lit(0.0)).cast("double").alias("units"),
        money_sum("amount").alias("amount"),
    )
    return grid.join(sales, ["day", "product_id"], "left").select(
        "day",
        "product_id",
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("units", F.lit(0.0)).alias("units"),
        F.coalesce("amount", F.lit(0).cast(MONEY)).alias("amount"),
    )


DAILY_PRODUCT_SALES_GRID_SQL = """
WITH b AS (SELECT min(strptime(tx_date, '%Y-%m-%d'))::DATE AS lo, max(strptime(tx_date, '%Y-%m-%d'))::DATE AS hi FROM purchases),
d AS (SELECT unnest(generate_series(lo, hi, INTERVAL 1 DAY))::DATE AS day FROM b),
s AS (SELECT strptime(tx_date, '%Y-%m-%d')::DATE AS day, product_id, count(*) AS rows,
             coalesce(sum(quantity), 0)::DOUBLE AS units, coalesce(sum(amount), 0)::DECIMAL(38,2) AS amount
      FROM purchases WHERE product_id IN (SELECT product_id FROM products) GROUP BY 1, 2)
SELECT d.day, p.product_id, coalesce(s.rows, 0)::BIGINT AS rows, coalesce(s.units, 0)::DOUBLE AS units,
       coalesce(s.amount, 0)::DECIMAL(38,2) AS amount
FROM d CROSS JOIN products p LEFT JOIN s ON s.day = d.day AND s.product_id = p.product_id
"""


def top_priced_products(products: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most expensive products, ties by id, with a 1-based rank."""
    top = products.orderBy(F.desc("unit_price"), F.asc("product_id")).limit(k)
    w = Window.orderBy(F.desc("unit_price"), F.asc("product_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "product_id", "name", "unit_price")


TOP_PRICED_PRODUCTS_SQL = """
SELECT (row_number() OVER (ORDER BY unit_price DESC, product_id))::INTEGER AS rank, product_id, name, unit_price
FROM products ORDER BY unit_price DESC, product_id LIMIT 10
"""


def reversed_square_top_k(products: DataFrame, k: int = 4) -> DataFrame:
    """Square each stock level, reverse its digits as text, keep the ``k`` largest strings."""
    s = F.col("stock").cast("decimal(38,0)")
    values = products.where(F.col("stock").isNotNull()).select(reversed_digits(F.abs(s * s)).alias("value"))
    top = values.orderBy(F.desc("value")).limit(k)
    w = Window.orderBy(F.desc("value"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "value")


REVERSED_SQUARE_TOP_K_SQL = """
SELECT (row_number() OVER (ORDER BY value DESC))::INTEGER AS rank, value FROM (
  SELECT reverse(CAST(CAST(stock AS HUGEINT) * CAST(stock AS HUGEINT) AS VARCHAR)) AS value
  FROM products WHERE stock IS NOT NULL) ORDER BY value DESC LIMIT 4
"""


def unit_price_reconciliation(ledger: DataFrame, products: DataFrame) -> DataFrame:
    """Per product, lines whose amount differs from quantity times list price.

    A quantity too large for a price in money counts as a mismatch.
    """
    checked = ledger.where(F.col("quantity").isNotNull() & F.col("amount").isNotNull()).join(
        products.select("product_id", "unit_price"), "product_id"
    )
    usual = F.round(F.col("quantity").try_cast("decimal(20,12)") * F.col("unit_price"), 2).cast(MONEY)
    large = F.round(F.try_multiply(F.col("quantity").try_cast("decimal(28,6)"), F.col("unit_price")), 2).try_cast(MONEY)
    diff = F.try_subtract("amount", F.coalesce(usual, large))
    diff = F.abs(diff)
    return checked.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("checked"),
        F.count_if(F.coalesce(diff != F.lit(0), F.lit(True))).alias("mismatched"),
        F.coalesce(F.max(diff), F.lit(0)).cast(MONEY).alias("max_abs_diff"),
    )


UNIT_PRICE_RECONCILIATION_SQL = """
WITH c AS (
  SELECT s.product_id, s.amount,
         round(CAST(s.quantity AS DECIMAL(20,12)) * p.unit_price, 2) AS expected
  FROM purchases s JOIN products p ON s.product_id = p.product_id
  WHERE s.quantity IS NOT NULL AND s.amount IS NOT NULL
)
SELECT product_id, count(*)::BIGINT AS checked, count(*) FILTER (WHERE amount <> expected)::BIGINT AS mismatched,
       coalesce(max(abs(amount - expected)), 0)::DECIMAL(38,2) AS max_abs_diff
FROM c GROUP BY 1
"""
