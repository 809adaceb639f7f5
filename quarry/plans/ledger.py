"""Jobs over the transaction ledger (``purchases``).

Money stays decimal end to end; sums are widened to decimal(38,2) and a sum
over no values is 0.00. The walk-in account that holds a tenth of the rows is
absorbed by partial aggregation before every shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.time import hour_of_day, sale_timestamp
from quarry.operators.aggregates import histogram_edges, summary_stats
from quarry.operators.joins import semi_join
from quarry.operators.positional import pad_zip_groups

MONEY = "decimal(38,2)"


def money_sum(col: str | Column) -> Column:
    """Sum of non-null amounts as decimal(38,2); 0.00 when there are none."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.sum(c), F.lit(0)).cast(MONEY)


def customer_spend_totals(ledger: DataFrame) -> DataFrame:
    """Rows, spend and rows without an amount, per customer."""
    return ledger.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("rows"),
        money_sum("amount").alias("spend"),
        F.count_if(F.col("amount").isNull()).alias("null_amounts"),
    )


CUSTOMER_SPEND_TOTALS_SQL = """
SELECT customer_id, count(*)::BIGINT AS rows, coalesce(sum(amount), 0)::DECIMAL(38,2) AS spend,
       count(*) FILTER (WHERE amount IS NULL)::BIGINT AS null_amounts
FROM purchases GROUP BY 1
"""


def spend_fold_initial(ledger: DataFrame, init: str = "15.00") -> DataFrame:
    """Per customer, ``init`` plus the sum of amounts; ``init`` added once per customer."""
    return ledger.groupBy("customer_id").agg(
        (F.lit(init).cast("decimal(18,2)") + money_sum("amount")).cast(MONEY).alias("total")
    )


SPEND_FOLD_INITIAL_SQL = """
SELECT customer_id, (15.00 + coalesce(sum(amount), 0))::DECIMAL(38,2) AS total FROM purchases GROUP BY 1
"""


def customer_history(ledger: DataFrame, customers: DataFrame | list[int], key: str = "customer_id") -> DataFrame:
    """All ledger rows of the listed customers; a listed id twice adds nothing."""
    if isinstance(customers, list):
        customers = ledger.sparkSession.createDataFrame([(int(c),) for c in customers], f"{key} bigint")
    return semi_join(ledger, customers.select(key).distinct(), key)


CUSTOMER_HISTORY_LOOKUP_SQL = "SELECT * FROM purchases WHERE customer_id IN (1000)"


def distinct_customer_count(ledger: DataFrame) -> DataFrame:
    """Transactions, distinct customers and distinct products."""
    return ledger.agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_distinct("customer_id").alias("customers"),
        F.count_distinct("product_id").alias("products"),
    )


DISTINCT_CUSTOMER_COUNT_SQL = """
SELECT count(*)::BIGINT AS transactions, count(DISTINCT customer_id)::BIGINT AS customers,
       count(DISTINCT product_id)::BIGINT AS products FROM purchases
"""


def duplicate_rows(ledger: DataFrame) -> DataFrame:
    """Rows that occur more than once, identical in every column, with copies."""
    cols = ledger.columns
    return ledger.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


DUPLICATE_TRANSACTION_REPORT_SQL = """
SELECT tx_date, tx_time, customer_id, product_id, quantity, amount, loaded_at, count(*)::BIGINT AS copies
FROM purchases GROUP BY ALL HAVING count(*) > 1
"""


def sales_by_hour_of_day(ledger: DataFrame) -> DataFrame:
    """Rows and spend per hour of the day of the 12-hour sale time."""
    return (
        ledger.select(hour_of_day(F.col("tx_time")).alias("hour"), "amount")
        .where(F.col("hour").isNotNull())
        .groupBy("hour")
        .agg(F.count(F.lit(1)).alias("rows"), money_sum("amount").alias("spend"))
    )


SALES_BY_HOUR_OF_DAY_SQL = """
WITH t AS (
  SELECT CAST(regexp_extract(tx_time, '^(1[0-2]|0?[1-9]):[0-5][0-9] (AM|PM)$', 1) AS INTEGER) % 12
         + CASE WHEN regexp_extract(tx_time, '^(1[0-2]|0?[1-9]):[0-5][0-9] (AM|PM)$', 2) = 'PM' THEN 12 ELSE 0 END AS hour,
         amount
  FROM purchases WHERE regexp_matches(tx_time, '^(1[0-2]|0?[1-9]):[0-5][0-9] (AM|PM)$')
)
SELECT hour::INTEGER AS hour, count(*)::BIGINT AS rows, coalesce(sum(amount), 0)::DECIMAL(38,2) AS spend
FROM t GROUP BY 1
"""


def daily_spend_by_date(ledger: DataFrame) -> DataFrame:
    """Rows, distinct customers and spend per sale date."""
    return ledger.groupBy("tx_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("customer_id").alias("customers"),
        money_sum("amount").alias("spend"),
    )


DAILY_SPEND_BY_DATE_SQL = """
SELECT tx_date, count(*)::BIGINT AS rows, count(DISTINCT customer_id)::BIGINT AS customers,
       coalesce(sum(amount), 0)::DECIMAL(38,2) AS spend FROM purchases GROUP BY 1
"""


def customer_purchase_span(ledger: DataFrame) -> DataFrame:
    """First and last sale time, rows and active days per customer."""
    ts = sale_timestamp(F.col("tx_date"), F.col("tx_time"))
    return ledger.groupBy("customer_id").agg(
        F.min(ts).alias("first_sale"),
        F.max(ts).alias("last_sale"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("tx_date").alias("active_days"),
    )


CUSTOMER_PURCHASE_SPAN_SQL = """
WITH t AS (
  SELECT customer_id, tx_date,
         strptime(tx_date || ' ' || tx_time, '%Y-%m-%d %I:%M %p') AS ts
  FROM purchases
)
SELECT customer_id, min(ts) AS first_sale, max(ts) AS last_sale, count(*)::BIGINT AS rows,
       count(DISTINCT tx_date)::BIGINT AS active_days
FROM t GROUP BY 1
"""


def amount_summary_by_product(ledger: DataFrame) -> DataFrame:
    """One-pass amount statistics per product (population variance)."""
    stats = summary_stats(F.col("amount"))
    out = ledger.where(F.col("amount").isNotNull()).groupBy("product_id").agg(*stats)
    return out.select(
        "product_id",
        F.col("n"),
        F.col("min").alias("min_amount"),
        F.col("max").alias("max_amount"),
        F.col("sum").cast(MONEY).alias("sum_amount"),
        "mean",
        "variance",
        "stddev",
    )


AMOUNT_SUMMARY_BY_PRODUCT_SQL = """
SELECT product_id, count(amount)::BIGINT AS n, min(amount) AS min_amount, max(amount) AS max_amount,
       sum(amount)::DECIMAL(38,2) AS sum_amount, avg(amount::DOUBLE) AS mean,
       var_pop(amount::DOUBLE) AS variance, stddev_pop(amount::DOUBLE) AS stddev
FROM purchases WHERE amount IS NOT NULL GROUP BY 1
"""


def amount_histogram(ledger: DataFrame, edges: list = (1, 50, 100)) -> DataFrame:
    """Amounts counted in caller-supplied buckets, the last one closed."""
    return histogram_edges(ledger, "amount", list(edges), "decimal(18,2)")


AMOUNT_HISTOGRAM_EDGES_SQL = """
WITH b AS (SELECT * FROM (VALUES (0, 1.00, 50.00), (1, 50.00, 100.00)) v(bucket, lower, upper))
SELECT b.bucket::INTEGER AS bucket, b.lower::DECIMAL(18,2) AS lower, b.upper::DECIMAL(18,2) AS upper,
       (SELECT count(*) FROM purchases p
        WHERE p.amount >= b.lower AND (p.amount < b.upper OR (b.bucket = 1 AND p.amount <= b.upper)))::BIGINT AS count
FROM b
"""


def approx_distinct_customers(ledger: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per sale date."""
    return ledger.groupBy("tx_date").agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("customers_est")
    )


def approx_amount_quantiles(ledger: DataFrame, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of amounts; rank error at most 1/accuracy; null without any amount."""
    qs = list(quantiles)
    agg = ledger.agg(
        F.percentile_approx(F.col("amount").cast("double"), qs, accuracy).alias("vals")
    )
    rows = F.array(*[F.struct(F.lit(float(q)).alias("quantile"), F.get("vals", i).alias("value")) for i, q in enumerate(qs)])
    return agg.select(F.inline(rows))


def rank_pairs_by_month(ledger: DataFrame, left: str = "2026-01", right: str = "2026-02") -> DataFrame:
    """Per product, the i-th largest amount of one month beside the other's."""
    month = F.substring("tx_date", 1, 7)
    # Equal amounts are interchangeable; a hash of the row spreads them over ranges.
    spread = F.xxhash64(*ledger.columns).alias("spread")
    lrows = ledger.where(month == F.lit(left)).select("product_id", "amount", spread)
    rrows = ledger.where(month == F.lit(right)).select("product_id", "amount", spread)
    order = [F.col("amount").desc_nulls_last(), F.col("spread")]
    pairs = pad_zip_groups(lrows, rrows, "product_id", order, order, "amount")
    return pairs.select(
        "product_id",
        "position",
        F.col("left_value").alias("jan_amount"),
        F.col("right_value").alias("feb_amount"),
        F.col("has_left").alias("has_jan"),
        F.col("has_right").alias("has_feb"),
    )


RANK_PAIRS_BY_MONTH_SQL = """
WITH l AS (
  SELECT product_id, amount, row_number() OVER (PARTITION BY product_id ORDER BY amount DESC NULLS LAST) AS position
  FROM purchases WHERE left(tx_date, 7) = '2026-01'
), r AS (
  SELECT product_id, amount, row_number() OVER (PARTITION BY product_id ORDER BY amount DESC NULLS LAST) AS position
  FROM purchases WHERE left(tx_date, 7) = '2026-02'
)
SELECT coalesce(l.product_id, r.product_id) AS product_id, coalesce(l.position, r.position)::BIGINT AS position,
       l.amount AS jan_amount, r.amount AS feb_amount,
       l.position IS NOT NULL AS has_jan, r.position IS NOT NULL AS has_feb
FROM l FULL JOIN r ON l.product_id = r.product_id AND l.position = r.position
"""


def late_load_report(ledger: DataFrame) -> DataFrame:
    """Per load date (UTC date of loaded_at): rows, rows of older sales, largest delay.

    A row is late when its sale date is more than one day before its load
    date (the ledger is normally loaded early the next day).
    """
    from quarry.functions.time import parse_date, utc_date

    load = utc_date(F.col("loaded_at"))
    delay = F.datediff(load, parse_date(F.col("tx_date")))
    return (
        ledger.select(load.alias("load_date"), delay.alias("delay"))
        .groupBy("load_date")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("delay") > 1).alias("late_rows"),
            F.max("delay").alias("max_delay_days"),
        )
    )


LATE_LOAD_REPORT_SQL = """
SELECT (loaded_at AT TIME ZONE 'UTC')::DATE AS load_date, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE (loaded_at AT TIME ZONE 'UTC')::DATE - strptime(tx_date, '%Y-%m-%d')::DATE > 1)::BIGINT AS late_rows,
       max((loaded_at AT TIME ZONE 'UTC')::DATE - strptime(tx_date, '%Y-%m-%d')::DATE)::INTEGER AS max_delay_days
FROM purchases GROUP BY 1
"""
