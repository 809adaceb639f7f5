"""Ledger, catalog and log jobs bound to a folder of Parquet tables.

Each function takes a session and the folder holding the tables
(``purchases``, ``products``, ``text_lines``, ``id_log``) and returns the
job's result DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import sampling as S
from quarry.operators.positional import even_batches
from quarry.plans import catalog as C
from quarry.plans import ledger as L
from quarry.plans import profiling as P
from quarry.plans import promotions as PR
from quarry.plans import levels, rollup, sequences, stock
from quarry.session import read_table


def _ledger(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "purchases")


def _products(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "products")


def _customers(spark: SparkSession, base: str) -> DataFrame:
    return _ledger(spark, base).select("customer_id").distinct()


# Trends and reports


def purchase_sequences(spark, base):
    return sequences.purchase_sequences(_ledger(spark, base), min_share=0.1, excluded=(1000,))


def spend_change_points(spark, base):
    return levels.spend_change_points(_ledger(spark, base))


def sales_rollup(spark, base):
    return rollup.sales_rollup(_ledger(spark, base), _products(spark, base))


# Stock planning


def stock_cover_report(spark, base):
    return stock.stock_cover(_ledger(spark, base), _products(spark, base))


def demand_forecast(spark, base):
    return stock.demand_forecast(_ledger(spark, base))


# Ledger statistics


def customer_spend_totals(spark, base):
    return L.customer_spend_totals(_ledger(spark, base))


def spend_fold_initial(spark, base):
    return L.spend_fold_initial(_ledger(spark, base))


def customer_history_lookup(spark, base):
    return L.customer_history(_ledger(spark, base), [1000])


def distinct_customer_count(spark, base):
    return L.distinct_customer_count(_ledger(spark, base))


def duplicate_transaction_report(spark, base):
    return L.duplicate_rows(_ledger(spark, base))


def sales_by_hour_of_day(spark, base):
    return L.sales_by_hour_of_day(_ledger(spark, base))


def daily_spend_by_date(spark, base):
    return L.daily_spend_by_date(_ledger(spark, base))


def customer_purchase_span(spark, base):
    return L.customer_purchase_span(_ledger(spark, base))


def amount_summary_by_product(spark, base):
    return L.amount_summary_by_product(_ledger(spark, base))


def amount_histogram_edges(spark, base):
    return L.amount_histogram(_ledger(spark, base), [1, 50, 100])


def approx_distinct_customers(spark, base):
    return L.approx_distinct_customers(_ledger(spark, base))


def approx_amount_quantiles(spark, base):
    return L.approx_amount_quantiles(_ledger(spark, base))


def rank_pairs_by_month(spark, base):
    return L.rank_pairs_by_month(_ledger(spark, base), "2026-01", "2026-02")


def batch_rows(spark, base):
    ids = _customers(spark, base)
    return even_batches(ids, [F.col("customer_id")], "customer_id", 30)


# Promotions


def most_frequent_customer(spark, base):
    return PR.most_frequent_customer(_ledger(spark, base))


def new_gift_recipients(spark, base):
    return PR.new_gift_recipients(_ledger(spark, base))


def biggest_spender(spark, base):
    return PR.biggest_spender(_ledger(spark, base))


def discount_reconciliation(spark, base):
    return PR.discount_reconciliation(_ledger(spark, base))


def customer_baskets(spark, base):
    return PR.customer_baskets(PR.promotion_ledger(_ledger(spark, base)))


# Catalog


def product_sales_report(spark, base):
    return C.product_sales_report(_ledger(spark, base), _products(spark, base))


def unsold_products(spark, base):
    return C.unsold_products(_ledger(spark, base), _products(spark, base))


def catalog_coverage(spark, base):
    return C.catalog_coverage(_ledger(spark, base), _products(spark, base))


def sales_without_catalog(spark, base):
    return C.sales_without_catalog(_ledger(spark, base), _products(spark, base))


def catalog_sales_reconciliation(spark, base):
    return C.catalog_sales_reconciliation(_ledger(spark, base), _products(spark, base))


def product_sales_cogroup(spark, base):
    return C.product_sales_cogroup(_ledger(spark, base), _products(spark, base))


def daily_product_sales_grid(spark, base):
    return C.daily_product_sales_grid(_ledger(spark, base), _products(spark, base))


def top_priced_products(spark, base):
    return C.top_priced_products(_products(spark, base), 10)


def reversed_square_top_k(spark, base):
    return C.reversed_square_top_k(_products(spark, base), 4)


def unit_price_reconciliation(spark, base):
    return C.unit_price_reconciliation(_ledger(spark, base), _products(spark, base))


# Sampling of distinct customers


def sample_fraction(spark, base):
    return S.sample_fraction(_customers(spark, base), "customer_id", 0.3, 42)


def sample_fraction_replace(spark, base):
    return S.sample_fraction_replace(_customers(spark, base), "customer_id", 0.75, 42)


def sample_exact(spark, base):
    return S.sample_exact(_customers(spark, base), "customer_id", 5, 42)


def sample_exact_replace(spark, base):
    return S.sample_exact_replace(_customers(spark, base), "customer_id", 5, 42)


# Reference SQL for the keyed samplers: u = first 8 hex digits of md5('42:<id>') / 2^32.
_U = "(('0x' || left(md5('42:' || customer_id::VARCHAR), 8))::UBIGINT::DOUBLE / 4294967296.0)"

SAMPLE_FRACTION_SQL = f"SELECT customer_id FROM (SELECT DISTINCT customer_id FROM purchases) WHERE {_U} < 0.3"

SAMPLE_EXACT_SQL = f"SELECT customer_id FROM (SELECT DISTINCT customer_id FROM purchases) ORDER BY {_U}, customer_id LIMIT 5"

SAMPLE_EXACT_REPLACE_SQL = """
WITH c AS (SELECT customer_id, row_number() OVER (ORDER BY customer_id) - 1 AS pos FROM (SELECT DISTINCT customer_id FROM purchases)),
n AS (SELECT count(*) AS n FROM c),
d AS (SELECT range AS draw,
             floor((('0x' || left(md5('42:draw:' || range::VARCHAR), 8))::UBIGINT::DOUBLE / 4294967296.0) * (SELECT n FROM n))::BIGINT AS pos
      FROM range(5))
SELECT d.draw::BIGINT AS draw, c.customer_id FROM d JOIN c ON c.pos = d.pos
"""


# Text and id-log profiles


def keyword_line_report(spark, base):
    return P.keyword_line_report(read_table(spark, base, "text_lines"), "license")


def id_log_profile(spark, base):
    return P.id_log_profile(read_table(spark, base, "id_log"))


def id_histogram_equal_width(spark, base):
    return P.id_histogram_equal_width(read_table(spark, base, "id_log"), 3)


def client_id_counts(spark, base):
    return P.client_id_counts(read_table(spark, base, "id_log"))


def divisible_id_pairs(spark, base):
    return P.divisible_id_pairs(read_table(spark, base, "id_log"))


# Basket mining and learned models


def late_load_report(spark, base):
    return L.late_load_report(_ledger(spark, base))


SAMPLE_FRACTION_REPLACE_SQL = """
WITH c AS (
  SELECT customer_id, ('0x' || left(md5('42:' || customer_id::VARCHAR), 8))::UBIGINT::DOUBLE / 4294967296.0 AS u
  FROM (SELECT DISTINCT customer_id FROM purchases)
), terms AS (
  SELECT k, exp(-0.75) * pow(0.75, k) / factorial(k::INTEGER)::DOUBLE AS p FROM range(0, 25) t(k)
), cdf AS (
  SELECT k, sum(p) OVER (ORDER BY k) AS f FROM terms
), copies AS (
  SELECT customer_id, (SELECT count(*) FROM cdf WHERE cdf.f <= c.u) AS k FROM c
)
SELECT customer_id FROM copies, range(0, 25) r(i) WHERE r.i < copies.k
"""

BATCH_ROWS_SQL = """
WITH d AS (SELECT customer_id, row_number() OVER (ORDER BY customer_id) - 1 AS i FROM (SELECT DISTINCT customer_id FROM purchases)),
n AS (SELECT count(*) AS n FROM d)
SELECT floor(((i + 1) * 30 - 1) / n)::INTEGER AS batch_id, list_sort(list(customer_id)) AS customer_ids, count(*)::BIGINT AS size
FROM d, n GROUP BY 1
"""
