"""Ledger, promotion, catalog, sampling and profiling jobs against reference SQL."""

from __future__ import annotations

import pytest

from quarry.plans import catalog as C
from quarry.plans import ledger as L
from quarry.plans import profiling as P
from quarry.plans import promotions as PR
from quarry.plans import queries_ledger as Q
from tests.oracle import assert_matches_sql, duck

CASES = [
    (Q.customer_spend_totals, L.CUSTOMER_SPEND_TOTALS_SQL),
    (Q.spend_fold_initial, L.SPEND_FOLD_INITIAL_SQL),
    (Q.customer_history_lookup, L.CUSTOMER_HISTORY_LOOKUP_SQL),
    (Q.distinct_customer_count, L.DISTINCT_CUSTOMER_COUNT_SQL),
    (Q.duplicate_transaction_report, L.DUPLICATE_TRANSACTION_REPORT_SQL),
    (Q.sales_by_hour_of_day, L.SALES_BY_HOUR_OF_DAY_SQL),
    (Q.daily_spend_by_date, L.DAILY_SPEND_BY_DATE_SQL),
    (Q.customer_purchase_span, L.CUSTOMER_PURCHASE_SPAN_SQL),
    (Q.amount_summary_by_product, L.AMOUNT_SUMMARY_BY_PRODUCT_SQL),
    (Q.amount_histogram_edges, L.AMOUNT_HISTOGRAM_EDGES_SQL),
    (Q.rank_pairs_by_month, L.RANK_PAIRS_BY_MONTH_SQL),
    (Q.most_frequent_customer, PR.MOST_FREQUENT_CUSTOMER_SQL),
    (Q.new_gift_recipients, PR.NEW_GIFT_RECIPIENTS_SQL),
    (Q.biggest_spender, PR.BIGGEST_SPENDER_SQL),
    (Q.discount_reconciliation, PR.DISCOUNT_RECONCILIATION_SQL),
    (Q.customer_baskets, PR.CUSTOMER_BASKETS_SQL),
    (Q.product_sales_report, C.PRODUCT_SALES_REPORT_SQL),
    (Q.unsold_products, C.UNSOLD_PRODUCTS_SQL),
    (Q.catalog_coverage, C.CATALOG_COVERAGE_SQL),
    (Q.sales_without_catalog, C.SALES_WITHOUT_CATALOG_SQL),
    (Q.catalog_sales_reconciliation, C.CATALOG_SALES_RECONCILIATION_SQL),
    (Q.product_sales_cogroup, C.PRODUCT_SALES_COGROUP_SQL),
    (Q.daily_product_sales_grid, C.DAILY_PRODUCT_SALES_GRID_SQL),
    (Q.top_priced_products, C.TOP_PRICED_PRODUCTS_SQL),
    (Q.reversed_square_top_k, C.REVERSED_SQUARE_TOP_K_SQL),
    (Q.unit_price_reconciliation, C.UNIT_PRICE_RECONCILIATION_SQL),
    (Q.sample_fraction, Q.SAMPLE_FRACTION_SQL),
    (Q.sample_exact, Q.SAMPLE_EXACT_SQL),
    (Q.sample_exact_replace, Q.SAMPLE_EXACT_REPLACE_SQL),
    (Q.keyword_line_report, P.KEYWORD_LINE_REPORT_SQL),
    (Q.id_log_profile, P.ID_LOG_PROFILE_SQL),
    (Q.client_id_counts, P.CLIENT_ID_COUNTS_SQL),
    (Q.divisible_id_pairs, P.DIVISIBLE_ID_PAIRS_SQL),
]


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_against_sql(spark, sf001, con, fn, sql):
    assert_matches_sql(fn(spark, sf001), con, sql)


@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_against_sql_on_odd_rows(spark, data_root, fn, sql):
    odd = f"{data_root}/odd"
    assert_matches_sql(fn(spark, odd), duck(odd), sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_unsold_routes_agree(spark, data_root, folder):
    from quarry.session import read_table
    from tests.oracle import rows_of_spark

    base = f"{data_root}/{folder}"
    led, prod = read_table(spark, base, "purchases"), read_table(spark, base, "products")
    results = [rows_of_spark(C.unsold_products_by_route(led, prod, r)) for r in ["left", "right", "full", "anti", "cogroup"]]
    assert results[0] and all(r == results[0] for r in results)


def test_sold_products_by_join_and_cogroup_agree(spark, sf001):
    from pyspark.sql import functions as F

    from quarry.session import read_table

    led, prod = read_table(spark, sf001, "purchases"), read_table(spark, sf001, "products")
    joined = {r.product_id: r.total_sales for r in C.product_sales_report(led, prod).collect()}
    grouped = C.product_sales_cogroup(led, prod).where((F.size("catalog") > 0) & (F.size("totals") > 0))
    assert {r.product_id: r.totals[0] for r in grouped.collect()} == joined


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_more_sql(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    con = duck(base)
    assert_matches_sql(Q.sample_fraction_replace(spark, base), con, Q.SAMPLE_FRACTION_REPLACE_SQL)
    assert_matches_sql(Q.batch_rows(spark, base), con, Q.BATCH_ROWS_SQL)
    assert_matches_sql(Q.id_histogram_equal_width(spark, base), con, P.ID_HISTOGRAM_EQUAL_WIDTH_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approximate_ledger_queries(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    con = duck(base)
    exact = dict(con.execute("SELECT tx_date, count(DISTINCT customer_id) FROM purchases GROUP BY 1").fetchall())
    got = {r.tx_date: r.customers_est for r in Q.approx_distinct_customers(spark, base).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[d] - n) <= 0.05 * n for d, n in exact.items())
    values = sorted(float(v) for (v,) in con.execute("SELECT amount FROM purchases WHERE amount IS NOT NULL").fetchall())
    n = len(values)
    for r in Q.approx_amount_quantiles(spark, base).collect():
        below = sum(1 for v in values if v < r.value)
        at_or_below = sum(1 for v in values if v <= r.value)
        assert below <= (r.quantile + 0.01) * n and at_or_below >= (r.quantile - 0.01) * n


def test_large_quantities_are_checked_against_the_price(spark):
    from pyspark.sql import functions as F

    from quarry.plans import catalog

    sales = spark.createDataFrame(
        [(1, 2e8, "500000000.00"), (1, 2e8, "1.00"), (1, 1e30, "1.00"), (1, 0.25, "0.63")], "product_id long, quantity double, amount string"
    ).withColumn("amount", F.col("amount").cast("decimal(18,2)"))
    products = spark.createDataFrame([(1, "2.50")], "product_id long, price string").select("product_id", F.col("price").cast("decimal(18,2)").alias("unit_price"))
    row = catalog.unit_price_reconciliation(sales, products).first()
    assert (row.checked, row.mismatched, float(row.max_abs_diff)) == (4, 2, 499999999.0)
