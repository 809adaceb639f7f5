"""Store promotions applied to the ledger: discount, gifts and two prizes.

The rules are data (``PromotionRules``) turned into Column expressions.
Sales and gifts come from one scan: each row expands to itself plus, when it
qualifies, its gift. Both prize winners come from one per-customer aggregate
and stay one-row DataFrames, so the whole ledger is a single lazy plan and
nothing is collected to the Spark driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.aggregates import argmax

PROMO_AMOUNT = "decimal(38,4)"
LEDGER_OUT = ["tx_date", "tx_time", "customer_id", "product_id", "quantity", "amount", "line_kind"]


@dataclass(frozen=True)
class PromotionRules:
    """Parameters of the store's promotions."""

    discount_product: int = 25  # playset: 5% off when more than one is bought
    discount_min_quantity_exclusive: float = 1.0
    discount_rate: str = "0.95"
    gift_trigger_product: int = 81  # toothbrush offer: buy five or more ...
    gift_min_quantity: float = 5.0
    gift_product: int = 70  # ... and get this product free
    frequent_prize_product: int = 4  # prize for the customer with the most rows
    spender_prize_product: int = 63  # prize for the biggest spender after the discount
    prize_date: str = "2015-03-30"
    prize_time: str = "11:59 PM"


DEFAULT_RULES = PromotionRules()


def discounted_amount(rules: PromotionRules = DEFAULT_RULES) -> Column:
    """Amount after the discount, exact decimal, applied once per row."""
    eligible = (F.col("product_id") == F.lit(rules.discount_product)) & (
        F.col("quantity") > F.lit(rules.discount_min_quantity_exclusive)
    )
    amount = F.col("amount").cast(PROMO_AMOUNT)
    discounted = (F.col("amount") * F.lit(rules.discount_rate).cast("decimal(3,2)")).cast(PROMO_AMOUNT)
    return F.when(eligible, discounted).otherwise(amount)


def earns_gift(rules: PromotionRules = DEFAULT_RULES) -> Column:
    return (F.col("product_id") == F.lit(rules.gift_trigger_product)) & (
        F.col("quantity") >= F.lit(rules.gift_min_quantity)
    )


def sales_and_gifts(ledger: DataFrame, rules: PromotionRules = DEFAULT_RULES) -> DataFrame:
    """Steps 1 and 2: discounted sale rows plus one gift row per qualifying sale."""
    sale = F.struct(
        F.col("tx_date"),
        F.col("tx_time"),
        F.col("customer_id"),
        F.col("product_id"),
        F.col("quantity"),
        discounted_amount(rules).alias("amount"),
        F.lit("sale").alias("line_kind"),
    )
    gift = F.struct(
        F.col("tx_date"),
        F.col("tx_time"),
        F.col("customer_id"),
        F.lit(rules.gift_product).cast("bigint").alias("product_id"),
        F.lit(1.0).alias("quantity"),
        F.lit(0).cast(PROMO_AMOUNT).alias("amount"),
        F.lit("gift").alias("line_kind"),
    )
    rows = F.when(F.coalesce(earns_gift(rules), F.lit(False)), F.array(sale, gift)).otherwise(F.array(sale))
    return ledger.select(F.inline(rows))


def customer_standing(ledger: DataFrame, rules: PromotionRules = DEFAULT_RULES) -> DataFrame:
    """Per customer: original row count and spend after the discount."""
    return ledger.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("tx_count"), F.sum(discounted_amount(rules)).cast(PROMO_AMOUNT).alias("total")
    )


def most_frequent(ledger: DataFrame, rules: PromotionRules = DEFAULT_RULES) -> DataFrame:
    """One row: the customer with the most rows (ties to the smaller id)."""
    return argmax(customer_standing(ledger, rules), "customer_id", "tx_count").select("customer_id", "tx_count")


def biggest_spender(ledger: DataFrame, rules: PromotionRules = DEFAULT_RULES) -> DataFrame:
    """One row: the customer with the largest discounted total; null totals never win."""
    return argmax(customer_standing(ledger, rules), "customer_id", "total").select("customer_id", "total")


def _prize(winner: Column, product: int, rules: PromotionRules) -> Column:
    return F.struct(
        F.lit(rules.prize_date).alias("tx_date"),
        F.lit(rules.prize_time).alias("tx_time"),
        winner["customer_id"].alias("customer_id"),
        F.lit(product).cast("bigint").alias("product_id"),
        F.lit(1.0).alias("quantity"),
        F.lit(0).cast(PROMO_AMOUNT).alias("amount"),
        F.lit("prize").alias("line_kind"),
    )


def prizes(ledger: DataFrame, rules: PromotionRules = DEFAULT_RULES) -> DataFrame:
    """One prize row for each of the two winners, both found in one aggregate."""
    # The complement of the id orders ties from the smallest id up.
    tie = F.bitwise_not("customer_id").alias("tie")
    winners = customer_standing(ledger, rules).agg(
        F.max(F.struct("tx_count", tie, "customer_id")).alias("frequent"),
        F.max(F.when(F.col("total").isNotNull(), F.struct("total", tie, "customer_id"))).alias("spender"),
    )
    frequent = F.when(F.col("frequent").isNotNull(), _prize(F.col("frequent"), rules.frequent_prize_product, rules))
    spender = F.when(F.col("spender").isNotNull(), _prize(F.col("spender"), rules.spender_prize_product, rules))
    return winners.select(F.inline(F.array_compact(F.array(frequent, spender))))


def promotion_ledger(ledger: DataFrame, rules: PromotionRules = DEFAULT_RULES) -> DataFrame:
    """Discounted sales, gifts, and one prize row for each of the two winners."""
    return sales_and_gifts(ledger, rules).unionByName(prizes(ledger, rules))


PROMOTED_SALES_SQL = """
SELECT tx_date, tx_time, customer_id, product_id, quantity,
       CASE WHEN product_id = 25 AND quantity > 1 THEN (amount * 0.95)::DECIMAL(38,4)
            ELSE amount::DECIMAL(38,4) END AS amount, 'sale' AS line_kind
FROM purchases
UNION ALL
SELECT tx_date, tx_time, customer_id, 70::BIGINT, 1.0::DOUBLE, 0::DECIMAL(38,4), 'gift'
FROM purchases WHERE product_id = 81 AND quantity >= 5
"""

_STANDING_SQL = """
standing AS (
  SELECT customer_id, count(*) AS tx_count,
         sum(CASE WHEN product_id = 25 AND quantity > 1 THEN amount * 0.95 ELSE amount END)::DECIMAL(38,4) AS total
  FROM purchases GROUP BY 1
)"""

PROMOTION_LEDGER_SQL = f"""
WITH {_STANDING_SQL}
{PROMOTED_SALES_SQL}
UNION ALL
SELECT * FROM (SELECT '2015-03-30', '11:59 PM', customer_id, 4::BIGINT, 1.0::DOUBLE, 0::DECIMAL(38,4), 'prize'
               FROM standing ORDER BY tx_count DESC, customer_id LIMIT 1)
UNION ALL
SELECT * FROM (SELECT '2015-03-30', '11:59 PM', customer_id, 63::BIGINT, 1.0::DOUBLE, 0::DECIMAL(38,4), 'prize'
               FROM standing WHERE total IS NOT NULL ORDER BY total DESC, customer_id LIMIT 1)
"""


def most_frequent_customer(ledger: DataFrame, rules: PromotionRules = DEFAULT_RULES) -> DataFrame:
    """The most frequent customer's rows, each with that customer's row count."""
    winner = most_frequent(ledger, rules)
    # ``winner`` is one row (a top-1), so broadcasting it is bounded.
    return ledger.join(F.broadcast(winner), "customer_id").select(
        "customer_id", "tx_count", "tx_date", "tx_time", "product_id", "quantity", "amount"
    )


MOST_FREQUENT_CUSTOMER_SQL = f"""
WITH {_STANDING_SQL},
w AS (SELECT customer_id, tx_count FROM standing ORDER BY tx_count DESC, customer_id LIMIT 1)
SELECT p.customer_id, w.tx_count::BIGINT AS tx_count, p.tx_date, p.tx_time, p.product_id, p.quantity, p.amount
FROM purchases p JOIN w ON p.customer_id = w.customer_id
"""


def new_gift_recipients(ledger: DataFrame, rules: PromotionRules = DEFAULT_RULES) -> DataFrame:
    """Customers holding the gift product only through the offer, with their promoted rows."""
    earned = F.coalesce(earns_gift(rules), F.lit(False))
    held = F.col("product_id") == F.lit(rules.gift_product)
    fresh = (
        ledger.where(earned | held)
        .groupBy("customer_id")
        .agg(F.bool_or(held).alias("held"))
        .where(~F.col("held"))
        .select("customer_id")
    )
    promoted = sales_and_gifts(ledger, rules)
    return promoted.join(fresh, "customer_id", "left_semi").select(
        "customer_id", "tx_date", "tx_time", "product_id", "quantity", "amount", "line_kind"
    )


NEW_GIFT_RECIPIENTS_SQL = f"""
WITH promoted AS ({PROMOTED_SALES_SQL}),
fresh AS (
  SELECT DISTINCT customer_id FROM promoted WHERE product_id = 70
  EXCEPT SELECT DISTINCT customer_id FROM purchases WHERE product_id = 70
)
SELECT customer_id, tx_date, tx_time, product_id, quantity, amount, line_kind
FROM promoted WHERE customer_id IN (SELECT customer_id FROM fresh)
"""

BIGGEST_SPENDER_SQL = f"""
WITH {_STANDING_SQL}
SELECT customer_id, total FROM standing WHERE total IS NOT NULL ORDER BY total DESC, customer_id LIMIT 1
"""


def discount_reconciliation(ledger: DataFrame, rules: PromotionRules = DEFAULT_RULES) -> DataFrame:
    """Rows and spend before and after the promotions, in one scan of the ledger.

    The promoted ledger adds one gift per qualifying row and one prize per
    winner (a frequency winner exists when there are rows, a spend winner when
    some amount is not null), and gifts and prizes carry amount 0; so the
    figures follow from one aggregate without building the promoted ledger.
    """
    agg = ledger.agg(
        F.count(F.lit(1)).alias("rows_before"),
        F.count_if(F.coalesce(earns_gift(rules), F.lit(False))).alias("gifts"),
        F.count(F.col("amount")).alias("amounts"),
        F.coalesce(F.sum(F.col("amount").cast(PROMO_AMOUNT)), F.lit(0)).cast(PROMO_AMOUNT).alias("spend_before"),
        F.coalesce(F.sum(discounted_amount(rules)), F.lit(0)).cast(PROMO_AMOUNT).alias("spend_after"),
    )
    prizes = F.when(F.col("rows_before") > 0, 1).otherwise(0) + F.when(F.col("amounts") > 0, 1).otherwise(0)
    return agg.select(
        "rows_before",
        (F.col("rows_before") + F.col("gifts") + prizes).cast("bigint").alias("rows_after"),
        "spend_before",
        "spend_after",
        (F.col("spend_before") - F.col("spend_after")).cast(PROMO_AMOUNT).alias("discounted"),
    )


DISCOUNT_RECONCILIATION_SQL = f"""
WITH led AS ({PROMOTION_LEDGER_SQL}),
b AS (SELECT count(*) AS n, coalesce(sum(amount), 0)::DECIMAL(38,4) AS s FROM purchases),
a AS (SELECT count(*) AS n, coalesce(sum(amount), 0)::DECIMAL(38,4) AS s FROM led)
SELECT b.n::BIGINT AS rows_before, a.n::BIGINT AS rows_after, b.s AS spend_before, a.s AS spend_after,
       (b.s - a.s)::DECIMAL(38,4) AS discounted
FROM a, b
"""


def customer_baskets(promoted: DataFrame) -> DataFrame:
    """Every product each customer holds, repeats kept, ascending.

    Lines are first counted per (customer, product) -- a partial aggregate,
    so a customer with a large share of the ledger ships one row per product
    it bought, not one per line. The sorted (product, count) list is then
    expanded into the repeated product list.
    """
    counts = promoted.groupBy("customer_id", "product_id").agg(F.count(F.lit(1)).alias("n"))
    per_customer = counts.groupBy("customer_id").agg(
        F.sort_array(F.collect_list(F.struct("product_id", "n"))).alias("held"),
        F.sum("n").cast("bigint").alias("lines"),
    )
    products = F.flatten(F.transform("held", lambda e: F.array_repeat(e["product_id"], e["n"].cast("int"))))
    return per_customer.select("customer_id", products.alias("products"), "lines")


CUSTOMER_BASKETS_SQL = f"""
WITH led AS ({PROMOTION_LEDGER_SQL})
SELECT customer_id, list_sort(list(product_id)) AS products, count(*)::BIGINT AS lines FROM led GROUP BY 1
"""
