"""Products that many customers buy one after the other."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.time import parse_date
from quarry.operators.joins import bounded_broadcast
from quarry.session import store


def purchase_sequences(purchases: DataFrame, min_share: float = 0.1, excluded: tuple[int, ...] = (1000,)) -> DataFrame:
    """Sequences of two or more ``products`` that ``min_share`` of the customers follow.

    A customer follows a sequence by buying its products in that order, each on a
    later day. Sequences grow by one product at a time; for each customer only
    the earliest day on which a sequence can be complete is kept. One of n + 1
    products is tried only if both of its parts of n, without the first and
    without the last product, are frequent.
    """
    bought = purchases.where(~F.col("customer_id").isin(*excluded)).select(
        F.col("customer_id").alias("customer"), F.col("product_id").alias("product"), parse_date(F.col("tx_date")).alias("day")
    )
    items = bought.groupBy("customer", "product").agg(F.sort_array(F.collect_set("day")).alias("days"))
    considered = bought.agg(F.count_distinct("customer")).first()[0]

    def frequent(followed: DataFrame) -> DataFrame:
        counts = followed.groupBy("products").agg(F.count(F.lit(1)).alias("customers"))
        return store(counts.where(F.col("customers") / considered >= min_share), "frequent-sequences")

    followed = store(items.select("customer", F.array("product").alias("products"), F.col("days")[0].alias("done")), "followed")
    level = frequent(followed)
    items = store(items.join(bounded_broadcast(level.select(F.col("products")[0].alias("product"))), "product", "left_semi"), "purchase-days")
    found = []
    while level.take(1):
        size = len(found) + 1
        ends = level.select(F.slice("products", 1, size - 1).alias("middle"), F.element_at("products", -1).alias("product"))
        starts = level.select("products", F.slice("products", 2, size).alias("middle"))
        tried = bounded_broadcast(starts.join(ends, "middle").select("products", "product"))
        later = F.filter("days", lambda day: day > F.col("done"))
        grown = followed.join(tried, "products").join(items, ["customer", "product"]).select(
            "customer", F.array_append("products", F.col("product")).alias("products"), F.get(later, F.lit(0)).alias("done")
        )
        followed = store(grown.where("done is not null"), "followed")
        level = frequent(followed)
        found.append(level)
    found = found or [level]
    return reduce(DataFrame.union, found).select("products", "customers", (F.col("customers") / F.lit(considered)).alias("share"))
