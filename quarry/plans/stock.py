"""Stock planning: how long the stock lasts and what will sell next."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.time import parse_date


def stock_cover(ledger: DataFrame, products: DataFrame) -> DataFrame:
    """Per catalog product, the days its stock lasts at the average daily sales.

    The average runs over all calendar days of the ledger. ``days_left`` is
    null for a product that does not sell or has no known stock.
    """
    day = parse_date(F.col("tx_date"))
    days = ledger.agg(F.date_diff(F.max(day), F.min(day)) + 1).scalar()
    sold = ledger.groupBy("product_id").agg(F.sum("quantity").alias("units"))
    units = F.coalesce("units", F.lit(0.0))
    return (
        products.select("product_id", "name", "stock")
        .join(sold, "product_id", "left")
        .select("product_id", "name", "stock", units.alias("units"), F.coalesce(units / days, F.lit(0.0)).alias("daily_units"))
        .withColumn("days_left", F.try_divide(F.col("stock").cast("double"), F.col("daily_units")))
    )


STOCK_COVER_SQL = """
WITH d AS (SELECT max(tx_date::DATE) - min(tx_date::DATE) + 1 AS days FROM purchases),
s AS (SELECT product_id, sum(quantity) AS units FROM purchases GROUP BY 1),
u AS (
  SELECT p.product_id, p.name, p.stock, coalesce(s.units, 0)::DOUBLE AS units,
         coalesce(s.units / (SELECT days FROM d), 0)::DOUBLE AS daily_units
  FROM products p LEFT JOIN s USING (product_id)
)
SELECT *, CASE WHEN daily_units <> 0 THEN stock / daily_units END AS days_left FROM u
"""


def demand_forecast(ledger: DataFrame, horizon: int = 14, decay: float = 0.8) -> DataFrame:
    """Units each product is expected to sell on each of the next ``horizon`` days.

    The forecast for a day is the mean of the same weekday in all past weeks,
    where each week weighs ``decay`` times the one after it; days without a sale
    count as 0. In a history shorter than a week, weekdays not yet seen take the
    mean of all days. One aggregate with seven sums per product learns it all.

    Null or non-finite quantities count as 0, and so do forecasts that returned
    goods would make negative.
    """
    day = parse_date(F.col("tx_date"))
    last = ledger.agg(F.max(day)).scalar()
    days = ledger.agg(F.date_diff(F.max(day), F.min(day)) + 1).scalar()
    ago = F.date_diff("last", "day")
    finite = F.when(F.abs("quantity") < float("inf"), F.col("quantity"))
    weighted = (
        ledger.select("product_id", day.alias("day"), finite.alias("quantity"))
        .withColumn("last", last)
        .select("product_id", "quantity", (ago % 7).alias("weekday"), F.floor(ago / 7).alias("week"))
        .withColumn("weighted", F.col("quantity") * F.pow(F.lit(decay), "week"))
    )
    learned = weighted.groupBy("product_id").agg(
        F.array(*[F.coalesce(F.sum(F.when(F.col("weekday") == i, F.col("weighted"))), F.lit(0.0)) for i in range(7)]).alias("sums"),
        F.coalesce(F.sum("quantity"), F.lit(0.0)).alias("total"),
    )
    weekday = F.pmod(-F.col("ahead"), F.lit(7))
    # Past days of that weekday, and the sum of their weights.
    seen = F.floor((F.col("days") - 1 - weekday) / 7) + 1
    weights = (1 - F.pow(F.lit(decay), seen)) / (1 - decay)
    units = F.when(seen > 0, F.get("sums", weekday) / weights).otherwise(F.col("total") / F.col("days"))
    return (
        learned.withColumn("last", last)
        .withColumn("days", days)
        .where("last is not null")
        .withColumn("ahead", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
        # Rounding hides the order in which the sums were added up.
        .select("product_id", F.date_add("last", F.col("ahead")).alias("day"), F.greatest(F.round(units, 9), F.lit(0.0)).alias("units"))
    )
