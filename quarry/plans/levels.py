"""Days on which the sales level of a product shifts."""

from __future__ import annotations

import datetime as dt
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.time import parse_date

# Shipped with the task, for workers that cannot import this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _shift(values: np.ndarray, shortest: int, chance: float) -> int | None:
    """Where ``values`` most clearly split into two levels; None if chance explains it.

    Compares mean ranks, so a few extreme days weigh no more than any others.
    The split has to be clearer than in all but the share ``chance`` of random
    orders of the same values, which holds for any distribution.
    """
    n = len(values)
    if n < 2 * shortest or values.min() == values.max():
        return None
    ranks = pd.Series(values).rank().to_numpy() - (n + 1) / 2
    splits = np.arange(shortest, n - shortest + 1)
    spread = np.sqrt(splits * (n - splits))

    def clarity(rows: np.ndarray) -> np.ndarray:
        return np.abs(np.cumsum(rows, axis=-1)[..., splits - 1]) / spread

    seen = clarity(ranks)
    if seen.max() < 2.5 * ranks.std() / np.sqrt(n - 1):  # random orders are as clear as this far too often
        return None
    orders = np.random.default_rng(n).permuted(np.tile(ranks, (int(2 / chance), 1)), axis=1)
    by_chance = (clarity(orders).max(axis=1) >= seen.max() - 1e-9).mean()
    return int(splits[seen.argmax()]) if by_chance <= chance else None


def shifts(values: np.ndarray, shortest: int = 14, chance: float = 0.005) -> list[int]:
    """All places where the level of ``values`` changes, each part split again."""
    found, parts = [], [(0, len(values))]
    while parts:
        start, stop = parts.pop()
        at = _shift(values[start:stop], shortest, chance)
        if at is not None:
            found.append(start + at)
            parts += [(start, start + at), (start + at, stop)]
    return sorted(found)


def _find_shifts(first: dt.date, days: int):
    """Task function: the shifts of each product's daily sales."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for product, sales in zip(batch["product_id"], batch["sales"]):
                values = np.zeros(days)
                for sale in sales:
                    values[sale["place"]] = sale["amount"]
                ends = [0, *shifts(values), days]
                means = [values[a:b].mean() for a, b in zip(ends, ends[1:])]
                rows += [(product, first + dt.timedelta(days=at), *means[i : i + 2]) for i, at in enumerate(ends[1:-1])]
            yield pd.DataFrame(rows, columns=["product_id", "changed_on", "level_before", "level_after"])

    return run


def spend_change_points(purchases: DataFrame) -> DataFrame:
    """Per product, the days on which its daily sales shift for two weeks or more.

    ``level_before`` and ``level_after`` are the mean daily sales since the shift
    before and until the next one. Days without sales count 0. A product comes to
    its task as one amount per day, so its size does not depend on its sales.
    """
    day = parse_date(F.col("tx_date"))
    daily = purchases.groupBy("product_id", day.alias("day")).agg(F.sum("amount").cast("double").alias("amount"))
    first, last = purchases.agg(F.min(day), F.max(day)).first()
    schema = "product_id long, changed_on date, level_before double, level_after double"
    if first is None:
        return purchases.sparkSession.createDataFrame([], schema)
    place = F.date_diff("day", F.lit(first)).alias("place")
    sales = daily.where("day is not null").groupBy("product_id").agg(
        F.collect_list(F.struct(place, F.coalesce("amount", F.lit(0.0)).alias("amount"))).alias("sales")
    )
    return sales.mapInPandas(_find_shifts(first, (last - first).days + 1), schema)
