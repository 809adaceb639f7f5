"""Influence of accounts: PageRank over who stars and forks whose repositories."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import store

ATTENTION = ["WatchEvent", "ForkEvent"]


def attention_links(events: DataFrame) -> DataFrame:
    """Distinct links from an account to the owner of a repository it starred or forked."""
    name = F.col("repo.name")
    return (
        events.where(F.col("type").isin(ATTENTION) & name.contains("/"))
        .select(F.col("actor.login").alias("fan"), F.substring_index(name, "/", 1).alias("owner"))
        .where("fan <> '' and owner <> '' and fan <> owner")
        .distinct()
    )


def account_influence(events: DataFrame, damping: float = 0.85, tolerance: float = 5e-4) -> DataFrame:
    """``login``, its ``followers`` and its ``influence``, which adds up to 1.

    Attention starts evenly and is passed on along the links, damped at each
    step; an account's influence is its share of all that it received. Accounts
    that follow nobody spread theirs evenly over all, which changes every share
    alike and so needs no step of its own.

    What an account received in all is 1 plus its part of what its fans received. So
    only accounts that follow somebody take part in the steps, and all others are
    worked out once at the end. Every account starts with 1: once none is handed more than
    ``tolerance`` in a step, all that is still to come is at most that share of
    each account's total, and the steps end. Each step is written to the shared folder,
    so the plan stays short and a lost executor repeats one step. Its rows are joined where
    they lie and never sent through the driver.
    """
    links = store(attention_links(events), "attention-links")
    out = links.groupBy("fan").agg((damping / F.count(F.lit(1))).alias("weight"))
    weighted = store(links.join(out.hint("merge"), "fan"), "weighted-links")
    fans = out.select("fan", F.lit(1.0).alias("received"))
    between_fans = store(weighted.join(fans.select(F.col("fan").alias("owner")).hint("merge"), "owner", "left_semi"), "links-between-fans")
    received = store(fans, "influence")
    steps = [received]
    while (received.agg(F.max("received")).first()[0] or 0.0) > tolerance:
        received = store(_pass_on(received, between_fans).withColumnRenamed("owner", "fan"), "influence")
        steps.append(received)
    totals = reduce(DataFrame.union, steps).groupBy("fan").agg(F.sum("received").alias("received"))
    ends = _pass_on(totals, weighted, F.count(F.lit(1)).alias("followers")).select(F.col("owner").alias("login"), "followers", "received")
    ends = ends.union(fans.select("fan", F.lit(0), F.lit(0.0)))
    state = ends.groupBy("login").agg(F.sum("followers").alias("followers"), (F.sum("received") + 1).alias("total"))
    state = store(state, "influence")
    everything = state.agg(F.sum("total")).scalar()
    return state.select("login", "followers", (F.col("total") / everything).alias("influence"))


def _pass_on(received: DataFrame, weighted: DataFrame, *more: Column) -> DataFrame:
    """What each ``owner`` is handed when every fan passes on what it ``received``."""
    handed = F.sum(F.col("weight") * F.col("received")).alias("received")
    return weighted.join(received.hint("merge"), "fan").groupBy("owner").agg(handed, *more)
