"""How deep accounts and repositories sit in the network of code contributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.plans.activity import PUSH
from quarry.session import store

CONTRIBUTIONS = [PUSH, "PullRequestEvent"]


def _supported(links: DataFrame, node: str, other: str, cores: DataFrame) -> DataFrame:
    """For every ``node``, the largest k such that k of its neighbours have a core of at least k.

    Only cores above 1 are given and returned: any linked node has 1. Neighbours are
    counted by core before they are ordered, so a node has no more rows than there are
    different cores among them. ``cores`` is new in every round and is joined where it
    lies; sending it to all executors would take it through the driver each time.
    """
    counts = links.join(cores.hint("merge"), other).groupBy(node, "core").agg(F.count(F.lit(1)).alias("n"))
    deepest_first = Window.partitionBy(node).orderBy(F.desc("core"))
    as_deep = F.least("core", F.sum("n").over(deepest_first))
    return counts.withColumn("k", as_deep).groupBy(node).agg(F.max("k").alias("core")).where("core > 1")


def collaboration_cores(events: DataFrame) -> DataFrame:
    """``kind``, ``id``, number of ``links`` and ``core`` of every account and repository.

    A node's core is the largest k for which it belongs to a set whose members
    all have k links to others of the set. Starting from the number of links,
    each side's values are cut to what the other side supports, until both stay
    the same. The values fall towards the cores and stop exactly there.
    """
    links = events.where(F.col("type").isin(CONTRIBUTIONS)).select(F.col("actor.id").alias("account"), F.col("repo.id").alias("repository"))
    links = store(links.where("account is not null and repository is not null").distinct(), "contributions")
    degree = F.count(F.lit(1)).alias("core")
    repositories = links.groupBy("repository").agg(degree).where("core > 1")
    total = None
    while True:
        accounts = store(_supported(links, "account", "repository", repositories), "account-cores")
        repositories = store(_supported(links, "repository", "account", accounts), "repository-cores")
        sums = [side.agg(F.sum("core")).first()[0] for side in (accounts, repositories)]
        if sums == total:
            break
        total = sums
    sides = [
        links.groupBy(kind).agg(F.count(F.lit(1)).alias("links")).join(cores.hint("merge"), kind, "left").select(
            F.lit(kind).alias("kind"), F.col(kind).alias("id"), "links", F.coalesce("core", F.lit(1)).cast("bigint").alias("core")
        )
        for kind, cores in (("account", accounts), ("repository", repositories))
    ]
    return sides[0].union(sides[1])
