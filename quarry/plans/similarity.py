"""Repositories with much the same fans, found without comparing all pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.plans.influence import ATTENTION
from quarry.session import store


def _candidates(fans: DataFrame, sizes: DataFrame, min_similarity: float, bands: int) -> DataFrame:
    """Pairs of repositories that agree in one band, or in all of their fans.

    A band deals all accounts to two halves and names a repository after the
    first of its fans in each, in an order of its own. So two repositories meet
    only if they share at least two fans; one account that follows everything
    brings none together.
    """
    dealt = fans.select("repo", F.explode(F.sequence(F.lit(1), F.lit(bands))).alias("band"), "fan")
    dealt = dealt.select("repo", "band", F.xxhash64("fan", "band").alias("place"))
    halves = [F.min(F.when(F.col("place") % 2 == 0, F.col("place"))), F.min(F.when(F.col("place") % 2 != 0, F.col("place")))]
    names = dealt.groupBy("repo", "band").agg(halves[0].alias("one"), halves[1].alias("two")).where("one is not null and two is not null")
    whole = fans.groupBy("repo").agg(F.bit_xor(F.xxhash64("fan", F.lit(-1))).alias("one"), F.bit_xor(F.xxhash64("fan", F.lit(-2))).alias("two"))
    named = names.union(whole.select("repo", F.lit(0).alias("band"), "one", "two")).join(sizes, "repo")
    named = store(named, "fan-signatures")
    a, b = (named.select("band", "one", "two", F.col("repo").alias(f"repo_{x}"), F.col("fans").alias(f"fans_{x}")) for x in "ab")
    close = F.least("fans_a", "fans_b") >= min_similarity * F.greatest("fans_a", "fans_b")
    return a.join(b, ["band", "one", "two"]).where((F.col("repo_a") < F.col("repo_b")) & close).select(
        "repo_a", "repo_b", "fans_a", "fans_b"
    ).distinct()


def similar_repositories(events: DataFrame, min_similarity: float = 0.5, min_fans: int = 2, bands: int = 64) -> DataFrame:
    """Pairs of repositories whose fans overlap by at least ``min_similarity``.

    The fans of a repository are the accounts that starred or forked it; the
    similarity of two is the fans they share as a part of those of either.
    Returns ``repo_a`` < ``repo_b``, the fans ``shared`` and the ``similarity``, both
    exact. Repositories with the same fans are always found; of pairs just at
    0.5, 64 bands miss fewer than one in ten thousand.
    """
    fans = events.where(F.col("type").isin(ATTENTION)).select(F.col("repo.id").alias("repo"), F.col("actor.id").alias("fan"))
    fans = store(fans.where("repo is not null and fan is not null").distinct(), "fans")
    sizes = fans.groupBy("repo").agg(F.count(F.lit(1)).alias("fans")).where(F.col("fans") >= min_fans)
    fans = fans.join(sizes.select("repo"), "repo", "left_semi")
    pairs = store(_candidates(fans, sizes, min_similarity, bands), "similar-candidates")
    both = pairs.join(fans.withColumnRenamed("repo", "repo_a"), "repo_a").join(fans.withColumnRenamed("repo", "repo_b"), ["repo_b", "fan"])
    shared = both.groupBy("repo_a", "repo_b", "fans_a", "fans_b").agg(F.count(F.lit(1)).alias("shared"))
    similarity = F.col("shared") / (F.col("fans_a") + F.col("fans_b") - F.col("shared"))
    return shared.select("repo_a", "repo_b", "shared", similarity.alias("similarity")).where(F.col("similarity") >= min_similarity)


SIMILAR_REPOSITORIES_SQL = """
WITH f AS (
  SELECT DISTINCT repo.id AS r, actor.id AS a FROM repo_events
  WHERE type IN ('WatchEvent', 'ForkEvent') AND repo.id IS NOT NULL AND actor.id IS NOT NULL
), n AS (SELECT r, count(*) AS n FROM f GROUP BY 1 HAVING count(*) >= 2), s AS (
  SELECT x.r AS repo_a, y.r AS repo_b, count(*) AS shared FROM f x JOIN f y ON x.a = y.a AND x.r < y.r GROUP BY 1, 2
)
SELECT repo_a, repo_b, shared::BIGINT AS shared, shared / (na.n + nb.n - shared) AS similarity
FROM s JOIN n na ON na.r = repo_a JOIN n nb ON nb.r = repo_b WHERE shared / (na.n + nb.n - shared) >= 0.5
"""
