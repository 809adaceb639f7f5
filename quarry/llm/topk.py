"""Exact top-k inner products by a three-phase uniform threshold.

The components of the vectors are dealt to ``lists``, each of which sees only
its own slice of every vector and so only a part of each score:

1. every list reports its best candidates for each query. Their whole scores
   are worked out, and the k-th best of them is a cutoff that every answer
   reaches;
2. a candidate can only reach the cutoff if at least one list gives it an even
   share of it, so each list reports all candidates at or above that share;
3. the whole scores of the reported candidates are worked out exactly, and the
   best are the answer.

The work is dealt in tiles of one block of queries and one block of vectors,
so no task depends on the size of the tables. Equal vectors always score
alike: they are searched once, and only the k + 1 smallest ids of each can
appear in an answer.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import store

_QUERY_BLOCK = 1024
_VECTOR_BLOCK = 8192


def quantised(embedding: Column, scale: int = 64) -> Column:
    """``floor(scale * x)`` of every component ``x``, as 64-bit integers.

    Null for a null or empty vector and for one that holds a null, a
    non-finite component or one beyond 62 bits.
    """
    doubles = embedding.cast("array<double>")
    fits = F.forall(doubles, lambda x: F.coalesce(F.abs(x) * F.lit(float(scale)) < F.lit(2.0**62), F.lit(False)))
    return F.when(fits & (F.size(embedding) > 0), F.transform(doubles, lambda x: F.floor(x * F.lit(float(scale)))))


def _matrix(rows: pd.Series, width: int) -> np.ndarray:
    """One row per vector, padded with zeros."""
    out = np.zeros((len(rows), width), np.int64)
    for i, row in enumerate(rows):
        out[i, : len(row)] = row
    return out


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """All inner products, exact: in floating point where its whole numbers reach far enough."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * max(1, a.shape[1])
    kind = np.float32 if largest < 2**24 else np.float64 if largest < 2**53 else np.int64
    return a.astype(kind) @ b.astype(kind).T


def _sides(tile: pd.DataFrame) -> tuple[pd.DataFrame, np.ndarray, pd.DataFrame, np.ndarray]:
    """The queries and the vectors of a tile, with their matrices."""
    width = int(tile["v"].map(len).max())
    q, v = tile[tile["is_query"]], tile[~tile["is_query"]]
    return q, _matrix(q["v"], width), v, _matrix(v["v"], width)


def _best_of_list(k: int):
    """Phase 1: the ``k`` best candidates of one list for each query of the tile."""

    def run(tile: pd.DataFrame) -> pd.DataFrame:
        q, qm, v, vm = _sides(tile)
        scores = _products(qm, vm)
        n = min(k, len(v))
        best = np.argpartition(-scores, n - 1, axis=1)[:, :n] if n else np.zeros((len(q), 0), int)
        return pd.DataFrame(
            {"tile": tile["tile"].iloc[0], "query": np.repeat(q["id"].to_numpy(), n), "candidate": v["id"].to_numpy()[best.ravel()]}
        )

    return run


def _above_share(lists: int):
    """Phase 2: all candidates to which one list gives an even share of the query's cutoff."""

    def run(tile: pd.DataFrame) -> pd.DataFrame:
        q, qm, v, vm = _sides(tile)
        rows, columns = np.nonzero(_products(qm, vm) >= q["cutoff"].to_numpy()[:, None] / lists)
        return pd.DataFrame(
            {"tile": tile["tile"].iloc[0], "query": q["id"].to_numpy()[rows], "candidate": v["id"].to_numpy()[columns]}
        )

    return run


def _resolve(k: int):
    """Phase 3: whole scores of the reported candidates; the tile's ``k`` best per query."""

    def run(pairs: pd.DataFrame, tile: pd.DataFrame) -> pd.DataFrame:
        pairs = pairs[["query", "candidate"]].drop_duplicates()
        q, qm, v, vm = _sides(tile)
        a = pd.Index(q["id"]).get_indexer(pairs["query"])
        b = pd.Index(v["id"]).get_indexer(pairs["candidate"])
        score = np.concatenate(
            [np.einsum("ij,ij->i", qm[a[i : i + 65536]], vm[b[i : i + 65536]]) for i in range(0, len(a), 65536)] or [a]
        )
        out = pairs.assign(score=score).sort_values(["query", "score", "candidate"], ascending=[True, False, True])
        return out.groupby("query").head(k)

    return run


def _tiles(queries: DataFrame, vectors: DataFrame, counts: tuple[int, int]) -> DataFrame:
    """Every block of queries beside every block of vectors.

    Each row is repeated once per block of the other side.
    """
    q_blocks, v_blocks = -(-counts[0] // _QUERY_BLOCK), -(-counts[1] // _VECTOR_BLOCK)

    def side(df: DataFrame, own: int, other: int, is_query: bool, cutoff: Column) -> DataFrame:
        block = F.pmod(F.xxhash64("id"), F.lit(own))
        every = F.explode(F.sequence(F.lit(0), F.lit(other - 1)))
        rows = df.select("id", "v", cutoff.alias("cutoff"), block.alias("own"), every.alias("other"))
        tile = F.col("own") * v_blocks + F.col("other") if is_query else F.col("other") * v_blocks + F.col("own")
        return rows.select("id", "v", "cutoff", F.lit(is_query).alias("is_query"), tile.cast("long").alias("tile"))

    cutoff = F.col("cutoff") if "cutoff" in queries.columns else F.lit(None).cast("double")
    return side(queries, q_blocks, v_blocks, True, cutoff).union(
        side(vectors, v_blocks, q_blocks, False, F.lit(None).cast("double"))
    )


def _dealt_to_lists(tiles: DataFrame, width: int, lists: int) -> DataFrame:
    """Each list's slice of every vector."""
    step = -(-width // lists)
    number = F.explode(F.sequence(F.lit(0), F.lit(lists - 1))).alias("list")
    return tiles.select("*", number).withColumn("v", F.slice("v", F.col("list") * step + 1, F.lit(step)))


def top_products(
    rows: DataFrame, is_query: Column, k: int = 20, scale: int = 64, lists: int = 2
) -> DataFrame:
    """The ``k`` highest integer inner products of each query with every other row.

    Uses ``vec_id`` and ``embedding`` (quantised by :func:`quantised`; rows
    without a usable vector take no part); ``is_query`` marks the queries.
    Returns ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``; equal scores
    go by the smaller ``vec_id``. Shorter vectors count as padded with zeros.
    Rows with a null ``vec_id`` take no part; a row with the query's own id is never
    its answer.
    A query with fewer than ``k`` other rows gets all of them. Rows that repeat a
    ``vec_id`` and its vector count once, as a query if one of them is marked; an
    id must not stand for different vectors.
    """
    usable = rows.select("vec_id", quantised(F.col("embedding"), scale).alias("v"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    usable = usable.where("v is not null and vec_id is not null").groupBy("vec_id", "v").agg(F.max("asks").alias("asks"))
    usable = store(usable, "quantised-vectors")
    among_equal = Window.partitionBy("v").orderBy("vec_id")
    smallest = usable.select("vec_id", "v").withColumn("n", F.row_number().over(among_equal)).where(F.col("n") <= k + 1)
    vectors = smallest.groupBy("v").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")).withColumn("id", F.col("ids")[0])
    vectors = store(vectors, "distinct-vectors")
    asking = usable.where("asks").select("vec_id", F.col("v").alias("asked"))
    asking = store(asking.join(vectors, F.col("asked") == F.col("v")).select(F.col("vec_id").alias("query_id"), "id"), "queries")
    queries = store(vectors.join(asking.select("id").distinct(), "id", "left_semi").select("id", "v"), "distinct-queries")

    size = vectors.agg(F.count("id"), F.max(F.size("v"))).first()
    counts, width = (queries.count(), size[0]), size[1] or 1
    if not counts[0]:
        return asking.selectExpr("query_id", "0 as rank", "id as vec_id", "0L as score")
    found = "tile long, query long, candidate long"
    scored = "query long, candidate long, score long"
    plain = _tiles(queries, vectors, counts)

    def whole(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("tile").cogroup(plain.groupBy("tile")).applyInPandas(_resolve(k + 1), scored)

    listed = _dealt_to_lists(plain, width, lists).groupBy("tile", "list").applyInPandas(_best_of_list(k + 1), found)
    by_score = Window.partitionBy("query").orderBy(F.desc("score"), "candidate")
    last = whole(listed).withColumn("n", F.row_number().over(by_score)).where(F.col("n") == k + 1)
    last = last.select(F.col("query").alias("id"), F.col("score").cast("double").alias("cutoff"))
    cut = store(queries.join(last, "id", "left").fillna(float("-inf"), "cutoff"), "cutoffs")

    shared = _dealt_to_lists(_tiles(cut, vectors, counts), width, lists)
    reported = shared.groupBy("tile", "list").applyInPandas(_above_share(lists), found)
    best = whole(reported).withColumn("n", F.row_number().over(by_score)).where(F.col("n") <= k + 1)

    ids = vectors.select(F.col("id").alias("candidate"), "ids")
    members = best.join(ids, "candidate").select("query", "score", F.explode("ids").alias("vec_id"))
    first = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    members = members.withColumn("n", F.row_number().over(first)).where(F.col("n") <= k + 1)
    answers = asking.join(members, F.col("id") == F.col("query")).where("vec_id <> query_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return answers.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
