"""Near-duplicate vectors by navigable small-world graphs, one per shard.

Vectors are compared within their label. Each label's distinct vectors are cut
into shards of bounded size; each shard gets a layered graph, and every vector
of the label searches every shard. A search keeps a beam of the best vectors
seen, which widens for the whole shard until audits find enough of the true
links and of planted near copies. Searches whose answers fill half of the beam are
repeated as exact comparisons. Links are verified by their cosine in double
precision and joined to groups.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import connected_components
from quarry.session import store
from quarry.llm.simhash import join_groups
from quarry.operators.joins import bounded_broadcast


class SmallWorld:
    """Hierarchical navigable small-world graph over unit vectors."""

    def __init__(self, vectors: np.ndarray, degree: int = 8, beam: int = 32, seed: int = 7):
        self.vectors, self.degree = vectors, degree
        self.seen, self.stamp = [0] * len(vectors), 0
        draws = np.random.default_rng(seed).random(len(vectors))
        levels = np.minimum(12, -np.log1p(-draws) / np.log(degree)).astype(int)
        self.layers: list[dict[int, list[int]]] = []
        self.entry = 0
        for node, level in enumerate(levels.tolist()):
            self._insert(node, level, beam)

    def _search(self, query: np.ndarray, starts: list[int], beam: int, layer: dict[int, list[int]]) -> list[tuple[float, int]]:
        """The ``beam`` most similar vectors reached from ``starts``, best first."""
        self.stamp += 1
        seen, stamp, vectors = self.seen, self.stamp, self.vectors
        for s in starts:
            seen[s] = stamp
        best = list(zip((vectors[starts] @ query).tolist(), starts))
        heapq.heapify(best)
        ahead = [(-s, i) for s, i in best]
        heapq.heapify(ahead)
        while ahead:
            similarity, node = heapq.heappop(ahead)
            if len(best) >= beam and -similarity < best[0][0]:
                break
            near = [x for x in layer[node] if seen[x] != stamp]
            if not near:
                continue
            for x, s in zip(near, (vectors[near] @ query).tolist()):
                seen[x] = stamp
                if len(best) < beam:
                    heapq.heappush(best, (s, x))
                elif s > best[0][0]:
                    heapq.heapreplace(best, (s, x))
                else:
                    continue
                heapq.heappush(ahead, (-s, x))
        return sorted(best, reverse=True)

    def _spread(self, found: list[int], similarity: np.ndarray, count: int) -> list[int]:
        """Up to ``count`` of ``found`` (best first), at first none closer to a chosen one than to the centre.

        This keeps links between clusters, which the nearest alone would crowd out.
        The nearest others take the places left, so that all of a dense cluster can be reached.
        """
        among = self.vectors[found] @ self.vectors[found].T
        free, chosen = np.ones(len(found), bool), []
        for i in range(len(found)):
            if free[i]:
                chosen.append(found[i])
                if len(chosen) == count:
                    break
                free &= among[i] <= similarity
        taken = set(chosen)
        return chosen + [x for x in found if x not in taken][: count - len(chosen)]

    def _insert(self, node: int, level: int, beam: int) -> None:
        query, starts = self.vectors[node], [self.entry]
        for height in range(len(self.layers) - 1, -1, -1):
            layer = self.layers[height]
            found = self._search(query, starts, beam if height <= level else 1, layer)
            starts = [i for _, i in found]
            if height > level:
                continue
            room = self.degree * (2 if height == 0 else 1)
            layer[node] = self._spread(starts, np.array([s for s, _ in found], np.float32), self.degree)
            for other in layer[node]:
                links = layer[other]
                links.append(node)
                if len(links) > 2 * room:
                    close = self.vectors[links] @ self.vectors[other]
                    order = np.argsort(-close)
                    layer[other] = self._spread([links[i] for i in order], close[order], room)
        while len(self.layers) <= level:
            self.layers.append({node: []})
            self.entry = node

    def _tables(self) -> list[np.ndarray]:
        """The links of every layer as one row per vector, filled up with the number of vectors."""
        tables = []
        for layer in self.layers:
            table = np.full((len(self.vectors), max(map(len, layer.values())) or 1), len(self.vectors), np.int32)
            for node, links in layer.items():
                table[node, : len(links)] = links
            tables.append(table)
        return tables

    def nearest(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """About the ``beam`` most similar vectors of every query and their similarities.

        All queries take their steps together. Places that stay empty hold the
        number of vectors and a similarity of minus infinity.
        """
        count, rows = len(self.vectors), np.arange(len(queries))
        padded = np.vstack([self.vectors, np.zeros_like(self.vectors[:1])])
        tables = self._tables()

        def similarity(asking: np.ndarray, nodes: np.ndarray) -> np.ndarray:
            return np.where(nodes < count, np.matmul(padded[nodes], queries[asking, :, None])[:, :, 0], -np.inf)

        at = np.full(len(queries), self.entry)
        for table in reversed(tables[1:]):
            moving = rows
            while len(moving):
                options = np.column_stack([at[moving], table[at[moving]]])
                best = options[np.arange(len(moving)), similarity(moving, options).argmax(axis=1)]
                moved = best != at[moving]
                at[moving] = best
                moving = moving[moved]

        seen = np.zeros((len(queries), count + 1), bool)
        seen[rows, at], seen[:, count] = True, True
        found, scores = np.full((len(queries), beam), count), np.full((len(queries), beam), -np.inf, np.float32)
        found[:, 0], scores[:, 0] = at, similarity(rows, at[:, None])[:, 0]
        ahead = scores.copy()  # similarity of those whose links are not followed yet
        while len(rows):
            place = ahead[rows].argmax(axis=1)
            rows, place = rows[left := ahead[rows, place] > -np.inf], place[left]
            near = tables[0][found[rows, place]]
            ahead[rows, place] = -np.inf
            near = np.where(seen[rows[:, None], near], count, near)
            seen[rows[:, None], near] = True
            new = similarity(rows, near)
            every = np.hstack([scores[rows], new])
            best = np.argpartition(-every, beam - 1, axis=1)[:, :beam]
            for kept, extra in ((found, near), (ahead, new), (scores, new)):
                kept[rows] = np.take_along_axis(np.hstack([kept[rows], extra]), best, axis=1)
        return found, scores


def _unit(vectors: pd.Series) -> np.ndarray:
    """Rows of length one, in double precision; scaled first, so that squares cannot overflow."""
    rows = np.stack(vectors.to_list()).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _planted(vectors: np.ndarray, cosine: float, rng: np.random.Generator) -> np.ndarray:
    """For every unit row another one, in a random direction, at exactly the given cosine."""
    aside = rng.standard_normal(vectors.shape)
    aside -= (aside * vectors).sum(axis=1, keepdims=True) * vectors
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-300)
    return cosine * vectors + np.sqrt(1 - cosine**2) * aside


def _graph_links(
    queries: np.ndarray, vectors: np.ndarray, at_least: float, recall: float, audits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Links from queries to vectors found in a graph of the vectors, and which queries it answers.

    The beam doubles until two audits of at most ``audits`` queries each find
    the share ``recall``: made-up near copies, as far from a vector as a link
    may be, must find that vector, and some of the queries the links that a
    comparison with all vectors shows. A beam of over a sixteenth of the vectors
    costs more than comparing all; then no query is answered, nor are those
    whose links fill half the beam.
    """
    rng = np.random.default_rng(7)
    judged = rng.permutation(len(queries))[:audits]
    links = (queries[judged] @ vectors.T >= at_least).sum(axis=1)
    targets = rng.permutation(len(vectors))[:audits]
    copies = _planted(vectors[targets], at_least, rng).astype(np.float32)
    graph = SmallWorld(vectors.astype(np.float32))

    def search(block: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        found, scores = graph.nearest(queries[block].astype(np.float32), beam)
        near = scores >= at_least - 1e-5
        a, b = np.nonzero(near)[0], found[near]
        sure = np.einsum("ij,ij->i", queries[block[a]], vectors[b]) >= at_least
        return a[sure], b[sure], 2 * near.sum(axis=1) < beam

    def passes(beam: int) -> bool:
        found, scores = graph.nearest(copies, beam)
        free = 2 * (scores >= at_least - 1e-5).sum(axis=1) < beam
        if not free.any() or (found == targets[:, None]).any(axis=1)[free].mean() < recall:
            return False
        a, _, free = search(judged, beam)
        tried = free & (links > 0)
        shares = np.bincount(a, minlength=len(judged))[tried] / links[tried]
        # By links and by queries: neither many small groups nor a few larger ones may hide the others' losses.
        return not tried.any() or min(shares.mean(), shares @ links[tried] / links[tried].sum()) >= recall

    answered, pairs = np.zeros(len(queries), bool), [np.empty((2, 0), int)]
    beam, widest = 16, max(16, len(vectors) // 16)
    while beam <= widest and not passes(beam):
        beam *= 2
    for start in range(0, len(queries) if beam <= min(widest, len(vectors)) else 0, 1024):
        block = np.arange(start, min(start + 1024, len(queries)))
        a, b, free = search(block, beam)
        answered[block] = free
        pairs.append(np.stack([block[a], b])[:, free[a]])
    return np.hstack(pairs), answered


def linked_pairs(
    left: np.ndarray, right: np.ndarray, own: np.ndarray, there: np.ndarray, at_least: float, recall: float, audits: int = 256
):
    """Pairs (left, right) of different ids with a cosine of at least ``at_least``, each once, in blocks.

    ``left`` and ``right`` hold unit rows in double precision, ``own`` and
    ``there`` their ids; both may be the same. Each side searches a graph of the
    other, so a link is lost only if it is missed from both ends. Rows that the
    graph does not answer are compared with the whole other side.
    """
    def exact(a_rows: np.ndarray, b_rows: np.ndarray, block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        a, b = np.nonzero(a_rows[block] @ b_rows.T >= at_least)
        return block[a], b

    ahead, left_done = _graph_links(left, right, at_least, recall, audits)
    back, right_done = ahead, left_done
    if left_done.any() and not np.array_equal(own, there):
        back, right_done = _graph_links(right, left, at_least, recall, audits)

    rest = np.flatnonzero(~left_done)
    for start in range(0, len(rest), 512):
        a, b = exact(left, right, rest[start : start + 512])
        other = own[a] != there[b]
        yield a[other], b[other]
    if not left_done.any():
        return
    rest = np.flatnonzero(~right_done)
    for start in range(0, len(rest), 512):
        b, a = exact(right, left, rest[start : start + 512])
        other = left_done[a] & (own[a] != there[b])
        yield a[other], b[other]
    a, b = np.unique(np.hstack([ahead, back[::-1]]), axis=1)
    other = left_done[a] & right_done[b] & (own[a] != there[b])
    yield a[other], b[other]


def _search_tile(at_least: float, recall: float):
    """Task function: the links between two shards of one label, or within one."""

    def run(tile: pd.DataFrame) -> pd.DataFrame:
        ids, copies = tile["id"].to_numpy(), tile["copies"].to_numpy()
        links, group = np.zeros(len(ids), np.int64), np.arange(len(ids))
        left, right = (np.flatnonzero(tile["own"] == tile[side]) for side in ("low", "high"))
        if len(left) and len(right):
            unit = _unit(tile["embedding"])
            for a, b in linked_pairs(unit[left], unit[right], left, right, at_least, recall):
                a, b = left[a], right[b]
                links += np.bincount(a, weights=copies[b], minlength=len(ids)).astype(np.int64)
                if tile["low"].iat[0] != tile["high"].iat[0]:
                    links += np.bincount(b, weights=copies[a], minlength=len(ids)).astype(np.int64)
                group = join_groups(group, a, b)
        keep = (links > 0) | (group != np.arange(len(ids)))
        return pd.DataFrame({"id": ids[keep], "links": links[keep], "near": ids[group[keep]]})

    return run


def near_duplicate_vectors(
    rows: DataFrame, at_least: float = 0.98, recall: float = 0.98, shard_rows: int = 8192
) -> DataFrame:
    """Link the vectors of one label with a cosine of at least ``at_least``.

    Uses ``vec_id``, ``embedding`` and ``label``; other columns are ignored.
    Returns per input row ``vec_id``, ``n_links`` (other rows linked directly),
    ``component_id`` (smallest ``vec_id`` reachable) and ``kept``. Rows with a
    null label or a null, empty, zero or non-finite vector link with nothing,
    nor do vectors of different length. Equal vectors are searched once and
    counted as often as they occur.
    """
    plain = F.col("embedding").cast("array<double>")
    finite = F.forall(plain, lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))
    usable = F.coalesce(finite & F.exists(plain, lambda x: x != 0) & F.col("label").isNotNull(), F.lit(False))
    vectors = store(
        rows.select("vec_id", F.when(usable, F.col("label")).alias("label"), F.when(usable, plain).alias("embedding")), "vectors"
    )
    distinct = vectors.where("embedding is not null and vec_id is not null").groupBy("label", "embedding").agg(
        F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies")
    )
    distinct = store(distinct.withColumn("size", F.size("embedding")), "distinct-vectors")
    shards = distinct.groupBy("label", "size").agg(F.ceil(F.count(F.lit(1)) / shard_rows).alias("shards"))
    dealt = distinct.join(bounded_broadcast(shards), ["label", "size"]).withColumn("own", F.pmod(F.xxhash64("id"), "shards"))
    every = dealt.select("*", F.explode(F.expr("sequence(0L, shards - 1)")).alias("other"))
    tiles = every.select("label", "size", "id", "copies", "embedding", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    found = tiles.groupBy("label", "size", "low", "high").applyInPandas(
        _search_tile(at_least, recall), "id long, links long, near long"
    )
    found = store(found, "vector-links")
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("near").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    known = distinct.join(links, "id", "left").join(groups.withColumnRenamed("node", "id"), "id", "left").select(
        F.col("label").alias("l"), F.col("embedding").alias("e"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
        F.coalesce("component", "id").alias("component"),
    )
    out = vectors.join(known, (F.col("label") == F.col("l")) & (F.col("embedding") == F.col("e")), "left")
    component = F.coalesce("component", "vec_id")
    return out.select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"),
    )
