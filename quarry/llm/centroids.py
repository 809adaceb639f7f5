"""Centroid clustering that skips vectors whose cluster cannot have changed.

Every vector keeps an upper bound on the distance to its own centroid and a lower
bound on the distance to all others. When centroids move, the lower bound has to
give way, but rarely by the full distance moved: the vectors of a cluster lie in a
sphere around their centroid, and in the plane of that centre and the old and new
place of another centroid one sees how much nearer the latter can have come to any
point of the sphere. It is less the more the move points past the sphere, and
negative if it leads away. Vectors whose bounds still leave a choice are compared
with all centroids in whole numbers, so the result is that of comparing them all.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import store

_STATE = "vec_id long, v binary, cluster int, before int, upper double, lower double"
#: Scaled components stay below this, so that squared distances fit 64 bits.
_LARGEST = 2**27


def approach(old: np.ndarray, new: np.ndarray, radius: np.ndarray) -> np.ndarray:
    """Row i, column j: how much nearer centroid j can have come to a point of sphere i.

    Sphere i has its centre at ``old[i]`` and radius ``radius[i]``. Seen from the
    old place of j, it lies within an angle around its centre. No point of it
    comes nearer by more than the way times the cosine of the angle between the
    move and the edge of the sphere; on the way that angle only grows.
    """
    move = new - old
    way = np.linalg.norm(move, axis=1)
    centre = old[:, None] - old[None]
    distance = np.linalg.norm(centre, axis=2)
    with np.errstate(divide="ignore", invalid="ignore"):
        towards = np.clip(np.einsum("ijd,jd->ij", centre, move) / (distance * way), -1, 1)
        edge = np.clip(radius[:, None] / distance, 0, 1)
    past = towards * np.sqrt(1 - edge**2) + np.sqrt(1 - towards**2) * edge
    ahead = (distance <= radius[:, None]) | (towards >= np.sqrt(1 - edge**2)) | (way == 0)
    return way * np.where(ahead, 1.0, past)


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distance of every vector to every centroid, all in whole numbers."""
    return np.stack([((vectors - c) ** 2).sum(axis=1) for c in centroids], axis=1)


def reassign(
    vectors: np.ndarray, cluster: np.ndarray, upper: np.ndarray, lower: np.ndarray, old: np.ndarray, new: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Clusters and bounds after the centroids moved from ``old`` to ``new``.

    A vector without a cluster yet has -1. The last value is the number of
    vectors that had to be compared with all centroids.
    """
    places, count = new.astype(float), len(new)
    known = cluster >= 0
    own = np.where(known, cluster, 0)
    radius = np.zeros(count)
    np.maximum.at(radius, own[known], upper[known])
    nearer = approach(old.astype(float), places, radius)
    np.fill_diagonal(nearer, -np.inf)
    upper = upper + np.linalg.norm(places - old, axis=1)[own]
    lower = lower - nearer.max(axis=1)[own] if count > 1 else np.full(len(own), np.inf)
    between = np.linalg.norm(places[:, None] - places[None], axis=2)
    np.fill_diagonal(between, np.inf)
    half = between.min(axis=1) / 2
    rounding = 1e-9 * (1 + np.abs(places).max() * places.shape[1])

    def unclear(rows: np.ndarray) -> np.ndarray:
        return rows[~(upper[rows] * (1 + 1e-9) + rounding < np.maximum(lower[rows], half[own[rows]]))]

    rows = unclear(np.flatnonzero(known))
    upper[rows] = np.sqrt(((vectors[rows] - new[own[rows]]) ** 2).sum(axis=1))
    rows = np.concatenate([np.flatnonzero(~known), unclear(rows)])
    squares = squared_distances(vectors[rows], new)
    own[rows] = squares.argmin(axis=1)
    upper[rows] = np.sqrt(squares.min(axis=1))
    squares[np.arange(len(rows)), own[rows]] = np.iinfo(np.int64).max
    lower[rows] = np.sqrt(squares.min(axis=1))
    return own, upper, lower, len(rows)


def _integers(column: pa.Array, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<i4").reshape(-1, width).astype(np.int64)


def _prepare(scale: int):
    """Task function: vectors as whole numbers, without cluster."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            count = batch.num_rows
            parts = np.floor(batch["embedding"].flatten().to_numpy(zero_copy_only=False) * scale).astype("<i4")
            none = pa.array(np.full(count, -1, np.int32))
            bound = pa.array(np.zeros(count))
            vectors = pa.array([row.tobytes() for row in parts.reshape(count, -1)], pa.binary()) if count else pa.array([], pa.binary())
            yield pa.record_batch([batch["vec_id"], vectors, none, none, bound, bound], ["vec_id", "v", "cluster", "before", "upper", "lower"])

    return run


def _reassign_all(old: np.ndarray, new: np.ndarray):
    """Task function: one round of assignment."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            before = batch["cluster"].to_numpy()
            bounds = (batch[c].to_numpy() for c in ("upper", "lower"))
            cluster, upper, lower, _ = reassign(_integers(batch["v"], new.shape[1]), before, *bounds, old, new)
            columns = [batch["vec_id"], batch["v"], pa.array(cluster, pa.int32()), pa.array(before), pa.array(upper), pa.array(lower)]
            yield pa.record_batch(columns, ["vec_id", "v", "cluster", "before", "upper", "lower"])

    return run


def _sum_changes(clusters: int, width: int):
    """Task function: what vectors that changed their cluster add to the sums; the last component counts them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((clusters, width + 1), np.int64)
        for batch in batches:
            vectors = np.pad(_integers(batch["v"], width), ((0, 0), (0, 1)), constant_values=1)
            cluster, before = batch["cluster"].to_numpy(), batch["before"].to_numpy()
            for c in range(clusters):
                sums[c] += vectors[cluster == c].sum(axis=0) - vectors[before == c].sum(axis=0)
        cluster, component = np.nonzero(sums)
        yield pa.record_batch([pa.array(cluster), pa.array(component), pa.array(sums[cluster, component])], ["cluster", "component", "change"])

    return run


def _measure(centroids: np.ndarray):
    """Task function: the exact squared distance of every vector to its centroid."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            away = _integers(batch["v"], centroids.shape[1]) - centroids[batch["cluster"].to_numpy()]
            yield pa.record_batch([batch["vec_id"], batch["cluster"], pa.array((away**2).sum(axis=1))], ["vec_id", "cluster", "distance"])

    return run


def cluster_vectors(rows: DataFrame, clusters: int = 8, rounds: int = 10, width: int = 64, scale: int = 1024, seed: int = 3) -> DataFrame:
    """Cluster the vectors of ``rows`` (``vec_id``, ``embedding``) around ``clusters`` centroids.

    Components become whole numbers, ``floor(scale * x)``, and so do centroids:
    the floor of their vectors' mean. The first ones are the vectors whose id has
    the smallest hash with ``seed``. Each of the ``rounds`` assigns all vectors
    (ties: smaller cluster number) and moves the centroids; those without vectors
    stay. Then vectors are assigned once more.

    Returns per vector ``vec_id``, ``cluster``, ``distance`` (squared),
    ``cluster_inertia`` and ``inertia`` (its sum over the cluster and over all)
    and ``centroid_sha256``, a hash of the centroid's components. Vectors that are
    null, hold null or non-finite components, have other than ``width``
    components or a scaled one of 2^27 or more are left out. Repeated rows count
    each; with fewer vectors than clusters, there are as many clusters as vectors.

    Vectors stay where they were read: a round keeps its result in the executors'
    storage, to memory and disk, and lost parts are assigned anew from the table.
    """
    plain = F.col("embedding").cast("array<double>")
    fits = F.forall(plain, lambda x: F.coalesce(F.abs(x) * scale < _LARGEST, F.lit(False)))
    vectors = rows.where(F.coalesce((F.size(plain) == width) & fits, F.lit(False))).select(F.col("vec_id").cast("long"), plain.alias("embedding"))
    state = vectors.mapInArrow(_prepare(scale), _STATE)

    place = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = vectors.orderBy(place.asc_nulls_last(), "embedding").limit(clusters).collect()
    if not first:
        return _described(state.select("vec_id", "cluster", F.lit(0).cast("long").alias("distance")), np.zeros((0, width), np.int64))
    new = np.floor(np.array([r["embedding"] for r in first]) * scale).astype(np.int64)
    old, sums = new, np.zeros((len(new), width + 1), np.int64)
    kept = []

    def assign() -> DataFrame:
        kept.append(state.mapInArrow(_reassign_all(old, new), _STATE).persist())
        return kept[-1]

    for _ in range(rounds):
        state = assign()
        changes = state.where("cluster <> before").mapInArrow(_sum_changes(len(new), width), "cluster long, component long, change long")
        for r in changes.groupBy("cluster", "component").agg(F.sum("change").alias("change")).collect():
            sums[r["cluster"], r["component"]] += r["change"]
        for done in kept[:-1]:
            done.unpersist()
        count = sums[:, -1:]
        old, new = new, np.where(count > 0, sums[:, :-1] // np.maximum(count, 1), new)
        if (old == new).all():
            break
    else:
        state = assign()
    measured = store(state.mapInArrow(_measure(new), "vec_id long, cluster int, distance long"), "clustered-vectors")
    for done in kept:
        done.unpersist()
    return _described(measured, new)


def _described(measured: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``measured`` with the sums of its distances and the hashes of the centroids."""
    names = [(i, sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(centroids.tolist())]
    hashes = measured.sparkSession.createDataFrame(names, "cluster int, centroid_sha256 string")
    clusters = measured.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).join(F.broadcast(hashes), "cluster")
    # One row per cluster.
    return measured.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", measured.agg(F.sum("distance")).scalar().alias("inertia"), "centroid_sha256"
    )
