"""Near-duplicate documents by SimHash fingerprints and Burkhard-Keller trees.

Every text becomes a 64-bit fingerprint of its word shingles. Fingerprints
within a few bits of each other are linked, and linked documents form groups.

Equal fingerprints are collapsed first, so copies cost nothing later. The
distinct ones are dealt into shards that provably hold every close pair: cut
the 64 bits into ``max_distance + shared`` blocks, and two fingerprints with at
most ``max_distance`` differing bits agree on at least ``shared`` whole blocks;
there is one shard for each choice of blocks and their value. Each shard gets a
tree whose children are keyed by their Hamming distance to the parent. By the
triangle inequality a search only follows edges within the radius of the
distance to the node at hand.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import connected_components
from quarry.session import store
from quarry.operators.joins import bounded_broadcast

_HASH_SEED = 42
_SHINGLES_AT_ONCE = 1 << 16
_PAIRS_AT_ONCE = 1 << 19
_ROWS_AT_ONCE = 1 << 18


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """SimHash of the whole text, as a signed 64-bit integer.

    ASCII letters are lower-cased and words split at ASCII white space. Each
    shingle of ``shingle_words`` words counts as often as it occurs; a shorter
    text is one shingle. A bit is set if it is set in more than half of the
    shingles' XXH64 hashes. No words (also null): zero.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, n, _SHINGLES_AT_ONCE):
        stop = min(n, start + _SHINGLES_AT_ONCE)
        part = words[start : stop + shingle_words - 1]
        joined = b" ".join(part)
        ends = np.cumsum([len(w) + 1 for w in part]) - 1
        begins = np.concatenate(([0], ends[:-1] + 1)).tolist()
        lasts = ends[min(shingle_words, len(part)) - 1 :].tolist()
        hashes = np.fromiter(
            (xxhash.xxh64_intdigest(joined[i:j], _HASH_SEED) for i, j in zip(begins, lasts)), np.uint64, stop - start
        )
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * ones > n, bitorder="little")
    return int(bits.view(np.int64)[0])


def with_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """``doc_id`` and ``fp`` (signed 64-bit fingerprint) for every row of ``docs``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            prints = [fingerprint(t, shingle_words) for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "fp": np.array(prints, np.int64)})

    return docs.select("doc_id", "text").mapInPandas(run, "doc_id long, fp long")


class TreeForest:
    """Burkhard-Keller trees over distinct fingerprints, one per shard.

    ``first[i]`` is the index of the first member of ``i``'s shard, the root.
    All trees grow together, one level at a time: of the fingerprints at the
    same distance from the same node, the first becomes that node's child and
    the others move down to it.
    """

    def __init__(self, prints: np.ndarray, first: np.ndarray):
        self.prints, self.first = prints.view(np.uint64), first
        parent = first.copy()
        slots = np.full(len(prints), -1, np.int64)
        rest = np.flatnonzero(first != np.arange(len(prints)))
        while len(rest):
            slot = parent[rest] * 65 + self.distance(rest, parent[rest])
            taken, at, which = np.unique(slot, return_index=True, return_inverse=True)
            child = rest[at]
            slots[child] = taken
            parent[rest] = child[which]
            rest = rest[child[which] != rest]
        self.children = np.flatnonzero(slots >= 0)
        self.children = self.children[np.argsort(slots[self.children], kind="stable")]
        self.slots = slots[self.children]

    def distance(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.bitwise_count(self.prints[a] ^ self.prints[b]).astype(np.int64)

    def pairs_within(self, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of members of one shard at most ``radius`` bits apart, in blocks of bounded size."""
        todo = [
            (block, self.first[block])
            for block in np.array_split(np.arange(len(self.prints)), len(self.prints) // _PAIRS_AT_ONCE + 1)
        ]
        while todo:
            query, node = todo.pop()
            if len(query) > _PAIRS_AT_ONCE:
                todo.append((query[_PAIRS_AT_ONCE:], node[_PAIRS_AT_ONCE:]))
                query, node = query[:_PAIRS_AT_ONCE], node[:_PAIRS_AT_ONCE]
            apart = self.distance(query, node)
            close = (apart <= radius) & (query != node)
            if close.any():
                yield query[close], node[close]
            low = np.searchsorted(self.slots, node * 65 + np.maximum(apart - radius, 0), "left")
            high = np.searchsorted(self.slots, node * 65 + np.minimum(apart + radius, 64), "right")
            width = high - low
            if total := int(width.sum()):
                within = np.arange(total) - np.repeat(np.cumsum(width) - width, width)
                todo.append((np.repeat(query, width), self.children[np.repeat(low, width) + within]))


def join_groups(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the groups of ``a[i]`` and ``b[i]``; ``group`` maps members to the smallest of their group."""
    while True:
        x, y = group[a], group[b]
        if (x == y).all():
            return group
        np.minimum.at(group, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(up := group[group], group):
            group = up


def shard_links(prints: np.ndarray, shard: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what is within ``radius`` in each shard; fewer than there are members.

    ``shard`` is sorted. Each member is linked to the first of its group.
    """
    starts = np.flatnonzero(np.r_[True, shard[1:] != shard[:-1]])
    first = np.repeat(starts, np.diff(np.r_[starts, len(shard)]))
    group = np.arange(len(prints))
    for a, b in TreeForest(prints, first).pairs_within(radius):
        group = join_groups(group, a, b)
    linked = np.flatnonzero(group != np.arange(len(prints)))
    return prints[linked], prints[group[linked]]


def _search_shards(radius: int):
    """Task function: rows sorted by ``shard`` in, connecting links out."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def links(shard, prints):
            repeated = (np.r_[False, shard[1:] == shard[:-1]]) | (np.r_[shard[1:] == shard[:-1], False])
            a, b = shard_links(prints[repeated], shard[repeated], radius) if repeated.any() else (prints[:0], prints[:0])
            return pd.DataFrame({"a": a, "b": b})

        held, rows = [], 0
        for batch in batches:
            held.append((batch["shard"].to_numpy(), batch["fp"].to_numpy()))
            rows += len(batch)
            if rows >= _ROWS_AT_ONCE:
                shard, prints = (np.concatenate(x) for x in zip(*held))
                cut = int(np.searchsorted(shard, shard[-1]))
                if cut:
                    yield links(shard[:cut], prints[:cut])
                held, rows = [(shard[cut:], prints[cut:])], len(shard) - cut
        if rows:
            yield links(*(np.concatenate(x) for x in zip(*held)))

    return run


def _blocks(count: int) -> list[tuple[int, int]]:
    """``count`` bit ranges (shift, width) that cover 64 bits."""
    edges = [64 * i // count for i in range(count + 1)]
    return [(lo, hi - lo) for lo, hi in zip(edges, edges[1:])]


def close_fingerprints(prints: DataFrame, max_distance: int, shared: int = 2, shard_rows: int = 20_000) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct ``fp`` within ``max_distance`` bits.

    ``shared`` sets how many blocks a shard fixes: more make smaller shards and
    more copies of each fingerprint. A shard of over ``shard_rows`` members is
    cut into parts, and each pair of parts gets a tree of its own, so no task
    holds more than two parts.
    """
    keys = []
    for number, chosen in enumerate(combinations(_blocks(max_distance + shared), shared)):
        key = F.lit(number).cast("long")
        for shift, width in chosen:
            value = F.shiftrightunsigned("fp", shift).bitwiseAND(F.lit((1 << width) - 1))
            key = F.shiftleft(key, width).bitwiseOR(value)
        keys.append(key)
    dealt = prints.select("fp", F.explode(F.array(*keys)).alias("shard"))
    large = dealt.groupBy("shard").count().where(F.col("count") > shard_rows)
    large = store(large.select("shard", F.ceil(F.col("count") / shard_rows).alias("parts")), "large-shards")

    part = F.pmod(F.xxhash64("fp"), F.col("parts"))
    other = F.explode(F.expr("sequence(0L, parts - 1)"))
    cut = (
        dealt.join(bounded_broadcast(large), "shard")
        .select("fp", "shard", part.alias("part"), other.alias("other"))
        .where("part <> other")
        .select("fp", F.xxhash64("shard", F.least("part", "other"), F.greatest("part", "other")).alias("shard"))
    )
    whole = dealt.join(bounded_broadcast(large), "shard", "left_anti").select("fp", "shard")
    shards = whole.union(cut) if large.take(1) else dealt
    return shards.repartition("shard").sortWithinPartitions("shard", "fp").mapInPandas(
        _search_shards(max_distance), "a long, b long"
    )


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """Group the documents whose fingerprints are linked, directly or through others.

    Uses ``doc_id`` and ``text``; other columns are ignored. Returns one row per
    input row: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``,
    the smallest ``doc_id`` of the group. Texts without words share the zero
    fingerprint. Repeated rows stay repeated; a null ``doc_id`` belongs to its
    group but never names it unless the group has no other.
    """
    prints = store(with_fingerprints(docs, shingle_words), "fingerprints")
    first = store(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    found = connected_components(close_fingerprints(first.select("fp"), max_distance))
    named = first.join(found, first.fp == found.node, "left").select(
        "fp", "first_id", F.coalesce("component", "fp").alias("component")
    )
    named = store(named, "fingerprint-groups")
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = named.join(smallest, "component").select(F.col("fp").alias("group_fp"), "component_id")
    return prints.join(groups, prints.fp == groups.group_fp).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_first(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """One document of each group of :func:`near_duplicates`, with all columns of ``docs``.

    The document with the smallest ``doc_id`` stays, once if its row is repeated.
    Rows without ``doc_id`` cannot be told apart and stay, equal ones once.
    """
    groups = store(near_duplicates(docs, shingle_words, max_distance), "document-groups")
    kept = groups.where(F.col("doc_id").isNull() | (F.col("doc_id") == F.col("component_id"))).select(F.col("doc_id").alias("kept_id"))
    rows = docs.select(F.struct(*[F.col(c) for c in docs.columns]).alias("row"), "doc_id")
    rows = rows.join(kept, F.col("doc_id").eqNullSafe(F.col("kept_id")), "left_semi")
    if kept.groupBy("kept_id").count().where("count > 1").take(1):
        rows = rows.withColumn("text_hash", F.xxhash64("row.text")).dropDuplicates(["doc_id", "text_hash"])
    return rows.select("row.*")
