"""Merkle manifest of a document table, and proofs that a copy is unchanged.

Every document is a leaf. The leaves of a source, by ``doc_id``, form one hash
tree, and the sources' roots form the tree whose root stands for the table.

Proofs are made for whole partitions of leaves at a time. A partition holds
consecutive leaves, so each level of its trees lacks nodes only at its two ends:
these few coordinates are worked out first and fetched once. All inner nodes
between them follow from the partition's own leaves, and every leaf's proof is
read off the nodes that are there then.
"""

from __future__ import annotations

from functools import reduce
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.joins import bounded_broadcast
from quarry.operators.positional import with_row_index
from quarry.session import store

_BRANCHES = 3
_BLOCK_LEVELS = 8  # levels that one task builds over its block of nodes
_TOP = -1  # number of the tree over all sources; theirs count from 0
_NODE = "tree long, level int, position long, size long, digest string"


def leaf_digest(values: list[Column]) -> Column:
    """Hash of a row: each value as its UTF-8 length, ``:`` and text, or ``-`` for null."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def parent(run: list[str]) -> str:
    """Hash of the digests of one run of siblings."""
    return sha256("".join(run).encode()).hexdigest()


def parents(nodes: list[str]) -> list[str]:
    """The next level above ``nodes``, which start at the beginning of a run."""
    return [parent(nodes[i : i + _BRANCHES]) for i in range(0, len(nodes), _BRANCHES)]


def _build_block(block: pa.Table) -> pa.Table:
    """Task function: all nodes above one aligned block, up to its own top or the tree's root."""
    block = block.sort_by("position")
    tree, level, first, size = (block[c][0].as_py() for c in ("tree", "level", "position", "size"))
    nodes, rows = block["digest"].to_pylist(), []
    for _ in range(_BLOCK_LEVELS):
        if size == 1:
            break
        nodes, level, first, size = parents(nodes), level + 1, first // _BRANCHES, -(-size // _BRANCHES)
        rows += [(tree, level, first + i, size, digest) for i, digest in enumerate(nodes)]
    columns = zip(*rows) if rows else [[]] * 5
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.string()]
    return pa.table([pa.array(c, t) for c, t in zip(columns, types)], ["tree", "level", "position", "size", "digest"])


def tree_nodes(leaves: DataFrame) -> DataFrame:
    """All nodes of all trees, leaves included.

    ``leaves`` and the result hold ``tree``, ``level``, ``position``, ``size``
    (nodes on that level of the tree) and ``digest``. Each step builds eight
    levels, so a tree of any practical size takes one to three.
    """
    tables, open_level, step = [leaves], leaves, 0
    widest = leaves.agg(F.max("size")).first()[0] or 0
    while widest > 1:
        block = F.expr(f"position div {_BRANCHES ** _BLOCK_LEVELS}").alias("block")
        built = store(open_level.groupBy("tree", block).applyInArrow(_build_block, _NODE), "manifest-nodes")
        step, widest = step + 1, -(-widest // _BRANCHES**_BLOCK_LEVELS)
        open_level = built.where((F.col("level") == step * _BLOCK_LEVELS) & (F.col("size") > 1))
        tables.append(built)
    return reduce(DataFrame.union, tables)


def missing_nodes(ranges: DataFrame) -> DataFrame:
    """Coordinates that each partition needs beyond what its own leaves give.

    ``ranges`` holds ``part``, ``tree``, ``low``, ``high`` (first and last own
    leaf) and ``size`` (leaves of the tree). On each level the partition knows
    the nodes above its leaves; it lacks the rest of the first and last run.
    Returns ``part``, ``tree``, ``level`` and ``position``, each once.
    """
    levels = ranges.select("*", F.explode(F.expr("sequence(0, 39)")).alias("level"))
    width = F.expr(f"cast(pow({_BRANCHES}, level) as bigint)")
    levels = levels.withColumn("width", width).where("size > width").selectExpr(
        "part", "tree", "level", "low div width as low", "high div width as high", "(size + width - 1) div width as size"
    )

    def run(end: str) -> Column:
        return F.expr(f"transform(sequence(0, {_BRANCHES - 1}), i -> {end} - {end} % {_BRANCHES} + i)")

    ends = F.array_distinct(F.concat(run("low"), run("high")))
    lacking = F.filter(ends, lambda i: ((i < F.col("low")) | (i > F.col("high"))) & (i < F.col("size")))
    return levels.select("part", "tree", "level", F.explode(lacking).alias("position"))


class Climb:
    """The nodes above consecutive leaves of a tree, whole runs on every level."""

    def __init__(self, own: list[str], first: int, size: int, fetched: dict[tuple[int, int], str]):
        self.levels: list[tuple[int, list[str]]] = []
        while size > 1:
            end = first + len(own)
            start, stop = first - first % _BRANCHES, min(end + -end % _BRANCHES, size)
            level = len(self.levels)
            row = [fetched[level, i] for i in range(start, first)] + own + [fetched[level, i] for i in range(end, stop)]
            self.levels.append((start, row))
            own, first, size = parents(row), start // _BRANCHES, -(-size // _BRANCHES)
        self.root = own[0]

    def proofs(self, above: str) -> tuple[int, list[str]]:
        """Siblings up to the root, then ``above``, for all leaves there; and the first one's position."""
        first, texts = 0, [above]
        for start, row in reversed(self.levels):
            lower = []
            for i in range(0, len(row), _BRANCHES):
                run, rest = row[i : i + _BRANCHES], texts[(start + i) // _BRANCHES - first]
                lower += ["".join(run[:j] + run[j + 1 :]) + rest for j in range(len(run))]
            first, texts = start, lower
        return first, texts

    def fold(self, digest: str, position: int) -> str:
        """The root that follows if the leaf at ``position`` is ``digest``."""
        for start, row in self.levels:
            i = position - start
            run = row[i - i % _BRANCHES :][:_BRANCHES]
            run[i % _BRANCHES] = digest
            digest, position = parent(run), position // _BRANCHES
        return digest


def _prove_part(leaves: pa.Table, fetched: pa.Table) -> pa.Table:
    """Task function: the proof of every leaf of a partition, applied to its copy."""
    leaves = leaves.sort_by([("tree", "ascending"), ("position", "ascending")])
    trees, positions, sizes = (leaves[c].to_pylist() for c in ("tree", "position", "size"))
    own, copied = leaves["leaf"].to_pylist(), leaves["copied_leaf"].to_pylist()
    known: dict[int, dict[tuple[int, int], str]] = {}
    for tree, level, position, digest in zip(*(fetched[c].to_pylist() for c in ("tree", "level", "position", "digest"))):
        known.setdefault(tree, {})[level, position] = digest

    starts = [i for i in range(len(trees)) if i == 0 or trees[i] != trees[i - 1]]
    sources = []
    for start, stop in zip(starts, [*starts[1:], len(trees)]):
        sources.append((start, stop, Climb(own[start:stop], positions[start], sizes[start], known.get(trees[start], {}))))
    top = Climb([climb.root for _, _, climb in sources], trees[0], leaves["trees"][0].as_py(), known.get(_TOP, {}))
    first_tree, above = top.proofs("")

    subroots, proofs, folded = [], [], []
    for start, stop, climb in sources:
        tree = trees[start]
        first, texts = climb.proofs(above[tree - first_tree])
        for i in range(start, stop):
            subroots.append(climb.root)
            proofs.append(sha256(texts[positions[i] - first].encode()).hexdigest())
            changed = copied[i] != own[i]
            folded.append(top.fold(climb.fold(copied[i], positions[i]), tree) if changed else top.root)
    return pa.table({
        "doc_id": leaves["doc_id"], "leaf": leaves["leaf"], "subroot": subroots, "root": [top.root] * len(own),
        "proof_sha256": proofs, "folded_root": folded, "verified": [root == top.root for root in folded],
    })


def verify_copies(docs: DataFrame, copied_text: str, part_rows: int = 16384) -> DataFrame:
    """Build the manifest of ``docs`` and check a copy of every document against it.

    Uses ``doc_id`` (an integer), ``source``, ``lang``, ``n_chars`` and ``text``;
    the column named ``copied_text`` holds the text as found in the copy.
    Returns one row per document: ``doc_id``, its ``leaf``, the ``subroot`` of its
    source, the ``root``, ``proof_sha256`` (hash of its siblings from leaf to
    root), ``folded_root`` (what the copy and these siblings give) and
    ``verified``: whether that is the root.

    Null values differ from empty ones. Rows without ``doc_id`` come first in
    their source, and rows without source form the first one. Equal rows are
    leaves of their own. An empty table gives no rows.
    """
    values = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    hashed = docs.select(
        "doc_id", "source", leaf_digest([*values, F.col("text")]).alias("leaf"),
        leaf_digest([*values, F.col(copied_text)]).alias("copied_leaf"),
    )
    ordered = with_row_index(hashed, [F.col("source"), F.col("doc_id"), F.col("leaf")], "place")
    sources = ordered.groupBy("source").agg(F.min("place").alias("start"), F.count(F.lit(1)).alias("size"))
    sources = store(with_row_index(sources, [F.col("start")], "tree"), "manifest-sources")
    named = sources.withColumnRenamed("source", "name").withColumn("trees", F.lit(sources.count()))
    leaves = store(
        ordered.join(bounded_broadcast(named), F.col("source").eqNullSafe(F.col("name"))).select(
            F.expr(f"place div {part_rows}").alias("part"), "tree", (F.col("place") - F.col("start")).alias("position"),
            "size", "trees", "doc_id", "leaf", "copied_leaf",
        ),
        "manifest-leaves",
    )

    nodes = tree_nodes(leaves.select("tree", F.lit(0).alias("level"), "position", "size", F.col("leaf").alias("digest")))
    subroots = nodes.where("size = 1").select(
        F.lit(_TOP).cast("long").alias("tree"), F.lit(0).alias("level"), F.col("tree").alias("position"),
        F.lit(sources.count()).alias("size"), "digest",
    )
    nodes = nodes.union(tree_nodes(store(subroots, "manifest-subroots")))

    low, high = F.min("position").alias("low"), F.max("position").alias("high")
    ranges = leaves.groupBy("part", "tree").agg(low, high, F.first("size").alias("size"))
    top = leaves.groupBy("part").agg(
        F.lit(_TOP).cast("long").alias("tree"), F.min("tree").alias("low"), F.max("tree").alias("high"), F.first("trees").alias("size")
    )
    wanted = store(missing_nodes(ranges.union(top)), "manifest-requests")
    fetched = nodes.join(bounded_broadcast(wanted), ["tree", "level", "position"])
    fetched = store(fetched.select("part", "tree", "level", "position", "digest"), "manifest-fetched")
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
    return leaves.groupBy("part").cogroup(fetched.groupBy("part")).applyInArrow(_prove_part, schema)
