"""Quality scores by nearest-neighbour voting in a latent-semantic space.

A text's terms are its byte trigrams, hashed into a fixed number of columns,
plus the words that repeat the word before them. Square roots of the counts are
weighted by how rare a term is. The leading singular vectors of a bounded,
labelled sample span the latent space; the sample's vectors there are broadcast,
and every document is compared with all of them in blocks. Its nearest
neighbours vote with their labels, weighted by similarity.
"""

from __future__ import annotations

import operator
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_COLUMNS = 4096
_BYTES_AT_ONCE = 1 << 20
_REPEAT_WEIGHT = 3


def term_counts(text: str | None) -> np.ndarray:
    """Counts of the hashed byte trigrams of the whole text and, last, of repeated words."""
    data = (text or "").encode("utf-8", "surrogatepass")
    counts = np.zeros(_COLUMNS + 1, np.float32)
    codes = np.frombuffer(data, np.uint8)
    for start in range(0, len(codes) - 2, _BYTES_AT_ONCE):
        part = codes[start : start + _BYTES_AT_ONCE + 2].astype(np.uint32)
        mixed = (part[:-2] << 16 | part[1:-1] << 8 | part[2:]) * np.uint32(0x9E3779B1)
        counts[:_COLUMNS] += np.bincount(mixed >> 20, minlength=_COLUMNS)
    words = data.split()
    counts[_COLUMNS] = _REPEAT_WEIGHT * sum(map(operator.eq, words, words[1:]))
    return counts


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


@dataclass
class NeighbourVote:
    """Labelled vectors in the latent space; small enough to broadcast."""

    rarity: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int
    prior: float

    @classmethod
    def fit(cls, counts: np.ndarray, labels: np.ndarray, dimensions: int = 64, neighbours: int = 5, seed: int = 7):
        """Learn from the term counts of labelled texts (labels 0 or 1); without any, all scores are 0.5."""
        labels = np.asarray(labels, np.float32)
        rarity = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 1
        weighted = _unit(np.sqrt(counts) * rarity)
        dimensions = min(dimensions, len(counts))
        basis = np.random.default_rng(seed).standard_normal((len(counts), dimensions + 32)).astype(np.float32)
        for _ in range(4):  # subspace iteration towards the leading singular vectors
            basis = weighted @ (weighted.T @ np.linalg.qr(basis)[0]) if len(counts) else basis
        basis = np.linalg.qr(basis)[0]
        axes = np.linalg.svd(basis.T @ weighted, full_matrices=False)[2][:dimensions].T if len(counts) else np.zeros((_COLUMNS + 1, 0))
        prior = float(labels.mean()) if len(labels) else 0.5
        return cls(rarity, axes.astype(np.float32), _unit(weighted @ axes).astype(np.float32), labels, min(neighbours, len(counts)), prior)

    def scores(self, texts: pd.Series, block: int = 256) -> np.ndarray:
        """Share of label 1 among the nearest neighbours; the sample's mean where nothing is similar."""
        out = np.full(len(texts), self.prior)
        for start in range(0, len(texts) if self.neighbours else 0, block):
            counts = np.array([term_counts(t) for t in texts.iloc[start : start + block]])
            cosine = _unit((np.sqrt(counts) * self.rarity) @ self.axes) @ self.vectors.T
            near = np.argpartition(-cosine, self.neighbours - 1, axis=1)[:, : self.neighbours]
            weight = np.maximum(np.take_along_axis(cosine, near, axis=1), 0).astype(np.float64) ** 4
            total = weight.sum(axis=1)
            votes = (weight * self.labels[near]).sum(axis=1)
            out[start : start + block] = np.where(total > 0, votes / np.maximum(total, 1e-300), self.prior)
        return np.clip(out, 0, 1)


def held_out(doc_id: Column, folds: int = 5) -> Column:
    """Whether a document is kept from learning: by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == 0, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, per_label: int) -> pd.DataFrame:
    """Packed term counts of at most ``per_label`` documents of each label, the same ones on every run.

    Only ids and labels are ranked. The chosen texts are counted where they lie,
    so however long they are, a few kilobytes of each reach the Spark driver.
    """
    known = labels.select(F.col("doc_id").alias("id"), F.col("quality").cast("int").alias("label"))
    known = known.where(F.col("label").isin(0, 1) & ~held_out(F.col("id"))).distinct()
    draws = [known.where(F.col("label") == value).orderBy(F.xxhash64("id"), "id").limit(per_label) for value in (0, 1)]
    chosen = draws[0].union(draws[1])

    @F.pandas_udf("binary")
    def counted(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: zlib.compress(term_counts(text).tobytes()))

    return docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("id")).select(
        "doc_id", counted("text").alias("counts"), "label"
    ).toPandas().sort_values(["doc_id", "label", "counts"]).drop_duplicates(["doc_id", "label"])


def quality_scores(docs: DataFrame, labels: DataFrame, per_label: int = 1500) -> Column:
    """A column with the quality score (0 to 1) of the ``text`` beside it.

    Learns from at most ``per_label`` documents of ``docs`` for each value of
    ``labels.quality``, none of them held out (see :func:`held_out`).
    """
    sample = labelled_sample(docs, labels, per_label)
    counts = np.frombuffer(b"".join(map(zlib.decompress, sample["counts"])), np.float32).reshape(-1, _COLUMNS + 1)
    model = NeighbourVote.fit(counts, sample["label"].to_numpy())
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(shared.value.scores(texts))

    return score(F.col("text"))


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.3, per_label: int = 1500) -> DataFrame:
    """Score the whole text of every document for quality.

    Returns ``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 from
    ``threshold`` on, else 0) per input row. Only texts enter a score. Null
    texts score like empty ones; without labels every score is 0.5.
    """
    return docs.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), quality_scores(docs, labels, per_label).alias("score")
    ).withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = 0.3, per_label: int = 1500) -> DataFrame:
    """The rows of ``docs`` that score at least ``threshold``, unchanged."""
    return docs.where(quality_scores(docs, labels, per_label) >= threshold)
