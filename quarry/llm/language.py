"""Language identification with one Bloom filter for all languages.

Each slot of the filter holds one bit per language. A lookup joins the slots of an
n-gram by AND and so gives every language whose common n-grams include it. A text
is in the language that the largest share of its n-grams belongs to, after
taking off the share that the filter's false positives make up.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import store

_LENGTHS = (2, 3, 4)
_SLOT_FACTORS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)  # odd, one for each slot of an n-gram
_BLOCK_CHARS = 1 << 20


def letter_table() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(sys.maxunicode + 1)), bool)


def letter_blocks(texts: pd.Series, is_letter: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Lower-case letters of ``texts`` as code points with their row, in blocks of bounded size.

    All between two words becomes one space, and each text starts and ends with
    one. A text of more than a million characters is cut; a cut ends a word.
    """
    pieces, rows, size = [], [], 0

    def block() -> tuple[np.ndarray, np.ndarray]:
        codes = np.frombuffer("".join(pieces).encode("utf-32-le", "surrogatepass"), "<u4").copy()
        piece = np.repeat(np.arange(len(pieces)), [len(p) for p in pieces])
        codes[~is_letter[codes]] = 32
        keep = np.ones(len(codes), bool)
        keep[1:] = (codes[1:] != 32) | (codes[:-1] != 32) | (piece[1:] != piece[:-1])
        return codes[keep], np.array(rows)[piece[keep]]

    for row, text in enumerate(texts):
        text = text or ""
        for start in range(0, len(text), _BLOCK_CHARS):
            pieces.append(f" {text[start : start + _BLOCK_CHARS].lower()} ")
            rows.append(row)
            size += len(pieces[-1])
            if size >= _BLOCK_CHARS:
                yield block()
                pieces, rows, size = [], [], 0
    if pieces:
        yield block()


def gram_hashes(codes: np.ndarray, rows: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every n-gram of ``length`` letters within a row, and its row."""
    count = max(0, len(codes) - length + 1)
    hashes = np.full(count, length, np.uint64)
    for i in range(length):
        hashes = hashes * np.uint64(0x100000001B3) + codes[i : i + count]
    hashes = (hashes ^ hashes >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
    whole = rows[:count] == rows[length - 1 :]
    return (hashes ^ hashes >> np.uint64(32))[whole], rows[:count][whole]


def _count_grams(is_letter: np.ndarray):
    """Task function: each n-gram's share of a language's texts, and in how many of them it occurs.

    The n-grams of a text share 2^32 evenly, so one very long text counts no
    more than any other.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for language, texts in batch.groupby("lang")["text"]:
                for codes, rows in letter_blocks(texts, is_letter):
                    for length in _LENGTHS:
                        hashes, row = gram_hashes(codes, rows, length)
                        shares = (1 << 32) // np.maximum(np.bincount(row, minlength=len(texts)), 1)
                        order = np.lexsort((row, hashes))
                        hashes, row = hashes[order], row[order]
                        first = np.flatnonzero(np.diff(hashes, prepend=~hashes[:1]))
                        new_text = np.ones(len(row), np.int64)
                        new_text[1:] = (row[1:] != row[:-1]) | (hashes[1:] != hashes[:-1])
                        if len(first):
                            yield pd.DataFrame({
                                "gram": hashes[first].view(np.int64), "part": np.add.reduceat(shares[row], first),
                                "texts": np.add.reduceat(new_text, first), "lang": language, "length": length,
                            })

    return run


class LanguageFilter:
    """Common n-grams of several languages: two slots for each, with one bit per language.

    ``grams`` holds hashes and ``numbers`` the language of each, as its place in
    ``languages``. More than 64 languages take further words per slot.
    ``is_letter`` is the :func:`letter_table`.
    """

    def __init__(self, languages: list[str], grams: np.ndarray, numbers: np.ndarray, is_letter: np.ndarray):
        self.languages, self.is_letter = languages, is_letter
        most = int(np.bincount(numbers, minlength=1).max())
        self.bits = max(10, (8 * most).bit_length())
        self.table = np.zeros((1 << self.bits, 1 + len(languages) // 64), np.uint64)
        for slots in self._slots(grams.view(np.uint64)):
            np.bitwise_or.at(self.table, (slots, numbers // 64), np.uint64(1) << (numbers % 64).astype(np.uint64))
        full = np.array([self._bit(self.table, i).mean() for i in range(len(languages))])
        self.chance = full ** len(_SLOT_FACTORS)

    def _slots(self, hashes: np.ndarray) -> list[np.ndarray]:
        return [(hashes * np.uint64(f) >> np.uint64(64 - self.bits)).astype(np.int64) for f in _SLOT_FACTORS]

    @staticmethod
    def _bit(masks: np.ndarray, language: int) -> np.ndarray:
        return masks[:, language // 64] >> np.uint64(language % 64) & np.uint64(1)

    def lookup(self, hashes: np.ndarray) -> np.ndarray:
        """The languages of each n-gram as bits: none is missing, a few may be false."""
        first, second = self._slots(hashes)
        return self.table[first] & self.table[second]

    def shares(self, texts: pd.Series) -> tuple[np.ndarray, np.ndarray]:
        """Per text, the share of n-grams that each language has, without the expected false ones; and their number."""
        found, total = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts))
        for codes, rows in letter_blocks(texts, self.is_letter):
            for length in _LENGTHS:
                hashes, row = gram_hashes(codes, rows, length)
                masks = self.lookup(hashes)
                total += np.bincount(row, minlength=len(texts))
                for i in range(len(self.languages)):
                    found[:, i] += np.bincount(row, weights=self._bit(masks, i), minlength=len(texts))
        raw = found / np.maximum(total, 1)[:, None]
        return np.clip((raw - self.chance) / (1 - self.chance), 0, 1), total


def learn_languages(
    labelled: DataFrame, per_language: int = 2000, least_rate: float = 2e-5, least_texts: int = 3, lead: float = 3.0
) -> LanguageFilter | None:
    """Learn the common n-grams of every ``lang`` in ``labelled`` (``text``, ``lang``); None without any.

    About ``per_language`` texts of each language, chosen by their hash, are read
    in full, repeated ones once. An n-gram belongs to a language if it makes up
    ``least_rate`` of those of its length in an average text and occurs in
    ``least_texts`` texts (all, if there are fewer), unless another language uses
    it ``lead`` times as often.
    The rate bounds the n-grams of a language and with them the filter.
    """
    labelled = labelled.where("text is not null and lang is not null").select("text", "lang")
    known = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not known:
        return None
    # The most frequent first: it is taken where no language has any n-gram of a text.
    languages = sorted(known, key=lambda lang: (-known[lang], lang))
    rows = [(i, lang, per_language / known[lang], min(least_texts, known[lang])) for i, lang in enumerate(languages)]
    # One row per language.
    numbers = F.broadcast(labelled.sparkSession.createDataFrame(rows, "number int, lang string, chosen double, least int"))
    steps, is_letter = 1 << 30, letter_table()
    chosen = labelled.join(numbers, "lang").where(F.pmod(F.xxhash64("text"), F.lit(steps)) < F.col("chosen") * steps)
    counts = chosen.select("lang", "text").distinct().mapInPandas(
        _count_grams(is_letter), "gram long, part long, texts long, lang string, length int"
    )
    counts = counts.groupBy("lang", "length", "gram").agg(F.sum("part").alias("part"), F.sum("texts").alias("texts"))
    counts = store(counts, "language-grams")
    totals = counts.groupBy("lang", "length").agg(F.sum("part").alias("whole"))
    rates = counts.join(F.broadcast(totals), ["lang", "length"]).withColumn("rate", F.col("part") / F.col("whole"))
    highest = rates.groupBy("gram").agg(F.max("rate").alias("highest"))
    common = rates.where(F.col("rate") >= least_rate).join(highest, "gram").where(F.col("rate") * lead > F.col("highest"))
    common = common.join(numbers, "lang").where("texts >= least").select("gram", "number").toPandas()
    return LanguageFilter(languages, common["gram"].to_numpy(np.int64), common["number"].to_numpy(np.int64), is_letter)


def identify_languages(docs: DataFrame, held_out: Column, **learning) -> DataFrame:
    """The language of every text in ``docs`` (``doc_id``, ``text``, ``lang``).

    Learns from the rows with a ``lang`` for which ``held_out`` is false, by
    :func:`learn_languages`, which takes further arguments. Returns ``doc_id``,
    ``held_out``, ``lang_pred`` and ``score``, the share of the text's n-grams that
    belong to the language, from 0 to 1. Texts that are null or have no letter
    are ``und`` with a score of 0, and so are all where no language is known.
    """
    rows = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "text", "lang")
    model = learn_languages(rows.where("not held_out"), **learning)
    if model is None:
        return rows.select("doc_id", "held_out", F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))

    def predict(texts: pd.Series) -> pd.DataFrame:
        shares, total = model.shares(texts)
        names = np.array(model.languages, object)[shares.argmax(axis=1)]
        return pd.DataFrame({"lang_pred": np.where(total > 0, names, "und"), "score": shares.max(axis=1)})

    predicted = F.pandas_udf(predict, "lang_pred string, score double")
    return rows.select("doc_id", "held_out", predicted("text").alias("found")).select("doc_id", "held_out", "found.*")
