"""Dropping lines that recur across documents, by a template tree of fixed depth.

Boilerplate rarely repeats to the letter: dates, numbers and names vary. Lines
are therefore sorted into a tree as log parsers do: by their number of words, then
by their leading words. Within such a branch a word is fixed if many different
lines have it in the same place; all others are variable fields, as are all words
with digits. Lines with the same fixed words share a template.

A template counts only if many different lines fill it and most of its words are
fixed. So two sentences that differ in one telling word stay apart, however many
documents hold them, and rows of numbers are never taken for one another. Lines
that fit no template recur only if they are equal.

A recurring line stays in the document with the smallest id and is dropped from
the others, so repeated text survives once.

Only DataFrame functions are used. Equal lines are reduced to one row before
anything else, so the most common line costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.joins import bounded_broadcast
from quarry.session import store

_FIELD = "<*>"


def _with_fields(words: Column) -> Column:
    """``words`` with a field in place of each that has a digit."""
    return F.transform(words, lambda word: F.when(word.rlike("[0-9]"), _FIELD).otherwise(word))


def branch(words: Column) -> Column:
    """The tree branch of a line: its number of words and its leading quarter, two words at least."""
    count = F.size(words)
    return F.xxhash64(count, _with_fields(F.slice(words, 1, F.greatest(F.lit(2), F.floor(count / 4).cast("int")))))


def common_templates(lines: DataFrame, variants: int, fixed_share: float, least_words: int) -> DataFrame:
    """Lines that fill a template which many different lines fill.

    ``lines`` holds each different line once: ``exact`` (its hash), ``branch``,
    ``first_id`` (the first document with it) and ``line``. Returns ``exact`` and
    ``template_id``, the first document with any line of its template.
    """
    there = store(lines.select("exact", "branch", "first_id", F.split(F.trim("line"), r"\s+").alias("words")), "branch-lines")
    words = there.select("exact", "branch", F.posexplode(_with_fields(F.col("words"))).alias("place", "word")).where(F.col("word") != _FIELD)
    usual = words.groupBy("branch", "place", "word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= variants).drop("n")
    shape = words.join(usual, ["branch", "place", "word"]).groupBy("exact").agg(
        F.count(F.lit(1)).alias("fixed"), F.bit_xor(F.xxhash64("place", "word")).alias("shape")
    )
    enough = (F.col("fixed") >= least_words) & (F.col("fixed") >= fixed_share * F.size("words"))
    filled = there.join(shape, "exact").where(enough).select("exact", "branch", "shape", "first_id")
    templates = filled.groupBy("branch", "shape").agg(F.count(F.lit(1)).alias("n"), F.min("first_id").alias("template_id"))
    return filled.join(templates.where(F.col("n") >= variants), ["branch", "shape"]).select("exact", "template_id")


def drop_recurring_lines(docs: DataFrame, least_words: int = 4, variants: int = 10, fixed_share: float = 0.75) -> DataFrame:
    """``docs`` without the lines that recur from a document with a smaller id.

    Uses ``doc_id`` and ``text``. A line recurs if it is equal to one there, or if
    both fill a template that at least ``variants`` different lines fill and that
    fixes ``least_words`` words and the part ``fixed_share`` of all.

    Returns all columns of ``docs`` with the remaining lines in ``text``
    (``n_chars``, if there, follows) and adds ``dropped_lines``, their numbers from
    0. Lines of fewer than ``least_words`` words stay, as do null texts, lines that
    only recur within one document, and all lines of rows without ``doc_id``.
    """
    row_key = F.xxhash64("doc_id", "text")
    lines = docs.where("doc_id is not null").select(
        "doc_id", row_key.alias("row_key"), F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    words = F.split(F.trim("line"), r"\s+")
    lines = lines.select("*", words.alias("words")).where(F.size("words") >= least_words)
    lines = store(lines.select("doc_id", "row_key", "line_no", F.xxhash64(F.trim("line")).alias("exact"), branch(F.col("words")).alias("branch"), "line"), "lines")

    different = lines.groupBy("exact").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"), F.first("branch").alias("branch"))
    different = store(different, "different-lines")
    full = different.groupBy("branch").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= variants).select("branch")
    chosen = different.join(bounded_broadcast(full), "branch", "left_semi").select("exact", F.col("first_id").alias("doc_id"))
    texts = lines.select("exact", "branch", "doc_id", "line").join(chosen, ["exact", "doc_id"])
    texts = texts.groupBy("exact", "branch", F.col("doc_id").alias("first_id")).agg(F.first("line").alias("line"))
    templates = common_templates(texts, variants, fixed_share, least_words)
    recurring = different.join(templates, "exact", "left").select(
        "exact", "last_id", F.coalesce("template_id", "first_id").alias("kept_id")
    ).where("kept_id < last_id")
    dropped = lines.select("doc_id", "row_key", "line_no", "exact").join(recurring, "exact").where("doc_id > kept_id")
    dropped = dropped.groupBy("row_key").agg(F.sort_array(F.collect_set("line_no")).alias("lines"))

    rows = docs.select(F.struct(*[F.col(c) for c in docs.columns]).alias("row"), row_key.alias("key"))
    rows = rows.join(dropped, F.col("key") == F.col("row_key"), "left")
    kept = F.transform(F.array(F.split(F.col("row.text"), "\n")), lambda all_lines: F.array_join(
        F.transform(F.array_except(F.sequence(F.lit(0), F.size(all_lines) - 1), F.col("lines")), lambda i: all_lines[i]), "\n"
    ))[0]
    text = F.when(F.col("lines").isNull(), F.col("row.text")).otherwise(kept)
    rows = rows.select("row", "lines", text.alias("text"))
    changed = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        length = F.when(F.col("lines").isNull(), F.col("row.n_chars")).otherwise(F.length("text"))
        changed["n_chars"] = length.cast(docs.schema["n_chars"].dataType)
    return rows.select(
        *[changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns if c != "dropped_lines"],
        F.coalesce("lines", F.array().cast("array<int>")).alias("dropped_lines"),
    )
