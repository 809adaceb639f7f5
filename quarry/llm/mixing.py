"""Mixing sources to target weights by Sainte-Laguë apportionment.

Every source has a target number of words. Its documents are dealt into shards,
and the words of the mix into blocks of equal size, which the shards of all
sources compete for: a shard's claim on its k-th block is its share of the
target divided by 2k - 1, and the highest claims win. That gives each shard a
whole number of blocks. It fills them from its documents in a seeded order, all
of them again if one pass is not enough.

Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import store
from quarry.operators.joins import bounded_broadcast

_WORD = r"[^\x20\x09-\x0D]+"
_BEFORE_WORD = r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])"


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = 3, shard_words: int = 1 << 20) -> DataFrame:
    """Target words of every source in ``sizes`` (``source``, ``size``: one row per document).

    Sources in code-point order, null last, take ``weights`` in turn and share
    the words of all of them. A target stops at ``most`` times its source's
    size; what it leaves is shared by weight among the others. With sources
    ordered by how soon they are full, that common level of words per weight is
    the highest that any prefix of full sources leaves to the rest.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    sources = sources.withColumn("weight", weight.cast("double")).withColumn("full", F.col("source_size") * F.lit(float(most)))
    earlier = Window.orderBy(F.col("full") / F.col("weight"), "weight", "source").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("full").over(earlier), F.lit(0.0))
    among = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    level = F.max("level").over(everything)
    return sources.withColumn("level", left / among).select(
        "source", "source_size", F.least("full", F.col("weight") * level).alias("target"),
        F.greatest(F.ceil(F.col("source_size") / shard_words), F.lit(1)).alias("shards"),
    )


def block_quotas(shards: DataFrame, block_words: int) -> DataFrame:
    """How many of the mix's blocks each shard gets, by Sainte-Laguë.

    ``shards`` holds ``source``, ``shard`` and ``share``, the words it should give;
    their sum fixes the number of blocks. A shard's claim on its k-th block is
    ``share / (2k - 1)``, and the highest claims win, ties in order of source and
    shard. All claims of ``d / 2`` and more come to ``round(share / d)`` blocks per
    shard, so a few sums find two values of d close around the right number, and
    only the claims between them are ranked. Adds ``blocks``.
    """
    share = F.col("share")
    total, largest, count = shards.agg(F.sum(share), F.max(share), F.count(F.lit(1))).first()
    wanted = round((total or 0.0) / block_words)
    if not wanted:
        return shards.withColumn("blocks", F.lit(0).cast("long"))

    def won(divisor: float) -> Column:
        return F.floor(share / divisor + 0.5)

    low, high, sure = total / (wanted + count), 2.1 * largest, 0
    for _ in range(4):
        tried = [low * (high / low) ** (i / 33) for i in range(1, 33)]
        sums = shards.agg(*[F.sum(won(d)) for d in tried]).first()
        low = max([low] + [d for d, n in zip(tried, sums) if n >= wanted])
        high, sure = min([(high, sure)] + [(d, n) for d, n in zip(tried, sums) if n <= wanted])
    between = shards.where(won(low) > won(high)).select("source", "shard", share, F.explode(F.sequence(won(high) + 1, won(low))).alias("k"))
    claim = share / (2 * F.col("k") - 1)
    more = between.orderBy(claim.desc(), F.asc_nulls_last("source"), "shard", "k").limit(wanted - sure)
    more = more.groupBy(F.col("source").alias("s"), F.col("shard").alias("n")).agg(F.count(F.lit(1)).alias("more"))
    found = shards.join(more, F.col("source").eqNullSafe(F.col("s")) & (F.col("shard") == F.col("n")), "left")
    return found.withColumn("blocks", won(high) + F.coalesce("more", F.lit(0))).drop("s", "n", "more")


def take_words(docs: DataFrame, targets: DataFrame, block_words: int = 16, most: int = 3, seed: int = 7) -> DataFrame:
    """Add ``source_size``, ``target`` and ``taken`` to ``docs`` (``doc_id``, ``source``, ``size``).

    The documents of a shard in seeded order make up its blocks, and the shard
    gives as many of them as its quota says, in turn. ``taken`` counts the words
    from each document, repeats included; at most one of a shard is taken in part.
    """
    plan = targets.withColumnRenamed("source", "planned")
    rows = docs.join(bounded_broadcast(plan), F.col("source").eqNullSafe(F.col("planned"))).drop("planned")
    rows = rows.withColumn("shard", F.pmod(F.xxhash64("doc_id", "size"), "shards")).drop("shards")
    shards = rows.groupBy("source", "shard").agg(F.sum("size").alias("there"), F.first("target").alias("t"), F.first("source_size").alias("s"))
    share = F.coalesce(F.try_divide(F.col("t") * F.col("there"), F.col("s")), F.lit(0.0))
    quotas = block_quotas(store(shards.select("source", "shard", "there", share.alias("share")), "mix-shards"), block_words)
    words = F.least(F.col("blocks") * block_words, F.col("there") * most)
    quotas = store(quotas.select(F.col("source").alias("of"), F.col("shard").alias("number"), "there", words.alias("words")), "mix-quotas")

    rows = rows.join(bounded_broadcast(quotas), F.col("source").eqNullSafe(F.col("of")) & (F.col("shard") == F.col("number")))
    seeded = Window.partitionBy("source", "shard").orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id", "size")
    before = F.coalesce(F.sum("size").over(seeded.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rows = rows.withColumn("before", before).withColumn("passes", F.floor(F.coalesce(F.try_divide("words", "there"), F.lit(0))))
    rest = F.col("words") - F.col("passes") * F.col("there") - F.col("before")
    taken = F.col("passes") * F.col("size") + F.least(F.greatest(rest, F.lit(0)), F.col("size"))
    return rows.withColumn("taken", taken.cast("long")).drop("shard", "of", "number", "there", "words", "before", "passes")


def mix_plan(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = 3) -> DataFrame:
    """How many words the mix takes from each document.

    Returns ``doc_id``, ``size``, ``source_size``, ``target`` (its source's) and
    ``taken`` per row of ``docs`` (``doc_id``, ``source``, ``text``). Documents
    without words give none. The same input always gives the same mix.
    """
    sized = store(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "document-sizes")
    targets = store(source_targets(sized, weights, most), "source-targets")
    return take_words(sized, targets, most=most).select("doc_id", "size", "source_size", "target", "taken")


def mix(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = 3) -> DataFrame:
    """The mixed documents, with the columns of ``docs``.

    A document that is taken more than once is repeated. One taken in part
    keeps its first words, and ``n_chars``, if there, follows. Documents
    without words are left out.
    """
    size = word_count(F.col("text"))
    targets = store(source_targets(docs.select("source", size.alias("size")), weights, most), "source-targets")
    rows = docs.select("doc_id", "source", size.alias("size"), F.struct(*[F.col(c) for c in docs.columns]).alias("row"))
    taken = take_words(rows, targets, most=most).where("taken > 0")
    words = F.explode(F.transform(
        F.sequence(F.lit(0), F.floor((F.col("taken") - 1) / F.col("size"))), lambda i: F.least("size", F.col("taken") - i * F.col("size"))
    )).alias("words")
    copies = taken.select("row", "size", words)
    parts = F.split(F.col("row.text"), _BEFORE_WORD)
    spaces = F.when(F.col("row.text").rlike(r"^[\x20\x09-\x0D]"), 1).otherwise(0)
    cut = F.array_join(F.slice(parts, 1, (F.col("words") + spaces).cast("int")), "")
    copies = copies.withColumn("cut", F.when(F.col("words") < F.col("size"), cut))
    changed = {"text": F.coalesce("cut", "row.text")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(F.col("cut").isNull(), F.col("row.n_chars")).otherwise(F.length("cut")).cast(docs.schema["n_chars"].dataType)
    return copies.select(*[changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns])
