"""Positions in a total order, computed without a single-task window.

``with_row_index`` range-partitions the rows on the ordering, numbers rows
inside each partition, and adds the row count of all earlier partitions.
Only one row per partition reaches the offset computation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.joins import bounded_broadcast
from quarry.session import shared_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the record number in the low 33 bits


def _pin(df: DataFrame) -> DataFrame:
    """Materialize partition-dependent tags once, in the shared checkpoint folder.

    Range bounds are sampled when the exchange runs, and partition ids and
    record numbers depend on them; a second evaluation (another branch of
    the plan, or a recomputation after a lost executor) could tag rows
    differently. A reliable checkpoint fixes the tags for every later use.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def with_row_index(
    df: DataFrame, order: list[Column], index_col: str = "row_index", partitions: int | None = None
) -> DataFrame:
    """Add a 0-based position of every row in the order ``order``.

    Rows equal in every ordering column land in the same range partition,
    so ties are numbered consecutively (in no particular order among them).
    The tagged rows are checkpointed once, so the counts and the numbering
    come from the same assignment.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    mid = F.monotonically_increasing_id()
    tagged = _pin(
        ranged.withColumn("__mid", mid).select(
            "*",
            F.shiftright(F.col("__mid"), _LOCAL_BITS).alias("__part"),
            F.col("__mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)).alias("__local"),
        )
    )
    sizes = tagged.groupBy("__part").agg(F.count(F.lit(1)).alias("__rows"))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("__part", F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__offset"))
    # ``offsets`` has one row per range partition.
    indexed = tagged.join(F.broadcast(offsets), "__part")
    return indexed.withColumn(index_col, F.col("__offset") + F.col("__local")).drop(
        "__mid", "__part", "__local", "__offset"
    )


def with_running_total(
    df: DataFrame, order: list[Column], weights: dict[str, str], keep: list[str] | None = None, partitions: int | None = None
) -> DataFrame:
    """Add sums over all rows before each row in the order ``order``.

    ``weights`` names the column to sum up for each new column; of the others, those
    in ``keep`` are returned, by default all. The ordering should be unique (for
    example one row per distinct value with its multiplicity as the weight).
    Rows are range-partitioned, sorted and numbered, so that only numbers and weights
    are needed to sum up within each partition, and each partition adds the
    totals of the earlier ones from a one-row-per-partition table.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    kept = df.columns if keep is None else keep
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    numbered = ranged.select(*dict.fromkeys([*kept, *weights.values()]), F.monotonically_increasing_id().alias("__mid"))
    tagged = _pin(numbered).withColumn("__part", F.shiftright(F.col("__mid"), _LOCAL_BITS))
    inside = Window.partitionBy("__part").orderBy("__mid").rowsBetween(Window.unboundedPreceding, -1)
    local = tagged.select("*", *[F.coalesce(F.sum(w).over(inside), F.lit(0)).alias(f"__local_{c}") for c, w in weights.items()])
    totals = tagged.groupBy("__part").agg(*[F.sum(w).alias(f"__total_{c}") for c, w in weights.items()])
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("__part", *[F.coalesce(F.sum(f"__total_{c}").over(before), F.lit(0)).alias(f"__offset_{c}") for c in weights])
    # ``offsets`` has one row per range partition.
    out = local.join(F.broadcast(offsets), "__part")
    return out.select(*kept, *[(F.col(f"__offset_{c}") + F.col(f"__local_{c}")).cast("long").alias(c) for c in weights])


def with_group_row_index(
    df: DataFrame, group: str, order: list[Column], index_col: str = "position", partitions: int | None = None
) -> DataFrame:
    """Add a 1-based position of every row within its ``group`` in the order ``order``.

    A window partitioned by the group would sort a hot group (say a third of
    all rows) in one task. Instead rows are range-partitioned and sorted on
    (group, order), which splits a hot group over several partitions, and
    tagged with their record number (pinned by a checkpoint). A piece is the
    part of a group inside one partition; a small table of one row per piece
    holds its first record number and the row count of the same group's
    earlier pieces. Positions are then record number - first + offset + 1,
    joined from that table -- broadcast when its size is within the checked
    bound, so the rows themselves are shuffled only once.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    keys = [F.col(group)] + list(order)
    ranged = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    mid = F.monotonically_increasing_id()
    tagged = _pin(
        ranged.withColumn("__mid", mid).select(
            "*",
            F.shiftright(F.col("__mid"), _LOCAL_BITS).alias("__part"),
            F.col("__mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)).alias("__local"),
        )
    )
    pieces = tagged.groupBy(group, "__part").agg(
        F.min("__local").alias("__first"), F.count(F.lit(1)).alias("__rows")
    )
    before = Window.partitionBy(group).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = pieces.select(
        group, "__part", "__first", F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__offset")
    )
    out = tagged.join(bounded_broadcast(offsets), [group, "__part"])
    position = F.col("__offset") + F.col("__local") - F.col("__first") + F.lit(1)
    return out.withColumn(index_col, position.cast("long")).drop("__mid", "__part", "__local", "__first", "__offset")


def zip_by_position(left: DataFrame, right: DataFrame, left_order: list[Column], right_order: list[Column]) -> DataFrame:
    """Pair the i-th row of ``left`` with the i-th row of ``right``.

    Columns come back prefixed ``l_`` and ``r_`` with the shared ``position``.
    Both sides must have the same number of rows.
    """
    nl, nr = left.count(), right.count()
    if nl != nr:
        raise ValueError(f"cannot pair by position: {nl} rows against {nr}")
    li = with_row_index(left, left_order, "position")
    ri = with_row_index(right, right_order, "position")
    li = li.select("position", *[F.col(c).alias(f"l_{c}") for c in left.columns])
    ri = ri.select("position", *[F.col(c).alias(f"r_{c}") for c in right.columns])
    return li.join(ri, "position")


def pad_zip_groups(
    left: DataFrame,
    right: DataFrame,
    group: str,
    left_order: list[Column],
    right_order: list[Column],
    value: str,
) -> DataFrame:
    """Pair rows by position within each group, padding the shorter side.

    Returns ``group``, ``position`` (1-based), ``left_value``, ``right_value``
    and ``has_left`` / ``has_right`` flags, so a real null stays distinguishable
    from padding. Positions come from :func:`with_group_row_index`, so a hot
    group does not land in one task. The orderings may use further columns,
    for example to spread rows that tie.
    """
    lp = with_group_row_index(left, group, left_order).select(
        group, "position", F.col(value).alias("left_value"), F.lit(True).alias("has_left")
    )
    rp = with_group_row_index(right, group, right_order).select(
        group, "position", F.col(value).alias("right_value"), F.lit(True).alias("has_right")
    )
    joined = lp.join(rp, [group, "position"], "full")
    return joined.select(
        group,
        "position",
        "left_value",
        "right_value",
        F.coalesce("has_left", F.lit(False)).alias("has_left"),
        F.coalesce("has_right", F.lit(False)).alias("has_right"),
    )


def even_batches(df: DataFrame, order: list[Column], value: str, k: int) -> DataFrame:
    """Pack rows in order into ``k`` even batches, one sorted array per batch.

    The row at 0-based position i of n goes to batch floor(((i + 1) * k - 1) / n),
    so batch sizes differ by at most one when n >= k.
    """
    n = df.count()
    if n == 0:
        return df.sparkSession.createDataFrame([], f"batch_id int, {value}s array<{df.schema[value].dataType.simpleString()}>, size bigint")
    indexed = with_row_index(df, order, "__pos")
    batch = F.floor(((F.col("__pos") + F.lit(1)) * F.lit(k) - F.lit(1)) / F.lit(n)).cast("int")
    return (
        indexed.groupBy(batch.alias("batch_id"))
        .agg(F.sort_array(F.collect_list(value)).alias(f"{value}s"), F.count(F.lit(1)).alias("size"))
    )
