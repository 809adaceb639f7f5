"""Repairing the turn order of conversations at least cost, then rendering them.

Training formats expect an optional system turn, then user and assistant in
turn. Raw conversations break this: roles are missing or wrong, speakers send
several messages in a row. An automaton over the last role accepts the legal
orders, and dynamic programming finds the cheapest way to make a conversation
legal by merging a turn into the one before, relabelling it, or inserting an
empty turn before it.

A step from role to role is a small table of costs, and tables combine. So a
very long conversation is cut into pieces: each piece is summed up in one table,
the tables settle in which role every piece begins and ends, and the pieces are
then repaired apart from each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import store
from quarry.operators.joins import bounded_broadcast
from quarry.operators.positional import with_group_row_index

ROLES = ("system", "user", "assistant")
START = 3
# Which role may follow which; the last row is the start of a conversation.
LEGAL = np.array([[0, 1, 0], [0, 0, 1], [0, 1, 0], [1, 1, 0]], bool)
MERGE, INSERT, RELABEL, LABEL = 2, 5, 3, 1

TURN = "conv_id long, position long, turn long, role string, action string, inserted string, rendered string"


def step_costs(role: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Cost of going from each last role to each next role with a turn of ``role``, and how.

    Costs: merge 2, insert an empty turn 5, relabel a known role 3, label an
    unknown one 1. How: -2 a merge, -1 as it is, otherwise the inserted role.
    """
    label = np.array([0 if role == r else RELABEL if role in ROLES else LABEL for r in ROLES])
    cost, how = np.full((4, 3), 10**9), np.full((4, 3), -1)
    cost[LEGAL] = 0
    for last in range(4):
        for next_role in range(3):
            if last == next_role:
                options = [(MERGE, -2)]
            else:
                options = [(INSERT, r) for r in range(3) if LEGAL[last, r] and LEGAL[r, next_role]]
            for price, way in options:
                if price < cost[last, next_role]:
                    cost[last, next_role], how[last, next_role] = price, way
    return cost + label, how


_STEPS = {role: step_costs(role) for role in (*ROLES, None)}


def _step(role: str | None) -> tuple[np.ndarray, np.ndarray]:
    return _STEPS.get(role, _STEPS[None])


def piece_costs(roles: list[str | None]) -> np.ndarray:
    """Least cost of all turns of a piece from each last role (or the start) to each final role."""
    total = np.full((4, 4), 10**9)
    np.fill_diagonal(total, 0)
    for role in roles:
        cost, _ = _step(role)
        reached = np.minimum((total[:, :, None] + cost[None]).min(axis=1), 10**9)
        total = np.column_stack([reached, np.full(4, 10**9)])
    return total


def repair(roles: list[str | None], begin: int = START, end: int | None = None) -> list[tuple[int, int]]:
    """The repaired role of every turn and how it came about (see :func:`step_costs`).

    ``begin`` is the role before the first turn, ``end`` the role to finish in
    (any, if None). Equal costs go to the earlier role in ``ROLES``.
    """
    costs, back = np.full(4, 10**9), []
    costs[begin] = 0
    for role in roles:
        cost, _ = _step(role)
        options = costs[:, None] + cost
        back.append(options.argmin(axis=0))
        costs = np.append(np.minimum(options.min(axis=0), 10**9), 10**9)
    state = int(costs[:3].argmin()) if end is None else end
    path = []
    for role, origin in zip(reversed(roles), reversed(back)):
        last = int(origin[state])
        path.append((state, int(_step(role)[1][last, state])))
        state = last
    return path[::-1]


def _render(role: int, how: int, text: str | None, first: bool) -> str:
    """A turn in the chat format; a merged turn continues the one before, which stays open.

    Every turn closes the one before it, so each can be rendered on its own.
    """
    close = "" if first else "<|im_end|>\n"
    if how == -2:
        return "\n" + (text or "")
    if how >= 0:
        close += f"<|im_start|>{ROLES[how]}\n<|im_end|>\n"
    return f"{close}<|im_start|>{ROLES[role]}\n{text or ''}"


def _pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Whole pieces from sorted batches."""
    rest = None
    for batch in batches:
        batch = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        if batch.empty:
            continue
        start = ((batch["conv_key"] != batch["conv_key"].shift()) | (batch["piece"] != batch["piece"].shift())).to_numpy()
        cuts = np.flatnonzero(start)
        for a, b in zip(cuts, cuts[1:]):
            yield batch.iloc[a:b]
        rest = batch.iloc[cuts[-1] :]
    if rest is not None:
        yield rest


def _repair_pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Task function: repaired and rendered turns of every piece."""
    rows, names = [], [field.split()[0] for field in TURN.split(", ")]
    for piece in _pieces(batches):
        begin, end = piece["begin"].iat[0], piece["end"].iat[0]
        path = repair(piece["role"].tolist(), int(begin), None if end < 0 else int(end))
        last = piece["last"].iat[0]
        values = zip(piece["conv_id"], piece["turn"], piece["role"], piece["text"], path)
        for i, (conv_id, turn, old, text, (role, how)) in enumerate(values):
            position = int(piece["offset"].iat[0]) + i
            action = "merge" if how == -2 else "keep" if ROLES[role] == old else "relabel"
            shown = _render(role, how, text, position == 0) + ("<|im_end|>\n" if last and i == len(piece) - 1 else "")
            rows.append((conv_id, position, turn, ROLES[role], action, ROLES[how] if how >= 0 else None, shown))
        if len(rows) >= 10_000:
            yield pd.DataFrame(rows, columns=names).astype({"conv_id": "Int64", "turn": "Int64"})
            rows = []
    if rows:
        yield pd.DataFrame(rows, columns=names).astype({"conv_id": "Int64", "turn": "Int64"})


def _piece_tables(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Task function: each piece's cost table and number of turns."""
    rows = [
        (p["conv_key"].iat[0], p["piece"].iat[0], len(p), piece_costs(p["role"].tolist()).ravel().tolist()) for p in _pieces(batches)
    ]
    yield pd.DataFrame(rows, columns=["conv_key", "piece", "turns", "costs"])


def _settle(pieces: pd.DataFrame) -> pd.DataFrame:
    """In which role each piece of a conversation begins and ends, at least cost overall."""
    pieces = pieces.sort_values("piece")
    costs, back = np.array([10**9] * START + [0]), []
    for table in pieces["costs"]:
        options = costs[:, None] + np.reshape(table, (4, 4))
        back.append(options.argmin(axis=0))
        costs = np.minimum(options.min(axis=0), 10**9)
    states = [int(costs.argmin())]
    for origin in reversed(back):
        states.append(int(origin[states[-1]]))
    states.reverse()
    turns = pieces["turns"].to_numpy()
    return pieces[["conv_key", "piece"]].assign(
        begin=states[:-1], end=states[1:], offset=np.cumsum(turns) - turns, last=np.arange(len(pieces)) == len(pieces) - 1
    )


def repair_conversations(turns: DataFrame, piece_turns: int = 4096) -> DataFrame:
    """Repair and render all conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returns one row per turn: ``conv_id``, ``position`` (from 0), the input's
    ``turn``, the repaired ``role``, ``action`` (keep, merge or relabel), the role
    of an empty turn ``inserted`` before it, and ``rendered``, its part of the
    chat text. A conversation's parts in order of position are its whole text.

    Turns go by number, null last; equal numbers by role and text. Repeated rows
    count once, null texts are empty, and turns without ``conv_id`` form one
    conversation. Conversations of over ``piece_turns`` turns are cut into pieces.
    """
    key = F.coalesce(F.col("conv_id").cast("long"), F.lit(-(2**63)))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), "role", "text", key.alias("conv_key"))
    order: list[Column] = [F.asc_nulls_last("turn"), F.col("role"), F.xxhash64("text"), F.col("text")]
    long = store(rows.groupBy("conv_key").count().where(F.col("count") > piece_turns).select("conv_key"), "long-conversations")

    short = rows.join(bounded_broadcast(long), "conv_key", "left_anti").repartition("conv_key").dropDuplicates()
    whole = short.withColumns({"piece": F.lit(0), "begin": F.lit(START), "end": F.lit(-1), "offset": F.lit(0), "last": F.lit(True)})
    repaired = whole.sortWithinPartitions("conv_key", *order).mapInPandas(_repair_pieces, TURN)
    if not long.take(1):
        return repaired

    cut = with_group_row_index(rows.join(bounded_broadcast(long), "conv_key", "left_semi").dropDuplicates(), "conv_key", order)
    cut = store(cut.withColumn("piece", F.floor((F.col("position") - 1) / piece_turns)), "conversation-pieces")
    by_piece = cut.repartition("conv_key", "piece").sortWithinPartitions("conv_key", "piece", "position")
    tables = by_piece.mapInPandas(_piece_tables, "conv_key long, piece long, turns long, costs array<long>")
    settled = store(tables.groupBy("conv_key").applyInPandas(
        _settle, "conv_key long, piece long, begin long, end long, offset long, last boolean"
    ), "piece-roles")
    parts = cut.join(bounded_broadcast(settled), ["conv_key", "piece"]).repartition("conv_key", "piece")
    return repaired.union(parts.sortWithinPartitions("conv_key", "piece", "position").mapInPandas(_repair_pieces, TURN))
