"""Packing tokenized documents into fixed windows by best-fit decreasing.

A document is cut into full windows and a remainder. Full windows need no
packing. The remainders are dealt into shards; each shard places them from the
longest to the shortest, each into the open window with the least room that
still holds it. A segment tree over the possible amounts of room finds that
window in logarithmic time.

Pieces are cut and their checksums taken where the ids are made, so only
lengths are shuffled unless the ids are asked for.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The published word pattern of byte-level vocabularies. Its part for runs of
# white space is slow and only matters where two white-space characters meet.
_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"
_WORDS_AND_SPACES = _WORDS.replace(r"|\s+", r"|\s+(?!\S)|\s+")
_SPACES = re.compile(r"\s\s")
# Characters beyond U+024F, separators on which libraries differ, special tokens.
_UNUSUAL = re.compile("[^\x00-\x1b\x20-ɏ]|<\\|")

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary.

    Printable bytes stand for themselves, the others follow from U+0100 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class TextIds:
    """Token ids of whole texts by a byte-level vocabulary in a ``tokenizers`` JSON file.

    Texts of European letters are encoded from the same merge ranks by the
    faster library; its word classes are the same there. Texts with other
    characters or special tokens go to the full tokenizer.
    """

    def __init__(self, definition: str):
        self.full = tokenizers.Tokenizer.from_str(definition)
        letters = _byte_letters()
        ranks = {bytes(map(letters.get, word)): i for word, i in json.loads(definition)["model"]["vocab"].items()}
        self.plain, self.spaced = (
            tiktoken.Encoding(name, pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
            for name, pattern in (("plain", _WORDS), ("spaced", _WORDS_AND_SPACES))
        )

    def __call__(self, text: str) -> list[int]:
        if _UNUSUAL.search(text):
            return self.full.encode(text, add_special_tokens=False).ids
        return (self.spaced if _SPACES.search(text) else self.plain).encode_ordinary(text)


def document_pieces(docs: DataFrame, tokenizer_json: str, window: int = 1024, with_ids: bool = False) -> DataFrame:
    """Cut every document's ids, followed by id 0, into windows and a remainder.

    Returns ``doc_id``, ``start``, ``length``, ``ids_crc32`` (of the piece's ids
    as little-endian unsigned 32-bit integers) and ``doc_tokens``; with
    ``with_ids`` also those bytes as ``ids``. A null text counts as empty.
    """
    schema = PIECES + (", ids binary" if with_ids else "")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = TextIds(tokenizer_json)
        names = [field.split()[0] for field in schema.split(", ")]
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = np.array([*encode(text or ""), 0], "<u4")
                for start in range(0, len(ids), window):
                    piece = ids[start : start + window].tobytes()
                    row = (doc_id, start, len(piece) // 4, zlib.crc32(piece), len(ids))
                    rows.append((*row, piece) if with_ids else row)
            yield pd.DataFrame(rows, columns=names).astype({"doc_id": "Int64"})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(run, schema)


class OpenWindows:
    """Open windows by the room left in them, in a segment tree.

    Leaf ``r`` counts the windows with room ``r``; inner nodes hold sums.
    """

    def __init__(self, window: int):
        self.size = 1 << window.bit_length()
        self.counts = [0] * (2 * self.size)
        self.windows: list[list[int]] = [[] for _ in range(window + 1)]

    def _add(self, room: int, change: int) -> None:
        node = room + self.size
        while node:
            self.counts[node] += change
            node >>= 1

    def put(self, window: int, room: int) -> None:
        self.windows[room].append(window)
        self._add(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return the tightest window (number, room) that holds ``length``."""
        counts, node = self.counts, length + self.size
        while not counts[node]:
            while node & 1:  # a right child: what follows lies beyond its parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.size:
            node *= 2
            if not counts[node]:
                node += 1
        room = node - self.size
        self._add(room, -1)
        return self.windows[room].pop(), room


def best_fit_decreasing(lengths: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Window number and offset for each length; ``lengths`` fall and are at most ``window``."""
    number, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    opened, rooms = 0, OpenWindows(window)
    for i, length in enumerate(lengths.tolist()):
        place = rooms.take(length) if length < window else None
        if place is None:
            place, opened = (opened, window), opened + 1
        number[i], offset[i] = place[0], window - place[1]
        if place[1] > length:
            rooms.put(place[0], place[1] - length)
    return number, offset


def pack(docs: DataFrame, tokenizer_json: str, window: int = 1024, shard_docs: int = 5000, with_ids: bool = False) -> DataFrame:
    """Pack all of ``docs`` (``doc_id``, ``text``) into sequences of at most ``window`` tokens.

    ``tokenizer_json`` is the content of a byte-level vocabulary file. Returns
    the columns of :func:`document_pieces` and each piece's ``sequence_id`` and
    ``offset`` there. Every id lies in exactly one piece; offsets have no gaps.
    Repeated rows are packed as often as they occur. An empty table gives none.

    A shard packs about ``shard_docs`` documents; sequence ids hold its number
    in their upper bits.
    """
    pieces = document_pieces(docs, tokenizer_json, window, with_ids)
    columns = pieces.columns
    shards = max(1, -(-docs.count() // shard_docs))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        shard = TaskContext.get().partitionId()
        rows = pd.concat(list(batches) or [pd.DataFrame(columns=columns)], ignore_index=True)
        if rows.empty:
            return
        rows = rows.sort_values(["length", "doc_id", "start", "ids_crc32"], ascending=[False, True, True, True])
        number, offset = best_fit_decreasing(rows["length"].to_numpy(np.int64), window)
        yield rows.assign(sequence_id=(shard << 40) + number, offset=offset)

    schema = PIECES + (", ids binary" if with_ids else "") + ", sequence_id long, offset long"
    return pieces.repartition(shards, "doc_id", "start", "ids_crc32").mapInPandas(run, schema)


def sequences(packed: DataFrame) -> DataFrame:
    """The token ids of each sequence, from pieces packed with their ids.

    Returns ``sequence_id``, ``ids`` (little-endian unsigned 32-bit integers)
    and ``doc_ids``, the documents in order.
    """
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    joined = F.aggregate("parts", F.lit(b""), lambda done, part: F.concat(done, part["ids"]))
    return packed.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", joined.alias("ids"), F.col("parts.doc_id").alias("doc_ids")
    )
