"""Web archives: writing pages as WARC records and indexing them in url order.

Pages are written as WARC 1.1 response records by Spark's own text writer: the
record separator is the blank lines that end a WARC record. A page whose
payload an earlier one holds becomes a revisit record that refers to it.

Each task turns the archives it reads into index entries in the order of url key
and capture time: a sorted run. The runs are cut at the borders of key ranges and
move as whole slices, so nothing is sorted again: each range merges its slices with
a tree of losers, which finds the next entry of ``k`` runs with ``log k``
comparisons. The ranges in turn hold the capture history of every url in one
global order.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.joins import bounded_broadcast
from quarry.session import default_parallelism, scratch_path, store

_END = "\r\n\r\n"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ENTRY = (
    "url_key string, captured_at string, page_id long, payload_bytes long, payload_digest string, "
    "record_type string, refers_to long, archive string, record_start long, record_bytes long"
)
_ORDER = ("url_key", "captured_at", "page_id")


def _record(first_id: Column) -> Column:
    """The WARC record of a page, without the blank lines that end it."""
    line = lambda *parts: F.concat(*[F.lit(p) if isinstance(p, str) else p for p in parts], F.lit("\r\n"))
    http = F.concat(
        line("HTTP/1.1 200 OK"), line("Content-Type: text/html; charset=utf-8"),
        line("Content-Length: ", F.col("payload_bytes").cast("string")), F.lit("\r\n"),
    )
    revisit = first_id.isNotNull()
    size = F.length(http) + F.when(revisit, 0).otherwise(F.col("payload_bytes"))
    url = F.regexp_replace(F.regexp_replace(F.coalesce("url", F.lit("")), "\r", "%0D"), "\n", "%0A")
    return F.concat(
        line("WARC/1.1"),
        line("WARC-Type: ", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID: <page:", F.col("page_id").cast("string"), ">"),
        line("WARC-Date: ", F.col("captured_at")),
        line("WARC-Target-URI: ", url),
        line("WARC-Payload-Digest: sha256:", F.col("digest")),
        F.when(revisit, F.concat(line("WARC-Refers-To: <page:", first_id.cast("string"), ">"), line("WARC-Profile: " + _REVISIT))).otherwise(""),
        line("Content-Type: application/http;msgtype=response"),
        line("Content-Length: ", size.cast("string")),
        F.lit("\r\n"), http, F.when(revisit, "").otherwise(F.col("payload")),
    )


def write_archives(pages: DataFrame, path: str, captured_at: Column, least_bytes: int = 100, file_records: int = 4000) -> None:
    """Write each row of ``pages`` (``page_id``, ``url``, ``html``) as a WARC record below ``path``.

    The payload is the html in UTF-8, a null html an empty one. Of pages with
    equal payloads of at least ``least_bytes`` bytes, the one with the smallest
    id is stored and the others refer to it. Files are compressed and hold at
    most ``file_records`` records.
    """
    payload = F.coalesce("html", F.lit(""))
    known = pages.select("page_id", "url", payload.alias("payload"), captured_at.alias("captured_at"))
    known = known.withColumn("payload_bytes", F.octet_length("payload").cast("long")).withColumn("digest", F.sha2(F.col("payload").cast("binary"), 256))
    firsts = known.where(F.col("payload_bytes") >= least_bytes).groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("n"))
    firsts = store(firsts.where("n > 1").select(F.col("digest").alias("first_digest"), "first_id"), "repeated-payloads")
    rows = known.join(bounded_broadcast(firsts), F.col("digest") == F.col("first_digest"), "left")
    refers_to = F.when(F.col("first_id") != F.col("page_id"), F.col("first_id"))
    rows.select(_record(refers_to).alias("value")).write.option("lineSep", _END).option("compression", "gzip").option(
        "maxRecordsPerFile", file_records
    ).text(path)


def url_key(url: str) -> str:
    """Sort key of a url: its host from the top domain down, then the rest."""
    rest = url.partition("://")[2] or url
    end = min((i for i in map(rest.find, "/?#") if i >= 0), default=len(rest))
    return ",".join(reversed(rest[:end].lower().split("."))) + ")" + rest[end:]


def read_records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of every WARC record from the current place of ``stream`` on."""
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {version[:40]!r}")
        fields = {}
        while (line := stream.readline().decode("utf-8").rstrip("\r\n")):
            name, _, value = line.partition(":")
            fields[name.lower()] = value.strip()
        block = stream.read(int(fields["content-length"]))
        if stream.read(4) != b"\r\n\r\n":
            raise ValueError("a WARC record does not end where its length says")
        yield fields, block


def _index_entry(fields: dict[str, str], block: bytes) -> tuple:
    """Index entry of one record; the payload of a response must match its digest."""
    http, _, payload = block.partition(b"\r\n\r\n")
    digest = fields["warc-payload-digest"].removeprefix("sha256:")
    if fields["warc-type"] == "response" and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"payload of {fields['warc-record-id']} does not match its digest")
    size = next(int(x.split(b":")[1]) for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:"))
    page = lambda name: int(fields[name].removeprefix("<page:").removesuffix(">")) if name in fields else None
    return (
        url_key(fields["warc-target-uri"]), fields["warc-date"], page("warc-record-id"), size, digest,
        fields["warc-type"], page("warc-refers-to"),
    )


def _archive_entries(path: str, content: bytes) -> list[tuple]:
    """Sorted index entries of one archive, each with the place of its record in the unpacked file."""
    entries, start = [], 0
    with gzip.open(io.BytesIO(content)) as stream:
        for record in read_records(stream):
            end = stream.tell()
            entries.append((*_index_entry(*record), path.rsplit("/", 1)[-1], start, end - start))
            start = end
    return sorted(entries)


def sorted_runs(archives: DataFrame) -> DataFrame:
    """Index entries of archive files (``path``, ``content``): one sorted run per task."""
    names = [field.split()[0] for field in ENTRY.split(", ")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lists = [_archive_entries(*file) for batch in batches for file in zip(batch["path"], batch["content"])]
        yield pd.DataFrame(list(merge_runs(lists)), columns=names).astype({"refers_to": "Int64"})

    return archives.select("path", "content").mapInPandas(run, ENTRY)


def merge_runs(runs: list[list]) -> Iterator:
    """Merge sorted lists with a tree of losers.

    Every inner node keeps the loser of the match played there. Once the winner
    is taken, only the matches on its way up are played again.
    """
    count = len(runs)
    places = [iter(run) for run in runs]
    heads = [next(place, None) for place in places]

    def beats(a: int, b: int) -> bool:
        return heads[b] is None or (heads[a] is not None and heads[a] <= heads[b])

    losers = [0] * count
    winners = [0] * count + list(range(count))
    for node in range(count - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if beats(a, b) else (b, a)
    best = winners[1] if count else 0
    while count and heads[best] is not None:
        yield heads[best]
        heads[best] = next(places[best], None)
        node = (best + count) // 2
        while node:
            if not beats(best, losers[node]):
                best, losers[node] = losers[node], best
            node //= 2


def _range_borders(runs: DataFrame, ranges: int, per_range: int = 64) -> list[tuple]:
    """Keys that cut the entries into about equal ranges, from ``per_range`` drawn entries for each."""
    drawn = runs.select(*_ORDER).orderBy(F.xxhash64(*_ORDER)).limit(ranges * per_range).collect()
    keys = sorted(map(tuple, drawn))
    return [keys[len(keys) * i // ranges] for i in range(1, ranges)] if keys else []


def _keys(entries: pa.RecordBatch | pa.StructArray) -> list[tuple]:
    return list(zip(*[(entries.field(c) if isinstance(entries, pa.StructArray) else entries.column(c)).to_pylist() for c in _ORDER]))


def merge_index(runs: DataFrame) -> DataFrame:
    """Merge sorted runs into one index in global order.

    Entries go into ranges of url key, capture time and page, so the history of
    a very common url is spread over several ranges. A range receives one slice
    of each run that reaches into it. The partitions of the result follow each
    other in order.
    """
    ranges = default_parallelism(runs.sparkSession)
    borders = _range_borders(runs, ranges)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = _keys(batch)
            at = [bisect_right(borders, key) for key in keys]
            # A smaller key than the one before begins another run.
            starts = [i for i in range(len(keys)) if i == 0 or at[i] != at[i - 1] or keys[i] < keys[i - 1]]
            slices = pa.ListArray.from_arrays(pa.array([*starts, len(keys)], pa.int32()), batch.to_struct_array())
            yield pa.RecordBatch.from_arrays([pa.array([at[i] for i in starts], pa.int32()), slices], ["range", "entries"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = [entries for batch in batches for entries in batch.column("entries")]
        if slices:
            rows = pa.concat_arrays([s.values for s in slices])
            keys = [(*key, i) for i, key in enumerate(_keys(rows))]
            ends = [0]
            for s in slices:
                ends.append(ends[-1] + len(s))
            order = [key[-1] for key in merge_runs([keys[a:b] for a, b in zip(ends, ends[1:])])]
            yield pa.RecordBatch.from_struct_array(rows.take(pa.array(order, pa.int64())))

    entry = runs.schema.simpleString()
    slices = runs.mapInArrow(cut, f"range int, entries array<{entry}>")
    return slices.repartitionById(ranges, F.col("range")).select("entries").mapInArrow(merge, runs.schema)


def archive_pages(pages: DataFrame, captured_at: Column, path: str | None = None) -> DataFrame:
    """Archive ``pages`` and return the merged index of the archives read back.

    ``captured_at`` is the capture time as ISO 8601 text. The archives are kept
    below ``path``, by default in the session's shared folder. Returns one row
    per page: ``page_id``, ``payload_bytes`` and ``payload_digest`` (SHA-256) of
    the whole payload, ``record_type``, ``refers_to``, and where the record lies:
    ``record_start`` and ``record_bytes`` count bytes of the unpacked ``archive``.
    Rows without ``page_id`` are left out, since no record could name them.
    """
    path = path or scratch_path(pages.sparkSession, "archives")
    write_archives(pages.where("page_id is not null"), path, captured_at)
    files = pages.sparkSession.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    index = merge_index(store(sorted_runs(files), "index-runs"))
    return index.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at", "archive", "record_start", "record_bytes")
