"""Web archives (WARC) and an index of capture histories.

Pages are written as WARC 1.1 files, one record per capture. Each file is a run of
captures sorted by URL key and time. The index reads the files back and merges the
runs with a loser tree, so all captures of a URL stand together in order of time.
"""

from __future__ import annotations

import base64
import datetime
import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator
from itertools import islice
from urllib.parse import urlsplit

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RECORDS_PER_FILE = 10_000
#: How many index entries a task merges.
ENTRIES_PER_RANGE = 50_000
INDEX = ("url_key string, captured_at long, page_id long, payload_bytes long, payload_digest string, "
         "record_type string, refers_to long, file string, record long")
_NAMES = [x.split()[0] for x in INDEX.split(", ")]
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def url_key(url: str | None) -> str:
    """A key that sorts a site's URLs together: the host's labels from right to
    left, then path and query in lower case; scheme, port and fragment don't count."""
    try:
        parts = urlsplit((url or "").strip())
        host = ",".join(reversed((parts.hostname or "").removeprefix("www.").split(".")))
    except ValueError:
        return (url or "").lower()
    query = f"?{parts.query}" if parts.query else ""
    return f"{host}){parts.path or '/'}{query}".lower()


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page_id: int | None, url: str | None, payload: bytes, captured_at: int, refers_to: int | None) -> bytes:
    """A response record, or a revisit record without payload if the page repeats
    the payload of the page `refers_to`."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    when = datetime.datetime.fromtimestamp(captured_at, datetime.UTC)
    head = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {when:%Y-%m-%dT%H:%M:%SZ}",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}", "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        address = re.sub(r"[\x00-\x1f\x7f]", lambda m: f"%{ord(m[0]):02X}", url)
        head.append(f"WARC-Target-URI: {address}")
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {_PROFILE}"]
    return "\r\n".join(head).encode("utf-8", "surrogatepass") + b"\r\n\r\n" + block + b"\r\n\r\n"


def read_records(file: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """The header fields (names in lower case) and the block of each record."""
    while line := file.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no WARC record begins with {line[:40]!r}")
        fields = {}
        while (line := file.readline()).strip():
            name, _, value = line.decode("utf-8", "surrogatepass").partition(":")
            fields[name.strip().lower()] = value.strip()
        yield fields, file.read(int(fields["content-length"]))


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        records = [warc_record(page_id, url, payload, at, refers)[:-1] for page_id, url, payload, at, refers in zip(
            *(x.to_pylist() for x in batch.columns))]
        yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary()).cast(pa.string())], names=["value"])


def write_archives(pages: DataFrame, folder: str) -> None:
    """Writes a record for every row of `pages` (page_id, url, html) to gzipped
    WARC files under `folder`, which must not exist.

    Of rows with equal html the one with the largest page_id is a response, the
    others revisit it; null html is empty. The pages carry no capture time, so the
    page_id counts as seconds since 1970. A null page_id comes before all others.
    """
    html = F.coalesce(F.col("html").cast("binary"), F.lit("").cast("binary"))
    rows = pages.select(F.col("page_id").cast("long"), "url", html.alias("payload"), F.sha1(html).alias("sha1"))
    copied = rows.groupBy("sha1").agg(F.max("page_id").alias("response"), F.count("*").alias("n")).where("n > 1")
    urls = F.regexp_replace(F.coalesce("url", F.lit("")), "^[a-zA-Z]+://(www[.])?", "")
    records = rows.join(copied, "sha1", "left").select(
        "page_id", "url", "payload", F.greatest(F.coalesce("page_id", F.lit(0)), F.lit(0)).alias("at"),
        F.when(~F.col("page_id").eqNullSafe(F.col("response")), F.col("response")).alias("refers_to"))
    records.sortWithinPartitions(urls, "at").mapInArrow(_records, "value string").write.option(
        "compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(folder)


def _entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(*(x.to_pylist() for x in batch.columns)):
            rows = []
            with gzip.open(io.BytesIO(content)) as file:
                for number, (fields, block) in enumerate(read_records(file)):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    size = int(re.search(rb"(?i)\ncontent-length: *(\d+)", http)[1])
                    kind, digest = fields["warc-type"], fields["warc-payload-digest"].removeprefix("sha1:")
                    if kind == "response" and (len(payload) != size or payload_digest(payload) != digest):
                        raise ValueError(f"record {number} of {path} is damaged")
                    when = datetime.datetime.fromisoformat(fields["warc-date"])
                    ids = [re.search(r"(-?\d+)>$", fields.get(x, "")) for x in ("warc-record-id", "warc-refers-to")]
                    rows.append((url_key(fields.get("warc-target-uri")), int(when.timestamp()), ids[0] and int(ids[0][1]),
                                 size, digest, kind, ids[1] and int(ids[1][1]), path, number))
            rows.sort(key=_order)
            yield _batch(rows)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64() if x.endswith("long") else pa.string() for x in INDEX.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows) if rows else [[]] * len(kinds), kinds)],
                                      names=_NAMES)


def _order(entry: tuple) -> tuple:
    return entry[0], entry[1], entry[2] is not None, entry[2] or 0, entry[7], entry[8]


class LoserTree:
    """Merges sorted runs: each inner node remembers the loser of its match, so the
    next entry costs one comparison per level."""

    def __init__(self, runs: list[Iterator[tuple]]):
        self.runs = runs
        self.heads = [self._next(i) for i in range(len(runs))]
        self.losers = [0] * len(runs)
        self.winner = self._play(1) if runs else None

    def _next(self, run: int) -> tuple:
        entry = next(self.runs[run], None)
        return (entry is None, () if entry is None else _order(entry), run, entry)

    def _play(self, node: int) -> int:
        if node >= len(self.runs):
            return node - len(self.runs)
        a, b = self._play(2 * node), self._play(2 * node + 1)
        a, b = (a, b) if self.heads[a][:3] < self.heads[b][:3] else (b, a)
        self.losers[node] = b
        return a

    def __iter__(self) -> Iterator[tuple]:
        while self.winner is not None and not self.heads[self.winner][0]:
            best = self.winner
            yield self.heads[best][3]
            self.heads[best] = self._next(best)
            node = (best + len(self.runs)) // 2
            while node:
                other = self.losers[node]
                if self.heads[other][:3] < self.heads[best][:3]:
                    self.losers[node], best = best, other
                node //= 2
            self.winner = best


def _entries_of(parts: list[pa.RecordBatch]) -> Iterator[tuple]:
    """The entries of a run, a few at a time, so that the rest stays in Arrow's compact form."""
    for part in parts:
        for start in range(0, len(part), 500):
            yield from zip(*(x.to_pylist() for x in part.slice(start, 500).columns))


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merges sorted runs that come one after the other."""
    runs: dict[str, list[pa.RecordBatch]] = {}
    for batch in batches:
        files = pc.run_end_encode(batch.column(_NAMES.index("file")))
        start = 0
        for file, end in zip(files.values.to_pylist(), files.run_ends.to_pylist()):
            runs.setdefault(file, []).append(batch.slice(start, end - start))
            start = end
    merged = iter(LoserTree([_entries_of(parts) for parts in runs.values()]))
    while rows := list(islice(merged, 10_000)):
        yield _batch(rows)


def capture_index(spark: SparkSession, folder: str) -> DataFrame:
    """The captures in all WARC files of `folder`, ordered by URL key and time.

    Payloads are held against their digests; a damaged record fails the job. The
    archives are read once, and the sorted runs are kept in the checkpoint folder.
    Then each task merges what the runs hold in one range of the order. Ranges have
    about as many entries however large the index or a URL's history is.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder).select("path", "content")
    runs = files.mapInArrow(_entries, INDEX).checkpoint()
    order = ["url_key", "captured_at", "page_id", "file", "record"]
    ranges = runs.count() // ENTRIES_PER_RANGE + 1
    return runs.repartitionByRange(ranges, *order).sortWithinPartitions("file", *order).mapInArrow(_merge, INDEX)


def archive_pages(pages: DataFrame) -> DataFrame:
    """Writes the pages to archives in the checkpoint folder and returns the index
    of what the archives hold: one row per page, in order of URL and time."""
    spark = pages.sparkSession
    folder = f"{spark.sparkContext.getCheckpointDir()}/archives-{uuid.uuid4().hex}"
    write_archives(pages, folder)
    return capture_index(spark, folder)
