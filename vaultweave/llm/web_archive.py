"""Web archives in WARC form and their merged index of captures.

Pages are written as WARC 1.1 records, compressed file by file.  A payload that occurs
several times is stored once; the other captures are revisit records that refer to it.
Reading an archive gives a run of index entries sorted by URL key and capture time.  The
runs are stored, cut into ranges of keys, and the parts of all runs that fall into a range
are merged by a loser tree, so the index comes out in global order.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultweave.llm.tables import read_table, stored
from vaultweave.sources.workspace import work_location

# Records in an archive file; a task holds one file in memory when it reads.
RECORDS_PER_ARCHIVE = 2000
_END = "\r\n\r\n"
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_ENTRY = ("url_key string, captured_at string, page_id long, payload_bytes long, payload_digest string, "
          "record_type string, refers_to long, archive string, position long")


def payload_digest(payload: Column) -> Column:
    """SHA-1 of a payload in upper-case base32."""
    hexadecimal = F.sha1(payload)
    # Five hexadecimal digits are four of base32.
    parts = [F.lpad(F.conv(F.substring(hexadecimal, 1 + 5 * k, 5), 16, 32), 4, "0") for k in range(8)]
    return F.translate(F.concat(*parts), _DIGITS, _BASE32)


def write_archives(pages: DataFrame, path: str, captured_at: Column | None = None) -> None:
    """Write every page (``page_id``, ``url``, ``html``) as a WARC record under ``path``.

    Of pages with equal payloads the one with the smallest ``page_id`` is a response and
    the others revisit it; rows that repeat that id are responses too.  A null ``html`` is
    an empty payload, a null ``url`` an empty address.  ``captured_at`` is a timestamp,
    by default the time of writing.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "utf-8")
    when = F.date_format(F.to_utc_timestamp(captured_at if captured_at is not None else F.current_timestamp(),
                                            F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    rows = pages.select(
        F.col("page_id").cast("long"), F.coalesce("html", F.lit("")).alias("html"), when.alias("captured_at"),
        F.regexp_replace(F.regexp_replace(F.coalesce("url", F.lit("")), "\r", "%0D"), "\n", "%0A").alias("url"),
        payload_digest(payload).alias("digest"), F.octet_length(payload).alias("size"))
    shared = stored(rows.groupBy("digest").agg(F.min("page_id").alias("first_page"), F.count(F.lit(1)).alias("pages"))
                    .where("pages > 1").select("digest", "first_page"), "shared_payloads")
    revisit = F.coalesce(~F.col("page_id").eqNullSafe(F.col("first_page")) & F.col("first_page").isNotNull(), F.lit(False))
    head = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("size"), F.lit(_END))
    block = F.when(F.col("revisit"), head).otherwise(F.concat(head, F.col("html")))

    def name(page: str) -> Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(page).cast("string"), F.lit("")), F.lit(">"))

    lines = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(F.col("revisit"), "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: "), name("page_id"), F.lit("\r\nWARC-Date: "), F.col("captured_at"),
        F.lit("\r\nWARC-Target-URI: "), F.col("url"), F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("digest"),
        F.when(F.col("revisit"), F.concat(
            F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
                  "\r\nWARC-Refers-To: "), name("first_page"))).otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length("block"), F.lit(_END), F.col("block"))
    (rows.join(shared, "digest", "left").withColumn("revisit", revisit).withColumn("block", block)
     .select(lines.alias("record")).write.option("lineSep", _END).option("compression", "gzip")
     .option("maxRecordsPerFile", RECORDS_PER_ARCHIVE).text(path))


def url_key(url: str) -> str:
    """A sort key that puts a site's pages together: the host from its end, then the rest."""
    try:
        parts = urlsplit(url)
    except ValueError:
        return url
    host = ",".join(reversed(parts.netloc.lower().removeprefix("www.").split(".")))
    return f"{host}){parts.path}" + (f"?{parts.query}" if parts.query else "")


def parse_archive(archive: str, content: bytes) -> list[tuple]:
    """The index entries of an archive's records, in order of URL key, time and page.

    Payload size and digest are taken from the payload itself, for revisits from the headers.
    """
    data = memoryview(zlib.decompress(content, 47))
    entries, at = [], 0
    while at < len(data):
        end = at + re.search(rb"\r\n\r\n", data[at:]).start()
        lines = bytes(data[at:end]).decode("utf-8").split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines[1:])
        first = end + 4
        last = first + int(fields["Content-Length"])
        body = first + re.search(rb"\r\n\r\n", data[first:last]).end()
        payload, kind = data[body:last], fields["WARC-Type"]
        size, digest, refers_to = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(), None
        if kind == "revisit":
            size = int(re.search(rb"Content-Length: (\d+)", data[first:body])[1])
            digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
            refers_to = int(fields["WARC-Refers-To"][10:-1])
        page = fields["WARC-Record-ID"][10:-1]
        entries.append((url_key(fields["WARC-Target-URI"]), fields["WARC-Date"], int(page) if page else None,
                        size, digest, kind, refers_to, archive, at))
        at = last + 4
    return sorted(entries, key=_order)


def _order(entry: tuple) -> tuple:
    """Where an entry stands in the index; no two entries are equal."""
    return entry[0], entry[1], entry[2] is not None, entry[2] or 0, entry[7], entry[8]


class LoserTree:
    """Merges sorted runs; each inner node keeps the run that lost there."""

    def __init__(self, runs: list[Iterator[tuple]]) -> None:
        self.runs = runs
        self.heads = [next(run, None) for run in runs]
        self.losers = [-1] * len(runs)  # losers[0] is the overall winner
        for run in range(len(runs)):
            self._play(run)

    def _before(self, left: int, right: int) -> bool:
        if self.heads[left] is None or self.heads[right] is None:
            return self.heads[right] is None
        return _order(self.heads[left]) < _order(self.heads[right])

    def _play(self, run: int) -> None:
        node = (run + len(self.runs)) // 2
        while node:
            if self.losers[node] < 0:  # still being built: wait here for an opponent
                self.losers[node] = run
                return
            if self._before(self.losers[node], run):
                self.losers[node], run = run, self.losers[node]
            node //= 2
        self.losers[0] = run

    def __iter__(self) -> Iterator[tuple]:
        while self.runs and (head := self.heads[self.losers[0]]) is not None:
            yield head
            run = self.losers[0]
            self.heads[run] = next(self.runs[run], None)
            self._play(run)


def _batch(entries: list[tuple]) -> pa.RecordBatch:
    names = [column.split()[0] for column in _ENTRY.split(", ")]
    kinds = [pa.int64() if column.endswith("long") else pa.string() for column in _ENTRY.split(", ")]
    columns = list(zip(*entries, strict=True)) or [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)


def _read_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for archive, content in zip(batch.column("path"), batch.column("content"), strict=True):
            yield _batch(parse_archive(archive.as_py(), content.as_py()))


def _merge_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the runs of one range of keys, which arrive one after the other."""
    runs: dict[str, list[pa.RecordBatch]] = {}
    for batch in batches:
        names = batch.column("archive").to_pylist()
        cuts = [0, *[k for k in range(1, len(names)) if names[k] != names[k - 1]], len(names)]
        for first, last in zip(cuts[:-1], cuts[1:], strict=True):
            if last > first:
                runs.setdefault(names[first], []).append(batch.slice(first, last - first))

    def entries(parts: list[pa.RecordBatch]) -> Iterator[tuple]:
        for part in parts:
            yield from zip(*[column.to_pylist() for column in part.columns], strict=True)

    merged: list[tuple] = []
    for entry in LoserTree([entries(parts) for parts in runs.values()]):
        merged.append(entry)
        if len(merged) == 10_000:
            yield _batch(merged)
            merged = []
    yield _batch(merged)


def capture_index(spark: SparkSession, path: str) -> DataFrame:
    """The index of all archives under ``path``, in order of URL key, capture time and page.

    Its partitions are ascending ranges, so written files keep the global order.  An URL
    captured very often is split between ranges by time and page.
    """
    archives = (spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
                .select("path", "content"))
    runs = stored(archives.mapInArrow(_read_runs, _ENTRY), "capture_runs")
    order = ["url_key", "captured_at", "page_id", "archive", "position"]
    return (runs.repartitionByRange(*order).sortWithinPartitions("archive", *order)
            .mapInArrow(_merge_runs, _ENTRY))


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive every page and list the captures as read back from the archives."""
    path = work_location(spark, "archives")
    write_archives(read_table(spark, source_dir, "pages"), path)
    return capture_index(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type",
                                             "refers_to", "url_key", "captured_at")
