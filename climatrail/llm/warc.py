"""Web archives: writing captures as WARC records, reading them back, and one ordered index over all files.

Records are written by Spark's text writer, whose line separator is the record
separator of the format, so archives can lie in any store Spark reaches and
appear only once their job has committed.  Payloads that repeat are written
once; later captures of them are short revisit records.

Reading goes by each record's stated length.  Every file gives a run of index
entries sorted by URL key, time and id; runs are dealt out by key range, and each
range is merged with a tree of losers into capture histories in global order.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from base64 import b32encode
from collections.abc import Iterable, Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from climatrail.session import materialize, work_dir

END = "\r\n"
# Records of one file: what a task holds when it reads the file back.
FILE_RECORDS = 1000
# Capture time of pages whose own is not known.
CAPTURED_AT = "2025-01-01T00:00:00Z"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32_sha1(payload: Column) -> Column:
    """SHA-1 of a binary column in base 32: eight characters from each five bytes."""
    digest = F.sha1(payload)
    parts = [F.conv(F.substring(digest, 1 + 10 * i, 10), 16, 10).cast("long") for i in range(4)]
    symbols = [F.substring(F.lit(BASE32), (F.shiftright(p, 35 - 5 * j).bitwiseAND(F.lit(31)) + 1).cast("int"), F.lit(1))
               for p in parts for j in range(8)]
    return F.concat(*symbols)


def _header(*fields: tuple[str, Column | str]) -> Column:
    return F.concat(*[x for name, value in fields for x in
                      (F.lit(f"{name}: "), value if isinstance(value, Column) else F.lit(value), F.lit(END))])


def utc_text(time: Column) -> Column:
    """A time in UTC to the microsecond, whatever the session's time zone; sorts as the time does."""
    micros = F.unix_micros(time.cast("timestamp"))
    part = F.pmod(micros, F.lit(1_000_000))
    seconds = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=(micros - part) / 1_000_000)
    return F.concat(F.translate(seconds.cast("string"), " ", "T"), F.lit("."),
                    F.lpad(part.cast("string"), 6, "0"), F.lit("Z"))


def write_archive(pages: DataFrame, path: str, least_bytes: int = 0, captured_at: str | None = None) -> None:
    """Write a record for each row of ``pages`` (page_id, url, html) into gzip-compressed WARC files.

    ``captured_at`` names the column of capture times; without it, or where it
    is null, CAPTURED_AT stands in.  Of captures with equal payloads of at least
    ``least_bytes`` bytes, the earliest, by smallest id on a tie, is a response
    and the others revisit it.  A null page
    is an empty payload; a null id is written as empty and comes last in such a
    group.  Rows that repeat the response's id as well are responses too.
    """
    time = F.lit(CAPTURED_AT)
    if captured_at is not None:
        time = utc_text(F.coalesce(F.col(f"`{captured_at}`").cast("timestamp"), time.cast("timestamp")))
    rows = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), F.coalesce("html", F.lit("")).alias("html"),
                        time.alias("time"))
    rows = rows.withColumn("digest", base32_sha1(F.col("html").cast("binary"))).withColumn("size", F.octet_length("html"))
    repeated = (rows.filter(F.col("size") >= least_bytes).groupBy("digest")
                .agg(F.min(F.struct(F.col("page_id").isNull(), "time", "page_id"))["page_id"].alias("first"),
                     F.count("*").alias("n")).filter("n > 1").drop("n"))
    revisit = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{END}"), _header(
        ("Content-Type", "text/html; charset=utf-8"), ("Content-Length", F.col("size").cast("string"))), F.lit(END))
    block = F.when(revisit, http).otherwise(F.concat(http, F.col("html")))
    identity = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    record = F.concat(
        F.lit(f"WARC/1.1{END}"),
        _header(("WARC-Type", F.when(revisit, "revisit").otherwise("response")), ("WARC-Record-ID", identity("page_id")),
                ("WARC-Date", F.col("time")), ("WARC-Target-URI", F.regexp_replace("url", "[\\r\\n]", "%0A")),
                ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest"))),
        F.when(revisit, _header(("WARC-Refers-To", identity("first")), (
            "WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))).otherwise(""),
        _header(("Content-Type", "application/http; msgtype=response"),
                ("Content-Length", F.octet_length(block).cast("string"))), F.lit(END), block)
    (rows.join(repeated, "digest", "left").select(record.alias("value"))
     .write.option("lineSep", END * 2).option("compression", "gzip").option("maxRecordsPerFile", FILE_RECORDS).text(path))


def read_fields(stream: io.BufferedIOBase) -> dict[str, str]:
    """Header fields up to the empty line, by lower-case name; nothing at the end of the stream."""
    fields = {}
    while (line := stream.readline()) not in (b"", b"\r\n"):
        name, _, value = line.decode().rstrip("\r\n").partition(":")
        fields[name.lower()] = value.strip()
    return fields


def url_key(url: str) -> str:
    """Host labels from the domain down, then path and query: pages of a site sort together."""
    try:
        parts = urlsplit(url.lower())
        host = parts.hostname or ""
    except ValueError:
        return url.lower()
    host = host.removeprefix("www.")
    return f"{','.join(reversed(host.split('.')))}){parts.path or '/'}{'?' + parts.query if parts.query else ''}"


def read_records(content: bytes) -> Iterator[dict]:
    """Index entries of one compressed archive file, in file order; digests are worked out from the payloads."""
    page = lambda urn: int(urn[10:-1]) if urn[10:-1] else None
    with gzip.open(io.BytesIO(content)) as stream:
        while True:
            at = stream.tell()
            if not stream.readline():
                return
            fields = read_fields(stream)
            block = io.BytesIO(stream.read(int(fields["content-length"])))
            stream.read(4)
            http = read_fields(block)
            payload = block.read()
            response = fields["warc-type"] == "response"
            yield {
                "url_key": url_key(fields["warc-target-uri"]), "captured_at": fields["warc-date"],
                "page_id": page(fields["warc-record-id"]), "offset": at, "record_type": fields["warc-type"],
                "payload_bytes": len(payload) if response else int(http["content-length"]),
                "payload_digest": b32encode(hashlib.sha1(payload).digest()).decode() if response
                else fields["warc-payload-digest"].removeprefix("sha1:"),
                "refers_to": page(fields["warc-refers-to"]) if "warc-refers-to" in fields else None,
            }


ENTRY = ("url_key string, captured_at string, page_id long, file string, offset long, record_type string, "
         "payload_bytes long, payload_digest string, refers_to long")
NAMES = [x.split()[0] for x in ENTRY.split(", ")]


def order(entry: dict) -> tuple:
    return (entry["url_key"].encode(), entry["captured_at"], entry["page_id"] is not None, entry["page_id"] or 0,
            entry["file"], entry["offset"])


class LoserTree:
    """Merges sorted runs: each inner node keeps the loser of its match, so a new entry plays one path only."""

    def __init__(self, runs: Iterable[Iterable[dict]]):
        self.runs = [iter(r) for r in runs]
        self.heads = [self._next(i) for i in range(len(self.runs))]
        self.losers = [-1] * len(self.runs)
        for i in range(len(self.runs)):
            self._play(i)

    def _next(self, i: int):
        entry = next(self.runs[i], None)
        return None if entry is None else (order(entry), i, entry)

    def _beats(self, i: int, j: int) -> bool:
        a, b = self.heads[i], self.heads[j]
        return b is None or a is not None and a[:2] < b[:2]

    def _play(self, i: int) -> None:
        node = (i + len(self.runs)) // 2
        while node:
            if self.losers[node] < 0:
                self.losers[node] = i
                return
            if self._beats(self.losers[node], i):
                i, self.losers[node] = self.losers[node], i
            node //= 2
        self.losers[0] = i

    def __iter__(self) -> Iterator[dict]:
        while self.runs and (head := self.heads[winner := self.losers[0]]) is not None:
            yield head[2]
            self.heads[winner] = self._next(winner)
            self._play(winner)


def ascending_runs(entries: Iterable[dict]) -> list[list[dict]]:
    runs: list[list[dict]] = []
    for e in entries:
        if runs and order(runs[-1][-1]) <= order(e):
            runs[-1].append(e)
        else:
            runs.append([e])
    return runs


def _batch(entries: list[dict]) -> pa.RecordBatch:
    kinds = {"string": pa.string(), "long": pa.int64()}
    return pa.RecordBatch.from_arrays([pa.array([e[n] for e in entries], kinds[x.split()[1]])
                                       for n, x in zip(NAMES, ENTRY.split(", "))], NAMES)


def capture_index(spark: SparkSession, path: str) -> DataFrame:
    """Index of all archive files under ``path``, ordered by URL key, time and id across all partitions."""
    def runs(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                name = batch.column("path")[i].as_py().rpartition("/")[2]
                yield _batch(sorted((e | {"file": name} for e in read_records(batch.column("content")[i].as_py())), key=order))

    def merge(batches):
        found = ascending_runs(e for b in batches for e in b.to_pylist())
        merged = iter(LoserTree(found))
        while part := [e for _, e in zip(range(10_000), merged)]:
            yield _batch(part)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    index = materialize(files.mapInArrow(runs, ENTRY))
    # The id takes part, so captures of one much visited URL are dealt out too.
    return index.repartitionByRange("url_key", "captured_at", "page_id", "offset").mapInArrow(merge, ENTRY)


def archive_captures(pages: DataFrame, least_bytes: int = 0, captured_at: str | None = None) -> DataFrame:
    """Write ``pages`` to archives in the shared working folder and return the index read back from them.

    ``captured_at`` names the column of capture times, if there is one.  An empty table gives no records and an empty index.
    """
    spark = pages.sparkSession
    path = work_dir(spark, "warc")
    write_archive(pages, path, least_bytes, captured_at)
    return capture_index(spark, path)
