"""Stores web pages in WARC archives and reads them back as an ordered history of captures.

A page with the same content as an earlier one becomes a revisit record that names
it and repeats no content. Each record is a gzip member of its own, so the index can
point at it. Spark's text writer stores the archives: it ends every record with a
separator, for which the zero byte stands that ends a gzip member anyway.

Reading gives one run of captures for each archive, sorted by URL key and time.
Ranges of keys are then dealt to tasks, and each merges its pieces of all runs.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.config import as_of_value, new_run_dir, shared_dir, table_path, time_literal

LEAST_BYTES = 100  # shorter pages are stored each time
PAGES_A_FILE = 5000
READ = 1 << 16  # compressed bytes looked at in one go
CAPTURE = ("page_id bigint, url_key string, captured_at string, record_type string, payload_bytes bigint, payload_digest string, "
           "refers_to bigint, archive string, offset bigint, length bigint")
_URL_SAFE = "%/:?#[]@!$&'()*+,;=~"


def _record(page_id: int | None, url: str | None, html: bytes, date: str, n_bytes: int, digest: str, refers_to: int | None) -> bytes:
    """One WARC record; a revisit has the headers of the page but not its content."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {n_bytes}\r\n\r\n".encode()
    block = http + html if refers_to is None else http
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
            f"WARC-Date: {date}", "Content-Type: application/http; msgtype=response", f"WARC-Payload-Digest: sha256:{digest}"]
    if url is not None:
        head.append(f"WARC-Target-URI: {quote(url, safe=_URL_SAFE)}")
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join([*head, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"


def _member(record: bytes) -> bytes:
    """The record as a gzip member without its last byte, which is zero unless the record has 16 MB or more."""
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    member = packer.compress(record) + packer.flush()
    if member[-1]:  # an empty member after it ends in zero
        packer = zlib.compressobj(6, zlib.DEFLATED, 31)
        member += packer.flush()
    return member[:-1]


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns = [batch.column(c) for c in ("page_id", "url", "html", "date", "n_bytes", "digest", "refers_to")]
        for first in range(0, batch.num_rows, 256):
            part = zip(*(c.slice(first, 256).to_pylist() for c in columns))
            yield pa.RecordBatch.from_arrays([pa.array([_member(_record(i, u, (h or "").encode(), *rest)) for i, u, h, *rest in part], pa.binary())], ["record"])


def write_archives(pages: DataFrame, path: str, as_of=None) -> None:
    """Writes a record for every row of ``pages`` (page_id, url, html, and captured_at if there is one) to new archives under ``path``.

    Of pages with equal content of ``LEAST_BYTES`` or more, the one with the smallest
    page_id is stored, and the others refer to it. Pages without page_id are always
    stored, and so are rows that repeat the smallest one. A missing html counts as empty.
    """
    date = F.date_format(F.col("captured_at") if "captured_at" in pages.columns else time_literal(as_of_value(as_of)), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), date.alias("date"))
    rows = rows.withColumns({"digest": F.sha2("html", 256), "n_bytes": F.octet_length("html").cast("bigint")})
    known = rows.where((F.col("n_bytes") >= LEAST_BYTES) & F.col("page_id").isNotNull()).select("page_id", "digest")
    firsts = known.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    again = known.join(firsts, "digest").where("page_id > refers_to").distinct()
    marked = rows.join(again.hint("shuffle_hash"), ["page_id", "digest"], "left").withColumn("html", F.when(F.col("refers_to").isNull(), F.col("html")))
    (marked.mapInArrow(_pack, "record binary").select(F.col("record").cast("string"))
     .write.option("lineSep", "\0").option("compression", "none").option("maxRecordsPerFile", PAGES_A_FILE).text(path))


def url_key(url: str) -> str:
    """The host from the top down and then the path, so that pages of one site sort together: ``org,example)/about``."""
    try:
        parts = urlsplit(url.lower())
        host = (parts.hostname or "").removeprefix("www.")
    except ValueError:
        return url
    return ",".join(reversed(host.split("."))) + ")" + (parts.path or "/") + (f"?{parts.query}" if parts.query else "")


def _members(data: memoryview) -> Iterator[tuple[int, int, bytes]]:
    """(offset, length, content) of each gzip member."""
    start = 0
    while start < len(data):
        unpacker, at, content = zlib.decompressobj(31), start, []
        while not unpacker.eof:
            if at >= len(data):
                raise ValueError(f"archive ends within the record at {start}")
            content.append(unpacker.decompress(data[at:at + READ]))
            at += min(READ, len(data) - at)
        at -= len(unpacker.unused_data)
        yield start, at - start, b"".join(content)
        start = at


def _capture(record: bytes) -> tuple:
    head, block = record.split(b"\r\n\r\n", 1)
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, payload = block[:int(fields["Content-Length"])].split(b"\r\n\r\n", 1)
    number = {name: int(value) if (value := fields.get(name, "")[10:-1]) else None for name in ("WARC-Record-ID", "WARC-Refers-To")}
    digest, n_bytes = fields["WARC-Payload-Digest"].removeprefix("sha256:"), int(http.rsplit(b": ", 1)[1])
    if fields["WARC-Type"] == "response" and (hashlib.sha256(payload).hexdigest(), len(payload)) != (digest, n_bytes):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    return (number["WARC-Record-ID"], url_key(fields.get("WARC-Target-URI", "")), fields["WARC-Date"], fields["WARC-Type"], n_bytes, digest, number["WARC-Refers-To"])


def _order(row: tuple) -> tuple:
    return row[1], row[2], row[0] is not None, row[0] or 0


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sorted captures of each archive."""
    schema = pa.schema([(name, pa.string() if kind == "string" else pa.int64()) for name, kind in (part.split() for part in CAPTURE.split(", "))])
    for batch in batches:
        for path, content in zip(batch.column("path"), batch.column("content")):
            data, name = memoryview(content.as_buffer()), path.as_py().rsplit("/", 1)[-1]
            run = [(*_capture(record), name, offset, length) for offset, length, record in _members(data) if record]
            run.sort(key=_order)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*run), schema.types)], schema=schema) if run else pa.RecordBatch.from_pylist([], schema)


def merged(runs: list[Iterator[tuple]]) -> Iterator[tuple]:
    """The rows of sorted ``runs`` in order.

    Runs play for the smallest row in a tree whose nodes keep the loser. After a row
    is taken, its run plays only against the losers on its way up.
    """
    heads = [next(run, None) for run in runs]
    losers: list[int | None] = [None] * len(runs)

    def rise(run: int, seat: bool) -> int | None:
        node = (run + len(runs)) // 2
        while node:
            other = losers[node]
            if other is None and seat:  # while the tree fills up, the first to come waits
                losers[node] = run
                return None
            if heads[other] is not None and (heads[run] is None or heads[other] < heads[run]):
                losers[node], run = run, other
            node //= 2
        return run

    best = None
    for run in range(len(runs)):
        best = top if (top := rise(run, True)) is not None else best
    while best is not None and heads[best] is not None:
        yield heads[best]
        heads[best] = next(runs[best], None)
        best = rise(best, False)


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of one range of keys, which come as pieces of sorted runs, in order."""
    pieces: list[list[tuple]] = []
    held: list[pa.RecordBatch] = []
    n, last = 0, None
    for batch in batches:
        keys = zip(*(batch.column(c).to_pylist() for c in ("page_id", "url_key", "captured_at")))
        for number, row in enumerate(keys, n):
            key = _order(row)
            if last is None or key < last:
                pieces.append([])
            pieces[-1].append((key, number))
            last = key
        held.append(batch)
        n += batch.num_rows
    if not held:
        return
    rows, order = pa.Table.from_batches(held), [number for _, number in merged([iter(p) for p in pieces])]
    for first in range(0, n, 10_000):
        yield from rows.take(order[first:first + 10_000]).combine_chunks().to_batches()


def read_captures(spark: SparkSession, path: str) -> DataFrame:
    """All captures of the archives under ``path``, in order of URL key, time and page_id; damaged archives are an error."""
    shared_dir(spark)
    runs = spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(_read, CAPTURE).checkpoint()
    return runs.repartitionByRange("url_key", "captured_at", "page_id").mapInArrow(_merge, CAPTURE)


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page of ``pages`` as read back from new archives: its size, digest, and the page it repeats, if any."""
    path = new_run_dir(spark, "archives")
    write_archives(spark.read.parquet(table_path(tables_dir, "pages")).select("page_id", "url", "html"), path)
    return read_captures(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key")
