"""Writing pages as WARC archives and reading them back.

A record is written as rows of (record id, chunk number, chunk), so a payload of
any length passes through in chunks: a long one becomes a segmented WARC record
(a first segment and its continuations).  Reading keeps one running digest per
record and never holds a whole payload.

A payload that several pages share is stored once, with the page of the smallest
id; the others are written as revisit records that name it.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstar.config import new_workspace
from ledgerstar.llm.tables import corpus_table, saved

CHUNK_BYTES = 1 << 20
CRLF = "\r\n"
_ID = "urn:page:"
_HEAD_END = b"\r\n\r\n"

READ_SCHEMA = ("page_id bigint, payload_bytes bigint, payload_digest string, "
               "record_type string, refers_to bigint")


def base32_sha1(payload: Column) -> Column:
    """Upper-case base32 SHA-1 of a binary column, as WARC digests are written."""
    hexed = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(hexed, i, 10), 16, 32), 8, "0") for i in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV",
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _line(name: str, value: Column) -> Column:
    """A header line; a null value leaves the line out."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit(CRLF)), F.lit(""))


def _uri(page_id: Column) -> Column:
    return F.concat(F.lit(f"<{_ID}"), F.coalesce(page_id.cast("string"), F.lit("null")), F.lit(">"))


def write_archives(pages: DataFrame, folder: str, date: str = "2027-01-01T00:00:00Z",
                   min_revisit_bytes: int = 0, chunk_bytes: int = CHUNK_BYTES) -> None:
    """Write gzip-compressed WARC 1.1 files with a record for each row of ``pages``.

    ``pages`` has page_id, url, html; the payload is the html in UTF-8.  Of equal
    payloads of at least ``min_revisit_bytes``, the smallest page_id is a
    response and the others revisit it.

    A null html is an empty payload; a null url leaves the target out, and
    control characters in a url are percent-encoded.  A null page_id sorts after
    all others.  Repeated rows are written as often as they occur, all as
    responses if theirs is the smallest id.  Other columns are ignored.
    """
    body = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    light = saved(pages.select("page_id", F.octet_length(body).alias("_bytes"),
                               base32_sha1(body).alias("_digest"))
                  .filter(F.col("_bytes") >= min_revisit_bytes), "warc-digests")
    firsts = light.groupBy("_digest").agg(F.min("page_id").alias("_first"),
                                          F.count(F.lit(1)).alias("_n")).filter("_n > 1")
    repeats = saved(light.join(firsts, "_digest")
                    .filter(~F.col("page_id").eqNullSafe(F.col("_first")))
                    .select(F.col("page_id").alias("_page"), F.col("_digest").alias("_same"),
                            "_first").distinct(), "warc-revisits")
    records = pages.select("page_id", "url", body.alias("_body")) \
        .withColumn("_digest", base32_sha1(F.col("_body"))) \
        .join(repeats, F.col("page_id").eqNullSafe(F.col("_page"))
              & (F.col("_digest") == F.col("_same")), "left") \
        .withColumn("_revisit", F.col("_first").isNotNull()) \
        .withColumn("_size", F.octet_length("_body"))
    chunks = F.when(F.col("_revisit"), 1).otherwise(
        F.greatest(F.lit(1), F.ceil(F.col("_size") / chunk_bytes))).cast("int")
    rows = records.withColumn("_chunks", chunks) \
        .withColumn("_no", F.explode(F.sequence(F.lit(1), F.col("_chunks"))))
    data = F.when(F.col("_revisit"), F.lit(b"")).otherwise(
        F.substring("_body", (F.col("_no") - 1) * chunk_bytes + 1, F.lit(chunk_bytes)))
    first, split = F.col("_no") == 1, F.col("_chunks") > 1
    kind = F.when(F.col("_revisit"), "revisit").when(first, "response").otherwise("continuation")
    target = F.regexp_replace(F.regexp_replace("url", "\r", "%0D"), "\n", "%0A")
    segment = F.concat_ws("-", _uri(F.col("page_id")), F.col("_no"))
    head = F.concat(
        F.lit(f"WARC/1.1{CRLF}"), _line("WARC-Type", kind),
        _line("WARC-Record-ID", F.when(first, _uri(F.col("page_id"))).otherwise(
            F.concat(F.regexp_replace(segment, ">-", "-"), F.lit(">")))),
        _line("WARC-Date", F.lit(date)),
        _line("WARC-Target-URI", F.when(first, target)),
        _line("WARC-Payload-Digest", F.when(first, F.concat(F.lit("sha1:"), F.col("_digest")))),
        _line("WARC-Refers-To", F.when(F.col("_revisit"), _uri(F.col("_first")))),
        _line("Payload-Length", F.when(F.col("_revisit"), F.col("_size").cast("string"))),
        _line("WARC-Segment-Number", F.when(split, F.col("_no").cast("string"))),
        _line("WARC-Segment-Origin-ID", F.when(~first, _uri(F.col("page_id")))),
        _line("WARC-Segment-Total-Length", F.when(split & (F.col("_no") == F.col("_chunks")),
                                                  F.col("_size").cast("string"))),
        _line("Content-Type", F.lit("text/html; charset=utf-8")),
        _line("Content-Length", F.octet_length(F.col("_data")).cast("string")), F.lit(CRLF))
    rows.withColumn("_data", data) \
        .select(F.concat(head, F.col("_data").cast("string")).alias("value")) \
        .write.option("lineSep", CRLF + CRLF).option("compression", "gzip").text(folder)


class _Unzipped:
    """Reads a gzip-compressed file piece by piece."""

    def __init__(self, content: memoryview, step: int = 1 << 20):
        self._content, self._step, self._at = content, step, 0
        self._inflate, self._ready = zlib.decompressobj(31), bytearray()

    def _more(self) -> bool:
        if self._inflate.eof:
            left = self._inflate.unused_data
            if not left and self._at >= len(self._content):
                return False
            self._inflate = zlib.decompressobj(31)
            self._ready += self._inflate.decompress(left)
            return True
        piece = self._inflate.unconsumed_tail
        if not piece:
            piece = self._content[self._at:self._at + self._step]
            self._at += len(piece)
            if not len(piece):
                return False
        self._ready += self._inflate.decompress(piece, 4 * self._step)
        return True

    def head(self) -> bytes | None:
        """A record's header lines, or None at the end."""
        seen = 0
        while (end := self._ready.find(_HEAD_END, seen)) < 0:
            seen = max(0, len(self._ready) - 3)
            if not self._more():
                if self._ready.strip():
                    raise ValueError("the archive ends inside a record's header")
                return None
        return self.take(end + 4)

    def take(self, size: int) -> bytes:
        while len(self._ready) < size:
            if not self._more():
                raise ValueError("the archive ends inside a record")
        out = bytes(self._ready[:size])
        del self._ready[:size]
        return out

    def pieces(self, size: int) -> Iterator[bytes]:
        while size:
            yield (piece := self.take(min(size, self._step)))
            size -= len(piece)


def _number(uri: str) -> int | None:
    value = uri.strip("<>").removeprefix(_ID)
    return None if value == "null" else int(value)


def _records(content: memoryview) -> Iterator[dict]:
    """The pages of one archive file, each with the digest of all its segments."""
    file, page, digest = _Unzipped(content), None, None

    def finished(page):
        found = base64.b32encode(digest.digest()).decode()
        if found != page.pop("told"):
            raise ValueError(f"the payload of page {page['page_id']} does not match its digest")
        return page | {"payload_digest": found}

    while (head := file.head()) is not None:
        lines = head.decode("utf-8", "replace").strip().split(CRLF)
        fields = dict(x.split(": ", 1) for x in lines[1:])
        kind, size = fields["WARC-Type"], int(fields["Content-Length"])
        if kind != "continuation":
            if page:
                yield finished(page)
            page, told = None, fields["WARC-Payload-Digest"].removeprefix("sha1:")
            new = {"page_id": _number(fields["WARC-Record-ID"]), "record_type": kind}
            if kind == "revisit":
                yield new | {"payload_bytes": int(fields["Payload-Length"]), "payload_digest": told,
                             "refers_to": _number(fields["WARC-Refers-To"])}
            else:
                page = new | {"payload_bytes": 0, "refers_to": None, "told": told}
                digest = hashlib.sha1()
        for piece in file.pieces(size):
            digest.update(piece)
        if page:
            page["payload_bytes"] += size
        if file.take(4) != _HEAD_END:
            raise ValueError("a record's length does not match its header")
    if page:
        yield finished(page)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row per page record of the archives that ``write_archives`` made.

    A damaged archive (a wrong length or digest, or a cut file) raises an error.
    """
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()),
                            ("payload_digest", pa.string()), ("record_type", pa.string()),
                            ("refers_to", pa.int64())])
        for batch in batches:
            for content in batch.column(0):
                rows = []
                for row in _records(memoryview(content.as_buffer())):
                    rows.append(row)
                    if len(rows) == 10_000:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder)
    return files.select("content").mapInArrow(parse, READ_SCHEMA)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archives all pages, then lists what the archives hold."""
    folder = new_workspace(spark, "warc")
    write_archives(corpus_table(spark, tables_dir, "pages"), folder)
    return read_archives(spark, folder)
