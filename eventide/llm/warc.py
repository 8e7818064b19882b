"""Web archives: WARC 1.1 files with one gzip member per record, written and read by many tasks.

The writer stores a payload once: pages with the same payload become revisits of the one with the
smallest page_id.  The reader splits files into byte ranges.  A task looks for the magic bytes of a
gzip member in its range, takes a place for a record only if the member decodes to a WARC header,
and reads every record that starts inside its range, also if it ends beyond.  A record that can't be
decoded to its end fails the read, or is reported as a row of its own.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import NativeFile
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.files import new_file, open_file, shared_folder
from eventide.llm.stored import shuffle_width, stored

LEAST_REVISIT_BYTES = 100
SPLIT_BYTES = 32 << 20
OUTPUT_BYTES = 16 << 20
_READ_BYTES = 1 << 20
_MAGIC = b"\x1f\x8b\x08"
_VERSION = b"WARC/"
_DATE = "1970-01-01T00:00:00Z"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CONTROL = re.compile(r"[\x00-\x20\x7f]")

RECORDS = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"
_RECORDS = pa.schema(
    [
        ("page_id", pa.int64()),
        ("url", pa.string()),
        ("record_type", pa.string()),
        ("refers_to", pa.int64()),
        ("payload_digest", pa.string()),
        ("payload_bytes", pa.int64()),
        ("payload", pa.binary()),
    ]
)


def _name(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, original: int | None) -> bytes:
    """One gzip member: a response with its payload, or a revisit of page `original`, without it."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if original is not None else http + payload
    fields = ["WARC/1.1", f"WARC-Type: {'response' if original is None else 'revisit'}", f"WARC-Record-ID: {_name(page_id)}"]
    fields += [f"WARC-Date: {_DATE}", f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: application/http;msgtype=response"]
    if url is not None:
        fields.append("WARC-Target-URI: " + _CONTROL.sub(lambda c: f"%{ord(c[0]):02X}", url))
    if original is not None:
        fields += [f"WARC-Refers-To: {_name(original)}", f"WARC-Profile: {_PROFILE}"]
    head = "\r\n".join([*fields, f"Content-Length: {len(block)}", "", ""]).encode()
    return zlib.compress(head + block + b"\r\n\r\n", 4, wbits=31)


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def _page(name: str | None) -> int | None:
    digits = (name or "").removeprefix("<urn:page:").removesuffix(">")
    return int(digits) if digits.lstrip("-").isdigit() else None


def parse(data: bytes) -> tuple:
    """The columns of RECORDS for one decoded record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = _fields(head)
    http, _, payload = rest[: int(fields["content-length"])].partition(b"\r\n\r\n")
    revisit = fields["warc-type"] == "revisit"
    return (
        _page(fields.get("warc-record-id")),
        fields.get("warc-target-uri"),
        fields["warc-type"],
        _page(fields.get("warc-refers-to")),
        fields.get("warc-payload-digest", "").removeprefix("sha256:") or None,
        int(_fields(http).get("content-length", len(payload))),
        None if revisit else payload,
    )


class _Window:
    """A file read forwards in blocks, of which only what is still needed stays in memory."""

    def __init__(self, source: NativeFile, start: int):
        self.source, self.start, self.data = source, start, b""
        source.seek(start)

    def more(self) -> bool:
        block = self.source.read(_READ_BYTES)
        self.data += block
        return bool(block)

    def drop(self, until: int) -> None:
        self.data, self.start = self.data[until - self.start :], until


class DamagedRecord(ValueError):
    """A record that begins like one but is damaged or cut short; `decoded` is what could be read of it."""

    def __init__(self, at: int, decoded: bytes):
        super().__init__(f"the record at byte {at} is damaged or cut short")
        self.at, self.decoded = at, decoded


def _member(window: _Window, at: int, header_only: bool = False) -> tuple[bytes, int] | None:
    """The decoded record that starts at `at` and where its member ends; None if there is none."""
    decoder, decoded, read, head = zlib.decompressobj(31), [], at - window.start, b""
    while True:
        block = window.data[read:]
        read = len(window.data)
        try:
            if len(head) < len(_VERSION):  # so that damage further on doesn't hide what comes before it
                head += decoder.decompress(block, len(_VERSION) - len(head))
                block = decoder.unconsumed_tail
                if not _VERSION.startswith(head):
                    return None
                decoded = [head]
            if header_only and head == _VERSION:
                return head, at
            if len(head) == len(_VERSION):
                decoded.append(decoder.decompress(block))
        except zlib.error:
            if head != _VERSION:
                return None
            raise DamagedRecord(at, b"".join(decoded)) from None
        if decoder.eof:
            return b"".join(decoded), window.start + len(window.data) - len(decoder.unused_data)
        if not window.more():
            if head != _VERSION:
                return None
            raise DamagedRecord(at, b"".join(decoded))


def records_in(source: NativeFile, start: int, stop: int, report: bool = False) -> Iterator[bytes | DamagedRecord]:
    """Every decoded record that starts at a byte from `start` to before `stop`.

    Records follow each other without gaps, so where one ends the next must begin.  One that is damaged is
    raised, or with `report` returned; reading then goes on at the next that can be found.
    """
    window, at, due = _Window(source, start), start, start == 0
    while at < stop or due:
        if not due:
            found = window.data.find(_MAGIC, at - window.start)
            if found < 0:
                at = max(at, window.start + len(window.data) - len(_MAGIC) + 1)
                window.drop(min(at, window.start + len(window.data)))
                if not window.more():
                    return
                continue
            at = window.start + found
            if at >= stop:
                return
        elif at == window.start + len(window.data) and not window.more():
            return
        try:
            member = _member(window, at, header_only=at >= stop)
            if member is None and due:
                raise DamagedRecord(at, b"")
        except DamagedRecord as damaged:
            if not report:
                raise
            yield damaged
            member = None
        if at >= stop:
            return
        due = member is not None
        if due:
            yield member[0]
            at = member[1]
            window.drop(at)
        else:
            at += 1


def first_pages(pages: DataFrame) -> DataFrame:
    """Payload digests (first_digest) that several pages share, with their smallest page_id (first_page)."""
    body = F.coalesce("html", F.lit(""))
    digests = pages.where(F.octet_length(body) >= LEAST_REVISIT_BYTES).select("page_id", F.sha2(body, 256).alias("first_digest"))
    shared = digests.groupBy("first_digest").agg(F.min("page_id").alias("first_page"), F.count("*").alias("n"))
    return stored(shared.where("n > 1").drop("n"), "first-pages")


def write_warc(pages: DataFrame) -> DataFrame:
    """Archive `pages` (page_id, url, html) and return the files written: path, bytes.

    A null html is an empty payload.  Payloads under LEAST_REVISIT_BYTES are always stored.  Of rows
    that share both payload and page_id, each is a response if that page_id is the smallest.
    """
    folder = shared_folder(pages.sparkSession, "warc")
    body = F.coalesce("html", F.lit(""))
    digested = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), body.alias("html")).withColumn(
        "digest", F.sha2("html", 256)
    )
    joined = digested.join(first_pages(pages), F.col("digest") == F.col("first_digest"), "left").select(
        "page_id", "url", "html", "digest", F.expr("nullif(first_page, page_id)").alias("original")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, out, path, files = TaskContext.get().partitionId(), None, "", []
        for batch in batches:
            for row in zip(*(batch[name].to_pylist() for name in ("page_id", "url", "html", "digest", "original"))):
                if out is None:
                    path, out = new_file(folder, number, ".warc.gz")
                out.write(record(row[0], row[1], row[2].encode(), row[3], row[4]))
                if out.tell() >= OUTPUT_BYTES:
                    files.append({"path": path, "bytes": out.tell()})
                    out = out.close()
        if out is not None:
            files.append({"path": path, "bytes": out.tell()})
            out.close()
        yield pa.RecordBatch.from_pylist(files, schema=pa.schema([("path", pa.string()), ("bytes", pa.int64())]))

    return stored(joined.mapInArrow(write, "path string, bytes long"), "warc-files")


def _described(record: bytes | DamagedRecord) -> tuple:
    if isinstance(record, bytes):
        return parse(record)
    fields = _fields(record.decoded.partition(b"\r\n\r\n")[0])
    return _page(fields.get("warc-record-id")), fields.get("warc-target-uri"), "damaged", None, None, None, None


def read_warc(files: DataFrame, split_bytes: int = SPLIT_BYTES, report_damage: bool = False) -> DataFrame:
    """The records of the archives in `files` (path, bytes), as RECORDS.  A revisit has no payload.

    A damaged record fails the read.  With `report_damage` it is a row with record_type `damaged` instead.
    """
    ranges = files.select("path", "bytes", F.explode(F.expr(f"sequence(0L, bytes, {split_bytes}L)")).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                rows, size = [], 0
                with open_file(part["path"]) as source:
                    for data in records_in(source, part["start"], min(part["start"] + split_bytes, part["bytes"]), report_damage):
                        rows.append(_described(data))
                        size += len(data) if isinstance(data, bytes) else 0
                        if size >= SPLIT_BYTES // 4:
                            yield _batch(rows)
                            rows, size = [], 0
                yield _batch(rows)

    return ranges.repartition(shuffle_width(files), "path", "start").mapInArrow(read, RECORDS)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[] for _ in _RECORDS]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _RECORDS)], schema=_RECORDS)
