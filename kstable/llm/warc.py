"""WARC archives as a Spark data source.

``spark.read.format("warc")`` plans one task for each archive, parses a record's
headers first and, where a filter on record type or another header rules it out or
no payload is asked for, steps over its payload without decompressing it.
``df.write.format("warc")`` writes compressed archives with one gzip member for each
record.  Files are opened through their file system's address, so that archives can
lie wherever all executors reach them.
"""

from __future__ import annotations

import base64
import hashlib
import posixpath
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition, WriterCommitMessage

from kstable.session import read_table, scratch_dir

HEADER_COLUMNS = "record_id string, record_type string, target_uri string, refers_to string, payload_bytes long, payload_digest string"
#: A task begins a new archive when one has grown to this size.
ARCHIVE_BYTES = 1 << 30
_READ_BYTES = 1 << 20
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def open_store(address: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder's address, and the folder's path in it.

    Spark's names for S3, ``s3a`` and ``s3n``, are taken too; credentials and region come
    from the environment of the executors.
    """
    return fs.FileSystem.from_uri(arrow_address(address))


def arrow_address(address: str) -> str:
    """An address with the scheme that Arrow knows in place of Hadoop's."""
    scheme, separator, rest = address.partition("://")
    return f"s3://{rest}" if separator and scheme.lower() in ("s3a", "s3n") else address


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base 32, as archives label it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(record_id: str, kind: str, uri: str | None, refers_to: str | None, payload: bytes, date: str) -> bytes:
    """A response with its payload, or a revisit with the same HTTP headers alone."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if kind == "response" else b"")
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <{record_id}>", f"WARC-Date: {date}"]
    if uri is not None:
        lines.append(f"WARC-Target-URI: {quote(uri, safe=''.join(map(chr, range(33, 127))))}")
    if kind == "revisit":
        lines += [f"WARC-Refers-To: <{refers_to}>", f"WARC-Profile: {_SAME_PAYLOAD}"]
    lines += [f"WARC-Payload-Digest: sha1:{payload_digest(payload)}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _member(record: bytes) -> bytes:
    """A gzip member whose extra field "sl" tells its length, so that readers can step over it."""
    packer = zlib.compressobj(6, zlib.DEFLATED, -zlib.MAX_WBITS)
    body = packer.compress(record) + packer.flush()
    size = 10 + 2 + 12 + len(body) + 8
    head = b"\x1f\x8b\x08\x04" + bytes(4) + b"\x00\xff" + struct.pack("<H2sHII", 12, b"sl", 8, size & 0xFFFFFFFF, len(record) & 0xFFFFFFFF)
    return head + body + struct.pack("<II", zlib.crc32(record), len(record) & 0xFFFFFFFF)


class _Bytes:
    """Reads a file in large pieces, and steps over what isn't asked for."""

    def __init__(self, file: pa.NativeFile):
        self.file, self.size, self.at, self.data = file, file.size(), 0, b""

    def read(self, start: int, length: int) -> bytes:
        if start < self.at or start + length > self.at + len(self.data):
            self.file.seek(start)
            self.at, self.data = start, self.file.read(max(length, _READ_BYTES))
        return self.data[start - self.at : start - self.at + length]


class _Record:
    """One record of an archive, unpacked only as far as it is asked for."""

    def __init__(self, source: _Bytes, start: int):
        self.source, self.start, self.next, self.data = source, start, start, bytearray()
        head = source.read(start, 24)
        self.unpack = zlib.decompressobj(zlib.MAX_WBITS | 16) if head[:2] == b"\x1f\x8b" else None
        self.size = struct.unpack("<I", head[16:20])[0] if self.unpack and len(head) == 24 and head[3] & 4 and head[12:14] == b"sl" else 0

    def more(self) -> bool:
        piece = b"" if self.unpack and self.unpack.eof else self.source.read(self.next, 4096 if not self.data else _READ_BYTES)
        self.next += len(piece)
        self.data += self.unpack.decompress(piece) if self.unpack else piece
        return bool(piece)

    def find_blank_line(self, start: int) -> int:
        """Place of the next blank line, or the end of the data."""
        while (at := self.data.find(b"\r\n\r\n", start)) < 0 and self.more():
            pass
        return at if at >= 0 else len(self.data)

    def bytes(self, start: int, end: int) -> bytes:
        while len(self.data) < end and self.more():
            pass
        return bytes(self.data[start:end])

    def after(self, length: int) -> int:
        """Place of the next record, ``length`` being this one's unpacked size."""
        if not self.unpack:
            return self.start + length
        if self.size:
            return self.start + self.size
        while self.more():
            self.data.clear()
        return self.next - len(self.unpack.unused_data)


def _headers(text: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in text.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _bare(value: str | None) -> str | None:
    return value.strip("<>") if value else None


def read_archive(file: pa.NativeFile, wanted: list[tuple[str, frozenset]], with_payload: bool) -> Iterator[tuple]:
    """Rows of one archive, compressed or plain, whose header columns have wanted values."""
    source, start = _Bytes(file), 0
    while start < source.size:
        record = _Record(source, start)
        block = record.find_blank_line(0) + 4
        headers = _headers(record.data[:block])
        end = block + int(headers.get("content-length", 0))
        row = {
            "record_id": _bare(headers.get("warc-record-id")),
            "record_type": headers.get("warc-type"),
            "target_uri": headers.get("warc-target-uri"),
            "refers_to": _bare(headers.get("warc-refers-to")),
            "payload_digest": (headers.get("warc-payload-digest") or "").rpartition(":")[2] or None,
        }
        if all(row[column] in values for column, values in wanted):
            payload, size = block, end - block
            if headers.get("content-type", "").startswith("application/http"):
                payload = record.find_blank_line(block) + 4
                size = end - payload
                if row["record_type"] == "revisit":
                    size = int(_headers(record.data[block:payload]).get("content-length", 0))
            out = [*list(row.values())[:4], size, row["payload_digest"]]
            yield tuple(out + [record.bytes(payload, end) if row["record_type"] != "revisit" else None] * with_payload)
        start = record.after(end + 4)


@dataclass
class _Archive(InputPartition):
    path: str


class _WarcReader(DataSourceReader):
    def __init__(self, path: str, with_payload: bool):
        self.path, self.with_payload, self.wanted = path, with_payload, []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        """Takes equality and membership tests of text headers; Spark applies the others."""
        for f in filters:
            values = {f.value} if isinstance(f, EqualTo) else set(f.value) if isinstance(f, In) else None
            if values is None or len(f.attribute) != 1 or f.attribute[0] in ("payload", "payload_bytes"):
                yield f
            else:
                self.wanted.append((f.attribute[0], frozenset(values - {None})))

    def partitions(self) -> list[_Archive]:
        store, root = open_store(self.path)
        found = store.get_file_info(fs.FileSelector(root, allow_not_found=True))
        return [_Archive(f.path) for f in found if f.is_file and f.base_name.endswith((".warc", ".warc.gz"))] or [_Archive("")]

    def read(self, partition: _Archive) -> Iterator[tuple]:
        if partition.path:
            with open_store(self.path)[0].open_input_file(partition.path) as file:
                yield from read_archive(file, self.wanted, self.with_payload)


@dataclass
class _Written(WriterCommitMessage):
    paths: list[str]


class _WarcWriter(DataSourceArrowWriter):
    """Tasks write under names that readers ignore; only a finished job gives the final ones."""

    def __init__(self, path: str, date: str):
        self.path, self.date = path, date

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _Written:
        store, root = open_store(self.path)
        store.create_dir(root)
        paths, out = [], None
        for batch in iterator:
            for record_id, kind, uri, refers_to, payload in zip(*(column.to_pylist() for column in batch.columns)):
                if out is None or out.tell() >= ARCHIVE_BYTES:
                    if out:
                        out.close()
                    paths.append(posixpath.join(root, f"{uuid.uuid4().hex}.warc.gz.unfinished"))
                    out = store.open_output_stream(paths[-1], compression=None)
                out.write(_member(_record(record_id, kind, uri, refers_to, payload or b"", self.date)))
        if out:
            out.close()
        return _Written(paths)

    def commit(self, messages: list[_Written | None]) -> None:
        store, _ = open_store(self.path)
        for path in (p for m in messages if m for p in m.paths):
            store.move(path, path.removesuffix(".unfinished"))

    def abort(self, messages: list[_Written | None]) -> None:
        store, _ = open_store(self.path)
        for path in (p for m in messages if m for p in m.paths):
            store.delete_file(path)


class WarcDataSource(DataSource):
    """Options: ``path``, a folder's address; ``payload``, false to leave payloads unread."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def _with_payload(self) -> bool:
        return self.options.get("payload", "true").lower() != "false"

    def schema(self) -> str:
        return HEADER_COLUMNS + ", payload binary" * self._with_payload()

    def reader(self, schema) -> _WarcReader:
        return _WarcReader(self.options["path"], self._with_payload())

    def writer(self, schema, overwrite: bool) -> _WarcWriter:
        return _WarcWriter(self.options["path"], datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"))


def _address(path: str) -> str:
    return path if ":/" in path else f"file://{path}"


def write_pages(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> None:
    """Write one record for each page; of equal payloads only that of the largest id is stored.

    The others become revisits that refer to it.  A null page has an empty payload,
    and a page without id is always stored.  Repeated rows give repeated records.
    """
    pages.sparkSession.dataSource.register(WarcDataSource)
    html = F.coalesce(F.col(html_col).cast("string"), F.lit(""))
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).cast("string").alias("url"), F.encode(html, "UTF-8").alias("payload"))
    rows = rows.withColumn("digest", F.unhex(F.sha1("payload")))
    stored = rows.groupBy("digest").agg(F.max("id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    # Only ids and digests meet their group; whole pages are dealt out by id.
    again = rows.select("id", "digest").join(stored, "digest").where("id < refers_to").distinct()
    kind = F.when(F.col("refers_to").isNull(), "response").otherwise("revisit")
    name = lambda c: F.concat(F.lit("urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("none")))
    records = rows.join(again, ["id", "digest"], "left").select(
        name("id").alias("record_id"), kind.alias("record_type"), F.col("url").alias("target_uri"), name("refers_to").alias("refers_to"), "payload"
    )
    records.write.format("warc").mode("append").save(_address(path))


def read_records(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """Records of a folder of archives.

    Turns on the session's setting that hands filters to Python data sources.
    """
    spark.dataSource.register(WarcDataSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    return spark.read.format("warc").option("payload", str(payload).lower()).load(_address(path))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages and read the records back, without their payloads."""
    path = scratch_dir(spark, "archives")
    write_pages(read_table(spark, tables_dir, "pages"), path)
    number = lambda c: F.regexp_extract(c, "^urn:page:(-?[0-9]+)$", 1).try_cast("long")
    return read_records(spark, path, payload=False).select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to")
    )
