"""WARC web archives as a Spark data source, and archives without repeated payloads.

`spark.read.format("warc")` gives one row per record. Files are compressed record
by record. Each record says how long it is (the `sl` field of its gzip header),
so a reader inflates the headers first, and passes over records of other types,
and payloads that nobody asked for, without inflating them.
"""

from __future__ import annotations

import posixpath
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    EqualTo,
    Filter,
    In,
    InputPartition,
    WriterCommitMessage,
)

from cinelake.sources.lake import materialize

SCHEMA = (
    "record_id string, record_type string, target_uri string, refers_to string, "
    "payload_digest string, payload_bytes bigint, payload binary"
)
WRITTEN = ["record_id", "record_type", "target_uri", "refers_to", "payload_digest", "payload_bytes", "payload"]
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
LEAST_PAYLOAD = 100
PARTITION_BYTES = 64 << 20

_CHUNK = 1 << 20
_END = b"\r\n\r\n"
# gzip header with an extra field `sl`: the member's whole length and its length inflated.
_HEADER = struct.Struct("<4sIBBH2sHII")
# The column that each WARC header fills, and may filter.
_FILTERED = {
    "record_type": "WARC-Type", "record_id": "WARC-Record-ID", "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
}


def _file_system(path: str):
    from pyarrow import fs

    if "://" not in path and not path.startswith("file:"):
        return fs.LocalFileSystem(), path
    scheme, _, rest = path.partition(":")
    return fs.FileSystem.from_uri({"s3a": "s3", "s3n": "s3"}.get(scheme, scheme) + ":" + (rest if rest.startswith("//") else f"//{rest}"))


def _header_text(value: str) -> str:
    """A value fit for one header line: control characters, space and % signs are escaped."""
    return quote(value, safe="!#$&'()*+,/:;=?@[]-._~<>") if any(c <= " " or c > "~" for c in value) else value


def compress(record: bytes) -> bytes:
    """The record as a gzip member that states its length."""
    deflate = zlib.compressobj(6, zlib.DEFLATED, -zlib.MAX_WBITS)
    body = deflate.compress(record) + deflate.flush()
    size = _HEADER.size + len(body) + 8
    head = _HEADER.pack(b"\x1f\x8b\x08\x04", 0, 0, 255, 12, b"sl", 8, size & 0xFFFFFFFF, len(record) & 0xFFFFFFFF)
    return head + body + struct.pack("<II", zlib.crc32(record), len(record) & 0xFFFFFFFF)


def _stated_length(head: bytes) -> int | None:
    if len(head) < _HEADER.size:
        return None
    magic, _, _, _, _, field, _, size, _ = _HEADER.unpack_from(head)
    return size if magic == b"\x1f\x8b\x08\x04" and field == b"sl" else None


def record_bytes(row, date: str) -> bytes:
    """A response with its payload, or a revisit with the HTTP headers alone."""
    payload = bytes(row.payload or b"")
    is_revisit = row.record_type == "revisit"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {row.payload_bytes}".encode() + _END
    block = http if is_revisit else http + payload
    headers = {
        "WARC-Type": row.record_type, "WARC-Record-ID": row.record_id, "WARC-Date": date,
        "WARC-Target-URI": None if row.target_uri is None else _header_text(row.target_uri),
        "WARC-Payload-Digest": f"sha256:{row.payload_digest}",
        "WARC-Refers-To": row.refers_to, "WARC-Profile": IDENTICAL if is_revisit else None,
        "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block)),
    }
    lines = ["WARC/1.1", *(f"{name}: {value}" for name, value in headers.items() if value is not None)]
    return "\r\n".join(lines).encode() + _END + block + _END


class _Member:
    """One record of an open archive. It reads only as far as asked."""

    def __init__(self, stream, buffer: bytes) -> None:
        self.stream, self.buffer = stream, buffer
        while len(self.buffer) < _HEADER.size and (more := stream.read(_CHUNK)):
            self.buffer += more
        self.length, self.used = _stated_length(self.buffer), 0
        self.inflate, self.data = zlib.decompressobj(16 + zlib.MAX_WBITS), b""

    def _more(self, limit: int = 0) -> bool:
        if self.inflate.eof:
            return False
        if not self.buffer:
            self.buffer = self.stream.read(_CHUNK)
            if not self.buffer:
                raise ValueError("the archive ends within a record")
        before = len(self.buffer)
        self.data += self.inflate.decompress(self.buffer, limit)
        self.buffer = self.inflate.unused_data if self.inflate.eof else self.inflate.unconsumed_tail
        self.used += before - len(self.buffer)
        return True

    def until(self, mark: bytes, start: int = 0) -> int:
        """Where the data has the mark, inflating until it comes; -1 if it doesn't."""
        while (at := self.data.find(mark, start)) < 0 and self._more(4096):
            pass
        return at

    def rest(self) -> bytes:
        parts = [self.data]
        self.data = b""
        while self._more():
            parts.append(self.data)
            self.data = b""
        self.data = b"".join(parts)
        return self.data

    def close(self) -> bytes:
        """Passes over what is left of the record; returns the buffer behind it."""
        if self.length is None:
            while self._more():
                self.data = b""
            return self.buffer
        left = self.length - self.used
        while left > len(self.buffer):
            left -= len(self.buffer)
            self.buffer = self.stream.read(_CHUNK)
            if not self.buffer:
                raise ValueError("the archive ends within a record")
        return self.buffer[left:]


def _parse(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def read_records(stream, wanted: dict[str, set[str]], payloads: bool) -> Iterator[tuple]:
    """Rows of SCHEMA for records whose headers have one of the wanted values."""
    buffer = stream.read(_CHUNK)
    while buffer:
        member = _Member(stream, buffer)
        end = member.until(_END)
        headers = _parse(member.data[:end])
        if all(headers.get(name.lower()) in values for name, values in wanted.items()):
            is_http = headers.get("content-type", "").startswith("application/http")
            http_end = member.until(_END, end + 4) if is_http else end
            http = _parse(member.data[end + 4:http_end]) if is_http else {}
            kind = headers.get("warc-type")
            before = http_end - end if is_http else 0
            size = int(headers.get("content-length", 0)) - before
            payload = None
            if payloads and kind != "revisit":
                payload = member.rest()[http_end + 4:http_end + 4 + size]
            stated = http.get("content-length", "") if kind == "revisit" else ""
            yield (
                headers.get("warc-record-id"), kind, headers.get("warc-target-uri"), headers.get("warc-refers-to"),
                headers.get("warc-payload-digest", "").removeprefix("sha256:") or None,
                int(stated) if stated.isdigit() else size, payload,
            )
        buffer = member.close() or stream.read(_CHUNK)


@dataclass
class Files(InputPartition):
    """Archives that one task reads."""

    paths: list[str]

    def __init__(self, paths: list[str]) -> None:
        super().__init__(paths)
        self.paths = paths


class WarcReader(DataSourceReader):
    def __init__(self, options: dict[str, str]) -> None:
        self.path = options["path"]
        self.payloads = options.get("payloads", "true").lower() == "true"
        types = options.get("types")
        self.wanted = {"WARC-Type": set(types.split(","))} if types else {}

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Takes equality and IN filters on header columns; Spark applies the others."""
        for f in filters:
            name = _FILTERED.get(f.attribute[0]) if isinstance(f, (EqualTo, In)) else None
            if name is None:
                yield f
                continue
            values = {f.value} if isinstance(f, EqualTo) else set(f.value)
            self.wanted[name] = self.wanted.get(name, values) & values

    def partitions(self) -> list[Files]:
        """Files in groups of about PARTITION_BYTES."""
        from pyarrow import fs

        system, path = _file_system(self.path)
        found = sorted(
            (f.path, f.size) for f in system.get_file_info(fs.FileSelector(path, allow_not_found=True))
            if f.path.endswith(".warc.gz")
        )
        groups, size = [[]], 0
        for name, length in found:
            if groups[-1] and size + length > PARTITION_BYTES:
                groups.append([])
                size = 0
            groups[-1].append(name)
            size += length
        return [Files(g) for g in groups]

    def read(self, partition: Files) -> Iterator[tuple]:
        system, _ = _file_system(self.path)
        for name in partition.paths:
            with system.open_input_stream(name, compression=None) as stream:
                yield from read_records(stream, self.wanted, self.payloads)


@dataclass
class Written(WriterCommitMessage):
    """The file that a task wrote, under its provisional name."""

    name: str | None


class WarcWriter(DataSourceWriter):
    """Each task writes one file. It gets its final name once all tasks are done, so readers never see part of a run."""

    def __init__(self, options: dict[str, str]) -> None:
        self.path = options["path"]

    def write(self, iterator) -> Written:
        system, path = _file_system(self.path)
        first = next(iterator, None)
        if first is None:
            return Written(None)
        system.create_dir(path, recursive=True)
        name = f"{uuid.uuid4().hex}.open"
        date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        with system.open_output_stream(posixpath.join(path, name), compression=None) as out:
            out.write(compress(record_bytes(first, date)))
            for row in iterator:
                out.write(compress(record_bytes(row, date)))
        return Written(name)

    def commit(self, messages: list[Written | None]) -> None:
        system, path = _file_system(self.path)
        for m in messages:
            if m and m.name:
                system.move(posixpath.join(path, m.name), posixpath.join(path, m.name.replace(".open", ".warc.gz")))

    def abort(self, messages: list[Written | None]) -> None:
        system, path = _file_system(self.path)
        for m in messages:
            if m and m.name:
                system.delete_file(posixpath.join(path, m.name))


class WarcDataSource(DataSource):
    """Format `warc`. Options for reading: `types` (record types, comma-separated), `payloads` (true or false)."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options)

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options)


def read_warc(spark: SparkSession, path: str, types: tuple[str, ...] = (), payloads: bool = True) -> DataFrame:
    """Records of all archives in a folder, by default of every type and with payloads.

    Turns on filter pushdown to Python data sources for the session, which Spark
    demands of a source that takes filters.
    """
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)
    reader = spark.read.format("warc").option("payloads", str(payloads).lower())
    return (reader.option("types", ",".join(types)) if types else reader).load(path)


def page_records(pages: DataFrame, least_payload: int = LEAST_PAYLOAD, root: str | None = None) -> DataFrame:
    """WARC records of pages: the first page with a payload is its response, the others revisit it.

    Null html is an empty payload. Payloads under `least_payload` bytes are always
    stored. Of rows that repeat with one page_id and payload, each is a response.
    Rows without an id are responses.
    """
    html = F.coalesce("html", F.lit(""))
    rows = pages.select(
        "page_id", F.col("url").alias("target_uri"), html.cast("binary").alias("payload"),
        F.sha2(html, 256).alias("payload_digest"), F.octet_length(html).cast("bigint").alias("payload_bytes"),
    )
    # Only payloads that repeat: a small table, with one row for each group of copies.
    firsts = materialize(
        rows.filter(F.col("payload_bytes") >= least_payload).groupBy("payload_digest")
        .agg(F.min("page_id").alias("first_id"), F.max("page_id").alias("last_id"))
        .filter("first_id < last_id").select("payload_digest", "first_id"), root,
    )
    record_id = lambda page: F.concat(F.lit("<urn:page:"), page.cast("string"), F.lit(">"))
    revisits = F.col("first_id") < F.col("page_id")
    return rows.join(firsts, "payload_digest", "left").select(
        F.coalesce(record_id(F.col("page_id")), F.concat(F.lit("<urn:uuid:"), F.uuid(), F.lit(">"))).alias("record_id"),
        F.when(revisits, "revisit").otherwise("response").alias("record_type"), "target_uri",
        F.when(revisits, record_id(F.col("first_id"))).alias("refers_to"), "payload_digest", "payload_bytes",
        F.when(~F.coalesce(revisits, F.lit(False)), F.col("payload")).alias("payload"),
    )


def write_warc(records: DataFrame, path: str) -> None:
    """Write rows of SCHEMA as archives in a folder that all executors share."""
    records.sparkSession.dataSource.register(WarcDataSource)
    records.select(*WRITTEN).write.format("warc").mode("append").save(path)


def archived_pages(records: DataFrame) -> DataFrame:
    """page_id, payload_bytes, payload_digest, record_type and refers_to of records written from pages.

    Size and digest of a response are taken from the payload that was read back.
    """
    page = lambda name: F.regexp_extract(name, "^<urn:page:(-?[0-9]+)>$", 1).try_cast("bigint")
    return records.select(
        page("record_id").alias("page_id"),
        F.coalesce(F.octet_length("payload").cast("bigint"), "payload_bytes").alias("payload_bytes"),
        F.coalesce(F.sha2("payload", 256), "payload_digest").alias("payload_digest"),
        "record_type", page("refers_to").alias("refers_to"),
    )
