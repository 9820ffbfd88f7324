"""Reading and writing WARC archives as a Spark data source.

    register_warc(spark)
    spark.read.format("warc").load(path).where("warc_type = 'response'")

Each record is compressed by itself, and its size stands in the gzip header, so the
reader parses the record's headers first, tests the filters Spark pushed down, and
jumps over payloads it does not need.  Archives without such sizes read as well, by
decompressing past the payload.
"""

from __future__ import annotations

import posixpath
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In,
                                    InputPartition, IsNotNull, WriterCommitMessage)
from pyspark.sql.types import StructType

from tillroll.session import scratch_path
from tillroll.sources.tables import read_table

#: Column -> record header.
HEADERS = {"warc_type": "WARC-Type", "record_id": "WARC-Record-ID", "refers_to": "WARC-Refers-To",
           "target_uri": "WARC-Target-URI", "payload_digest": "WARC-Payload-Digest"}
SCHEMA = ", ".join([*(f"{name} string" for name in HEADERS), "payload_length bigint", "payload binary"])
READ_BYTES = 1 << 20
BATCH_BYTES = 8 << 20
DATE = "1970-01-01T00:00:00Z"


def _open(path: str) -> tuple[pafs.FileSystem, str]:
    """The file system and inner path of a URI or local path."""
    return pafs.FileSystem.from_uri(path if ":" in path.split("/")[0] else f"file://{posixpath.abspath(path)}")


def pack_record(headers: dict[str, str], block: bytes) -> bytes:
    """One record as a gzip member whose header names its own size."""
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items() if value is not None)
    plain = f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    deflate = zlib.compressobj(1, zlib.DEFLATED, -15)
    body = deflate.compress(plain) + deflate.flush()
    head = b"\x1f\x8b\x08\x04\0\0\0\0\0\xff" + struct.pack("<H2sHII", 12, b"sl", 8, 32 + len(body), len(plain))
    return head + body + struct.pack("<II", zlib.crc32(plain), len(plain) & 0xFFFFFFFF)


class _Records:
    """The records of one archive, in order."""

    def __init__(self, file: pa.NativeFile):
        self.file, self.ahead = file, b""

    def _member_size(self) -> int | None:
        """The compressed size that a gzip header with an `sl` field names."""
        if len(self.ahead) >= 24 and self.ahead[3] == 4 and self.ahead[12:14] == b"sl":
            return struct.unpack_from("<I", self.ahead, 16)[0]
        return None

    def _fill(self, size: int) -> bool:
        while len(self.ahead) < size:
            more = self.file.read(READ_BYTES)
            if not more:
                return False
            self.ahead += more
        return True

    def __iter__(self) -> Iterator[tuple[dict[str, str], "_Block"]]:
        while self._fill(24) or self.ahead:
            block = _Block(self, self._member_size())
            yield block.headers(), block
            block.skip()

    def jump(self, size: int) -> None:
        """Forget `size` bytes, without reading those not yet read."""
        if size <= len(self.ahead):
            self.ahead = self.ahead[size:]
        else:
            self.file.seek(self.file.tell() + size - len(self.ahead))
            self.ahead = b""


class _Block:
    """One record: headers at once, the block only if asked for."""

    def __init__(self, records: _Records, size: int | None):
        self.records, self.size = records, size
        self.inflate, self.plain, self.used = zlib.decompressobj(31), b"", 0

    def _more(self, most: int = 0) -> bool:
        if self.inflate.eof:
            return False
        source = self.inflate.unconsumed_tail
        if not source:
            if not self.records.ahead and not self.records._fill(1):
                raise EOFError("the archive ends within a record")
            end = len(self.records.ahead) if self.size is None else self.size - self.used
            source = self.records.ahead[:end]
            self.records.ahead = self.records.ahead[len(source):]
            self.used += len(source)
        self.plain += self.inflate.decompress(source, most)
        return True

    def headers(self) -> dict[str, str]:
        while b"\r\n\r\n" not in self.plain:
            if not self._more(4096):
                raise ValueError("a record without headers")
        head, self.plain = self.plain.split(b"\r\n\r\n", 1)
        lines = head.decode("utf-8", "replace").split("\r\n")[1:]
        return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}

    def read(self, length: int) -> bytes:
        parts, size = [self.plain], len(self.plain)
        while size < length:
            self.plain = b""
            if not self._more():
                raise EOFError("a record shorter than its length")
            parts.append(self.plain)
            size += len(self.plain)
        self.plain = b""
        return b"".join(parts)[:length]

    def skip(self) -> None:
        if self.size is not None:
            self.records.jump(self.size - self.used)
            return
        while self._more(READ_BYTES):
            self.plain = b""
        self.records.ahead = self.inflate.unused_data + self.records.ahead


@dataclass
class ArchivePart(InputPartition):
    """Archives that one task reads."""

    paths: list[str]


class WarcReader(DataSourceReader):
    """Plans files into tasks of about `task_bytes`, and filters records by their headers."""

    def __init__(self, options: dict[str, str]):
        self.path = options["path"]
        self.task_bytes = int(options.get("task_bytes", 64 << 20))
        self.with_payload = options.get("payload", "true").lower() != "false"
        self.wanted: list[tuple[str, frozenset | None]] = []  # column, allowed values or any

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for test in filters:
            column = test.attribute[0] if len(getattr(test, "attribute", ())) == 1 else None
            if column in HEADERS and isinstance(test, EqualTo):
                self.wanted.append((column, frozenset([test.value])))
            elif column in HEADERS and isinstance(test, In):
                self.wanted.append((column, frozenset(test.value)))
            elif column in HEADERS and isinstance(test, IsNotNull):
                self.wanted.append((column, None))
            else:
                yield test

    def partitions(self) -> list[ArchivePart]:
        files, root = _open(self.path)
        found = files.get_file_info(pafs.FileSelector(root, recursive=True) if
                                    files.get_file_info(root).type == pafs.FileType.Directory else [root])
        parts, size = [ArchivePart([])], 0
        for info in sorted(found, key=lambda x: x.path):
            inner = posixpath.relpath(info.path, root)
            if info.type != pafs.FileType.File or any(p[0] in "_." and p != "." for p in inner.split("/")):
                continue
            if parts[-1].paths and size + info.size > self.task_bytes:
                parts.append(ArchivePart([]))
                size = 0
            parts[-1].paths.append(info.path)
            size += info.size
        return parts

    def _row(self, headers: dict[str, str], block: _Block) -> tuple | None:
        values = {column: headers.get(name.lower()) for column, name in HEADERS.items()}
        if any(values[c] is None or allowed is not None and values[c] not in allowed for c, allowed in self.wanted):
            return None
        length, payload = None, None
        if headers.get("content-type", "").startswith("application/http"):
            while b"\r\n\r\n" not in block.plain and block._more(4096):
                pass
            http, _, _ = block.plain.partition(b"\r\n\r\n")
            fields = dict(line.lower().split(b": ", 1) for line in http.split(b"\r\n")[1:] if b": " in line)
            length = int(fields.get(b"content-length", -1))
            stored = int(headers["content-length"]) - len(http) - 4
            length = stored if length < 0 else length
            if self.with_payload and values["warc_type"] != "revisit":
                payload = block.read(int(headers["content-length"]))[len(http) + 4:]
        else:
            length = int(headers["content-length"])
            payload = block.read(length) if self.with_payload else None
        return (*values.values(), length, payload)

    def read(self, partition: ArchivePart) -> Iterator[pa.RecordBatch]:
        files, _ = _open(self.path)
        schema = pa.schema([*((name, pa.string()) for name in HEADERS), ("payload_length", pa.int64()),
                            ("payload", pa.binary())])
        rows, size = [], 0
        for path in partition.paths:
            with files.open_input_file(path) as file:
                for headers, block in _Records(file):
                    row = self._row(headers, block)
                    if row is not None:
                        rows.append(row)
                        size += 200 + len(row[-1] or b"")
                    if size > BATCH_BYTES:
                        yield _batch(rows, schema)
                        rows, size = [], 0
        if rows:
            yield _batch(rows, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema, strict=True)],
                                      schema=schema)


@dataclass
class ArchiveWritten(WriterCommitMessage):
    """Where a task left its archive."""

    path: str


class WarcWriter(DataSourceArrowWriter):
    """One archive per task.  Archives appear in the folder only when all are complete."""

    def __init__(self, options: dict[str, str], overwrite: bool):
        if overwrite:
            raise ValueError("archives are only added, never overwritten; use mode append")
        self.path, self.run = options["path"], uuid.uuid4().hex

    def write(self, iterator: Iterator[pa.RecordBatch]) -> ArchiveWritten:
        files, root = _open(self.path)
        staged = f"{root}/_unfinished-{self.run}"
        files.create_dir(staged, recursive=True)
        path = f"{staged}/{uuid.uuid4().hex}.warc.gz"
        with files.open_output_stream(path, compression=None) as out:
            for batch in iterator:
                columns = [batch.column(name) for name in (*HEADERS, "payload_length", "payload")]
                for i in range(batch.num_rows):
                    *named, length, payload = (c[i].as_py() for c in columns)
                    headers = dict(zip(HEADERS.values(), named, strict=True)) | {
                        "WARC-Date": DATE, "Content-Type": "application/http; msgtype=response"}
                    http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
                            f"Content-Length: {length}\r\n\r\n").encode()
                    out.write(pack_record(headers, http + (payload or b"")))
        return ArchiveWritten(path)

    def commit(self, messages: list[ArchiveWritten | None]) -> None:
        files, root = _open(self.path)
        for message in messages:
            if message is not None:
                files.move(message.path, f"{root}/{posixpath.basename(message.path)}")


class WarcDataSource(DataSource):
    """Format `warc`.  Options: path, task_bytes, payload ("false" reads headers only)."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options, overwrite)


def register_warc(spark: SparkSession) -> None:
    """Make the format `warc` known to the session, with filters pushed down to it."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def page_records(pages: DataFrame, least_bytes: int = 1000) -> DataFrame:
    """WARC records of `pages` (page_id, url, html), one per row, in the columns of `SCHEMA`.

    A null html has an empty payload.  Of pages with equal payloads of at least
    `least_bytes`, the one with the largest id is stored (every row that carries that id)
    and the others become revisits of it.  A page without an id is stored unless a page
    with an id holds the same payload.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    full = pages.select("page_id", F.col("url").alias("target_uri"), payload.alias("payload"),
                        F.sha1(payload).alias("payload_digest"), F.octet_length(payload).cast("long").alias("payload_length"))
    stored = (full.where(F.col("payload_length") >= least_bytes).groupBy("payload_digest")
              .agg(F.max("page_id").alias("_stored"), F.count("*").alias("_copies")).where("_copies > 1")
              .select(F.col("payload_digest").alias("_digest"), "_stored"))
    urn = lambda name: F.concat(F.lit("<urn:page:"), F.col(name).cast("string"), F.lit(">"))
    revisit = F.col("_stored").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("_stored"))
    return full.join(stored, F.col("payload_digest") == F.col("_digest"), "left").select(
        F.when(revisit, "revisit").otherwise("response").alias("warc_type"), urn("page_id").alias("record_id"),
        F.when(revisit, urn("_stored")).alias("refers_to"),
        F.regexp_replace("target_uri", "[\\r\\n]+", " ").alias("target_uri"),
        F.concat(F.lit("sha1:"), F.col("payload_digest")).alias("payload_digest"), "payload_length",
        F.when(~revisit, F.col("payload")).alias("payload"))


def archive_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Write `pages` to archives in `folder` and return the records read back from there."""
    spark = pages.sparkSession
    register_warc(spark)
    page_records(pages).write.format("warc").mode("append").save(folder)
    return spark.read.format("warc").load(folder)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the archives of all pages hold: each page's payload size, digest and record.

    Stored payloads are measured as read back; those of revisits as their record tells.
    """
    records = archive_pages(read_table(spark, tables_dir, "pages"), scratch_path(spark, "warc"))
    page = lambda name: F.regexp_extract(name, "^<urn:page:(.*)>$", 1).try_cast("bigint")
    kept = F.col("payload").isNotNull()
    return records.select(
        page("record_id").alias("page_id"),
        F.when(kept, F.octet_length("payload")).otherwise(F.col("payload_length")).cast("long").alias("payload_bytes"),
        F.when(kept, F.sha1("payload")).otherwise(F.substring_index("payload_digest", ":", -1)).alias("payload_digest"),
        F.col("warc_type").alias("record_type"), page("refers_to").alias("refers_to"))
