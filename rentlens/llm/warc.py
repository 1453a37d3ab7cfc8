"""WARC archives as a Spark data source.

Writing: one gzip member per record.  Each member's header carries its packed
length in the ``sl`` extra field, so a reader can step over a record without
unpacking it.  A page whose payload another record holds becomes a ``revisit``
that refers to it.

Reading: every archive file is one partition.  Filters on the record type and
the other header columns are evaluated on the headers alone, which are unpacked
first; payloads are unpacked only for records that pass, and only if the
``payload`` column is asked for or its digest is to be verified.

Files are reached through Arrow's file systems, so a path may be local or a
``file:``, ``hdfs:`` or ``s3:`` address.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import json
import re
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    EqualTo,
    In,
    InputPartition,
    IsNotNull,
    StringStartsWith,
    WriterCommitMessage,
)

from rentlens.llm.shared import store

SCHEMA = ("record_id string, record_type string, target_uri string, record_date string, "
          "payload_digest string, payload_bytes long, refers_to string, payload binary")
HEADERS = {"record_id": "warc-record-id", "record_type": "warc-type", "target_uri": "warc-target-uri",
           "record_date": "warc-date", "payload_digest": "warc-payload-digest", "refers_to": "warc-refers-to"}
COMMITTED = "committed.json"
HEAD_BYTES = 2048


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if re.match(r"[a-z0-9]+:/", path) else (fs.LocalFileSystem(), path)


def base32_sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _line(name: str, value: str | None) -> str:
    return "" if value is None else f"{name}: {re.sub(r'[\r\n]', ' ', value)}\r\n"


def pack_record(record_id: str, uri: str | None, date: str, payload: bytes, refers_to: str | None) -> bytes:
    """One record as a gzip member; with ``refers_to`` a revisit without payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if refers_to else http + payload
    head = "WARC/1.1\r\n" + "".join(_line(*pair) for pair in (
        ("WARC-Type", "revisit" if refers_to else "response"), ("WARC-Record-ID", record_id),
        ("WARC-Target-URI", uri), ("WARC-Date", date), ("WARC-Refers-To", refers_to),
        ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if refers_to else None),
        ("WARC-Payload-Digest", "sha1:" + base32_sha1(payload)), ("Content-Type", "application/http;msgtype=response"),
        ("Content-Length", str(len(body))))) + "\r\n"
    plain = head.encode() + body + b"\r\n\r\n"
    packer = zlib.compressobj(1, zlib.DEFLATED, -15)
    packed = packer.compress(plain) + packer.flush()
    size = 10 + 2 + 12 + len(packed) + 8
    return (b"\x1f\x8b\x08\x04\0\0\0\0\0\xff" + struct.pack("<H2sHII", 12, b"sl", 8, size, len(plain) & 0xFFFFFFFF)
            + packed + struct.pack("<II", zlib.crc32(plain), len(plain) & 0xFFFFFFFF))


def _headers(block: bytes) -> dict[str, str]:
    return {name.strip().lower(): value.strip() for name, _, value in
            (line.partition(":") for line in block.decode("utf-8", "replace").split("\r\n")[1:])}


class _Member:
    """A gzip member that is unpacked as far as asked for."""

    def __init__(self, file, start: int):
        self.file, self.start = file, start
        file.seek(start)
        first = file.read(HEAD_BYTES)
        self.empty = not first
        if self.empty:
            return
        known = first[:2] == b"\x1f\x8b" and first[3] & 4 and first[12:14] == b"sl"
        self.end = start + struct.unpack_from("<I", first, 16)[0] if known else None
        self.unpacker = zlib.decompressobj(31)
        self.plain = self.unpacker.decompress(first)

    def take(self, size: int) -> bytes:
        """The first ``size`` bytes; fewer if the member is shorter."""
        parts, have = [self.plain], len(self.plain)
        while have < size and not self.unpacker.eof and (more := self.file.read(1 << 16)):
            parts.append(self.unpacker.decompress(more))
            have += len(parts[-1])
        self.plain = b"".join(parts)
        return self.plain[:size]

    def until_blank(self, start: int = 0) -> int:
        """Where the header block that begins at ``start`` ends."""
        size = start + HEAD_BYTES
        while (at := self.take(size).find(b"\r\n\r\n", start)) < 0 and len(self.plain) >= size:
            size *= 2
        return at + 4 if at >= 0 else len(self.plain)

    def next_start(self) -> int:
        if self.end is None:  # written elsewhere: the end shows only when all is unpacked
            while not self.unpacker.eof and (more := self.file.read(1 << 16)):
                self.unpacker.decompress(more)
            self.end = self.file.tell() - len(self.unpacker.unused_data)
        return self.end


class _PlainRecord:
    """A record of an archive that is not compressed, read as far as asked for."""

    def __init__(self, file, start: int):
        self.file, self.start = file, start
        file.seek(start)
        self.plain = file.read(HEAD_BYTES)
        self.empty = not self.plain

    def take(self, size: int) -> bytes:
        """The first ``size`` bytes from the record's start; fewer at the end of the file."""
        if len(self.plain) < size:
            self.plain += self.file.read(size - len(self.plain))
        return self.plain[:size]

    until_blank = _Member.until_blank

    def next_start(self) -> int:
        head_end = self.until_blank()
        return self.start + head_end + int(_headers(self.plain[:head_end]).get("content-length", 0)) + len(b"\r\n\r\n")


def _record_at(file, start: int) -> _Member | _PlainRecord:
    file.seek(start)
    return (_Member if file.read(2) == b"\x1f\x8b" else _PlainRecord)(file, start)


@dataclass
class WrittenFiles(WriterCommitMessage):
    names: list[str]


@dataclass
class ArchiveFile(InputPartition):
    path: str


class WarcWriter(DataSourceArrowWriter):
    """Each task writes one archive under a name of its own; only files of tasks
    that Spark commits are listed and read later, so retries leave no doubles."""

    def __init__(self, path: str):
        self.path = path

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WrittenFiles:
        files, folder = _open(self.path)
        files.create_dir(folder, recursive=True)
        name = f"{uuid.uuid4().hex}.warc.gz"
        with files.open_output_stream(f"{folder}/{name}", compression=None) as out:
            for batch in iterator:
                columns = [batch.column(batch.schema.get_field_index(c)) for c in
                           ("record_id", "target_uri", "record_date", "payload", "refers_to")]
                for row in zip(*columns, strict=True):
                    record_id, uri, date, payload, refers_to = (value.as_py() for value in row)
                    out.write(pack_record(record_id, uri, date, payload or b"", refers_to))
        return WrittenFiles([name])

    def commit(self, messages: list[WrittenFiles | None]) -> None:
        files, folder = _open(self.path)
        files.create_dir(folder, recursive=True)
        with files.open_output_stream(f"{folder}/{COMMITTED}") as out:
            out.write(json.dumps(sorted(n for m in messages if m for n in m.names)).encode())

    def abort(self, messages: list[WrittenFiles | None]) -> None:
        """Files of a failed write stay unlisted."""


class WarcReader(DataSourceReader):
    def __init__(self, path: str, columns: list[str], verify: bool):
        self.path, self.columns, self.verify, self.tests = path, columns, verify, []

    def pushFilters(self, filters):
        for f in filters:
            column = f.attribute[0] if len(getattr(f, "attribute", ())) == 1 else None
            if column not in HEADERS:
                yield f
            elif isinstance(f, EqualTo):
                self.tests.append((column, "in", {f.value}))
            elif isinstance(f, In):
                self.tests.append((column, "in", set(f.value)))
            elif isinstance(f, StringStartsWith):
                self.tests.append((column, "starts", f.value))
            elif isinstance(f, IsNotNull):
                self.tests.append((column, "known", None))
            else:
                yield f

    def partitions(self) -> list[ArchiveFile]:
        files, folder = _open(self.path)
        listed = f"{folder}/{COMMITTED}"
        if files.get_file_info(listed).is_file:
            names = [f"{folder}/{n}" for n in json.loads(files.open_input_stream(listed).read())]
        elif files.get_file_info(folder).is_file:
            names = [folder]
        else:
            names = sorted(i.path for i in files.get_file_info(fs.FileSelector(folder, recursive=True))
                           if i.is_file and i.path.endswith((".warc.gz", ".warc")))
        return [ArchiveFile(n) for n in names]

    def _wanted(self, row: dict[str, str | None]) -> bool:
        for column, test, value in self.tests:
            have = row[column]
            if have is None or (test == "in" and have not in value) or (test == "starts" and not have.startswith(value)):
                return False
        return True

    def read(self, partition: ArchiveFile | None):
        if partition is None:
            return
        with _open(self.path)[0].open_input_file(partition.path) as file:
            start = 0
            while not (member := _record_at(file, start)).empty:
                head_end = member.until_blank()
                head = _headers(member.plain[:head_end])
                row = {column: head.get(name) for column, name in HEADERS.items()}
                row["payload_digest"] = (row["payload_digest"] or "").removeprefix("sha1:") or None
                if self._wanted(row):
                    self._fill(row, head, member, head_end)
                    yield tuple(row[c] for c in self.columns)
                start = member.next_start()

    def _fill(self, row: dict, head: dict[str, str], member: _Member | _PlainRecord, head_end: int) -> None:
        """Add what stands behind the record's own header, as far as it is wanted."""
        body_end, at = head_end + int(head.get("content-length", 0)), head_end
        size = None
        if head.get("content-type", "").startswith("application/http"):
            at = member.until_blank(head_end)
            size = _headers(member.plain[head_end:at]).get("content-length")
        row["payload_bytes"] = int(size) if size else body_end - at
        row["payload"] = None
        if row["record_type"] != "revisit" and (self.verify or "payload" in self.columns):
            row["payload"] = member.take(body_end)[at:]
            if self.verify and row["payload_digest"] not in (None, base32_sha1(row["payload"])):
                raise ValueError(f"payload of {row['record_id']} does not match its digest")


class WarcSource(DataSource):
    """Options: ``path``; ``verify`` (``true`` compares payloads with their digests)."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options["path"], schema.fieldNames(), self.options.get("verify") == "true")

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options["path"])


def read_warc(spark: SparkSession, path: str, columns: list[str] | None = None, verify: bool = False) -> DataFrame:
    """The records under ``path``; name ``columns`` to leave payloads packed.

    Turns on filter pushdown for Python data sources in the session.
    """
    spark.dataSource.register(WarcSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    fields = dict(part.split(" ") for part in SCHEMA.split(", "))
    schema = ", ".join(f"{c} {fields[c]}" for c in columns or fields)
    return spark.read.format("warc").schema(schema).option("verify", str(verify).lower()).load(path)


def record_name(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), page_id.cast("string"), F.lit(">"))


def page_of(name: str) -> Column:
    """The page id in a column of record names, null for other names."""
    return F.nullif(F.regexp_extract(name, "^<urn:page:(-?[0-9]+)>$", 1), F.lit("")).cast("long")


def write_pages(pages: DataFrame, path: str, min_revisit_bytes: int = 0, date: dt.datetime | None = None) -> None:
    """Archive ``page_id``, ``url`` and ``html`` of every row under ``path``.

    Of rows with equal payloads of at least ``min_revisit_bytes`` bytes the one
    with the largest ``page_id`` is stored, the others refer to it.  A null html
    is an empty payload, a null url leaves the address out, and a row without
    ``page_id`` gets a random record name and is always stored.
    """
    spark = pages.sparkSession
    spark.dataSource.register(WarcSource)
    payload = F.coalesce("html", F.lit("")).cast("binary")
    digests = store(pages.where(F.col("page_id").isNotNull() & (F.length(payload) >= min_revisit_bytes))
                    .select("page_id", F.sha1(payload).alias("digest")), "page-digests")
    firsts = store(digests.groupBy("digest").agg(F.max("page_id").alias("first"), F.count("*").alias("n"))
                   .where("n > 1").drop("n"), "page-copies")
    revisits = digests.join(firsts, "digest").where("page_id < first").distinct()
    stamp = (date or dt.datetime.now(dt.UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")
    (pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha1("payload"))
     .join(revisits, ["page_id", "digest"], "left")
     .select(F.coalesce(record_name(F.col("page_id")), F.concat(F.lit("<urn:uuid:"), F.uuid(), F.lit(">"))).alias("record_id"),
             F.col("url").alias("target_uri"), F.lit(stamp).alias("record_date"), "payload",
             record_name(F.col("first")).alias("refers_to"))
     .write.format("warc").mode("append").save(path))
