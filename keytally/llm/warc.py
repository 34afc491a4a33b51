"""Web archives (WARC files) as a Spark data source, for reading and writing.

``register(spark)`` makes the format ``warc`` known.  Each archive file holds gzip
members, one per record, and each member says in its header how long it is.  A reader
unpacks the first bytes of a record, parses its headers, and jumps to the next record
if the headers are not wanted or the payload is not asked for.

What is wanted is said when reading, by record type or any other header.  Spark can hand
the filters of a query to such a source itself, but keeps them with the frame: a second
query over the same frame would get the rows of the first.

Equal payloads are stored once: later copies become ``revisit`` records, which name the
record that has the payload.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import struct
import uuid
import zlib
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    InputPartition,
    WriterCommitMessage,
)
from pyspark.sql.types import StructType

from keytally.llm.common import look_up
from keytally.operators.shipping import ship_library

#: Columns read from record headers, and the header of each.
HEADERS = {
    "record_id": "WARC-Record-ID",
    "record_type": "WARC-Type",
    "uri": "WARC-Target-URI",
    "date": "WARC-Date",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
}
#: What archives hold: the headers, the payload's length, and the payload (null for revisits).
RECORDS = ", ".join(f"{c} string" for c in HEADERS) + ", payload_bytes long"
#: Archives are read in tasks of about this many bytes; a larger file is one task.
TASK_BYTES = 128 << 20
#: Bytes unpacked at first; record headers nearly always fit.
HEAD_BYTES = 2048
END = b"\r\n\r\n"


def _open(uri: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(uri if re.match(r"[a-z0-9]+:", uri) else f"file://{uri}")


def payload_digest(payload: bytes) -> str:
    """A payload's SHA-1 as archives write it: base32 in capitals."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _member(data: bytes) -> bytes:
    """``data`` as one gzip member whose extra field ``sl`` holds its packed and plain length."""
    packer = zlib.compressobj(1, zlib.DEFLATED, -15)
    body = packer.compress(data) + packer.flush()
    extra = b"sl" + struct.pack("<HII", 8, 10 + 14 + len(body) + 8, len(data))
    return b"\x1f\x8b\x08\x04\0\0\0\0\0\xff" + struct.pack("<H", len(extra)) + extra + body + struct.pack("<II", zlib.crc32(data), len(data) & 0xFFFFFFFF)


def _record(row: dict, date: str) -> bytes:
    """A response with its payload, or a revisit with only the headers of the page's response."""
    payload, digest = row["payload"] or b"", payload_digest(row["payload"] or b"")
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    again = row["refers_to"] is not None
    block = http if again else http + payload
    fields = {
        "WARC-Type": "revisit" if again else "response",
        "WARC-Record-ID": f"<{row['record_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": row["uri"] and re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", row["uri"]),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Refers-To": f"<{row['refers_to']}>" if again else None,
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if again else None,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value) + "\r\n"
    return head.encode() + block + END


@dataclass
class Written(WriterCommitMessage):
    """The file that a finished task leaves."""

    file: str


class ArchiveWriter(DataSourceArrowWriter):
    """Writes one archive per task; a list of the finished ones makes them count."""

    def __init__(self, folder: str):
        self.folder = folder.rstrip("/")
        self.date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        name = f"{uuid.uuid4().hex}.warc.gz"
        system, folder = _open(self.folder)
        system.create_dir(folder, recursive=True)
        with system.open_output_stream(f"{folder}/{name}", compression=None) as out:
            for batch in iterator:
                for row in range(batch.num_rows):
                    out.write(_member(_record(batch.slice(row, 1).to_pylist()[0], self.date)))
        return Written(name)

    def commit(self, messages: list[Written | None]) -> None:
        system, folder = _open(self.folder)
        with system.open_output_stream(f"{folder}/written-{uuid.uuid4().hex}.json", compression=None) as out:
            out.write(json.dumps([m.file for m in messages if m]).encode())

    def abort(self, messages: list[Written | None]) -> None:
        """Files of a failed write stay unlisted, so no reader takes them."""


@dataclass
class Archives(InputPartition):
    """Archive files that one task reads."""

    files: list[str]


class ArchiveReader(DataSourceReader):
    """Reads the listed archives of a folder, or all ``.warc.gz`` files if it has no list."""

    def __init__(self, folder: str, schema: StructType, only: dict[str, list[str]], starts: dict[str, str]):
        self.folder, self.columns, self.only, self.starts = folder.rstrip("/"), schema.names, only, starts
        if unknown := (only.keys() | starts.keys()) - HEADERS.keys():
            raise ValueError(f"no header columns: {sorted(unknown)}")

    def partitions(self) -> list[Archives]:
        system, folder = _open(self.folder)
        found = {i.base_name: i for i in system.get_file_info(pafs.FileSelector(folder)) if i.is_file}
        lists = [n for n in found if n.startswith("written-")]
        names = [n for n in found if n.endswith(".warc.gz")]
        if lists:
            names = []
            for name in lists:
                with system.open_input_stream(f"{folder}/{name}") as f:
                    names += json.loads(f.read())
        tasks, room = [], 0
        for name in sorted(names):
            if not tasks or found[name].size > room:
                tasks.append(Archives([]))
                room = TASK_BYTES
            tasks[-1].files.append(name)
            room -= found[name].size
        return tasks or [Archives([])]

    def wanted(self, row: dict) -> bool:
        """Whether a record's headers are among those asked for."""
        return all(row[c] in values for c, values in self.only.items()) and all(
            (row[c] or "").startswith(value) for c, value in self.starts.items()
        )

    def read(self, partition: Archives) -> Iterator[pa.RecordBatch]:
        system, folder = _open(self.folder)
        types = pa.schema([(c, pa.int64() if c == "payload_bytes" else pa.binary() if c == "payload" else pa.string()) for c in self.columns])
        rows, size = [], 0
        for name in partition.files:
            with system.open_input_file(f"{folder}/{name}") as file:
                for row in self.records(file):
                    rows.append(row)
                    size += 500 + len(row.get("payload") or b"")
                    if size > 8 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema=types)
                        rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema=types)

    def records(self, file: pa.NativeFile) -> Iterator[dict]:
        """The wanted records of an open archive."""
        at, end = 0, file.size()
        while at < end:
            member = Member(file, at)
            head, _, rest = member.until(END).partition(END)
            fields = _fields(head)
            row = {column: _bare(fields.get(header.lower())) for column, header in HEADERS.items()}
            if self.wanted(row):
                length = int(fields["content-length"])
                if fields.get("content-type", "").startswith("application/http"):
                    http, _, body = (rest + member.until(END, rest)).partition(END)
                    length -= len(http) + len(END)
                    row["payload_bytes"] = int(_fields(http).get("content-length", length))
                else:
                    body, row["payload_bytes"] = rest, length
                if "payload" in self.columns:
                    row["payload"] = None if row["record_type"] == "revisit" else (body + member.plain(length - len(body)))[:length]
                yield row
            at = member.end()


def _fields(head: bytes) -> dict[str, str]:
    """Header fields by lower-case name."""
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _bare(value: str | None) -> str | None:
    """A header value without the brackets around ids and the name of the digest's method."""
    return value and value.removeprefix("<").removesuffix(">").removeprefix("sha1:")


class Member:
    """One gzip member of a file, unpacked only as far as asked."""

    def __init__(self, file: pa.NativeFile, at: int):
        self.file, self.at, self.read = file, at, 0
        self.unpack = zlib.decompressobj(31)
        self.packed = self._next(HEAD_BYTES)
        # Members written here say how long they are; others must be unpacked to their end.
        own = self.packed[3:4] == b"\x04" and self.packed[12:14] == b"sl"
        self.length = struct.unpack("<I", self.packed[16:20])[0] if own else None

    def _next(self, count: int) -> bytes:
        self.file.seek(self.at + self.read)
        found = self.file.read(count)
        self.read += len(found)
        return found

    def plain(self, count: int) -> bytes:
        """The next ``count`` plain bytes, fewer at the member's end."""
        parts = []
        while count > 0 and not self.unpack.eof:
            if not self.packed:
                left = self.length - self.read if self.length else 1 << 16
                self.packed = self._next(min(max(left, 1), 1 << 20))
                if not self.packed:
                    raise EOFError(f"the archive ends inside the record at byte {self.at}")
            parts.append(self.unpack.decompress(self.packed, count))
            self.packed = self.unpack.unconsumed_tail
            count -= len(parts[-1])
        return b"".join(parts)

    def until(self, mark: bytes, before: bytes = b"") -> bytes:
        """Plain bytes up to a piece that completes ``mark``, looked for in ``before`` too."""
        found = b""
        while mark not in before + found:
            more = self.plain(HEAD_BYTES)
            if not more:
                break
            found += more
        return found

    def end(self) -> int:
        """Where the next member starts."""
        if self.length:
            return self.at + self.length
        while not self.unpack.eof:
            self.plain(1 << 20)
        return self.at + self.read - len(self.unpack.unused_data)


class WarcSource(DataSource):
    """The format ``warc``.

    Options for reading: ``payload`` (default true) says whether to read payloads; ``only``
    and ``starts`` are JSON objects, see ``read_archives``."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return RECORDS + (", payload binary" if self.options.get("payload", "true").lower() == "true" else "")

    def reader(self, schema: StructType) -> ArchiveReader:
        only, starts = (json.loads(self.options.get(name, "{}")) for name in ("only", "starts"))
        return ArchiveReader(self.options["path"], schema, only, starts)

    def writer(self, schema: StructType, overwrite: bool) -> ArchiveWriter:
        if overwrite:
            raise ValueError("archives are only added to; name a new folder instead")
        return ArchiveWriter(self.options["path"])


def register(spark: SparkSession) -> None:
    """Makes the format ``warc`` known to ``spark``."""
    ship_library(spark)
    spark.dataSource.register(WarcSource)


def read_archives(
    spark: SparkSession,
    folder: str,
    payload: bool = True,
    only: Mapping[str, Sequence[str]] = {},
    starts: Mapping[str, str] = {},
) -> DataFrame:
    """The records of a folder of archives.

    ``only`` names the accepted values of header columns, such as ``{"record_type":
    ["response"]}``, and ``starts`` how their values must begin.  Of other records, and of
    all if ``payload`` is false, no more than the headers is unpacked."""
    register(spark)
    options = {"payload": str(payload), "only": json.dumps({c: list(v) for c, v in only.items()}), "starts": json.dumps(dict(starts))}
    return spark.read.format("warc").options(**options).load(folder)


def write_archives(
    pages: DataFrame, folder: str, key: str = "page_id", uri: str = "url", text: str = "html", least: int = 0
) -> None:
    """Writes one record per row of ``pages`` to archives in ``folder``.

    The payload is ``text`` in UTF-8 (null: empty) and the record's id is ``urn:key:`` with
    the row's ``key``.  Of rows with equal payloads of ``least`` bytes or more, the one with
    the smallest key has the payload and the others revisit it.  Keys should be unique and
    not null: rows that share the smallest key each keep their payload.  A null ``uri``
    leaves that header out, and other columns are not stored."""
    payload = F.coalesce(F.col(f"`{text}`"), F.lit("")).cast("binary")
    rows = pages.select(F.col(f"`{key}`").alias("key"), F.col(f"`{uri}`").alias("uri"), payload.alias("payload")).withColumn(
        "digest", F.when(F.length("payload") >= least, F.unhex(F.sha1("payload")))
    )
    groups = rows.where("digest IS NOT NULL").groupBy("digest").agg(F.min("key").alias("first"), F.count("*").alias("copies"))
    known = look_up(rows, groups.where("copies > 1"), "digest", "copies")
    name = lambda column: F.concat(F.lit("urn:key:"), F.col(column).cast("string"))
    records = known.select(
        name("key").alias("record_id"), "uri", "payload", F.when(F.col("first") != F.col("key"), name("first")).alias("refers_to")
    )
    register(pages.sparkSession)
    records.write.format("warc").mode("append").save(folder)
