"""Small files packed into tar archives, as a Spark data source for batches and streams.

``register(spark)`` makes the format ``packed`` known.  Archives are the ``.tar`` files of
one folder.  They are read front to back, never unpacked to files, and several at a time.
"""

from __future__ import annotations

import sys
import tarfile
from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import pyarrow as pa
from pyarrow import fs as pafs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

#: Archives are read in tasks of about this many bytes; a larger one is one task.
TASK_BYTES = 128 << 20
#: Bytes of files handed on at once, one file at least.
BATCH_BYTES = 8 << 20

_ROWS = pa.schema([("path", pa.string()), ("body", pa.binary()), ("modified_at", pa.timestamp("us", "UTC"))])


@dataclass
class Archives(InputPartition):
    """Archives that one task reads."""

    paths: list[str]


class PackedFolder:
    """The archives of a folder and the files in them."""

    def __init__(self, folder: str):
        self.folder = folder

    def archives(self) -> list[pafs.FileInfo]:
        """All archives in name order."""
        system, path = _open(self.folder)
        found = system.get_file_info(pafs.FileSelector(path))
        return sorted((i for i in found if i.is_file and i.base_name.endswith(".tar")), key=lambda i: i.base_name)

    def tasks(self, archives: list[pafs.FileInfo]) -> list[Archives]:
        """The archives dealt to tasks of similar size."""
        tasks, room = [], 0
        for archive in archives:
            if not tasks or archive.size > room:
                tasks.append(Archives([]))
                room = TASK_BYTES
            tasks[-1].paths.append(archive.path)
            room -= archive.size
        return tasks

    def read(self, partition: Archives) -> Iterator[pa.RecordBatch]:
        system, _ = _open(self.folder)
        rows, size = [], 0
        for path in partition.paths:
            with system.open_input_stream(path, compression=None) as stream, tarfile.open(fileobj=stream, mode="r|") as archive:
                for entry in archive:
                    if not entry.isfile():
                        continue
                    body = archive.extractfile(entry).read()
                    # As written: a float would round the microseconds of distant years.
                    seconds = Decimal(entry.pax_headers.get("mtime", entry.mtime))
                    rows.append({"path": entry.name, "body": body, "modified_at": int(seconds * 1_000_000)})
                    size += len(body)
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema=_ROWS)
                        rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema=_ROWS)


class PackedReader(PackedFolder, DataSourceReader):
    """All files packed in the folder now."""

    def partitions(self) -> list[Archives]:
        return self.tasks(self.archives()) or [Archives([])]


class PackedStream(PackedFolder, DataSourceStreamReader):
    """Files of archives as these arrive.

    The stream keeps its place as the last archive's name and the number of archives up to
    it.  Each new archive must have a name after all that were there; one that slips in
    before is noticed by that number and stops the stream, so none is missed silently."""

    def initialOffset(self) -> dict:
        return {"last": "", "count": 0}

    def latestOffset(self) -> dict:
        names = [a.base_name for a in self.archives()]
        return {"last": names[-1], "count": len(names)} if names else self.initialOffset()

    def partitions(self, start: dict, end: dict) -> list[Archives]:
        archives = [a for a in self.archives() if a.base_name <= end["last"]]
        new = [a for a in archives if a.base_name > start["last"]]
        if len(archives) != end["count"] or len(archives) - len(new) != start["count"]:
            raise ValueError(f"archives up to {end['last']!r} in {self.folder} changed after they were read")
        return self.tasks(new)


class PackedSource(DataSource):
    """The format ``packed``: ``path``, ``body`` and ``modified_at`` of every packed file."""

    @classmethod
    def name(cls) -> str:
        return "packed"

    def schema(self) -> str:
        return "path string, body binary, modified_at timestamp"

    def reader(self, schema: StructType) -> PackedReader:
        return PackedReader(self.options["path"])

    def streamReader(self, schema: StructType) -> PackedStream:
        return PackedStream(self.options["path"])


def _open(uri: str) -> tuple[pafs.FileSystem, str]:
    if uri.startswith("/"):
        return pafs.LocalFileSystem(), uri
    return pafs.FileSystem.from_uri("file://" + uri[len("file:"):] if uri.startswith("file:/") and not uri.startswith("file://") else uri)


def register(spark: SparkSession) -> None:
    """Makes the format ``packed`` known to ``spark``.

    The source's code travels with it: the process that plans a stream gets no shipped files."""
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(PackedSource)


def read_packed(spark: SparkSession, folder: str) -> DataFrame:
    """All files packed in the archives of ``folder``, byte for byte and whatever their names."""
    register(spark)
    return spark.read.format("packed").load(folder)


def packed_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """A stream of packed files as archives land in ``folder``, each archive named after the earlier ones."""
    register(spark)
    return spark.readStream.format("packed").load(folder)
