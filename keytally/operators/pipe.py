"""Streaming rows through an external command on the workers.

Each partition starts the command once (an empty partition too), writes its
lines to the command's stdin from a feeder thread while the task reads stdout,
and drains stderr on a third thread, so neither side can block the other on a
full pipe.  A non-zero exit fails the task with the exit status and the end
of the command's error output; a failing task kills the command.  Tasks may be
retried, so commands must be safe to run again on the same input.

:func:`pipe_lines` moves plain lines.  :func:`pipe_command` moves typed rows as lines
of tab-separated fields, which Spark writes and parses itself.  Within a field a
backslash starts an escape: ``\\s`` backslash, ``\\t`` tab, ``\\n`` line feed, ``\\r``
carriage return, and ``\\0`` alone stands for null.  Escape letters are read in
either case, so commands that change letter case (``tr a-z A-Z``) cannot corrupt
them.
"""

from __future__ import annotations

import os
import subprocess
import threading
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType, TimestampType, _parse_datatype_string

from keytally.operators.shipping import ship_file, ship_library

NULL_FIELD = "\\0"
# The backslash comes first when writing and last when reading.
_ESCAPES = [("\\", "s"), ("\t", "t"), ("\n", "n"), ("\r", "r")]
_READ_BYTES = 1 << 20
#: Bytes of a failed command's error output that its message keeps, from the end.
ERROR_BYTES = 4096


def encode_field(value: Column, kind: DataType) -> Column:
    """A value as escaped text, null as ``\\0``; times carry their offset from UTC."""
    text = F.date_format(value, "yyyy-MM-dd HH:mm:ss.SSSSSSxxx") if isinstance(kind, TimestampType) else value.cast("string")
    for raw, letter in _ESCAPES:
        text = F.replace(text, F.lit(raw), F.lit("\\" + letter))
    return F.coalesce(text, F.lit(NULL_FIELD))


def decode_field(text: Column, kind: DataType) -> Column:
    """Inverse of :func:`encode_field`; text that is no value of the type fails the job."""
    value = text
    for raw, letter in reversed(_ESCAPES):
        # One case first: a backslash read back must not start another escape.
        value = F.replace(value, F.lit("\\" + letter.upper()), F.lit("\\" + letter))
        value = F.replace(value, F.lit("\\" + letter), F.lit(raw))
    typed = value.try_cast(kind)
    wrong = F.raise_error(F.concat(F.lit(f"command output is no {kind.simpleString()}: "), F.substring(text, 1, 200)))
    return F.when(text == NULL_FIELD, F.lit(None)).when(typed.isNull(), wrong.cast(kind)).otherwise(typed)


def _line_batches(stream, fields: int | None) -> Iterator[pa.RecordBatch]:
    """Whole lines of a byte stream as they arrive, invalid UTF-8 repaired; with
    ``fields``, a line with another number of tab-separated fields is an error."""
    held: list[bytes] = []
    while True:
        chunk = stream.read1(_READ_BYTES)
        cut = chunk.rfind(b"\n") + 1
        if chunk and not cut:
            held.append(chunk)
            continue
        text = b"".join([*held, chunk[:cut]]).decode("utf-8", "replace")
        held = [chunk[cut:]] if chunk[cut:] else []
        if text:
            lines = pa.array(text.removesuffix("\n").split("\n"), pa.string())
            if fields is not None:
                found = pc.add(pc.count_substring(lines, "\t"), 1)
                bad = pc.index(pc.not_equal(found, fields), True).as_py()
                if bad >= 0:
                    raise ValueError(
                        f"command output line has {found[bad]} fields, expected {fields}: {lines[bad].as_py()[:200]!r}"
                    )
            yield pa.RecordBatch.from_arrays([lines], ["line"])
        if not chunk:
            return


def _run_partition(argv: list[str], env: dict[str, str], fields: int | None, cwd_from_files: bool, error_bytes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import SparkFiles

        cwd = SparkFiles.getRootDirectory() if cwd_from_files else None
        command = [SparkFiles.get(a[len("shipped:"):]) if a.startswith("shipped:") else a for a in argv]
        proc = subprocess.Popen(
            command,
            stdin=subprocess.PIPE,
            stdout=subprocess.PIPE,
            stderr=subprocess.PIPE,
            env={**os.environ, **env},
            cwd=cwd,
        )
        failure: list[BaseException] = []
        errors = bytearray()
        shortened = False

        def feed():
            try:
                for batch in batches:
                    if batch.num_rows:
                        proc.stdin.write(("\n".join(batch.column(0).to_pylist()) + "\n").encode("utf-8"))
            except BrokenPipeError:
                pass
            except BaseException as e:  # reported by the task thread
                failure.append(e)
            finally:
                try:
                    proc.stdin.close()
                except BrokenPipeError:
                    pass

        def drain():
            nonlocal shortened
            for chunk in iter(lambda: proc.stderr.read1(65536), b""):
                errors.extend(chunk)
                if len(errors) > error_bytes:
                    shortened = True
                    del errors[: len(errors) - error_bytes]

        feeder = threading.Thread(target=feed, daemon=True)
        drainer = threading.Thread(target=drain, daemon=True)
        feeder.start()
        drainer.start()
        try:
            yield from _line_batches(proc.stdout, fields)
            feeder.join()
            drainer.join()
            code = proc.wait()
            if failure:
                raise failure[0]
            if code != 0:
                message = ("[shortened] ..." if shortened else "") + bytes(errors).decode("utf-8", "replace")
                raise RuntimeError(f"command {argv} exited with status {code}: {message}")
        finally:
            if proc.poll() is None:
                proc.kill()
                proc.wait()

    return run


def pipe_lines(
    spark: SparkSession,
    lines: DataFrame,
    argv: Sequence[str],
    env: Mapping[str, str] | None = None,
    partitions: int | None = None,
    cwd_from_files: bool = False,
    fields: int | None = None,
    error_bytes: int = ERROR_BYTES,
) -> DataFrame:
    """The single text column of ``lines`` piped through ``argv`` as it is, one line a
    row (null as an empty one); returns the printed lines as ``line``.

    ``env`` is merged over the worker's environment.  ``partitions`` sets the
    number of command instances (default: the input's partitioning).  With ``fields``
    every printed line must have that many tab-separated fields.  An error message
    keeps the last ``error_bytes`` bytes of the command's error output."""
    if not argv:
        raise ValueError("no command given")
    if partitions is not None:
        if partitions < 1:
            raise ValueError("parallelism must be at least 1")
        lines = lines.repartition(partitions)
    ship_library(spark)
    text = lines.select(F.coalesce(F.col(f"`{lines.columns[0]}`"), F.lit("")).alias("line"))
    return text.mapInArrow(_run_partition(list(argv), dict(env or {}), fields, cwd_from_files, error_bytes), "line string")


def pipe_command(
    spark: SparkSession,
    df: DataFrame,
    argv: Sequence[str],
    schema: StructType | str,
    env: Mapping[str, str] | None = None,
    partitions: int | None = None,
    cwd_from_files: bool = False,
    error_bytes: int = ERROR_BYTES,
) -> DataFrame:
    """Rows of ``df`` piped through ``argv``; the output lines parsed as ``schema``,
    whose columns may have any type that Spark casts to text and back.

    The other arguments are those of :func:`pipe_lines`."""
    out = _parse_datatype_string(schema) if isinstance(schema, str) else schema
    encoded = [encode_field(F.col(f"`{f.name}`"), f.dataType) for f in df.schema]
    lines = df.select(F.concat_ws("\t", *encoded).alias("line"))
    printed = pipe_lines(spark, lines, argv, env, partitions, cwd_from_files, len(out), error_bytes)
    parts = printed.select(F.split("line", "\t", -1).alias("parts"))
    return parts.select(*[decode_field(F.col("parts")[i], f.dataType).alias(f.name) for i, f in enumerate(out)])


def shipped_script(spark: SparkSession, script: str) -> list[str]:
    """Ship a shell script; returns the command that runs it on a worker."""
    return ["bash", f"shipped:{ship_file(spark, script)}"]


def pipe_script(
    spark: SparkSession,
    df: DataFrame,
    script: str,
    schema: StructType | str,
    args: Sequence[str] = (),
    env: Mapping[str, str] | None = None,
    files: Sequence[str] = (),
    partitions: int | None = None,
) -> DataFrame:
    """Rows of ``df`` piped through a shell script shipped with the job and run
    by ``bash``; side ``files`` are shipped too and found by base name in the
    script's working directory."""
    for f in files:
        ship_file(spark, f)
    argv = [*shipped_script(spark, script), *args]
    return pipe_command(spark, df, argv, schema, env=env, partitions=partitions, cwd_from_files=True)
