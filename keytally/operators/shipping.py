"""Shipping code and files to the workers.

Workers are not assumed to have this library, user modules or native
libraries installed.  ``ship_library`` zips this package once per session and
adds it with ``addPyFile``; user modules, scripts and shared libraries travel
with ``addPyFile``/``addFile`` and are opened on the worker by base name.
"""

from __future__ import annotations

import hashlib
import importlib
import io
import os
import tempfile
import zipfile

from pyarrow import fs as pafs
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from keytally.session import work_path

_SHIPPED: dict[str, str] = {}


def _archive(root: str) -> bytes:
    """This package as a zip archive, built in memory."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as z:
        for base, _, files in os.walk(root):
            for f in files:
                if f.endswith((".py", ".sh", ".txt", ".sql")):
                    full = os.path.join(base, f)
                    z.write(full, os.path.relpath(full, os.path.dirname(root)))
    return buffer.getvalue()


def _as_uri(path: str) -> str:
    if path.startswith("file:") and not path.startswith("file://"):
        return "file://" + path[len("file:"):]
    if path.startswith("/"):
        return "file://" + path
    return path


def _store(target: str, data: bytes) -> str:
    """Write ``data`` at ``target`` (a path or URI of the shared folder);
    returns a location Spark can add the file from."""
    try:
        filesystem, path = pafs.FileSystem.from_uri(_as_uri(target))
        filesystem.create_dir(path.rsplit("/", 1)[0], recursive=True)
        with filesystem.open_output_stream(path, compression=None) as f:
            f.write(data)
        return target
    except Exception:
        # A file system pyarrow cannot open: the driver serves the file itself.
        local = os.path.join(tempfile.mkdtemp(prefix="keytally-code-"), os.path.basename(target))
        with open(local, "wb") as f:
            f.write(data)
        return local


def ship_library(spark: SparkSession) -> None:
    """Make ``keytally`` importable on every worker of this session.

    The package is zipped in memory, stored in the session's shared folder
    and added with ``addPyFile``."""
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    import keytally

    root = os.path.dirname(os.path.abspath(keytally.__file__))
    location = _store(f"{work_path(spark, 'code')}/keytally.zip", _archive(root))
    sc.addPyFile(location)
    _SHIPPED[sc.applicationId] = location


def ship_module(spark: SparkSession, path: str) -> str:
    """Ship the Python module file at ``path``; returns the name to import it by.

    The name holds a hash of the content, so a module edited and shipped again in
    the same session takes effect."""
    filesystem, inner = pafs.FileSystem.from_uri(_as_uri(os.path.abspath(path) if ":/" not in path else path))
    with filesystem.open_input_stream(inner, compression=None) as f:
        code = f.read()
    stem = os.path.splitext(os.path.basename(path))[0]
    name = f"{stem}_{hashlib.sha256(code).hexdigest()[:16]}"
    shipped = f"{spark.sparkContext.applicationId}/{name}"
    if shipped not in _SHIPPED:
        _SHIPPED[shipped] = _store(f"{work_path(spark, 'code')}/{name}.py", code)
        spark.sparkContext.addPyFile(_SHIPPED[shipped])
    return name


def ship_file(spark: SparkSession, path: str) -> str:
    """Ship a file (script, data, shared library); returns its base name."""
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


def shipped_function(module: str, name: str):
    """On a worker: the function ``name`` of the shipped module ``module``."""
    return getattr(importlib.import_module(module), name)


def shipped_path(name: str) -> str:
    """On a worker: the local path of a file shipped under base name ``name``."""
    return SparkFiles.get(name)


def system_library(name: str) -> str:
    """Path of the system shared library ``lib<name>``, as the loader resolves it."""
    import ctypes
    import ctypes.util

    soname = ctypes.util.find_library(name)
    if soname is None:
        raise FileNotFoundError(f"no system library named {name!r}")
    if os.path.isabs(soname):
        return soname
    ctypes.CDLL(soname)
    with open("/proc/self/maps") as maps:
        for line in maps:
            path = line.split()[-1]
            if os.path.basename(path) == soname:
                return path
    raise FileNotFoundError(f"cannot locate the file of {soname}")
