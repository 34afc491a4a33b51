"""Path lists and the check that an output never overlaps an input."""

from __future__ import annotations

import os
import posixpath
from collections.abc import Iterable
from urllib.parse import urlparse

from pyspark.sql import SparkSession


def split_path_list(paths: str | Iterable[str]) -> list[str]:
    """Split a comma-separated path list, leaving commas inside glob braces alone."""
    if not isinstance(paths, str):
        out: list[str] = []
        for p in paths:
            out.extend(split_path_list(p))
        return out
    parts, depth, current = [], 0, []
    for ch in paths:
        if ch == "{":
            depth += 1
        elif ch == "}":
            depth = max(0, depth - 1)
        if ch == "," and depth == 0:
            parts.append("".join(current))
            current = []
        else:
            current.append(ch)
    parts.append("".join(current))
    return [p.strip() for p in parts if p.strip()]


def _glob_free_prefix(path: str) -> str:
    """The longest leading directory of ``path`` without glob characters."""
    segments = path.split("/")
    kept = []
    for seg in segments:
        if any(ch in seg for ch in "*?[{"):
            break
        kept.append(seg)
    return "/".join(kept) or "/"


#: Ports that the name nodes and stores behind these schemes listen on unless an address says otherwise.
DEFAULT_PORTS = {"hdfs": 8020, "webhdfs": 9870, "swebhdfs": 9871}


def _default_file_system() -> str:
    session = SparkSession.getActiveSession()
    return session and session.sparkContext._jsc.hadoopConfiguration().get("fs.defaultFS") or "file:///"


def qualify(path: str, default: str | None = None) -> tuple[str, str, str]:
    """(scheme, authority, normalised absolute path) of a path or URI.

    What the path leaves out comes from the file system ``default``, which is the session's
    own: its scheme and host for a plain path, its host for a URI of the same scheme without
    one.  So all spellings of a location are equal."""
    u, base = urlparse(path), urlparse(default or _default_file_system())
    local = u.scheme == "file" or len(u.scheme) == 1 or (not u.scheme and base.scheme in ("", "file"))
    if local:
        return ("file", "", os.path.realpath(os.path.abspath(u.path if u.scheme == "file" else path)))
    scheme = (u.scheme or base.scheme).lower()
    host = u.netloc or (base.netloc if scheme == base.scheme.lower() else "")
    if host and scheme in DEFAULT_PORTS:
        host = host.lower() if ":" in host else f"{host.lower()}:{DEFAULT_PORTS[scheme]}"
    inner = (u.path if u.scheme else path) or "/"
    return (scheme, host, "/" + posixpath.normpath(inner).lstrip("/"))


def _inside(child: tuple[str, str, str], parent: tuple[str, str, str]) -> bool:
    if child[:2] != parent[:2]:
        return False
    c, p = child[2], parent[2].rstrip("/") or "/"
    return c == p or c.startswith(p if p.endswith("/") else p + "/")


def check_apart(output: str, inputs: Iterable[str], default: str | None = None) -> None:
    """Refuse an output that equals, contains or lies inside any input location.

    Overwriting such a folder would delete the data the job is reading.  ``default`` is
    the file system of paths that name none, the session's own unless given."""
    default = default or _default_file_system()
    out = qualify(output, default)
    for raw in split_path_list(list(inputs)):
        inp = qualify(_glob_free_prefix(raw), default)
        if _inside(inp, out) or _inside(out, inp):
            raise ValueError(f"output {output!r} overlaps input {raw!r}; refusing to overwrite it")
