"""Calling a function of a shipped native shared library on the workers.

The library file travels with ``addFile``; each Python worker opens it once
with ``ctypes`` and calls the symbol once per value of an Arrow batch, with
null in giving null out.  A missing library or symbol fails the job.
"""

from __future__ import annotations

import ctypes

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from keytally.operators.shipping import ship_file, ship_library, shipped_path

# ctypes equivalents of the Spark types a native function may take or return.
_CTYPES = {
    "double": ctypes.c_double,
    "float": ctypes.c_float,
    "int": ctypes.c_int32,
    "bigint": ctypes.c_int64,
}
_ARROW = {"double": pa.float64(), "float": pa.float32(), "int": pa.int32(), "bigint": pa.int64()}

_OPENED: dict[tuple, object] = {}


def _symbol(lib_name: str, symbol: str, arg_types: tuple[str, ...], return_type: str):
    signature = (lib_name, symbol, arg_types, return_type)
    handle = _OPENED.get(signature)
    if handle is None:
        lib = ctypes.CDLL(shipped_path(lib_name))
        handle = getattr(lib, symbol)  # AttributeError: unknown symbol
        handle.argtypes = [_CTYPES[t] for t in arg_types]
        handle.restype = _CTYPES[return_type]
        _OPENED[signature] = handle
    return handle


def native_function(
    spark: SparkSession, library: str, symbol: str, arg_types: tuple[str, ...] = ("double",), return_type: str = "double"
):
    """A column function calling ``symbol`` of the shared library at ``library``.

    The returned callable takes one column per argument type; the columns are
    cast to those types before the call."""
    for t in (*arg_types, return_type):
        if t not in _CTYPES:
            raise ValueError(f"unsupported native type {t!r}; use one of {sorted(_CTYPES)}")
    ship_library(spark)
    lib_name = ship_file(spark, library)
    arg_types = tuple(arg_types)

    @F.arrow_udf(return_type)
    def call(*cols: pa.Array) -> pa.Array:
        fn = _symbol(lib_name, symbol, arg_types, return_type)
        rows = zip(*[c.to_pylist() for c in cols])
        return pa.array([None if None in row else fn(*row) for row in rows], _ARROW[return_type])

    def apply(*columns: Column | str) -> Column:
        if len(columns) != len(arg_types):
            raise TypeError(f"{symbol} takes {len(arg_types)} arguments")
        cast = [(F.col(c) if isinstance(c, str) else c).cast(t) for c, t in zip(columns, arg_types)]
        return call(*cast)

    return apply
