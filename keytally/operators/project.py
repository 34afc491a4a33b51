"""Projections of catalog records: a typed field by name, a field by position,
and shaping rows to a target schema by position."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType, _parse_datatype_string


def _as_type(t: DataType | str) -> DataType:
    return _parse_datatype_string(t) if isinstance(t, str) else t


def select_field(df: DataFrame, name: str | int, expect: DataType | str | None = None) -> DataFrame:
    """The column ``name`` as stored, after checking the schema declares it with
    type ``expect``.  Nothing is converted; the check runs before any job.  An
    integer ``name`` is a zero-based position (see :func:`field_at`)."""
    if isinstance(name, int):
        picked = field_at(df, name)
        return select_field(picked, picked.columns[0], expect) if expect is not None else picked
    fields = {f.name: f for f in df.schema.fields}
    if name not in fields:
        raise ValueError(f"no column {name!r}; columns are {list(fields)}")
    if expect is not None and fields[name].dataType != _as_type(expect):
        raise TypeError(
            f"column {name!r} is {fields[name].dataType.simpleString()}, "
            f"expected {_as_type(expect).simpleString()}"
        )
    return df.select(name)


def field_at(df: DataFrame, index: int) -> DataFrame:
    """The zero-based ``index``-th column, with its own name and type."""
    cols = df.columns
    if not 0 <= index < len(cols):
        raise IndexError(f"position {index} is outside the {len(cols)} columns {cols}")
    return df.select(df[cols[index]])


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Fill ``schema`` by position: the i-th column takes the i-th field's name
    and type.  Too few columns is an error; a value the target type cannot hold
    fails the job, it never wraps."""
    if len(df.columns) < len(schema.fields):
        raise ValueError(
            f"{len(df.columns)} columns cannot fill the {len(schema.fields)} fields of {schema.simpleString()}"
        )
    return df.select(*[_fit(F.col(c), f.name, f.dataType) for c, f in zip(df.columns, schema.fields)])


def _fit(c, name: str, t: DataType):
    # A value the target type cannot hold fails the job whatever the session's
    # ANSI setting, instead of wrapping or turning into null.
    lost = c.isNotNull() & c.try_cast(t).isNull()
    message = F.lit(f"value does not fit {t.simpleString()} column {name}")
    return F.when(lost, F.raise_error(message)).otherwise(c.cast(t)).alias(name)
