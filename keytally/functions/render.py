"""Text renderings of key-count pairs, and their parsing back.

Keys are printed as Spark casts them to string, with a null key printed as
``null``; nothing is quoted or escaped, so a trailing space or an embedded tab
stays where it was.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Output line layouts: key<TAB>count, (key,count) and key: count.
STYLES = ("tsv", "tuple", "report")


def as_text(c: Column) -> Column:
    """A value as unescaped text, null printed as ``null``."""
    return F.coalesce(c.cast("string"), F.lit("null"))


def pair_line(key: Column, value: Column, style: str) -> Column:
    """One output line for a key and its count, in the given style."""
    k, v = as_text(key), as_text(value)
    if style == "tsv":
        return F.concat(k, F.lit("\t"), v)
    if style == "tuple":
        return F.concat(F.lit("("), k, F.lit(","), v, F.lit(")"))
    if style == "report":
        return F.concat(k, F.lit(": "), v)
    raise ValueError(f"unknown style {style!r}; expected one of {STYLES}")


# The count is always the digits after the last separator, so a greedy key
# group takes every tab, comma or colon that belongs to the key.
_PARSE = {
    "tsv": r"(?s)^(.*)\t(-?[0-9]+)$",
    "tuple": r"(?s)^\((.*),(-?[0-9]+)\)$",
    "report": r"(?s)^(.*): (-?[0-9]+)$",
}


def parse_pair(line: Column, style: str) -> tuple[Column, Column]:
    """Key text and 64-bit count of a written line."""
    pattern = _PARSE[style]
    key = F.regexp_extract(line, pattern, 1)
    cnt = F.regexp_extract(line, pattern, 2).cast("bigint")
    return key, cnt
