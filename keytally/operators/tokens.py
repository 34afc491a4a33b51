"""Row-per-token expansion of text lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keytally.functions.text import split_tokens, tokens_from_trimmed, trim_separators

_LINE, _TRIMMED = "__keytally_line", "__keytally_trimmed"


def explode_tokens(
    df: DataFrame, line: str, sep: str, keep: Sequence[str] = (), name: str = "word"
) -> DataFrame:
    """One row per token occurrence of ``df[line]``, duplicates and empty tokens kept.

    ``keep`` names columns carried along from the token's line.  The plan is a
    projection (the line and its trimmed form, trimmed once) and a single
    ``Generate`` over the scan, so only ``line`` and ``keep`` are read.
    """
    trimmed = df.select(*keep, F.col(line).alias(_LINE), trim_separators(F.col(line), sep).alias(_TRIMMED))
    tokens = tokens_from_trimmed(F.col(_LINE), F.col(_TRIMMED), sep)
    return trimmed.select(*keep, F.explode(tokens).alias(name))


def split_column(df: DataFrame, line: str, sep: str, keep: Sequence[str] = ()) -> DataFrame:
    """Each line with its array of tokens, one row per input row."""
    return df.select(*keep, split_tokens(F.col(line), sep).alias("tokens"))
