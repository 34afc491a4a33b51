"""Column functions for breaking text into lines and tokens.

All of them are built from Spark's own expressions, so they stay inside
whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

TAB = "\t"
SPACE = " "

# Line terminators recognised inside a multi-line value: CRLF, lone CR, LF.
_LINE_BREAK = r"\r\n|\r|\n"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_tokens(line: Column | str, sep: str) -> Column:
    """Tokens of ``line`` separated by the one-character ``sep``.

    The rule is that of a plain string split with trailing empty tokens
    dropped: trailing separators are removed first, a non-empty line made only
    of separators has no tokens, every other empty token is kept, and the
    empty line is a single empty token.  Case, punctuation and other
    whitespace stay inside tokens.  A null line has no tokens (null array).
    """
    c = _col(line)
    return tokens_from_trimmed(c, trim_separators(c, sep), sep)


def trim_separators(line: Column | str, sep: str) -> Column:
    """``line`` without its trailing ``sep`` characters."""
    if len(sep) != 1:
        raise ValueError("the separator must be exactly one character")
    return F.rtrim(_col(line), F.lit(sep))


def tokens_from_trimmed(line: Column, trimmed: Column, sep: str) -> Column:
    """The tokens of :func:`split_tokens`, given the line and its trimmed form.

    Jobs that explode tokens project the trimmed line once and pass it here, so
    the trim is not evaluated twice per line inside the generator."""
    if len(sep) != 1:
        raise ValueError("the separator must be exactly one character")
    pattern = sep if sep in (SPACE, TAB) else re.escape(sep)
    # Spark's split keeps trailing empty tokens, and splits "" into [""]: the
    # empty line keeps that single token, a line of only separators gets none.
    return (
        F.when(line == F.lit(""), F.array(F.lit("")))
        .when(trimmed == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, pattern, -1))
    )


def text_lines(value: Column | str) -> Column:
    """Lines of a multi-line value, split at LF, CR or CRLF.

    A final terminator adds no empty line, the empty value is one empty line
    and a null value has no lines.
    """
    c = _col(value)
    body = F.regexp_replace(c, r"(\r\n|\r|\n)\z", "")
    return F.split(body, _LINE_BREAK, -1)


def token_count(line: Column | str, sep: str) -> Column:
    """Number of ``sep`` tokens of a line, as a 64-bit integer (0 for null)."""
    return F.coalesce(F.size(split_tokens(line, sep)), F.lit(0)).cast("bigint")
