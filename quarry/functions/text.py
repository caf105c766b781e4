"""Splitting delimited text lines into fields and tokens.

Two splitting rules are in use:

* ``split_fields(..., drop_trailing_empty=False)`` splits on a literal delimiter and keeps
  every field, including empty ones at the end.  Used for the pipe-separated log and rule
  lines, where field positions matter.
* ``split_fields(..., drop_trailing_empty=True)`` (one-character delimiters) follows the classic "split a line on one
  character" convention of JVM string splitting: leading and inner empty fields are kept,
  trailing empty fields are dropped, an empty line gives one empty field and a line made
  only of delimiters gives none.  Used for words and space-separated records.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _literal_pattern(delimiter: str) -> str:
    # Spark's split takes a Java regex; quote the delimiter so '|' or '.' stay literal.
    return "\\Q" + delimiter + "\\E"


def split_fields(line: Column, delimiter: str, drop_trailing_empty: bool = False) -> Column:
    """Split ``line`` on a literal ``delimiter``; NULL stays NULL."""
    pattern = _literal_pattern(delimiter)
    if not drop_trailing_empty:
        return F.split(line, pattern, -1)
    stripped = F.rtrim(line, F.lit(delimiter))  # linear, however long a run of delimiters is
    return (F.when(line == "", F.array(F.lit("")))
            .when(stripped == "", F.array().cast("array<string>"))
            .otherwise(F.split(stripped, pattern, -1)))


def tokens(line: Column) -> Column:
    """Words of a text line: split on U+0020 only, nothing normalised."""
    return split_fields(line, " ", drop_trailing_empty=True)


def render_pair(key: Column, count: Column) -> Column:
    """Text form of a (key, count) pair: ``(red,3)``."""
    return F.concat(F.lit("("), key, F.lit(","), count.cast("string"), F.lit(")"))


def render_nested_pair(group: Column, item: Column, count: Column) -> Column:
    """Text form of a (group, (item, count)) pair: ``(java,(ann,3))``."""
    return F.concat(F.lit("("), group, F.lit(",("), item, F.lit(","),
                    count.cast("string"), F.lit("))"))
