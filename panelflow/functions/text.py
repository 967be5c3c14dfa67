"""String expressions for codes and names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pad_code(c, width: int = 3) -> Column:
    """Blank-pad a code to ``width`` characters, as a fixed-width code column stores it.

    Longer codes are kept whole (the load never admits them, so nothing is cut).
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.when(F.length(col) >= width, col).otherwise(F.rpad(col, width, " "))


def codepoint_key(c) -> Column:
    """Sort key that orders text by Unicode code point.

    Spark's default string order compares UTF-8 bytes, which agrees with
    code-point order; the binary cast makes that explicit and independent of
    any collation setting.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.encode(col, "UTF-8")
