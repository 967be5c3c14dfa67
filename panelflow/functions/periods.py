"""Year text handling.

Landed years are text. The load accepts text that, with surrounding blanks
removed, is digits with an optional sign within the 32-bit integer range;
other text rejects the batch. Analyses of current values accept unsigned
digits only.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c) -> Column:
    """Text with leading and trailing blanks (spaces) removed."""
    return F.trim(_col(c))


def load_year(c) -> Column:
    """Year as the load stores it: trimmed signed digits in int range, else null."""
    t = trimmed(c)
    return F.when(t.rlike(r"^[+-]?[0-9]+\z"), t.try_cast("int"))


def digit_year(c) -> Column:
    """Year of a record for current-value analyses: trimmed unsigned digits in int range."""
    t = trimmed(c)
    return F.when(t.rlike(r"^[0-9]+\z"), t.try_cast("int"))


def year_problem(c) -> Column:
    """Why a year text is not clean: ``null``, ``padded``, ``invalid``, or null when clean."""
    col = _col(c)
    return (F.when(col.isNull(), F.lit("null"))
            .when(load_year(col).isNull(), F.lit("invalid"))
            .when(trimmed(col) != col, F.lit("padded")))
