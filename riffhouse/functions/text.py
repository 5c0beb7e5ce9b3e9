"""Small text parsers shared by several jobs, as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_int32_col(name: str) -> Column:
    """``parse_int32`` for a column given by name."""
    c = F.col(name)
    return F.when(c.rlike(r"^-?[0-9]+\z"), c.try_cast("int"))


def is_bad_int32(name: str) -> Column:
    """True where the text is present but is not a whole 32-bit number."""
    c = F.col(name)
    return c.isNotNull() & parse_int32_col(name).isNull()


def parse_int64(c: Column) -> Column:
    """An optional ``-`` and ASCII digits within 64-bit range, else NULL."""
    return F.when(c.rlike(r"^-?[0-9]+\z"), c.try_cast("long"))


def duration_seconds(c: Column) -> Column:
    """Seconds of a length ``m:ss``, ``mm:ss`` or ``h:mm:ss``; NULL otherwise.

    Every field is ASCII digits; the fields after the first are two digits
    below 60. A length beyond 64-bit range is NULL too.
    """
    m = r"^([0-9]+):([0-5][0-9])\z"
    h = r"^([0-9]+):([0-5][0-9]):([0-5][0-9])\z"

    def seconds(pattern: str, group: int, unit: int) -> Column:
        return F.try_multiply(F.regexp_extract(c, pattern, group).try_cast("long"), F.lit(unit))

    mm_ss = F.try_add(seconds(m, 1, 60), seconds(m, 2, 1))
    h_mm_ss = F.try_add(F.try_add(seconds(h, 1, 3600), seconds(h, 2, 60)), seconds(h, 3, 1))
    return F.when(c.rlike(m), mm_ss).when(c.rlike(h), h_mm_ss)
