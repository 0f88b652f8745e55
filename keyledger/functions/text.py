"""String expressions with Unicode semantics (code points, locale-free case)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def equals_ignore_case(col, text: str) -> Column:
    """Case-insensitive equality.  Both sides are upper- then lower-cased, so
    letters whose case forms differ (long s, Kelvin sign) still compare equal
    to their plain counterparts."""
    return F.lower(F.upper(_c(col))) == F.lit(text.upper().lower())


def code_points(col) -> Column:
    """A string's code points as an array; the empty string gives ``[""]``."""
    c = _c(col)
    return F.when(c == F.lit(""), F.array(F.lit(""))).otherwise(
        F.regexp_extract_all(c, F.lit("(?s)."), F.lit(0)))


def space_pieces(col) -> Column:
    """Split at every single space, keeping empty pieces between and before
    spaces but removing trailing empty pieces; ``""`` gives ``[""]`` and a
    string of spaces gives ``[]``."""
    c = _c(col)
    stripped = F.regexp_replace(c, F.lit(r" +\z"), F.lit(""))
    return (F.when(c == F.lit(""), F.array(F.lit("")))
            .when(stripped == F.lit(""), F.array().cast("array<string>"))
            .otherwise(F.split(stripped, F.lit(" "), -1)))


def utf8_bytes(col) -> Column:
    return F.octet_length(_c(col))
