"""Time arithmetic as Column expressions, independent of the session time zone.

Instants (``timestamp``) and wall-clock times (``timestamp_ntz``) are converted
through epoch microseconds so that no result depends on
``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def micros(ts) -> Column:
    """Epoch microseconds of an instant."""
    return F.unix_micros(_c(ts))


def millis(ts) -> Column:
    """Epoch milliseconds of an instant, rounded down."""
    return F.unix_millis(_c(ts))


def instant_from_micros(us) -> Column:
    return F.timestamp_micros(_c(us))


def instant_from_millis(ms) -> Column:
    return F.timestamp_millis(_c(ms))


def wall_micros(ntz) -> Column:
    """Microseconds of a wall-clock time since 1970-01-01 00:00 on the same clock."""
    return F.timestamp_diff("MICROSECOND", F.expr(_EPOCH_NTZ), _c(ntz))


def wall_from_micros(us) -> Column:
    """Wall-clock time ``us`` microseconds after 1970-01-01 00:00."""
    return F.timestamp_add("MICROSECOND", _c(us), F.expr(_EPOCH_NTZ))


def utc_wall_clock(ts) -> Column:
    """An instant shown as UTC wall-clock time (``timestamp_ntz``)."""
    return wall_from_micros(micros(ts))


def local_wall_clock(ts, zone: str) -> Column:
    """An instant shown as wall-clock time in ``zone``, daylight saving included."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall_clock(ts))


def floor_to(ms: Column, size_ms: int | Column) -> Column:
    """Largest multiple of ``size_ms`` not above ``ms`` (epoch aligned)."""
    return ms - F.pmod(ms, F.lit(size_ms))
