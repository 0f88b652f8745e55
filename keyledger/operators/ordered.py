"""Ordered scans: running aggregates in a total order, without one task per key.

Many stream semantics are prefix computations in arrival order: running counts
after each record, the latest table value an event sees (as-of), the highest
event time seen so far (stream time).  A window function partitioned by the key
alone would send a hot key, or a whole order type, through a single task.

``ordered_scan`` instead cuts each key's sequence into buckets of the leading
order column (a time or an offset range).  The rows are shuffled once, on
(key, bucket), and a window pass gives each row its running value inside the
bucket.  The buckets' totals (one small row per non-empty bucket) get an
exclusive prefix over the buckets of the key, which is joined back on
(key, bucket).  No task holds more than one bucket of one key, and the
carried table has one row per non-empty (key, bucket), whatever the volume.
The bucket must be non-decreasing along the order, which holds when it is a
floor of the leading order column.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Scan:
    """One running aggregate: output column ``name`` over ``expr``.

    kind is ``sum`` (running sum, 0 before any row), ``max`` (running
    maximum), ``xor`` (running exclusive or of whole numbers, 0 before any
    row), ``last`` (value of the latest row where expr is not null) or
    ``first`` (value of the earliest row where expr is not null).
    """

    name: str
    expr: Column
    kind: str


_B = "_scan_bucket"


def _window_agg(kind: str, c: Column, spec) -> Column:
    if kind == "sum":
        return F.sum(c).over(spec)
    if kind == "max":
        return F.max(c).over(spec)
    if kind == "xor":
        return F.bit_xor(c).over(spec)
    if kind == "last":
        return F.last(c, ignorenulls=True).over(spec)
    return F.first(c, ignorenulls=True).over(spec)


def _bucket_totals(d: DataFrame, by: list[str], order: list[Column], inputs: dict[str, Scan]) -> DataFrame:
    """One row per bucket with the total of each scan, under the given names.

    Sums and maxima are added up before anything is shuffled; the first and last
    values come from the rows in order."""
    plain = {"sum": F.sum, "max": F.max, "xor": F.bit_xor}
    if {s.kind for s in inputs.values()} <= set(plain):
        return d.groupBy(*by).agg(*[plain[s.kind](s.expr).alias(i) for i, s in inputs.items()])
    ordered = Window.partitionBy(*by).orderBy(*order)
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    w = d.select(*by, *[_window_agg(s.kind, s.expr, whole).alias(i) for i, s in inputs.items()],
                 F.row_number().over(ordered).alias("_scan_rn"))
    return w.where("_scan_rn = 1").drop("_scan_rn")


def ordered_scan(df: DataFrame, keys: list[str], bucket: Column, order: list[Column],
                 scans: list[Scan], inclusive: bool = True, distinct: bool = False,
                 bucket_name: str | None = None, partitions: int | None = None) -> DataFrame:
    """Add one column per scan: its aggregate over the rows of the same key
    that come before the row in ``order`` (and the row itself when
    ``inclusive``).  Key columns must not be null.

    The rows are shuffled once, on (key, bucket).  Within that partitioning
    one window pass computes each row's running value inside its bucket; the
    buckets' totals get an exclusive prefix over the buckets of the key and are
    joined back on (key, bucket), which the rows are already partitioned by.
    ``bucket_name`` keeps the bucket as a column: grouping by it and the keys
    then needs no further shuffle.  ``partitions`` deals the rows to so many
    tasks, for callers whose next step keeps much of a task's rows in memory.

    With ``distinct``, rows of one key that are equal in ``order`` are copies of
    one row, and one is kept.  That is for maxima, which copies don't change.
    """
    for s in scans:
        if s.kind not in ("sum", "max", "xor", "last", "first"):
            raise ValueError(f"unknown scan kind {s.kind}")
        if distinct and s.kind != "max":
            raise ValueError(f"copies would change a scan of kind {s.kind}")
    ins = [f"_scan_in{i}" for i in range(len(scans))]
    d = df.withColumn(_B, bucket).dropna(subset=[*keys, _B])

    part = Window.partitionBy(*keys, _B).orderBy(*order)
    upto = part.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    # A scanned column is read in place: a copy of it would be shuffled as well.
    cols = [_window_agg(s.kind, s.expr, upto).alias(i + "_in") for i, s in zip(ins, scans)]
    rows = d.repartition(partitions, *keys, _B) if partitions else d
    if distinct:
        place = F.struct(*order)
        w = rows.select("*", *cols, place.eqNullSafe(F.lag(place).over(part)).alias("_scan_copy"))
        w = w.where("not _scan_copy")
    else:
        w = rows.select("*", *cols)

    totals = _bucket_totals(d, [*keys, _B], order, dict(zip(ins, scans)))
    before = Window.partitionBy(*keys).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    prefix = totals.select(*keys, _B, *[_window_agg(s.kind, F.col(i), before)
                                        .alias(i + "_carry") for i, s in zip(ins, scans)])

    out = w.join(prefix, on=[*keys, _B], how="inner")
    res = []
    for i, s in zip(ins, scans):
        inside, carry = F.col(i + "_in"), F.col(i + "_carry")
        if s.kind == "sum":
            e = F.coalesce(carry, F.lit(0)) + F.coalesce(inside, F.lit(0))
        elif s.kind == "xor":
            e = F.coalesce(carry, F.lit(0)).bitwiseXOR(F.coalesce(inside, F.lit(0)))
        elif s.kind == "max":
            e = F.greatest(carry, inside)
        elif s.kind == "last":
            e = F.coalesce(inside, carry)
        else:
            e = F.coalesce(carry, inside)
        res.append(e.alias(s.name))
    keep = [c for c in df.columns if c not in {s.name for s in scans}]
    if bucket_name:
        res.append(F.col(_B).alias(bucket_name))
    return out.select(*keep, *res)


def time_bucket(ts_ms: Column, width_ms: int) -> Column:
    """Bucket number of an epoch-millisecond time (floor division)."""
    return F.floor(ts_ms / F.lit(width_ms)).cast("long")


def offset_bucket(offset: Column, width: int) -> Column:
    """Bucket number of a log offset."""
    return F.floor(offset / F.lit(width)).cast("long")


def global_position(df: DataFrame, order: list[Column], bucket: Column, name: str = "position"
                    ) -> DataFrame:
    """1-based position of each row in a total ``order`` of the whole frame,
    without a single-task window: the bucket must be non-decreasing along the
    order (for a descending time order, the negated time bucket)."""
    d = df.withColumn("_scan_all", F.lit(0))
    out = ordered_scan(d, ["_scan_all"], bucket, order,
                       [Scan(name, F.lit(1).cast("long"), "sum")])
    return out.drop("_scan_all").withColumn(name, F.col(name).cast("long"))
