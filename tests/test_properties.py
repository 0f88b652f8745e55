"""Randomised checks of the core operators against brute-force definitions."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from keyledger.operators.joins import interval_join
from keyledger.operators.ordered import Scan, ordered_scan, time_bucket
from keyledger.operators.windows import sliding_windows

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

rows_st = st.lists(
    st.tuples(st.sampled_from(["hot", "hot", "hot", "a", "b"]),   # one key holds most rows
              st.integers(0, 50_000),                             # time, ms
              st.one_of(st.none(), st.integers(-5, 5))),          # value, nullable
    min_size=1, max_size=60)


def _with_ids(rows):
    return [(k, t, v, i) for i, (k, t, v) in enumerate(rows)]


@SETTINGS
@given(rows=rows_st, inclusive=st.booleans(), width=st.sampled_from([1000, 7000, 60_000]))
def test_ordered_scan_matches_brute_force(spark, rows, inclusive, width):
    data = _with_ids(rows)
    df = spark.createDataFrame(data, "k string, t long, v int, i long")
    out = ordered_scan(df, ["k"], time_bucket(F.col("t"), width), [F.col("t"), F.col("i")],
                       [Scan("s", F.col("v"), "sum"), Scan("m", F.col("v"), "max"),
                        Scan("l", F.col("v"), "last"), Scan("f", F.col("v"), "first")],
                       inclusive=inclusive)
    got = {r.i: (r.s, r.m, r.l, r.f) for r in out.collect()}
    for k, t, v, i in data:
        before = sorted((t2, i2, v2) for k2, t2, v2, i2 in data
                        if k2 == k and ((t2, i2) < (t, i) or (inclusive and i2 == i)))
        vals = [v2 for _, _, v2 in before if v2 is not None]
        expected = (sum(vals), max(vals) if vals else None, vals[-1] if vals else None,
                    vals[0] if vals else None)
        assert got[i] == expected, (k, t, v, i)


@SETTINGS
@given(left=st.lists(st.tuples(st.sampled_from(["hot", "hot", "x"]), st.integers(0, 40_000)),
                     max_size=30),
       right=st.lists(st.tuples(st.sampled_from(["hot", "x", "y"]), st.integers(0, 40_000)),
                      max_size=30),
       how=st.sampled_from(["inner", "left", "outer"]))
def test_interval_join_matches_brute_force(spark, left, right, how):
    d = 5000
    ldf = spark.createDataFrame([(k, t, i) for i, (k, t) in enumerate(left)],
                                "k string, lt long, li long")
    rdf = spark.createDataFrame([(k, t, i) for i, (k, t) in enumerate(right)],
                                "k string, rt long, ri long")
    got = list((r.li, r.ri) for r in interval_join(ldf, rdf, "k", "lt", "rt", d, how,
                                                     ["li"], ["ri"]).collect())
    pairs = [(i, j) for i, (k, t) in enumerate(left) for j, (k2, t2) in enumerate(right)
             if k == k2 and abs(t - t2) <= d]
    expected = list(pairs)
    if how in ("left", "outer"):
        expected += [(i, None) for i in range(len(left)) if all(p[0] != i for p in pairs)]
    if how == "outer":
        expected += [(None, j) for j in range(len(right)) if all(p[1] != j for p in pairs)]

    def key(p):
        return (p[0] is None, p[0] or 0, p[1] is None, p[1] or 0)

    assert sorted(got, key=key) == sorted(expected, key=key)


@SETTINGS
@given(rows=st.lists(st.tuples(st.sampled_from(["hot", "hot", "z"]), st.integers(0, 200_000)),
                     min_size=1, max_size=50),
       d=st.sampled_from([999, 3000, 5000]))
def test_sliding_windows_match_brute_force(spark, rows, d):
    df = spark.createDataFrame(rows, "k string, t long")
    got = {(r.k, r.window_start_ms): r.n for r in
           sliding_windows(df, ["k"], "t", d, {"n": F.lit(1)}).collect()}
    expected = {}
    for key in {k for k, _ in rows}:
        ts = [t for k, t in rows if k == key]
        for s in {t - d for t in ts} | {t + 1 for t in ts}:
            n = sum(1 for t in ts if s <= t <= s + d)
            if n:
                expected[(key, s)] = n
    assert got == expected
