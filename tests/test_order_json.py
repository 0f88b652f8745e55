"""JSON order decoding and encoding against a plain-Python statement of the
message format, record by record."""

import json
import re
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from keyledger.plans import order_json as oj
from keyledger.sources import order_json as codec
from tests.conftest import data

ORDER_FIELDS = {"orderId", "locationId", "finalAmount", "orderType", "orderLineItems",
                "orderedDateTime"}
LINE_FIELDS = {"item", "count", "amount"}
TIME_RE = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?$", re.ASCII)
INT_RE = re.compile(r"^-?\d+$", re.ASCII)


class Bad(Exception):
    pass


def _pairs(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise Bad("duplicate key")
    return dict(pairs)


def _const(_):
    raise Bad("non-numeric constant")


def _int(v, bits):
    if v is None:
        return None
    if isinstance(v, bool):
        raise Bad("bool")
    if isinstance(v, int):
        n = v
    elif isinstance(v, str) and INT_RE.match(v):
        n = int(v)
    else:
        raise Bad("not an integer")
    if not -(2 ** (bits - 1)) <= n < 2 ** (bits - 1):
        raise Bad("out of range")
    return n


def _amount(v):
    if v is None:
        return None
    if isinstance(v, bool) or not isinstance(v, (int, Decimal)):
        raise Bad("not a number")
    d = Decimal(v).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    if abs(d) >= Decimal(10) ** 16:
        raise Bad("too large")
    return d


def _text(v):
    if v is None or isinstance(v, str):
        return v
    raise Bad("not text")


def _time(v):
    if v is None:
        return None
    if not isinstance(v, str) or not TIME_RE.match(v):
        raise Bad("not a time")
    head, _, frac = v.partition(".")
    try:
        t = datetime.strptime(head, "%Y-%m-%dT%H:%M:%S")
    except ValueError:
        raise Bad("invalid time") from None
    if frac:
        t = t.replace(microsecond=int((frac + "000000")[:6]))
    return t


def py_decode(payload):
    """(status, fields) of a raw payload per the order message format."""
    if payload is None:
        return "tombstone", None
    try:
        obj = json.loads(payload, parse_float=Decimal, object_pairs_hook=_pairs,
                         parse_constant=_const)
    except (ValueError, Bad):
        return "bad", None
    if obj is None:
        return "tombstone", None
    try:
        if not isinstance(obj, dict) or not set(obj) <= ORDER_FIELDS:
            raise Bad("shape")
        ot = obj.get("orderType")
        if ot is not None and ot not in ("GENERAL", "RESTAURANT"):
            raise Bad("type")
        items = obj.get("orderLineItems")
        if items is not None:
            if not isinstance(items, list):
                raise Bad("items")
            out = []
            for it in items:
                if not isinstance(it, dict) or not set(it) <= LINE_FIELDS:
                    raise Bad("item")
                out.append((_text(it.get("item")), _int(it.get("count"), 32),
                            _amount(it.get("amount"))))
            items = out
        return "ok", (_int(obj.get("orderId"), 64), _text(obj.get("locationId")),
                      _amount(obj.get("finalAmount")), ot, items, _time(obj.get("orderedDateTime")))
    except Bad:
        return "bad", None


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_decode_matches_python_reference(spark, dataset):
    base = data(dataset)
    raw = {(r.msg_partition, r.msg_offset): r.payload for r in
           spark.read.parquet(f"{base}/order_json.parquet").collect()}
    got = oj.order_json_decode(spark, base).collect()
    assert len(got) == len(raw)
    mismatches = []
    for r in got:
        status, fields = py_decode(raw[(r.msg_partition, r.msg_offset)])
        items = None if r.line_items is None else [(i.item, i["count"], i.amount)
                                                   for i in r.line_items]
        mine = (r.status, None if r.status != "ok" else
                (r.order_id, r.location_id, r.final_amount, r.order_type, items, r.ordered_at))
        if mine != (status, fields):
            mismatches.append((raw[(r.msg_partition, r.msg_offset)], mine, (status, fields)))
    assert not mismatches, mismatches[:3]


def test_views_agree(spark):
    base = data("odd")
    dec = oj.order_json_decode(spark, base)
    counts = {r.status: r["count"] for r in dec.groupBy("status").count().collect()}
    assert oj.order_json_ingest_job(spark, base).count() == counts.get("ok", 0)
    dead = oj.order_json_dead_letter(spark, base)
    assert dead.count() == counts.get("bad", 0)
    assert dead.where(F.col("reason").isNull() | (F.col("reason") == "")).count() == 0
    summary = oj.order_json_skip_summary(spark, base).collect()
    assert sum(r.decoded for r in summary) == counts.get("ok", 0)
    assert all(r.records == r.decoded + r.skipped + r.tombstones for r in summary)


def test_dead_letters_keep_raw_payload(spark):
    base = data("odd")
    raw = {(r.msg_partition, r.msg_offset): r.payload for r in
           spark.read.parquet(f"{base}/order_json.parquet").collect()}
    for r in oj.order_json_dead_letter(spark, base).collect():
        assert r.payload == raw[(r.msg_partition, r.msg_offset)]


@pytest.mark.parametrize("budget", [0, 2, 5])
def test_error_budget_brute_force(spark, budget):
    base = data("odd")
    rows = oj.order_json_decode(spark, base).select("msg_partition", "msg_offset", "status") \
        .collect()
    expected = {}
    for p in {r.msg_partition for r in rows}:
        bad = sorted(r.msg_offset for r in rows if r.msg_partition == p and r.status == "bad")
        at = bad[budget] if len(bad) > budget else None
        expected[p] = (len(bad), at, "FAIL" if at is not None else "CONTINUE")
    got = {r.msg_partition: (r.bad_records, r.failed_at_offset, r.outcome)
           for r in oj.order_json_error_budget(spark, base, budget).collect()}
    assert got == expected


def _py_time(t):
    if t is None:
        return None
    s = t.strftime("%Y-%m-%dT%H:%M:%S")
    return s + ("." + f"{t.microsecond:06d}".rstrip("0") if t.microsecond else "")


def _py_amount(d):
    return None if d is None else format(d.quantize(Decimal("0.01")), "f")


def py_encode(r):
    def s(v):
        return "null" if v is None else json.dumps(v, ensure_ascii=False)

    def num(v):
        return "null" if v is None else str(v)

    items = "null" if r.line_items is None else "[" + ",".join(
        '{"item":%s,"count":%s,"amount":%s}' % (s(i.item), num(i["count"]),
                                                 _py_amount(i.amount) or "null")
        for i in r.line_items) + "]"
    return ('{"orderId":%s,"locationId":%s,"finalAmount":%s,"orderType":%s,'
            '"orderLineItems":%s,"orderedDateTime":%s}') % (
        num(r.order_id), s(r.location_id), _py_amount(r.final_amount) or "null",
        s(r.order_type), items, s(_py_time(r.ordered_at)))


@pytest.mark.parametrize("dataset", ["odd", "sf0.001"])
def test_encode_matches_python_reference(spark, dataset):
    base = data(dataset)
    recs = {(r.msg_partition, r.msg_offset): r for r in
            spark.read.parquet(f"{base}/order_events.parquet").collect()}
    got = oj.order_json_encode(spark, base).collect()
    assert len(got) == len(recs)
    for r in got:
        assert r.json == py_encode(recs[(r.msg_partition, r.msg_offset)])


def test_encode_then_decode_round_trips(spark):
    base = data("odd")
    enc = oj.order_json_encode(spark, base).withColumnRenamed("json", "payload")
    dec = oj.classify(enc)
    src = spark.read.parquet(f"{base}/order_events.parquet").dropDuplicates(
        ["msg_partition", "msg_offset"])
    j = dec.alias("d").join(src.alias("s"), ["msg_partition", "msg_offset"])
    # Types other than GENERAL / RESTAURANT are not decodable by design.
    j = j.where(F.col("s.order_type").isNull() | F.col("s.order_type").isin("GENERAL",
                                                                             "RESTAURANT"))
    assert j.where(F.col("d.status") != "ok").count() == 0
    for c in ("order_id", "location_id", "final_amount", "order_type", "line_items",
              "ordered_at"):
        assert j.where(~F.col(f"d.{c}").eqNullSafe(F.col(f"s.{c}"))).count() == 0, c


def test_trace_lines_format(spark):
    base = data("odd")
    lines = oj.orders_trace_lines(spark, base)
    enc = oj.order_json_encode(spark, base)
    j = lines.join(enc, ["msg_partition", "msg_offset"])
    expected = F.concat(F.lit("[orders]: "), F.coalesce("msg_key", F.lit("null")), F.lit(", "),
                        F.col("json"))
    assert j.where(F.col("line") != expected).count() == 0
    assert lines.where(F.col("line").contains("\n")).count() == 0


def test_amounts_are_rounded_once(spark):
    amounts = {"0.00499999999999999999999": "0.00", "0.005": "0.01", "1.005": "1.01", "-2.675": "-2.68", "7": "7.00",
               "12.344999999999999999": "12.34"}
    rows = [(0, k, None, f'{{"finalAmount":{a}}}') for k, a in enumerate(amounts)]
    raw = spark.createDataFrame(rows, "msg_partition int, msg_offset long, msg_key string, payload string")
    found = [str(r.final_amount) for r in oj.classify(raw).orderBy("msg_offset").collect()]
    assert found == list(amounts.values())


def test_order_times_ignore_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Chicago")  # 02:30 does not exist there that day
    try:
        time = F.expr("timestamp_ntz'2026-03-08 02:30:00.120'")
        assert spark.range(1).select(codec.time_text(time)).first()[0] == "2026-03-08T02:30:00.12"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
