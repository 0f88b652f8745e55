"""JSON codec of order messages, as Column expressions.

Decoding parses each payload once into a VARIANT (exact decimals, typed
scalars) and validates it against the order message format with built-in
expressions only, so a whole raw log decodes inside whole-stage code without
Python.  A payload decodes when it is one JSON object whose fields are only
the six order fields (each may be missing or null), line items being objects
with only ``item``, ``count`` and ``amount``:

* ``orderId`` and ``count`` are integers; digit strings are accepted;
* ``finalAmount`` and ``amount`` are JSON numbers, rounded half up to cents;
* ``orderType`` is exactly ``GENERAL`` or ``RESTAURANT``;
* ``orderedDateTime`` is ``yyyy-MM-ddTHH:mm:ss`` with an optional fraction,
  cut to microseconds.

A null payload, or the JSON literal ``null``, is a tombstone, not an error.
Encoding writes the same format back: compact, fields in the order above,
nulls written out, amounts with two decimals and the time without a fraction
unless it has one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from keyledger.sources.schemas import LINE_ITEM, ORDER_TYPES

ORDER_FIELDS = ("orderId", "locationId", "finalAmount", "orderType", "orderLineItems",
                "orderedDateTime")
LINE_FIELDS = ("item", "count", "amount")

_INT_TYPES = "('TINYINT', 'SMALLINT', 'INT', 'BIGINT')"
_TEXT_TYPES = "('STRING')"
_TIME_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?\\z"


def _q(values) -> str:
    return "(" + ", ".join("'" + v + "'" for v in values) + ")"


def _type(var: str) -> str:
    return f"schema_of_variant({var})"


def _absent(var: str) -> str:
    return f"({var} IS NULL OR is_variant_null({var}))"


def _is_number(var: str) -> str:
    t = _type(var)
    return f"({t} IN {_INT_TYPES} OR {t} IN ('DOUBLE', 'FLOAT') OR {t} LIKE 'DECIMAL(%')"


def _integer(var: str, sql_type: str) -> str:
    """Integer value of a variant that holds an integer or a digit string;
    null when absent or invalid (validity is checked separately)."""
    t = _type(var)
    return (f"CASE WHEN {t} IN {_INT_TYPES} THEN try_variant_get({var}, '$', '{sql_type}') "
            f"WHEN {t} = 'STRING' AND regexp_like(variant_get({var}, '$', 'string'), "
            f"'^-?[0-9]+\\\\z') THEN try_cast(variant_get({var}, '$', 'string') AS {sql_type}) END")


def _integer_ok(var: str, sql_type: str) -> str:
    return f"({_absent(var)} OR ({_integer(var, sql_type)}) IS NOT NULL)"


def _amount(var: str) -> str:
    # One cast from the full value, so that it is rounded half up only once.
    return f"CASE WHEN {_is_number(var)} THEN try_variant_get({var}, '$', 'decimal(18,2)') END"


def _amount_ok(var: str) -> str:
    return f"({_absent(var)} OR ({_amount(var)}) IS NOT NULL)"


def _text(var: str) -> str:
    return f"CASE WHEN {_type(var)} IN {_TEXT_TYPES} THEN variant_get({var}, '$', 'string') END"


def _text_ok(var: str) -> str:
    return f"({_absent(var)} OR {_type(var)} IN {_TEXT_TYPES})"


def _field(obj: str, name: str) -> str:
    """A field of an object already converted to a map of variants."""
    return f"{obj}['{name}']"


def _time_text(var: str) -> str:
    return f"variant_get({var}, '$', 'string')"


def _time(var: str) -> str:
    cut = f"regexp_replace({_time_text(var)}, '([.][0-9]{{6}})[0-9]+$', '$1')"
    return (f"CASE WHEN {_type(var)} = 'STRING' AND regexp_like({_time_text(var)}, "
            f"'{_TIME_RE}') THEN try_cast({cut} AS timestamp_ntz) END")


def _time_ok(var: str) -> str:
    return f"({_absent(var)} OR ({_time(var)}) IS NOT NULL)"


def _keys_ok(obj: str, allowed) -> str:
    return f"({obj} IS NOT NULL AND forall(map_keys({obj}), k -> k IN {_q(allowed)}))"


def _item_ok(m: str) -> str:
    return (f"({_keys_ok(m, LINE_FIELDS)} AND {_text_ok(_field(m, 'item'))} AND "
            f"{_integer_ok(_field(m, 'count'), 'int')} AND {_amount_ok(_field(m, 'amount'))})")


def _format_rules() -> list[tuple[str, str]]:
    """(reason, condition that must hold), checked in this order."""
    f = {n: _field("_obj", n) for n in ORDER_FIELDS}
    items = f["orderLineItems"]
    return [
        ("not valid JSON", "_v IS NOT NULL"),
        ("not a JSON object", "_obj IS NOT NULL"),
        ("unknown field", _keys_ok("_obj", ORDER_FIELDS)),
        ("orderId is not an integer", _integer_ok(f["orderId"], "bigint")),
        ("locationId is not text", _text_ok(f["locationId"])),
        ("finalAmount is not a number", _amount_ok(f["finalAmount"])),
        ("orderType is not GENERAL or RESTAURANT",
         f"({_absent(f['orderType'])} OR ({_type(f['orderType'])} = 'STRING' AND "
         f"variant_get({f['orderType']}, '$', 'string') IN {_q(ORDER_TYPES)}))"),
        ("orderLineItems is not a list of line items",
         f"({_absent(items)} OR (_items IS NOT NULL AND forall(_items, m -> {_item_ok('m')})))"),
        ("orderedDateTime is not an ISO local date-time", _time_ok(f["orderedDateTime"])),
    ]


def parsed(payload: Column) -> Column:
    """The payload as a VARIANT; null when it is not exactly one JSON value.

    The parser stops after the first value, so the payload must also parse as
    the only element of a list and as the value of a field: text after it
    breaks at least one of the two."""
    element = F.try_parse_json(F.concat(F.lit("["), payload, F.lit("]")))
    field = F.try_parse_json(F.concat(F.lit('{"v":'), payload, F.lit("}")))
    return F.when(element.isNotNull() & field.isNotNull(), F.try_parse_json(payload))


def with_parsed(df, payload: str = "payload"):
    """Add the staged parse columns the decoder reads: ``_v`` (the payload
    as a VARIANT), ``_obj`` (its fields as a map, null unless an object) and
    ``_items`` (line items as maps, null unless an array).  Each is computed
    once per record; the checks and fields only look values up in them."""
    return (df.withColumn("_v", parsed(F.col(payload)))
            .withColumn("_obj", F.expr("try_variant_get(_v, '$', 'map<string,variant>')"))
            .withColumn("_items", F.expr(
                "transform(try_variant_get(_obj['orderLineItems'], '$', 'array<variant>'), "
                "e -> try_variant_get(e, '$', 'map<string,variant>'))")))


def tombstone(payload: str = "payload") -> Column:
    """A null payload or the JSON literal null (needs ``_v`` in scope)."""
    return F.col(payload).isNull() | F.expr("coalesce(is_variant_null(_v), false)")


def failure_reason(payload: str = "payload") -> Column:
    """Why a non-tombstone payload does not decode, or null when it does
    (needs the columns of ``with_parsed`` in scope)."""
    reason = None
    for why, cond in _format_rules():
        test = ~F.coalesce(F.expr(cond), F.lit(False))
        reason = F.when(test, F.lit(why)) if reason is None else reason.when(test, F.lit(why))
    return F.when(~tombstone(payload), reason)


def status_of(payload: str = "payload", reason: str = "reason") -> Column:
    """tombstone, bad or ok, given the ``reason`` column."""
    return (F.when(tombstone(payload), F.lit("tombstone"))
            .when(F.col(reason).isNotNull(), F.lit("bad")).otherwise(F.lit("ok")))


def decoded_fields() -> list[Column]:
    """Typed order fields read from the staged parse (valid where status is ok)."""
    f = {n: _field("_obj", n) for n in ORDER_FIELDS}
    item = (f"named_struct('item', {_text(_field('m', 'item'))}, "
            f"'count', {_integer(_field('m', 'count'), 'int')}, "
            f"'amount', {_amount(_field('m', 'amount'))})")
    return [
        F.expr(_integer(f["orderId"], "bigint")).cast("bigint").alias("order_id"),
        F.expr(_text(f["locationId"])).alias("location_id"),
        F.expr(_amount(f["finalAmount"])).cast("decimal(18,2)").alias("final_amount"),
        F.expr(f"variant_get({f['orderType']}, '$', 'string')").alias("order_type"),
        F.expr(f"transform(_items, m -> {item})").cast(
            f"array<{LINE_ITEM.simpleString()}>").alias("line_items"),
        F.expr(_time(f["orderedDateTime"])).alias("ordered_at"),
    ]


def time_text(ntz) -> Column:
    """``yyyy-MM-ddTHH:mm:ss`` plus ``.fraction`` (trailing zeros removed)
    only when the fraction is not zero.  The cast reads no time zone, so hours
    that a zone skips stay as they are."""
    c = F.col(ntz) if isinstance(ntz, str) else ntz
    return F.translate(c.cast("string"), " ", "T")


def encode(order_id="order_id", location_id="location_id", final_amount="final_amount",
           order_type="order_type", line_items="line_items", ordered_at="ordered_at") -> Column:
    """Compact JSON text of an order in the message format."""
    items = F.transform(F.col(line_items), lambda x: F.struct(
        x["item"].alias("item"), x["count"].alias("count"),
        x["amount"].cast("decimal(18,2)").alias("amount")))
    rec = F.struct(F.col(order_id).alias("orderId"), F.col(location_id).alias("locationId"),
                   F.col(final_amount).cast("decimal(18,2)").alias("finalAmount"),
                   F.col(order_type).alias("orderType"), items.alias("orderLineItems"),
                   time_text(ordered_at).alias("orderedDateTime"))
    return F.to_json(rec, {"ignoreNullFields": "false"})
