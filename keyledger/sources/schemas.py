"""Declared schemas of the landed logs and of the domain records.

Schemas are fixed, never inferred: every reader passes them explicitly so that
a malformed file fails loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import types as T

ENVELOPE = [
    T.StructField("msg_offset", T.LongType()),
    T.StructField("msg_partition", T.IntegerType()),
    T.StructField("record_ts", T.TimestampType()),
    T.StructField("msg_key", T.StringType()),
]

LINE_ITEM = T.StructType([
    T.StructField("item", T.StringType()),
    T.StructField("count", T.IntegerType()),
    T.StructField("amount", T.DecimalType(18, 2)),
])

ADDRESS = T.StructType([
    T.StructField(n, T.StringType())
    for n in ("address_line1", "address_line2", "city", "state", "zip")
])

STORE = T.StructType([
    T.StructField("location_id", T.StringType()),
    T.StructField("address", ADDRESS),
    T.StructField("contact_num", T.StringType()),
])

TOTAL_REVENUE = T.StructType([
    T.StructField("location_id", T.StringType()),
    T.StructField("running_order_count", T.LongType()),
    T.StructField("running_revenue", T.DecimalType(28, 2)),
])

ORDER_FIELDS = [
    T.StructField("order_id", T.LongType()),
    T.StructField("location_id", T.StringType()),
    T.StructField("final_amount", T.DecimalType(18, 2)),
    T.StructField("order_type", T.StringType()),
    T.StructField("line_items", T.ArrayType(LINE_ITEM)),
    T.StructField("ordered_at", T.TimestampNTZType()),
]

ORDER_EVENTS = T.StructType(ENVELOPE + ORDER_FIELDS)

ORDER_JSON = T.StructType(ENVELOPE + [T.StructField("payload", T.StringType())])

STORE_UPDATES = T.StructType(ENVELOPE + [T.StructField("store", STORE)])

GREETING_MSGS = T.StructType([
    T.StructField("msg_offset", T.LongType()),
    T.StructField("msg_partition", T.IntegerType()),
    T.StructField("topic", T.StringType()),
    T.StructField("record_ts", T.TimestampType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("message", T.StringType()),
    T.StructField("sent_at", T.TimestampNTZType()),
])

WORD_MSGS = T.StructType(ENVELOPE + [T.StructField("word", T.StringType())])

ABBREVIATIONS = T.StructType(ENVELOPE + [T.StructField("abbreviation", T.StringType())])

DESCRIPTIONS = T.StructType(ENVELOPE + [T.StructField("description", T.StringType())])

# Table name -> (schema, columns identifying one record).  Rows equal in the
# identity columns are redelivered copies of one record.
LOGS = {
    "order_events": (ORDER_EVENTS, ("msg_partition", "msg_offset")),
    "order_json": (ORDER_JSON, ("msg_partition", "msg_offset")),
    "store_updates": (STORE_UPDATES, ("msg_partition", "msg_offset")),
    "greeting_msgs": (GREETING_MSGS, ("topic", "msg_partition", "msg_offset")),
    "word_msgs": (WORD_MSGS, ("msg_partition", "msg_offset")),
    "abbreviations": (ABBREVIATIONS, ("msg_partition", "msg_offset")),
    "descriptions": (DESCRIPTIONS, ("msg_partition", "msg_offset")),
}

ORDER_TYPES = ("GENERAL", "RESTAURANT")

# Names of the maintained per-type results and the order type each holds.
TYPE_ROUTES = {"general_orders": "GENERAL", "restaurant_orders": "RESTAURANT"}
