"""Build small landed logs for tests (rows made up for the test)."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from keyledger.sources.schemas import LOGS

T0 = dt.datetime(2026, 3, 2, 0, 0, 0, tzinfo=dt.timezone.utc)


def at(ms: int) -> dt.datetime:
    """An instant ``ms`` milliseconds after the test epoch (2026-03-02 UTC)."""
    return T0 + dt.timedelta(milliseconds=ms)


def epoch_ms(t: dt.datetime) -> int:
    return int(t.timestamp() * 1000)


def write_log(spark, base: str, table: str, rows: list[dict]) -> None:
    schema, _ = LOGS[table]
    full = [{f.name: r.get(f.name) for f in schema.fields} for r in rows]
    os.makedirs(base, exist_ok=True)
    spark.createDataFrame(full, schema).coalesce(1).write.mode("overwrite") \
        .parquet(f"{base}/{table}.parquet")


def order(p, o, ts_ms, otype="GENERAL", loc="LOC-1", amount="27.00", ordered_at=None,
          order_id=None, key=None, items=None):
    return {"msg_partition": p, "msg_offset": o, "record_ts": at(ts_ms), "msg_key": key,
            "order_id": order_id if order_id is not None else o, "location_id": loc,
            "final_amount": None if amount is None else Decimal(amount),
            "order_type": otype, "line_items": items, "ordered_at": ordered_at}


def local_at_minus6(ms: int) -> dt.datetime:
    """Wall-clock time at UTC-06:00 of the instant ``at(ms)``."""
    return (at(ms) - dt.timedelta(hours=6)).replace(tzinfo=None)
