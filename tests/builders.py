"""Small made-up change records and exports for scenario tests (all values are invented)."""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone

from lakeloom.functions.envelope import RECORD_SCHEMA

BASE = datetime(2024, 1, 1, tzinfo=timezone.utc)


def ms(day: float) -> int:
    return int((BASE + timedelta(days=day)).timestamp() * 1000)


def row_change(op, key, before=None, after=None, table="shipments", ts_ms=0, key_field="shipment_id"):
    value = {
        "op": op, "before": before, "after": after,
        "source": {"db": "pgsrc", "schema": "public", "table": table, "ts_ms": ts_ms},
    }
    return json.dumps({key_field: key}, separators=(",", ":")), json.dumps(value, separators=(",", ":"))


def doc_change(op, key, before=None, after=None, updated=None, removed=None, collection="orders", ts_ms=0):
    value = {
        "op": op,
        "before": None if before is None else json.dumps(before),
        "after": None if after is None else json.dumps(after),
        "updateDescription": None if updated is None and removed is None else {
            "updatedFields": json.dumps(updated or {}), "removedFields": removed,
        },
        "source": {"db": "docsrc", "collection": collection, "ts_ms": ts_ms},
    }
    return json.dumps({"id": str(key)}, separators=(",", ":")), json.dumps(value, separators=(",", ":"))


def records(spark, rows):
    """``rows``: (topic, partition, offset, (key, value), arrival day)."""
    data = [
        (topic, part, off, kv[0], kv[1], (BASE + timedelta(days=day)).replace(tzinfo=None))
        for topic, part, off, kv, day in rows
    ]
    return spark.createDataFrame(data, RECORD_SCHEMA)


def tombstone(spark, topic, part, off, key_json, day):
    return spark.createDataFrame(
        [(topic, part, off, key_json, None, (BASE + timedelta(days=day)).replace(tzinfo=None))], RECORD_SCHEMA
    )
