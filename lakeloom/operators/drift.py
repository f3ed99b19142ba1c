"""Replicated documents and batch exports of the same collections: differences, and mirrors rebuilt from an export."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeloom.functions.extended_json import DATE_FIELD, DECIMAL_FIELD, decimal_text, iso_instant
from lakeloom.operators.cdc import (
    DOCUMENT_CUSTOMERS_MIRROR_SQL,
    DOCUMENT_ORDERS_MIRROR_SQL,
    DOCUMENT_PRODUCTS_MIRROR_SQL,
    MirrorSpec,
    keyed_changes,
    latest_per_key,
    mirror,
    mirror_rows,
)
from lakeloom.operators.quality import utc

EXACT = T.DecimalType(38, 10)


def latest_exports(exports: DataFrame) -> DataFrame:
    """The newest exported ``document`` of each ``collection`` and ``_id``, with its ``exported_at``."""
    return exports.groupBy("collection", "_id").agg(
        F.max_by("document", "_exported_at").alias("document"), F.max("_exported_at").alias("exported_at")
    )


def _sides(field: T.StructField) -> tuple[T.DataType, Column, Column]:
    """How an export writes ``field``, and its value on the mirror's and on the export's side in comparable form."""
    here, there, dtype = F.col(f"m.{field.name}"), F.col("_doc").getField(field.name), field.dataType
    if isinstance(dtype, T.StructType) and dtype.fieldNames() == [DATE_FIELD]:
        text = T.StructType([T.StructField(DATE_FIELD, T.StringType())])
        return text, F.timestamp_millis(here), iso_instant(there.getField(DATE_FIELD))
    if isinstance(dtype, T.StructType) and dtype.fieldNames() == [DECIMAL_FIELD]:
        return dtype, here.cast(EXACT), decimal_text(there.getField(DECIMAL_FIELD), EXACT)
    return dtype, here, there


def mirror_drift(changes: DataFrame, exports: DataFrame, specs: tuple[MirrorSpec, ...]) -> DataFrame:
    """Keys on both sides whose values differ: ``collection``, ``_id``, ``fields``, ``exported_at`` and ``changed_since_export``.

    Values are compared, not their encodings: dates as instants, decimals as
    numbers, and a missing field equals NULL.  ``changed_since_export`` tells
    expected differences, from changes after the export, from real drift.
    """
    latest, parts = latest_exports(exports), []
    for spec in specs:
        collection = spec.topic.rsplit(".", 1)[-1]
        compared = sorted((f for f in spec.schema.fields if f.name != spec.key), key=lambda f: f.name)
        sides = [_sides(f) for f in compared]
        written = T.StructType([T.StructField(f.name, side[0]) for f, side in zip(compared, sides)])
        theirs = latest.where(F.col("collection") == collection).select("_id", "exported_at", F.from_json("document", written).alias("_doc"))
        both = mirror(changes, spec).alias("m").join(theirs.alias("e"), F.col(f"m.{spec.key}") == F.col("e._id"))
        differing = [F.when(~here.eqNullSafe(there), F.lit(f.name)) for f, (_, here, there) in zip(compared, sides)]
        parts.append(
            both.select(
                F.lit(collection).alias("collection"),
                F.col("e._id").alias("_id"),
                F.array_compact(F.array(*differing)).alias("fields"),
                "exported_at",
                (F.col("m.__source_ts") > F.col("exported_at")).alias("changed_since_export"),
            ).where(F.size("fields") > 0)
        )
    return reduce(DataFrame.unionByName, parts)


def mirror_from_export(changes: DataFrame, exports: DataFrame, spec: MirrorSpec, exported_at: datetime) -> DataFrame:
    """The live mirror of ``spec`` from the export taken at ``exported_at`` and only the changes made after it.

    Rows have the mirror's fields, with dates as instants and decimals as
    numbers, and ``from_export``.  A later change gives or hides its key's row;
    changes up to the export count as part of it, however late the log has them.
    """
    taken = F.lit(utc(exported_at))
    later = keyed_changes(changes, (spec.topic,), dedupe=False).where(F.timestamp_millis("ts_ms") > taken)
    state = mirror_rows(latest_per_key(later, ["key_id"]), spec).alias("m")
    others = [f for f in spec.schema.fields if f.name != spec.key]
    sides = [_sides(f) for f in others]
    written = T.StructType([T.StructField(f.name, side[0]) for f, side in zip(others, sides)])
    base = (
        exports.where((F.col("collection") == spec.topic.rsplit(".", 1)[-1]) & (F.col("_exported_at") == taken))
        .select(F.col("_id").alias(spec.key), "document")
        .dropDuplicates([spec.key])
        .join(state.select(spec.key), spec.key, "left_anti")
        .withColumn("_doc", F.from_json("document", written))
    )
    exported = base.select(spec.key, *[there.alias(f.name) for f, (_, _, there) in zip(others, sides)], F.lit(True).alias("from_export"))
    changed = state.where(~F.col("__deleted")).select(
        spec.key, *[here.alias(f.name) for f, (_, here, _) in zip(others, sides)], F.lit(False).alias("from_export")
    )
    return exported.unionByName(changed)


# ---------------------------------------------------------------- cross-check SQL (DuckDB dialect), used by the tests


def _drift_sql(collection: str, mirror_sql: str, fields: dict[str, tuple[str, str]]) -> str:
    names = ", ".join(f"CASE WHEN {a} IS DISTINCT FROM {b} THEN '{n}' END" for n, (a, b) in sorted(fields.items()))
    return f"""
SELECT * FROM (
  SELECT '{collection}' AS collection, m._id, list_filter([{names}], lambda x: x IS NOT NULL) AS fields,
         timezone('UTC', e._exported_at) AS exported_at, m.__source_ts > timezone('UTC', e._exported_at) AS changed_since_export
  FROM ({mirror_sql}) m JOIN (
    SELECT DISTINCT ON (_id) * FROM inventory_exports WHERE collection = '{collection}' ORDER BY _id, _exported_at DESC) e ON e._id = m._id) d
WHERE len(fields) > 0
"""


def _same(name: str, dtype: str) -> tuple[str, str]:
    return f"m.{name}", f"TRY_CAST(e.document->>'$.{name}' AS {dtype})"


MIRROR_VS_EXPORT_DRIFT_SQL = "\nUNION ALL\n".join(
    [
        _drift_sql("orders", DOCUMENT_ORDERS_MIRROR_SQL, {
            "order_date": ("epoch_ms(m.order_date)", "timezone('UTC', CAST(e.document->>'$.order_date.\"$date\"' AS TIMESTAMPTZ))"),
            **{c: _same(c, "BIGINT") for c in ("purchaser_id", "quantity", "product_id")},
        }),
        _drift_sql("products", DOCUMENT_PRODUCTS_MIRROR_SQL, {
            "name": _same("name", "VARCHAR"), "description": _same("description", "VARCHAR"), "quantity": _same("quantity", "BIGINT"),
            "weight": ("m.weight", "TRY_CAST(e.document->>'$.weight.\"$numberDecimal\"' AS DECIMAL(38, 10))"),
        }),
        _drift_sql("customers", DOCUMENT_CUSTOMERS_MIRROR_SQL, {
            "first_name": _same("first_name", "VARCHAR"), "last_name": _same("last_name", "VARCHAR"),
            "contact": ("m.contact", "CAST(json_extract(e.document, '$.contact') AS STRUCT(\"type\" VARCHAR, \"value\" VARCHAR)[])"),
        }),
    ]
)

MIRROR_FROM_EXPORT_SQL = f"""
WITH change_log AS (SELECT * FROM main.change_log WHERE CAST(value->>'$.source.ts_ms' AS BIGINT) > epoch_ms(TIMESTAMPTZ '2024-06-01 00:00:00+00')),
live AS ({DOCUMENT_ORDERS_MIRROR_SQL}),
touched AS (SELECT DISTINCT CAST(key->>'$.id' AS BIGINT) AS _id FROM change_log WHERE topic = 'docsrc.inventory.orders' AND value IS NOT NULL),
base AS (SELECT DISTINCT ON (_id) * FROM inventory_exports
         WHERE collection = 'orders' AND _exported_at = TIMESTAMPTZ '2024-06-01 00:00:00+00')
SELECT _id, epoch_ms(order_date) AS order_date, purchaser_id, quantity, product_id, false AS from_export FROM live
UNION ALL
SELECT _id, timezone('UTC', CAST(document->>'$.order_date."$date"' AS TIMESTAMPTZ)), CAST(document->>'$.purchaser_id' AS BIGINT),
       CAST(document->>'$.quantity' AS INTEGER), CAST(document->>'$.product_id' AS BIGINT), true
FROM base WHERE _id NOT IN (SELECT _id FROM touched)
"""
