"""Parsing of change records.

A change record is ``(topic, partition, offset, key, value, ts)`` with JSON text
in ``key`` and ``value``.  ``value`` holds an envelope with ``op``, ``before``,
``after``, ``source`` and, for documents, ``updateDescription``.  Relational
images are JSON objects and document images are Extended JSON text; reading
both image fields as strings yields JSON text in either case, so one schema
parses every topic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RECORD_SCHEMA = "topic string, partition int, offset bigint, key string, value string, ts timestamp"
RECORD_COLUMNS = ["topic", "partition", "offset", "key", "value", "ts"]
POSITION = ["topic", "partition", "offset"]

ENVELOPE_SCHEMA = (
    "op string, before string, after string, "
    "updateDescription struct<updatedFields:string, removedFields:array<string>>, "
    "source struct<db:string, schema:string, table:string, collection:string, ts_ms:bigint>"
)


def envelope(value: Column) -> Column:
    """The parsed envelope struct; NULL for tombstones, NULL fields for non-objects."""
    return F.from_json(value, ENVELOPE_SCHEMA)


def with_envelope(changes: DataFrame) -> DataFrame:
    """Add flat envelope columns: op, before, after, updated_fields, removed_fields, src_db,
    src_schema, src_table, src_collection, ts_ms."""
    e = envelope(F.col("value"))
    return changes.withColumn("_env", e).withColumns(
        {
            "op": F.col("_env.op"),
            "before": F.col("_env.before"),
            "after": F.col("_env.after"),
            "updated_fields": F.col("_env.updateDescription.updatedFields"),
            "removed_fields": F.col("_env.updateDescription.removedFields"),
            "src_db": F.col("_env.source.db"),
            "src_schema": F.col("_env.source.schema"),
            "src_table": F.col("_env.source.table"),
            "src_collection": F.col("_env.source.collection"),
            "ts_ms": F.col("_env.source.ts_ms"),
        }
    ).drop("_env")


def key_id(key: Column) -> Column:
    """The single value of a key object as bigint; document ids arrive as digit text."""
    values = F.map_values(F.from_json(key, "map<string,string>"))
    return F.try_element_at(values, F.lit(1)).try_cast("bigint")


def mirror_name(topic: Column) -> Column:
    """Mirror table name of a topic: dots become underscores."""
    return F.translate(topic, ".", "_")
