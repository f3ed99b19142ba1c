"""Relational snapshots: a table's existing rows as snapshot change records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def snapshot_changes(rows: DataFrame, topic: str, key: str, ts_ms: int, db: str, schema: str, table: str) -> DataFrame:
    """Each row as a snapshot change (op ``r``) sharing one source time ``ts_ms``.

    Output: ``topic, key, value`` with JSON key and envelope, plus ``__op`` and
    ``__source_ts_ms`` for direct use.
    """
    after = F.struct(*[F.col(f"`{c}`") for c in rows.columns])
    source = F.struct(F.lit(db).alias("db"), F.lit(schema).alias("schema"), F.lit(table).alias("table"), F.lit(ts_ms).cast("bigint").alias("ts_ms"))
    envelope = F.struct(F.lit("r").alias("op"), F.lit(None).cast("string").alias("before"), after.alias("after"), source.alias("source"))
    return rows.select(
        F.lit(topic).alias("topic"),
        F.to_json(F.struct(F.col(f"`{key}`").alias(key))).alias("key"),
        F.to_json(envelope, {"ignoreNullFields": "false"}).alias("value"),
        F.lit("r").alias("__op"),
        F.lit(ts_ms).cast("bigint").alias("__source_ts_ms"),
    )


def jdbc_snapshot(
    spark: SparkSession,
    url: str,
    table: str,
    key: str,
    ts_ms: int,
    topic: str,
    db: str,
    schema: str,
    partitions: int = 8,
    properties: dict | None = None,
) -> DataFrame:
    """Read ``table`` over JDBC in ``partitions`` key ranges and emit snapshot changes.

    The key bounds come from one pushed-down aggregate query; the range read
    then runs in parallel, one connection per partition.
    """
    props = properties or {}
    bounds = spark.read.jdbc(url, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) b", properties=props).first()
    if bounds is None or bounds[0] is None:
        rows = spark.read.jdbc(url, table, properties=props)
    else:
        rows = spark.read.jdbc(
            url, table, column=key, lowerBound=int(bounds[0]), upperBound=int(bounds[1]) + 1,
            numPartitions=partitions, properties=props,
        )
    return snapshot_changes(rows, topic, key, ts_ms, db, schema, table)
