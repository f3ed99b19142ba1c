"""Jobs over the change log: capture filters, unwrapping, mirrors, history and log reports."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.functions.envelope import key_id
from lakeloom.functions.extended_json import epoch_millis_to_timestamp as to_timestamp_column
from lakeloom.operators import cdc, change_log, drift, history
from lakeloom.plans.io import read
from lakeloom.session import run_folder, warehouse_root
from lakeloom.sources import tables

# Instant at which mirror freshness is graded.
MIRROR_AS_OF = datetime(2024, 7, 1, 6, 0, tzinfo=timezone.utc)
AS_OF_VERSION = date(2024, 3, 31)
LATER_VERSION = date(2024, 4, 30)
EXPIRY_AS_OF = datetime(2024, 7, 1, 0, 0, tzinfo=timezone.utc)
EXPIRY_RETENTION_DAYS = 30


def changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return cdc.records(read(spark, data_dir, "change_log"))


# ---------------------------------------------------------------- record filters


def drop_tombstones(spark: SparkSession, data_dir: str) -> DataFrame:
    return cdc.drop_tombstones(changes(spark, data_dir))


def topic_filter(spark: SparkSession, data_dir: str, pattern: str = cdc.MIRROR_TOPIC_PATTERN) -> DataFrame:
    return cdc.topic_filter(changes(spark, data_dir), pattern)


def capture_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return cdc.capture_filter(changes(spark, data_dir))


def rename_key_field(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = changes(spark, data_dir).where(F.col("topic").startswith("docsrc.inventory."))
    return cdc.rename_key_field(docs).select("topic", "partition", "offset", "key")


def add_change_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    return cdc.add_change_metadata(cdc.drop_tombstones(changes(spark, data_dir)))


def replayed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return change_log.replayed_records(changes(spark, data_dir))


# ---------------------------------------------------------------- unwrapping


def topic(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return changes(spark, data_dir).where(F.col("topic") == name)


def unwrap_row_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return cdc.unwrap_row_change(topic(spark, data_dir, cdc.SHIPMENTS.topic), cdc.SHIPMENTS.row_schema)


def unwrap_document_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return cdc.unwrap_document_change(topic(spark, data_dir, cdc.DOCUMENT_ORDERS.topic), cdc.DOCUMENT_ORDERS.row_schema)


def apply_document_patch(spark: SparkSession, data_dir: str) -> DataFrame:
    patched = cdc.apply_document_patch(topic(spark, data_dir, cdc.DOCUMENT_PRODUCTS.topic), cdc.DOCUMENT_PRODUCTS.row_schema)
    return patched.select(
        "offset", F.coalesce(F.col("_id"), key_id(F.col("key"))).alias("_id"), "name", "description", "weight", "quantity"
    )


def epoch_millis_to_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    orders = topic(spark, data_dir, cdc.DOCUMENT_ORDERS.topic)
    with_after = orders.where(F.get_json_object("value", "$.after").isNotNull())
    rows = cdc.unwrap_document_change(with_after, cdc.DOCUMENT_ORDERS.row_schema, ops=("r", "c"))
    out = to_timestamp_column(rows.withColumnRenamed("order_date", "order_date_ms"), "order_date_ms", "order_date")
    return out.select("offset", "_id", "order_date_ms", "order_date")


def rewrite_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    return cdc.rewrite_deletes(topic(spark, data_dir, cdc.SHIPMENTS.topic), cdc.SHIPMENTS.row_schema)


def schema_freeze(spark: SparkSession, data_dir: str) -> DataFrame:
    return cdc.schema_freeze(topic(spark, data_dir, cdc.SUPPLIERS.topic), cdc.SUPPLIERS.row_schema)


def discover_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return cdc.discover_fields(changes(spark, data_dir))


# ---------------------------------------------------------------- mirrors


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return cdc.latest_changes(changes(spark, data_dir))


def shipments_mirror(spark: SparkSession, data_dir: str) -> DataFrame:
    return cdc.mirror(changes(spark, data_dir), cdc.SHIPMENTS)


def document_orders_mirror(spark: SparkSession, data_dir: str) -> DataFrame:
    return cdc.mirror(changes(spark, data_dir), cdc.DOCUMENT_ORDERS)


def document_products_mirror(spark: SparkSession, data_dir: str) -> DataFrame:
    return cdc.mirror(changes(spark, data_dir), cdc.DOCUMENT_PRODUCTS)


def document_customers_mirror(spark: SparkSession, data_dir: str) -> DataFrame:
    return cdc.mirror(changes(spark, data_dir), cdc.DOCUMENT_CUSTOMERS)


# Column the suppliers source added mid-stream; it is part of the mirror even before any change carries it.
SUPPLIER_ADDED_COLUMNS = ("email_address",)


def schema_add_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suppliers mirror; columns the source added later come last, as text, NULL where an image lacks them."""
    log = changes(spark, data_dir)
    found = cdc.new_fields(log, cdc.SUPPLIERS)
    added = SUPPLIER_ADDED_COLUMNS + tuple(f for f in found if f not in SUPPLIER_ADDED_COLUMNS)
    return cdc.mirror(log, cdc.SUPPLIERS, added)


def cdc_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    state = cdc.mirror_state(changes(spark, data_dir), cdc.SHIPMENTS)
    return state.where(F.col("__deleted")).select("shipment_id", F.col("__source_ts_ms").alias("deleted_ts_ms"))


def route_to_tables(spark: SparkSession, data_dir: str, namespace: str = "cdc") -> DataFrame:
    """Write each listed topic's records to its own table, in one partitioned write."""
    root = run_folder(spark, "routes", f"{warehouse_root(spark)}/{namespace}")
    listed = changes(spark, data_dir).where(F.col("topic").isin(*cdc.LISTED_TOPICS))
    routed = cdc.route_names(cdc.distinct_positions(cdc.drop_tombstones(listed)))
    return tables.route_to_tables(routed, root, namespace)


# ---------------------------------------------------------------- history


def mirror_history(spark: SparkSession, data_dir: str, images: bool = True, dedupe: bool = True) -> DataFrame:
    return history.history(changes(spark, data_dir), images=images, dedupe=dedupe)


def snapshot_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.snapshot_summary(mirror_history(spark, data_dir, images=False))


def version_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.version_lineage(mirror_history(spark, data_dir, images=False))


def live_keys_per_version(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.live_keys_per_version(mirror_history(spark, data_dir, images=False))


def shipments_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shipment history for as-of reads; replays need not be removed for newest-per-key results."""
    return history.history(changes(spark, data_dir), (cdc.SHIPMENTS.topic,), dedupe=False)


def table_as_of(spark: SparkSession, data_dir: str, version: date = AS_OF_VERSION) -> DataFrame:
    live = history.table_as_of(shipments_history(spark, data_dir), version)
    rows = cdc.mirror_rows(live, cdc.SHIPMENTS)
    return rows.select("shipment_id", "order_id", "date_created", "status", "__op", "__source_ts_ms")


def version_diff(spark: SparkSession, data_dir: str, first: date = AS_OF_VERSION, second: date = LATER_VERSION) -> DataFrame:
    hist = shipments_history(spark, data_dir)
    history.check_version(hist, first)
    history.check_version(hist, second)
    a = cdc.mirror_rows(history.table_as_of(hist, first, validate=False), cdc.SHIPMENTS)
    b = cdc.mirror_rows(history.table_as_of(hist, second, validate=False), cdc.SHIPMENTS)
    return history.version_diff(a, b, "shipment_id", ["order_id", "date_created", "status"])


def shipment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every state that a shipment has had, with the time over which it held."""
    keyed = cdc.keyed_changes(changes(spark, data_dir), (cdc.SHIPMENTS.topic,), dedupe=False)
    return history.validity_periods(cdc.mirror_rows(keyed, cdc.SHIPMENTS), "shipment_id", ["order_id", "date_created", "status"])


def mirror_vs_export_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents whose mirror row disagrees with their latest batch export, and in which fields."""
    log, exported = changes(spark, data_dir), read(spark, data_dir, "inventory_exports")
    return drift.mirror_drift(log, exported, (cdc.DOCUMENT_ORDERS, cdc.DOCUMENT_PRODUCTS, cdc.DOCUMENT_CUSTOMERS))


def compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite each mirror's history into its live rows at a new location and report the replace."""
    dest = run_folder(spark, "compact", f"{warehouse_root(spark)}/compacted")
    live = history.compact(mirror_history(spark, data_dir, dedupe=False))
    history.write_compacted(live, dest, ["table_name", "key_id"])
    after = spark.read.parquet(dest).groupBy("table_name").agg(F.count(F.lit(1)).alias("rows_after"))
    before = mirror_history(spark, data_dir, images=False).groupBy("table_name").agg(
        F.count(F.lit(1)).alias("rows_before")
    )
    return before.join(after, "table_name", "left").select(
        "table_name",
        F.lit("replace").alias("operation"),
        F.col("rows_before").cast("bigint"),
        F.coalesce("rows_after", F.lit(0)).cast("bigint").alias("rows_after"),
    )


def expire_history(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPIRY_AS_OF, retention_days: int = EXPIRY_RETENTION_DAYS
) -> DataFrame:
    """Trim each mirror's history to the retention, write it to a new location, report counts."""
    from datetime import timedelta

    hist = mirror_history(spark, data_dir)
    trimmed = history.expire_history(hist, as_of, timedelta(days=retention_days))
    dest = run_folder(spark, "expire", f"{warehouse_root(spark)}/expired")
    trimmed.write.partitionBy("table_name").parquet(dest)
    stored = spark.read.parquet(dest)
    before = hist.groupBy("table_name").agg(
        F.count_distinct("version").alias("versions_before"), F.count(F.lit(1)).alias("rows_before")
    )
    after = stored.groupBy("table_name").agg(
        F.count_distinct("version").alias("versions_after"), F.count(F.lit(1)).alias("rows_after")
    )
    return before.join(after, "table_name", "left").select(
        "table_name",
        F.col("versions_before").cast("bigint"),
        F.col("versions_after").cast("bigint"),
        F.col("rows_before").cast("bigint"),
        F.col("rows_after").cast("bigint"),
    )


# ---------------------------------------------------------------- log reports


def late_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return change_log.late_change_report(changes(spark, data_dir))


def change_activity_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return change_log.change_activity_daily(changes(spark, data_dir))


def busiest_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return change_log.busiest_keys(changes(spark, data_dir))


def capture_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return change_log.capture_latency_quantiles(changes(spark, data_dir))


def approx_keys_per_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    return change_log.approx_keys_per_topic(changes(spark, data_dir))


def mirror_freshness(spark: SparkSession, data_dir: str, as_of: datetime = MIRROR_AS_OF) -> DataFrame:
    return change_log.mirror_freshness(changes(spark, data_dir), as_of)
