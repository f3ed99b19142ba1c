"""Demand per product, kept current from the stream of order changes.

Orders are replicated as in ``replicate``.  After each batch only the products
that its orders have, or ever had, are counted again from the mirror, and only
the mart's buckets that hold them are rewritten.  What to count again is read
from the stored history, not from the state before the batch, so a batch that
is repeated after a stop gives the same mart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from lakeloom.operators.cdc import DOCUMENT_ORDERS, DOCUMENT_ORDERS_MIRROR_SQL
from lakeloom.session import checkpoint_root, cut_lineage
from lakeloom.streaming.change_stream import change_stream
from lakeloom.streaming.replicate import Replicator

MART_SCHEMA = "product_id bigint, orders bigint, units bigint, purchasers bigint, last_order_date timestamp, __bucket int"


def product_demand(orders: DataFrame) -> DataFrame:
    """Orders, units, purchasers and the latest order date of each product; orders without a product share a row."""
    return orders.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units"),
        F.count_distinct("purchaser_id").alias("purchasers"),
        F.timestamp_millis(F.max("order_date")).alias("last_order_date"),
    )


def read_mart(spark: SparkSession, path: str) -> DataFrame:
    """The stored mart; products whose last order went away are kept there with no orders."""
    try:
        return spark.read.schema(MART_SCHEMA).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], MART_SCHEMA)


def refresh_products(orders: Replicator, batch_id: int, path: str, buckets: int) -> None:
    """Count the products of the orders changed in ``batch_id`` again, and store them in the mart at ``path``."""
    history = orders.read_history(DOCUMENT_ORDERS)
    if history is None:
        return
    changed = history.where(F.col("__batch") == batch_id).select("_id").distinct()
    bucket = F.pmod(F.xxhash64("product_id"), F.lit(buckets)).cast("int").alias("__bucket")
    stale = cut_lineage(history.select("_id", "product_id").join(changed, "_id", "left_semi").select("product_id", bucket).distinct())
    # at most ``buckets`` small integers
    touched = [r["__bucket"] for r in stale.select("__bucket").distinct().collect()]
    if not touched:
        return
    same = F.col("new.product_id").eqNullSafe(F.col("stale.product_id"))
    live = orders.read_mirror(DOCUMENT_ORDERS).alias("new").join(stale.alias("stale"), same, "left_semi")
    counted = stale.alias("stale").join(product_demand(live).alias("new"), same, "left").select(
        "stale.product_id", *[F.coalesce(F.col(f"new.{c}"), F.lit(0)).alias(c) for c in ("orders", "units", "purchasers")],
        "new.last_order_date", "stale.__bucket",
    )
    old = read_mart(orders.spark, path).where(F.col("__bucket").isin(touched)).alias("new").join(stale.alias("stale"), same, "left_anti")
    # the merged buckets replace the files they were read from: materialise them first
    merged = cut_lineage(old.unionByName(counted))
    (
        merged.repartition("__bucket").write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic").partitionBy("__bucket").parquet(path)
    )


def live_product_demand(
    spark: SparkSession, path: str, root: str, checkpoint: str, max_files_per_trigger: int | None = None, buckets: int = 16
) -> DataFrame:
    """Bring the mart below ``root`` up to date with every record available now; rerun with the same paths to resume."""
    checkpoint_root(spark)
    orders = Replicator(spark, root, (DOCUMENT_ORDERS,), buckets)
    mart = f"{root}/mart/product_demand"

    def process(batch: DataFrame, batch_id: int) -> None:
        orders.process_batch(batch, batch_id)
        refresh_products(orders, batch_id, mart, buckets)

    stream = change_stream(spark, path, max_files_per_trigger)
    query = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return read_mart(spark, mart).where("orders > 0").drop("__bucket")


# ---------------------------------------------------------------- cross-check SQL (DuckDB dialect), used by the tests

LIVE_PRODUCT_DEMAND_SQL = f"""
SELECT product_id, COUNT(*) AS orders, CAST(COALESCE(SUM(quantity), 0) AS BIGINT) AS units,
       COUNT(DISTINCT purchaser_id) AS purchasers, epoch_ms(MAX(order_date)) AS last_order_date
FROM ({DOCUMENT_ORDERS_MIRROR_SQL}) m GROUP BY product_id
"""
