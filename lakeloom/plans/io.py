"""Reading the lake's input tables from a data folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SHOP_EXPORTS = ("shop_customers", "shop_products", "shop_orders", "card_payments")


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
