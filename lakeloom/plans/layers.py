"""Full refresh of the layered lake: stage (raw copies), silver (staging models), gold (marts)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.operators import models
from lakeloom.operators.verdicts import RowTests, failing, judge_all, passed
from lakeloom.session import in_parallel
from lakeloom.sources.tables import multi_file_load, quote, table_replace

DEFAULT_LAYERS = {"stage": "stage", "silver": "silver", "gold": "gold"}
DEFAULT_NAMESPACE = "default"


def layer_namespace(name: str | None) -> str:
    """A layer's namespace: the configured name trimmed, or the default namespace when empty."""
    return name.strip() if name and name.strip() else DEFAULT_NAMESPACE


def build_layers(
    spark: SparkSession, exports: dict[str, DataFrame], root: str, layers: dict[str, str] | None = None
) -> DataFrame:
    """Write 4 stage, 4 silver and 2 gold tables in order and report each table's row count.

    Each step reads the previous layer's stored tables, as a scheduled refresh
    would; every write replaces rows and schema.  Tables of one layer are
    written side by side.
    """
    names = {k: layer_namespace(v) for k, v in {**DEFAULT_LAYERS, **(layers or {})}.items()}
    stage, silver, gold = names["stage"], names["silver"], names["gold"]
    written: list[tuple[str, str, str]] = []

    multi_file_load(spark, exports, stage, root)
    written += [("stage", stage, name) for name in exports]

    def t(ns: str, name: str) -> DataFrame:
        return spark.table(f"{quote(ns)}.{quote(name)}")

    silver_models = {
        "stg_customers": models.stg_customers(t(stage, "shop_customers")),
        "stg_orders": models.stg_orders(t(stage, "shop_orders")),
        "stg_products": models.stg_products(t(stage, "shop_products")),
        "stg_payments": models.stg_payments(t(stage, "card_payments")),
    }
    in_parallel(
        [lambda n=n, df=df: table_replace(df, f"{silver}.{n}", f"{root}/{silver}/{n}") for n, df in silver_models.items()]
    )
    written += [("silver", silver, name) for name in silver_models]

    fct = models.fct_orders(t(silver, "stg_orders"), t(silver, "stg_payments"))
    table_replace(fct, f"{gold}.fct_orders", f"{root}/{gold}/fct_orders")
    written.append(("gold", gold, "fct_orders"))
    dim = models.dim_customers(t(silver, "stg_customers"), t(gold, "fct_orders"))
    table_replace(dim, f"{gold}.dim_customers", f"{root}/{gold}/dim_customers")
    written.append(("gold", gold, "dim_customers"))

    counts = [
        t(ns, name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), F.col("row_count").cast("bigint")
        )
        for layer, ns, name in written
    ]
    return reduce(DataFrame.unionByName, counts)


# Tests that a row must pass to reach silver and gold; customers come before the orders that name them.
EXPORT_TESTS = {
    "shop_customers": RowTests("_id"),
    "shop_products": RowTests("_id"),
    "shop_orders": RowTests("_id", accepted={"status": models.ORDER_STATUSES}, parents={"customerId": "shop_customers"}),
    "card_payments": RowTests("_id", not_null=("orderId", "status"), accepted={"status": models.PAYMENT_STATUSES}),
}
TRUSTED_LAYERS = {"stage": "trusted_stage", "silver": "trusted_silver", "gold": "trusted_gold", "quarantine": "quarantine"}


def build_trusted_layers(
    spark: SparkSession, exports: dict[str, DataFrame], root: str, layers: dict[str, str] | None = None
) -> DataFrame:
    """Layered tables from rows that pass their tests; returns the stored customer dimension.

    ``stage`` holds each distinct export row with the tests it fails.  Passing rows
    go on to ``silver`` and ``gold``, failing ones to a table of the same name in
    ``quarantine``.  An order fails with its customer.  Every run replaces all tables.
    """
    names = {k: layer_namespace(v) for k, v in {**TRUSTED_LAYERS, **(layers or {})}.items()}

    def store(layer: str, df: DataFrame, name: str) -> DataFrame:
        return table_replace(df, f"{names[layer]}.{name}", f"{root}/{names[layer]}/{name}")

    judged = judge_all(exports, EXPORT_TESTS, lambda df, name: store("stage", df, name))
    staging = {
        "stg_customers": models.stg_customers(passed(judged["shop_customers"])),
        "stg_products": models.stg_products(passed(judged["shop_products"])),
        "stg_orders": models.stg_orders(passed(judged["shop_orders"])),
        "stg_payments": models.stg_payments(passed(judged["card_payments"])),
    }
    writes = [lambda n=n, df=df: store("silver", df, n) for n, df in staging.items()]
    writes += [lambda n=n, df=df: store("quarantine", failing(df), n) for n, df in judged.items()]
    silver = dict(zip(staging, in_parallel(writes)))
    fct = store("gold", models.fct_orders(silver["stg_orders"], silver["stg_payments"]), "fct_orders")
    return store("gold", models.dim_customers(silver["stg_customers"], fct), "dim_customers")


TRUSTED_LAYERS_SQL = f"""
WITH c AS (SELECT * FROM (SELECT DISTINCT * FROM shop_customers) d QUALIFY COUNT(*) OVER (PARTITION BY _id) = 1),
o AS (SELECT * FROM (SELECT * FROM (SELECT DISTINCT * FROM shop_orders) d QUALIFY COUNT(*) OVER (PARTITION BY _id) = 1) u
      WHERE coalesce(status IN {models.ORDER_STATUSES}, true) AND (customerId IS NULL OR customerId IN (SELECT _id FROM c))),
p AS (SELECT * FROM (SELECT * FROM (SELECT DISTINCT * FROM card_payments) d QUALIFY COUNT(*) OVER (PARTITION BY _id) = 1) u
      WHERE orderId IS NOT NULL AND status IN {models.PAYMENT_STATUSES}),
f AS (SELECT o._id, o.customerId, timezone('UTC', CAST(o."date"."$date" AS TIMESTAMPTZ)) AS at,
             coalesce((SELECT SUM(amount) FROM p WHERE p.orderId = o._id AND p.status = 'success'), 0) AS paid FROM o)
SELECT c._id AS customer_id, c.first_name, c.last_name, MIN(f.at) AS first_order_date, MAX(f.at) AS most_recent_order_date,
       COUNT(f._id) AS number_of_orders, CAST(SUM(f.paid) AS BIGINT) AS lifetime_value
FROM c LEFT JOIN f ON f.customerId = c._id GROUP BY c._id, c.first_name, c.last_name
"""

# Cross-check SQL (DuckDB dialect) for the load report: stage and silver copy each export row for row,
# the fact has one row per staged order and the dimension one per staged customer.
BUILD_LAYERS_SQL = """
SELECT 'stage' AS layer, 'shop_customers' AS table_name, COUNT(*) AS row_count FROM shop_customers
UNION ALL SELECT 'stage', 'shop_products', COUNT(*) FROM shop_products
UNION ALL SELECT 'stage', 'shop_orders', COUNT(*) FROM shop_orders
UNION ALL SELECT 'stage', 'card_payments', COUNT(*) FROM card_payments
UNION ALL SELECT 'silver', 'stg_customers', COUNT(*) FROM shop_customers
UNION ALL SELECT 'silver', 'stg_orders', COUNT(*) FROM shop_orders
UNION ALL SELECT 'silver', 'stg_products', COUNT(*) FROM shop_products
UNION ALL SELECT 'silver', 'stg_payments', COUNT(*) FROM card_payments
UNION ALL SELECT 'gold', 'fct_orders', COUNT(*) FROM shop_orders
UNION ALL SELECT 'gold', 'dim_customers', COUNT(*) FROM shop_customers
"""
