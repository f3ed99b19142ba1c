"""Jobs over the shop exports: staging views, marts, lookups and data-quality checks."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.functions.extended_json import extended_json_decode
from lakeloom.functions.nested import contact_lookup as lookup_contacts
from lakeloom.functions.nested import nested_to_json as to_json_text
from lakeloom.operators import cdc, identity, models, quality, sales
from lakeloom.operators.quality import Rule
from lakeloom.plans.io import read
from lakeloom.sources.tables import preview as show_first

# Instants at which export freshness is graded.
FRESHNESS_AS_OF = (
    datetime(2024, 7, 1, 0, 0, tzinfo=timezone.utc),
    datetime(2024, 7, 1, 18, 0, tzinfo=timezone.utc),
    datetime(2024, 7, 2, 6, 0, tzinfo=timezone.utc),
)
# Load-stamp column of each export.
LOAD_STAMPS = {
    "shop_customers": "_etl_loaded_at",
    "shop_orders": "_etl_loaded_at",
    "shop_products": "_etl_loaded_at",
    "card_payments": "_batched_at",
}


def staged(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        "stg_customers": models.stg_customers(read(spark, data_dir, "shop_customers")),
        "stg_orders": models.stg_orders(read(spark, data_dir, "shop_orders")),
        "stg_products": models.stg_products(read(spark, data_dir, "shop_products")),
        "stg_payments": models.stg_payments(read(spark, data_dir, "card_payments")),
    }


def stg_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.stg_customers(read(spark, data_dir, "shop_customers"))


def stg_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.stg_orders(read(spark, data_dir, "shop_orders"))


def stg_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.stg_products(read(spark, data_dir, "shop_products"))


def stg_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.stg_payments(read(spark, data_dir, "card_payments"))


def order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.order_lines(read(spark, data_dir, "shop_orders"))


def order_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.order_payments(stg_payments(spark, data_dir))


def fct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.fct_orders(stg_orders(spark, data_dir), stg_payments(spark, data_dir))


def customer_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.customer_orders(fct_orders(spark, data_dir))


def dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.dim_customers(stg_customers(spark, data_dir), fct_orders(spark, data_dir))


def customer_contact_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.customer_contact_mart(stg_customers(spark, data_dir), fct_orders(spark, data_dir))


def contact_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    customers = read(spark, data_dir, "shop_customers").select("_id", "contact")
    return lookup_contacts(customers).select("_id", "email", "phone")


def nested_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    orders = read(spark, data_dir, "shop_orders").select("_id", "productsList")
    return to_json_text(orders, "productsList", "products_json").select("_id", "products_json")


def extended_json_decode_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return extended_json_decode(read(spark, data_dir, "shop_orders"))


def collection_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return extended_json_decode(read(spark, data_dir, "shop_products"))


def preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` staged orders by order id (NULLs last): a top-n, so the limit is the feature."""
    orders = stg_orders(spark, data_dir).select("order_id", "customer_id", "order_status")
    return show_first(orders, n, ["order_id"])


def contact_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.contact_conflicts(read(spark, data_dir, "shop_customers"))


def payment_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.payment_orphans(stg_payments(spark, data_dir), stg_orders(spark, data_dir))


def key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export keys that repeat with different content, per export."""
    parts = [quality.key_conflicts(read(spark, data_dir, t), "_id", t) for t in LOAD_STAMPS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def order_total_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.order_total_check(stg_orders(spark, data_dir))


def product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.product_sales(read(spark, data_dir, "shop_products"), read(spark, data_dir, "shop_orders"))


def order_fulfilment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exported orders and payments against the replicated shipments: paid but never shipped, shipped but never paid."""
    shipments = cdc.mirror(cdc.records(read(spark, data_dir, "change_log")), cdc.SHIPMENTS)
    return sales.order_fulfilment(read(spark, data_dir, "shop_orders"), read(spark, data_dir, "card_payments"), shipments)


def linked_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer records that are likely the same person."""
    return identity.linked_customers(read(spark, data_dir, "shop_customers"))


# ---------------------------------------------------------------- declared tests

UNIQUE_TESTS = (
    ("shop_customers", "_id"), ("shop_orders", "_id"), ("shop_products", "_id"),
    ("stg_customers", "customer_id"), ("stg_orders", "order_id"), ("stg_products", "product_id"),
    ("stg_payments", "payment_id"),
)
NOT_NULL_TESTS = (
    ("shop_customers", "_id"), ("shop_orders", "_id"), ("shop_products", "_id"),
    ("card_payments", "_id"), ("card_payments", "orderId"), ("card_payments", "status"),
    ("stg_customers", "customer_id"), ("stg_orders", "order_id"), ("stg_products", "product_id"),
    ("stg_payments", "payment_id"), ("stg_payments", "order_id"),
)
ACCEPTED_VALUES_TESTS = (
    ("stg_orders", "order_status", models.ORDER_STATUSES),
    ("stg_payments", "payment_status", models.PAYMENT_STATUSES),
)
RELATIONSHIP_TESTS = (("stg_orders", "customer_id", "stg_customers", "customer_id"),)


def all_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    raw = {name: read(spark, data_dir, name) for name in LOAD_STAMPS}
    return {**raw, **staged(spark, data_dir)}


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = all_tables(spark, data_dir)
    parts = [quality.check_unique(tables[t], c, t) for t, c in UNIQUE_TESTS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = all_tables(spark, data_dir)
    by_table: dict[str, list[str]] = {}
    for t, c in NOT_NULL_TESTS:
        by_table.setdefault(t, []).append(c)
    parts = [quality.null_counts(tables[t], cols, t) for t, cols in by_table.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    s = staged(spark, data_dir)
    orphans = quality.check_relationships(s["stg_orders"], "customer_id", s["stg_customers"], "customer_id")
    return orphans.select("order_id", "customer_id")


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    s = staged(spark, data_dir)
    parts = [quality.check_accepted_values(s[t], c, vals, t) for t, c, vals in ACCEPTED_VALUES_TESTS]
    return parts[0].unionByName(parts[1])


def check_freshness(spark: SparkSession, data_dir: str, as_of: tuple[datetime, ...] = FRESHNESS_AS_OF) -> DataFrame:
    parts = [quality.check_freshness(read(spark, data_dir, t), c, list(as_of), t) for t, c in LOAD_STAMPS.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def suite_rules() -> list[Rule]:
    rules = [Rule(t, c, "unique") for t, c in UNIQUE_TESTS]
    rules += [Rule(t, c, "not_null") for t, c in NOT_NULL_TESTS]
    rules += [Rule(t, c, "accepted_values", values=v) for t, c, v in ACCEPTED_VALUES_TESTS]
    rules += [Rule(t, c, "relationships", parent=p, parent_column=pc) for t, c, p, pc in RELATIONSHIP_TESTS]
    return rules


def check_suite(spark: SparkSession, data_dir: str, as_of: datetime = FRESHNESS_AS_OF[0]) -> DataFrame:
    """The 21 declared tests plus the 4 freshness rules, one status row each."""
    tables = all_tables(spark, data_dir)
    tests = quality.check_suite(tables, suite_rules())
    fresh = check_freshness(spark, data_dir, (as_of,)).select(
        "table_name",
        F.col("loaded_at_column").alias("column_name"),
        F.lit("freshness").alias("check"),
        F.lit(0).cast("bigint").alias("failures"),
        "status",
    )
    return tests.unionByName(fresh)
