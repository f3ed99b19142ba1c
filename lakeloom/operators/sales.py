"""Marts that join exports with each other and with replicated shipments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeloom.functions.extended_json import DECIMAL_FIELD, decimal_text
from lakeloom.operators.cdc import SHIPMENTS_MIRROR_SQL

RETURNED = "returned"
PAID = "success"
# A sum gains ten digits, which makes it decimal(38,3).
LINE_AMOUNT = T.DecimalType(28, 3)


def product_sales(products: DataFrame, orders: DataFrame) -> DataFrame:
    """Units, revenue, orders and returned units of each product, unsold and unknown products included.

    A line's total already covers its quantity.  Lines are summed per order and
    product first, so orders are counted without a distinct aggregate and a
    product in most orders stays spread over many tasks.
    """
    sold = orders.select("_id", "status", "productsList").dropDuplicates(["_id"])
    lines = sold.select("_id", (F.col("status") == RETURNED).alias("returned"), F.explode("productsList").alias("line")).select(
        "_id",
        F.col("line.productId").alias("product_id"),
        F.col("line.quantity").alias("quantity"),
        decimal_text(F.col("line.totalPrice").getField(DECIMAL_FIELD), LINE_AMOUNT).alias("amount"),
        F.when(F.col("returned"), F.col("line.quantity")).alias("returned_quantity"),
    )
    per_order = lines.groupBy("product_id", "_id").agg(
        F.sum("quantity").alias("units"), F.sum("amount").alias("revenue"), F.sum("returned_quantity").alias("returned_units")
    )
    totals = per_order.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("units").alias("units"),
        F.sum("revenue").cast("decimal(38,3)").alias("revenue"),
        F.sum("returned_units").alias("returned_units"),
    )
    known = products.select(
        F.col("_id").alias("product_id"), F.col("name").alias("product_name"), F.col("manufacturer").alias("vendor")
    ).dropDuplicates(["product_id"])
    # lines without a product match nothing and keep their own row
    none = lambda name, dtype: F.coalesce(F.col(name), F.lit(0).cast(dtype)).alias(name)
    return known.join(totals, "product_id", "full_outer").select(
        "product_id", "product_name", "vendor",
        none("orders", "bigint"), none("units", "bigint"), none("revenue", "decimal(38,3)"), none("returned_units", "bigint"),
    )


def order_fulfilment(orders: DataFrame, payments: DataFrame, shipments: DataFrame) -> DataFrame:
    """Each order with what was paid and shipped, and an ``issue`` where only one of the two happened.

    ``shipments`` is the live mirror.  Payments and shipments are reduced to one
    row per order before they meet, so they never multiply each other.
    """
    paid = (
        payments.where((F.col("status") == PAID) & F.col("orderId").isNotNull())
        .select("_id", "orderId", "amount").dropDuplicates(["_id"])
        .groupBy(F.col("orderId").alias("order_id")).agg(F.sum("amount").alias("paid_amount"))
    )
    newest = F.max_by(F.struct("status"), F.struct("__source_ts_ms", "shipment_id"))
    shipped = shipments.where("order_id is not null").groupBy("order_id").agg(
        F.count(F.lit(1)).alias("shipments"), newest.getField("status").alias("last_shipment_status")
    )
    joined = (
        orders.select(F.col("_id").alias("order_id"), F.col("status").alias("order_status")).dropDuplicates(["order_id"])
        .join(paid, "order_id", "left").join(shipped, "order_id", "left").fillna(0, ["paid_amount", "shipments"])
    )
    is_paid, is_shipped = F.col("paid_amount") > 0, F.col("shipments") > 0
    issue = F.when(is_paid & ~is_shipped, "paid_not_shipped").when(is_shipped & (F.col("paid_amount") == 0), "shipped_not_paid")
    return joined.select("order_id", "order_status", "paid_amount", "shipments", "last_shipment_status", issue.alias("issue"))


# ---------------------------------------------------------------- cross-check SQL (DuckDB dialect), used by the tests

PRODUCT_SALES_SQL = """
WITH o AS (SELECT DISTINCT ON (_id) _id, status, productsList FROM shop_orders),
l AS (SELECT _id, status, unnest(productsList) AS line FROM o),
s AS (SELECT line.productId AS product_id, COUNT(DISTINCT _id) AS orders, SUM(line.quantity) AS units,
             SUM(TRY_CAST(line.totalPrice."$numberDecimal" AS DECIMAL(28, 3))) AS revenue,
             SUM(line.quantity) FILTER (WHERE status = 'returned') AS returned_units
      FROM l GROUP BY 1),
p AS (SELECT DISTINCT ON (_id) _id, name, manufacturer FROM shop_products)
SELECT COALESCE(p._id, s.product_id) AS product_id, p.name AS product_name, p.manufacturer AS vendor,
       COALESCE(s.orders, 0) AS orders, CAST(COALESCE(s.units, 0) AS BIGINT) AS units,
       CAST(COALESCE(s.revenue, 0) AS DECIMAL(38, 3)) AS revenue, CAST(COALESCE(s.returned_units, 0) AS BIGINT) AS returned_units
FROM p FULL JOIN s ON s.product_id = p._id
"""

ORDER_FULFILMENT_SQL = f"""
WITH o AS (SELECT DISTINCT ON (_id) _id, status FROM shop_orders),
pay AS (SELECT DISTINCT ON (_id) _id, "orderId", status, amount FROM card_payments),
ship AS ({SHIPMENTS_MIRROR_SQL}),
r AS (SELECT o._id AS order_id, o.status AS order_status,
        (SELECT CAST(COALESCE(SUM(amount), 0) AS BIGINT) FROM pay WHERE pay."orderId" = o._id AND pay.status = 'success') AS paid_amount,
        (SELECT COUNT(*) FROM ship WHERE ship.order_id = o._id) AS shipments,
        l.status AS last_shipment_status
      FROM o LEFT JOIN (SELECT order_id, status FROM ship
                        QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY __source_ts_ms DESC, shipment_id DESC) = 1) l
        ON l.order_id = o._id)
SELECT *, CASE WHEN paid_amount > 0 AND shipments = 0 THEN 'paid_not_shipped'
               WHEN shipments > 0 AND paid_amount = 0 THEN 'shipped_not_paid' END AS issue
FROM r
"""
