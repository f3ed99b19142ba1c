"""Staging models and marts of the shop.

Staging renames and decodes one export each, row for row.  The marts follow:
``order_payments`` (paid amount per order), ``fct_orders`` (order fact),
``customer_orders`` (per-customer rollup) and ``dim_customers``.

Both marts aggregate before joining, so each join meets at most one row per key
on its aggregated side and the aggregate's hash partitioning on the key is
reused by the join.  Aggregations are plain ``groupBy`` with partial
(map-side) aggregation, which keeps a customer with a large share of orders
from piling up in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.functions.extended_json import decimal_text, extended_json_decode, iso_instant
from lakeloom.functions.nested import single_match

ORDER_STATUSES = ("placed", "shipped", "completed", "return_pending", "returned")
PAYMENT_STATUSES = ("success", "failed")
PAID_STATUS = "success"


def stg_customers(raw: DataFrame) -> DataFrame:
    """Customer export with the key renamed; names and contacts pass through untouched."""
    return raw.select(
        F.col("_id").alias("customer_id"), "first_name", "last_name", "contact"
    )


def stg_orders(raw: DataFrame) -> DataFrame:
    """Order export renamed, with the order date and the line totals decoded."""
    decoded = extended_json_decode(raw.select("_id", "customerId", "totalPrice", "date", "productsList", "status"))
    return decoded.select(
        F.col("_id").alias("order_id"),
        F.col("customerId").alias("customer_id"),
        "totalPrice",
        F.col("date").alias("order_date"),
        "productsList",
        F.col("status").alias("order_status"),
    )


def stg_products(raw: DataFrame) -> DataFrame:
    """Product export renamed; the price is decoded with no currency conversion."""
    return raw.select(
        F.col("_id").alias("product_id"),
        F.col("name").alias("product_name"),
        decimal_text(F.col("price").getField("$numberDecimal")).alias("price_euro"),
        "quantity",
        F.col("manufacturer").alias("vendor"),
    )


def stg_payments(raw: DataFrame) -> DataFrame:
    """Payment export renamed, with the payment date decoded; amounts stay whole units."""
    return raw.select(
        F.col("_id").alias("payment_id"),
        F.col("orderId").alias("order_id"),
        F.col("paymentMethod").alias("payment_method"),
        F.col("status").alias("payment_status"),
        "amount",
        iso_instant(F.col("date").getField("$date")).alias("payment_date"),
    )


def order_lines(raw_orders: DataFrame) -> DataFrame:
    """One row per order line with its 1-based position and decoded line total."""
    lines = raw_orders.select(F.col("_id").alias("order_id"), F.posexplode("productsList").alias("pos", "line"))
    return lines.select(
        "order_id",
        (F.col("pos") + 1).cast("int").alias("line_no"),
        F.col("line.productId").alias("product_id"),
        F.col("line.product").alias("product"),
        F.col("line.quantity").alias("quantity"),
        decimal_text(F.col("line.totalPrice").getField("$numberDecimal")).alias("line_total"),
    )


def order_payments(payments: DataFrame) -> DataFrame:
    """Sum of successful payment amounts per order id (staged payments).

    The status test sits inside the sum, not in a filter, so an order with only
    failed payments keeps its row with a NULL amount.
    """
    return payments.groupBy("order_id").agg(
        F.sum(F.when(F.col("payment_status") == PAID_STATUS, F.col("amount"))).cast("bigint").alias("amount")
    )


def fct_orders(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Order fact: each staged order with its paid amount, 0 when nothing was paid."""
    paid = order_payments(payments)
    return orders.join(paid, "order_id", "left").select(
        "order_id",
        "customer_id",
        "order_date",
        F.coalesce(F.col("amount"), F.lit(0)).cast("bigint").alias("amount"),
        "productsList",
        "order_status",
    )


def customer_orders(fct: DataFrame) -> DataFrame:
    """Per customer: first and last order date, number of orders and total paid."""
    return fct.groupBy("customer_id").agg(
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("most_recent_order_date"),
        F.count("order_id").alias("number_of_orders"),
        F.sum("amount").cast("bigint").alias("lifetime_value"),
    )


def dim_customers(customers: DataFrame, fct: DataFrame, extra_columns: tuple[str, ...] = ()) -> DataFrame:
    """Customer dimension.

    Customers without orders get ``number_of_orders = 0`` while the dates and
    ``lifetime_value`` stay NULL; orders of unknown customers drop out.
    """
    rollup = customer_orders(fct)
    return customers.join(rollup, "customer_id", "left").select(
        "customer_id",
        "first_name",
        "last_name",
        *extra_columns,
        "first_order_date",
        "most_recent_order_date",
        F.coalesce(F.col("number_of_orders"), F.lit(0)).cast("bigint").alias("number_of_orders"),
        "lifetime_value",
    )


def customer_contact_mart(customers: DataFrame, fct: DataFrame) -> DataFrame:
    """Customer dimension with the single email and phone of each customer."""
    with_contacts = customers.withColumns(
        {"email": single_match(F.col("contact"), "type", "email"), "phone": single_match(F.col("contact"), "type", "phone")}
    )
    dim = dim_customers(with_contacts, fct, extra_columns=("email", "phone"))
    return dim.select("customer_id", "email", "phone", "number_of_orders", "lifetime_value")


# Cross-check SQL (DuckDB dialect) over the raw exports, used by the tests.

# ISO-8601 'Z' instants with whole seconds or fractional seconds.
ISO_FORMATS_SQL = "['%Y-%m-%dT%H:%M:%SZ', '%Y-%m-%dT%H:%M:%S.%gZ']"

DECODED_LINES_SQL = """
CASE WHEN productsList IS NULL THEN NULL ELSE list_transform(productsList, lambda x: struct_pack(
    productId := x.productId, product := x.product,
    totalPrice := TRY_CAST(x.totalPrice."$numberDecimal" AS DECIMAL(38, 3)), quantity := x.quantity)) END
"""

STG_ORDERS_SQL = f"""
SELECT _id AS order_id, customerId AS customer_id, totalPrice,
       try_strptime("date"."$date", {ISO_FORMATS_SQL}) AS order_date,
       {DECODED_LINES_SQL} AS productsList, status AS order_status
FROM shop_orders
"""

STG_PAYMENTS_SQL = f"""
SELECT _id AS payment_id, orderId AS order_id, paymentMethod AS payment_method, status AS payment_status, amount,
       try_strptime("date"."$date", {ISO_FORMATS_SQL}) AS payment_date
FROM card_payments
"""

STG_PRODUCTS_SQL = """
SELECT _id AS product_id, name AS product_name, TRY_CAST(price."$numberDecimal" AS DECIMAL(38, 3)) AS price_euro,
       quantity, manufacturer AS vendor
FROM shop_products
"""

STG_CUSTOMERS_SQL = """
SELECT _id AS customer_id, first_name, last_name, contact FROM shop_customers
"""

ORDER_PAYMENTS_SQL = """
SELECT orderId AS order_id, CAST(SUM(CASE WHEN status = 'success' THEN amount END) AS BIGINT) AS amount
FROM card_payments GROUP BY orderId
"""

FCT_ORDERS_SQL = f"""
WITH o AS ({STG_ORDERS_SQL}), p AS ({ORDER_PAYMENTS_SQL})
SELECT o.order_id, o.customer_id, o.order_date, CAST(COALESCE(p.amount, 0) AS BIGINT) AS amount,
       o.productsList, o.order_status
FROM o LEFT JOIN p ON o.order_id = p.order_id
"""

CUSTOMER_ORDERS_SQL = f"""
WITH f AS ({FCT_ORDERS_SQL})
SELECT customer_id, MIN(order_date) AS first_order_date, MAX(order_date) AS most_recent_order_date,
       COUNT(order_id) AS number_of_orders, CAST(SUM(amount) AS BIGINT) AS lifetime_value
FROM f GROUP BY customer_id
"""

DIM_CUSTOMERS_SQL = f"""
WITH r AS ({CUSTOMER_ORDERS_SQL})
SELECT c._id AS customer_id, c.first_name, c.last_name, r.first_order_date, r.most_recent_order_date,
       CAST(COALESCE(r.number_of_orders, 0) AS BIGINT) AS number_of_orders, r.lifetime_value
FROM shop_customers c LEFT JOIN r ON c._id = r.customer_id
"""

CONTACT_LOOKUP_SQL = """
SELECT _id,
       CASE WHEN len(list_filter(contact, lambda x: x.type = 'email')) = 1
            THEN list_filter(contact, lambda x: x.type = 'email')[1].value END AS email,
       CASE WHEN len(list_filter(contact, lambda x: x.type = 'phone')) = 1
            THEN list_filter(contact, lambda x: x.type = 'phone')[1].value END AS phone
FROM shop_customers
"""

CUSTOMER_CONTACT_MART_SQL = f"""
WITH r AS ({CUSTOMER_ORDERS_SQL}), c AS ({CONTACT_LOOKUP_SQL})
SELECT c._id AS customer_id, c.email, c.phone,
       CAST(COALESCE(r.number_of_orders, 0) AS BIGINT) AS number_of_orders, r.lifetime_value
FROM c LEFT JOIN r ON c._id = r.customer_id
"""

ORDER_LINES_SQL = """
WITH l AS (SELECT _id, productsList, generate_subscripts(productsList, 1) AS i FROM shop_orders)
SELECT _id AS order_id, CAST(i AS INTEGER) AS line_no, productsList[i].productId AS product_id,
       productsList[i].product AS product, productsList[i].quantity AS quantity,
       TRY_CAST(productsList[i].totalPrice."$numberDecimal" AS DECIMAL(38, 3)) AS line_total
FROM l
"""

EXTENDED_JSON_DECODE_SQL = f"""
SELECT _id, customerId, totalPrice, try_strptime("date"."$date", {ISO_FORMATS_SQL}) AS "date",
       {DECODED_LINES_SQL} AS productsList, status, timezone('UTC', _etl_loaded_at) AS _etl_loaded_at
FROM shop_orders
"""

NESTED_TO_JSON_SQL = """
SELECT _id, CAST(to_json(productsList) AS VARCHAR) AS products_json FROM shop_orders
"""

COLLECTION_SCAN_SQL = """
SELECT _id, name, description, TRY_CAST(price."$numberDecimal" AS DECIMAL(38, 3)) AS price, quantity, manufacturer,
       timezone('UTC', _etl_loaded_at) AS _etl_loaded_at
FROM shop_products
"""

PREVIEW_SQL = """
SELECT _id AS order_id, customerId AS customer_id, status AS order_status
FROM shop_orders ORDER BY _id ASC NULLS LAST LIMIT 5
"""
