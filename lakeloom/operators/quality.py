"""Data-quality checks over export and staging tables.

Each check is a distributed query: uniqueness and accepted values are
``groupBy`` counts (partial aggregation first), not-null checks for one table
share one conditional aggregate so the table is scanned once, and the
relationship test is a left anti join.  Checks return offending rows or
per-test counts; an empty or zero result passes.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta, timezone
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WARN_AFTER = timedelta(hours=12)
ERROR_AFTER = timedelta(hours=24)


def check_unique(df: DataFrame, column: str, table_name: str) -> DataFrame:
    """Non-NULL values of ``column`` held by more than one row, with their row counts."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
        .select(F.lit(table_name).alias("table_name"), F.lit(column).alias("column_name"), "value", "occurrences")
    )


def null_counts(df: DataFrame, columns: list[str], table_name: str) -> DataFrame:
    """NULL row count per column, all columns counted in one pass over ``df``."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stacked = agg.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_rows")) for c in columns])).alias("t")
    )
    return stacked.select(
        F.lit(table_name).alias("table_name"),
        "t.column_name",
        F.col("t.null_rows").cast("bigint").alias("null_rows"),
        F.when(F.col("t.null_rows") == 0, "pass").otherwise("fail").alias("status"),
    )


def check_not_null(df: DataFrame, column: str, table_name: str) -> DataFrame:
    """Rows where ``column`` is NULL."""
    return df.where(F.col(column).isNull()).withColumn("_table_name", F.lit(table_name))


def check_relationships(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL key matches no parent value (repeats kept).

    Orphan keys are found on distinct keys first, so a key shared by a large
    share of the child rows is one row in that join.  Adaptive execution then
    picks the join between the child rows and the orphan keys from their size.
    """
    key = F.col(column)
    child_keys = child.select(key.alias("_key")).where(F.col("_key").isNotNull()).distinct()
    parent_keys = parent.select(F.col(field).alias("_key")).where(F.col("_key").isNotNull()).distinct()
    orphans = child_keys.join(parent_keys, "_key", "left_anti")
    return child.join(orphans, key == F.col("_key"), "left_semi")


def check_accepted_values(df: DataFrame, column: str, values: tuple[str, ...], table_name: str) -> DataFrame:
    """Non-NULL values outside ``values`` (exact comparison), with their row counts."""
    return (
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(*values))
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .select(F.lit(table_name).alias("table_name"), F.lit(column).alias("column_name"), "value", "occurrences")
    )


def utc(t: datetime) -> datetime:
    """``t`` as an aware UTC datetime; naive values are taken to be UTC already."""
    return t.replace(tzinfo=timezone.utc) if t.tzinfo is None else t.astimezone(timezone.utc)


def freshness_status(age, warn_after: timedelta = WARN_AFTER, error_after: timedelta = ERROR_AFTER):
    """Grade an age in microseconds: error past ``error_after`` or unknown, warn past ``warn_after``."""
    warn_us, error_us = warn_after // timedelta(microseconds=1), error_after // timedelta(microseconds=1)
    return (
        F.when(age.isNull() | (age > F.lit(error_us)), "error")
        .when(age > F.lit(warn_us), "warn")
        .otherwise("pass")
    )


def check_freshness(
    df: DataFrame,
    loaded_at: str,
    as_of: list[datetime],
    table_name: str,
    warn_after: timedelta = WARN_AFTER,
    error_after: timedelta = ERROR_AFTER,
) -> DataFrame:
    """Grade the age of the newest ``loaded_at`` stamp at each ``as_of`` instant (UTC).

    ``as_of`` is a parameter, never the clock, so the result is reproducible.
    """
    instants = F.array(*[F.lit(utc(t)) for t in as_of])
    newest = df.agg(F.max(loaded_at).alias("newest"))
    graded = newest.select("newest", F.explode(instants).alias("as_of")).withColumn(
        "age_us", F.unix_micros("as_of") - F.unix_micros("newest")
    )
    return graded.select(
        F.lit(table_name).alias("table_name"),
        F.lit(loaded_at).alias("loaded_at_column"),
        "as_of",
        "newest",
        freshness_status(F.col("age_us"), warn_after, error_after).alias("status"),
    )


def contact_conflicts(customers: DataFrame, types: tuple[str, ...] = ("email", "phone")) -> DataFrame:
    """Customers whose distinct rows hold several contacts of one type."""
    distinct_rows = customers.dropDuplicates()
    contacts = distinct_rows.select(F.col("_id").alias("customer_id"), F.explode("contact").alias("c"))
    return (
        contacts.where(F.col("c.type").isin(*types))
        .groupBy("customer_id", F.col("c.type").alias("contact_type"))
        .agg(F.count(F.lit(1)).alias("entries"))
        .where(F.col("entries") > 1)
    )


def key_conflicts(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Keys held by rows that differ in content: exact repeats count once, so only real conflicts show.

    ``versions`` is the number of distinct rows sharing the key.
    """
    distinct_rows = df.where(F.col(key).isNotNull()).distinct()
    return (
        distinct_rows.groupBy(F.col(key).alias("key"))
        .agg(F.count(F.lit(1)).alias("versions"))
        .where(F.col("versions") > 1)
        .select(F.lit(table_name).alias("table_name"), "key", "versions")
    )


def payment_orphans(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Staged payments whose non-NULL order id matches no staged order.

    ``fct_orders`` drops these silently; listing them makes the loss visible.
    """
    orphans = check_relationships(payments, "order_id", orders.select(F.col("order_id").alias("_oid")), "_oid")
    return orphans.select("payment_id", "order_id", "payment_status", "amount")


def order_total_check(orders: DataFrame) -> DataFrame:
    """Distinct orders whose exported whole-unit total differs from the truncated sum of line totals.

    Line totals are summed with a higher-order ``aggregate`` inside each row, so
    no explode and no shuffle is needed before the final de-duplication.
    Orders with a NULL total or without lines are not judged.
    """
    zero = F.lit(0).cast("decimal(38,3)")
    lines_total = F.aggregate(
        "productsList", zero, lambda acc, x: acc + F.coalesce(x["totalPrice"], zero)
    ).cast("decimal(38,3)")
    judged = orders.where(F.col("totalPrice").isNotNull() & (F.size("productsList") > 0))
    return (
        judged.select("order_id", F.col("totalPrice").alias("total_price"), lines_total.alias("lines_total"))
        .where(F.col("lines_total").cast("bigint") != F.col("total_price"))
        .distinct()
    )


@dataclass(frozen=True)
class Rule:
    """One declared test: ``check`` is unique, not_null, relationships or accepted_values."""

    table: str
    column: str
    check: str
    values: tuple[str, ...] = ()
    parent: str | None = None
    parent_column: str | None = None


def check_suite(tables: dict[str, DataFrame], rules: list[Rule]) -> DataFrame:
    """Run declared tests and report ``(table_name, column_name, check, failures, status)``.

    Not-null and accepted-value tests of one table share one aggregate, so each
    table is scanned once for them; uniqueness and relationships add one
    aggregation or anti join per test.
    """
    spark = next(iter(tables.values())).sparkSession
    parts: list[DataFrame] = []
    by_table: dict[str, list[Rule]] = {}
    for rule in rules:
        by_table.setdefault(rule.table, []).append(rule)
    for table, table_rules in by_table.items():
        df = tables[table]
        # not-null and accepted-value tests of one table share a single aggregate
        shared = [r for r in table_rules if r.check in ("not_null", "accepted_values")]
        if shared:
            measures = []
            for i, r in enumerate(shared):
                col = F.col(r.column)
                if r.check == "not_null":
                    measures.append(F.count_if(col.isNull()).alias(f"m{i}"))
                else:
                    outside = F.when(col.isNotNull() & ~col.isin(*r.values), col)
                    measures.append(F.count_distinct(outside).alias(f"m{i}"))
            agg = df.agg(*measures)
            rows = F.array(
                *[
                    F.struct(
                        F.lit(table).alias("table_name"),
                        F.lit(r.column).alias("column_name"),
                        F.lit(r.check).alias("check"),
                        F.col(f"m{i}").cast("bigint").alias("failures"),
                    )
                    for i, r in enumerate(shared)
                ]
            )
            parts.append(agg.select(F.explode(rows).alias("t")).select("t.*"))
        for r in table_rules:
            if r.check in ("not_null", "accepted_values"):
                continue
            if r.check == "unique":
                found = check_unique(df, r.column, table)
            elif r.check == "relationships":
                found = check_relationships(df, r.column, tables[r.parent], r.parent_column)
            else:
                raise ValueError(f"unknown check {r.check!r}")
            parts.append(
                found.agg(F.count(F.lit(1)).alias("failures")).select(
                    F.lit(table).alias("table_name"),
                    F.lit(r.column).alias("column_name"),
                    F.lit(r.check).alias("check"),
                    F.col("failures").cast("bigint").alias("failures"),
                )
            )
    if not parts:
        return spark.createDataFrame([], "table_name string, column_name string, check string, failures bigint, status string")
    result = reduce(DataFrame.unionByName, parts)
    return result.withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("fail"))


# ---------------------------------------------------------------- cross-check SQL (DuckDB dialect), used by the tests

# The declared tests over the exports and their staged renames (a staged column is its export column).
_TESTED = """
SELECT 'shop_customers' AS table_name, '_id' AS column_name, _id AS value FROM shop_customers
UNION ALL SELECT 'shop_orders', '_id', _id FROM shop_orders
UNION ALL SELECT 'shop_products', '_id', _id FROM shop_products
UNION ALL SELECT 'stg_customers', 'customer_id', _id FROM shop_customers
UNION ALL SELECT 'stg_orders', 'order_id', _id FROM shop_orders
UNION ALL SELECT 'stg_products', 'product_id', _id FROM shop_products
UNION ALL SELECT 'stg_payments', 'payment_id', _id FROM card_payments
"""

CHECK_UNIQUE_SQL = f"""
SELECT table_name, column_name, value, COUNT(*) AS occurrences FROM ({_TESTED}) t
WHERE value IS NOT NULL GROUP BY ALL HAVING COUNT(*) > 1
"""

_NOT_NULL = """
SELECT 'shop_customers' AS table_name, '_id' AS column_name, COUNT(*) FILTER (WHERE _id IS NULL) AS null_rows FROM shop_customers
UNION ALL SELECT 'shop_orders', '_id', COUNT(*) FILTER (WHERE _id IS NULL) FROM shop_orders
UNION ALL SELECT 'shop_products', '_id', COUNT(*) FILTER (WHERE _id IS NULL) FROM shop_products
UNION ALL SELECT 'card_payments', '_id', COUNT(*) FILTER (WHERE _id IS NULL) FROM card_payments
UNION ALL SELECT 'card_payments', 'orderId', COUNT(*) FILTER (WHERE orderId IS NULL) FROM card_payments
UNION ALL SELECT 'card_payments', 'status', COUNT(*) FILTER (WHERE status IS NULL) FROM card_payments
UNION ALL SELECT 'stg_customers', 'customer_id', COUNT(*) FILTER (WHERE _id IS NULL) FROM shop_customers
UNION ALL SELECT 'stg_orders', 'order_id', COUNT(*) FILTER (WHERE _id IS NULL) FROM shop_orders
UNION ALL SELECT 'stg_products', 'product_id', COUNT(*) FILTER (WHERE _id IS NULL) FROM shop_products
UNION ALL SELECT 'stg_payments', 'payment_id', COUNT(*) FILTER (WHERE _id IS NULL) FROM card_payments
UNION ALL SELECT 'stg_payments', 'order_id', COUNT(*) FILTER (WHERE orderId IS NULL) FROM card_payments
"""

CHECK_NOT_NULL_SQL = f"""
SELECT table_name, column_name, CAST(null_rows AS BIGINT) AS null_rows,
       CASE WHEN null_rows = 0 THEN 'pass' ELSE 'fail' END AS status
FROM ({_NOT_NULL}) t
"""

CHECK_RELATIONSHIPS_SQL = """
SELECT o._id AS order_id, o.customerId AS customer_id FROM shop_orders o
WHERE o.customerId IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_customers c WHERE c._id = o.customerId)
"""

_ACCEPTED = """
SELECT 'stg_orders' AS table_name, 'order_status' AS column_name, status AS value FROM shop_orders
WHERE status IS NOT NULL AND status NOT IN ('placed', 'shipped', 'completed', 'return_pending', 'returned')
UNION ALL
SELECT 'stg_payments', 'payment_status', status FROM card_payments
WHERE status IS NOT NULL AND status NOT IN ('success', 'failed')
"""

CHECK_ACCEPTED_VALUES_SQL = f"""
SELECT table_name, column_name, value, COUNT(*) AS occurrences FROM ({_ACCEPTED}) t GROUP BY ALL
"""

_NEWEST_STAMPS = """
SELECT 'shop_customers' AS table_name, '_etl_loaded_at' AS loaded_at_column, MAX(_etl_loaded_at) AS newest FROM shop_customers
UNION ALL SELECT 'shop_orders', '_etl_loaded_at', MAX(_etl_loaded_at) FROM shop_orders
UNION ALL SELECT 'shop_products', '_etl_loaded_at', MAX(_etl_loaded_at) FROM shop_products
UNION ALL SELECT 'card_payments', '_batched_at', MAX(_batched_at) FROM card_payments
"""

_GRADE = """
CASE WHEN newest IS NULL OR as_of - newest > INTERVAL 24 HOUR THEN 'error'
     WHEN as_of - newest > INTERVAL 12 HOUR THEN 'warn' ELSE 'pass' END
"""

CHECK_FRESHNESS_SQL = f"""
WITH n AS ({_NEWEST_STAMPS}),
a AS (SELECT unnest([TIMESTAMPTZ '2024-07-01 00:00:00+00', TIMESTAMPTZ '2024-07-01 18:00:00+00',
                     TIMESTAMPTZ '2024-07-02 06:00:00+00']) AS as_of)
SELECT table_name, loaded_at_column, timezone('UTC', as_of) AS as_of, timezone('UTC', newest) AS newest, {_GRADE} AS status
FROM n, a
"""

_SUITE = f"""
SELECT table_name, column_name, 'unique' AS "check",
       COUNT(*) FILTER (WHERE occurrences > 1) AS failures
FROM (SELECT table_name, column_name, value, COUNT(*) AS occurrences FROM ({_TESTED}) t
      WHERE value IS NOT NULL GROUP BY ALL) u
GROUP BY table_name, column_name
UNION ALL SELECT table_name, column_name, 'not_null', null_rows FROM ({_NOT_NULL}) nn
UNION ALL SELECT 'stg_orders', 'customer_id', 'relationships', COUNT(*) FROM ({CHECK_RELATIONSHIPS_SQL}) r
UNION ALL SELECT * FROM (VALUES ('stg_orders', 'order_status', 'accepted_values'),
                               ('stg_payments', 'payment_status', 'accepted_values')) v(table_name, column_name, "check")
          CROSS JOIN LATERAL (SELECT COUNT(DISTINCT value) AS failures FROM ({_ACCEPTED}) a
                              WHERE a.table_name = v.table_name)
"""

CHECK_SUITE_SQL = f"""
SELECT table_name, column_name, "check", CAST(failures AS BIGINT) AS failures,
       CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM ({_SUITE}) s
UNION ALL
SELECT table_name, loaded_at_column, 'freshness', CAST(0 AS BIGINT),
       {_GRADE.replace('as_of', "TIMESTAMPTZ '2024-07-01 00:00:00+00'")}
FROM ({_NEWEST_STAMPS}) n
"""

CONTACT_CONFLICTS_SQL = """
WITH d AS (SELECT DISTINCT * FROM shop_customers),
e AS (SELECT _id, unnest(contact) AS c FROM d)
SELECT _id AS customer_id, c.type AS contact_type, COUNT(*) AS entries FROM e
WHERE c.type IN ('email', 'phone') GROUP BY ALL HAVING COUNT(*) > 1
"""

PAYMENT_ORPHANS_SQL = """
SELECT p._id AS payment_id, p.orderId AS order_id, p.status AS payment_status, p.amount FROM card_payments p
WHERE p.orderId IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o._id = p.orderId)
"""

ORDER_TOTAL_CHECK_SQL = """
WITH t AS (
  SELECT _id AS order_id, totalPrice AS total_price,
         CAST(list_sum(list_transform(productsList, lambda x:
             COALESCE(TRY_CAST(x.totalPrice."$numberDecimal" AS DECIMAL(38, 3)), 0))) AS DECIMAL(38, 3)) AS lines_total
  FROM shop_orders WHERE totalPrice IS NOT NULL AND len(productsList) > 0)
SELECT DISTINCT order_id, total_price, lines_total FROM t WHERE CAST(trunc(lines_total) AS BIGINT) <> total_price
"""

KEY_CONFLICTS_SQL = """
SELECT 'shop_customers' AS table_name, _id AS key, COUNT(*) AS versions
FROM (SELECT DISTINCT * FROM shop_customers WHERE _id IS NOT NULL) GROUP BY _id HAVING COUNT(*) > 1
UNION ALL SELECT 'shop_products', _id, COUNT(*)
FROM (SELECT DISTINCT * FROM shop_products WHERE _id IS NOT NULL) GROUP BY _id HAVING COUNT(*) > 1
UNION ALL SELECT 'shop_orders', _id, COUNT(*)
FROM (SELECT DISTINCT * FROM shop_orders WHERE _id IS NOT NULL) GROUP BY _id HAVING COUNT(*) > 1
UNION ALL SELECT 'card_payments', _id, COUNT(*)
FROM (SELECT DISTINCT * FROM card_payments WHERE _id IS NOT NULL) GROUP BY _id HAVING COUNT(*) > 1
"""
