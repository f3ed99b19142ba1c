"""Each check must catch a planted fault; clean data alone would pass a check that does nothing."""

from datetime import datetime, timedelta, timezone

import pytest

from lakeloom.operators import quality
from lakeloom.operators.quality import Rule


@pytest.fixture(scope="module")
def tables(spark):
    # made-up rows with one planted violation per rule
    customers = spark.createDataFrame([(1,), (2,), (2,), (None,)], "customer_id bigint")
    orders = spark.createDataFrame(
        [(10, 1, "placed"), (11, 7, "shipped"), (12, None, " shipped"), (12, 2, "Completed"), (13, 2, None)],
        "order_id bigint, customer_id bigint, order_status string",
    )
    return {"customers": customers, "orders": orders}


def test_unique_finds_repeats_and_ignores_nulls(tables):
    rows = quality.check_unique(tables["customers"], "customer_id", "customers").collect()
    assert [(r["value"], r["occurrences"]) for r in rows] == [(2, 2)]


def test_not_null_counts(tables):
    rows = {r["column_name"]: r for r in quality.null_counts(tables["orders"], ["order_id", "customer_id"], "orders").collect()}
    assert rows["order_id"]["null_rows"] == 0 and rows["order_id"]["status"] == "pass"
    assert rows["customer_id"]["null_rows"] == 1 and rows["customer_id"]["status"] == "fail"


def test_relationships_skip_null_keys(tables):
    rows = quality.check_relationships(tables["orders"], "customer_id", tables["customers"], "customer_id").collect()
    assert [r["order_id"] for r in rows] == [11]


def test_accepted_values_are_exact(tables):
    rows = quality.check_accepted_values(tables["orders"], "order_status", ("placed", "shipped", "completed"), "orders")
    assert sorted(r["value"] for r in rows.collect()) == [" shipped", "Completed"]


def test_freshness_boundaries(spark):
    newest = datetime(2024, 6, 30, 12, 0)
    df = spark.createDataFrame([(newest,), (None,)], "loaded timestamp")
    as_of = [newest + timedelta(hours=h) for h in (12, 12.5, 24, 24.001)]
    graded = [r["status"] for r in quality.check_freshness(df, "loaded", as_of, "t").orderBy("as_of").collect()]
    assert graded == ["pass", "warn", "warn", "error"]
    empty = spark.createDataFrame([(None,)], "loaded timestamp")
    assert quality.check_freshness(empty, "loaded", [newest], "t").first()["status"] == "error"


def test_suite_reports_each_rule(tables):
    rules = [
        Rule("customers", "customer_id", "unique"),
        Rule("customers", "customer_id", "not_null"),
        Rule("orders", "order_id", "unique"),
        Rule("orders", "customer_id", "relationships", parent="customers", parent_column="customer_id"),
        Rule("orders", "order_status", "accepted_values", values=("placed", "shipped")),
    ]
    got = {(r["table_name"], r["column_name"], r["check"]): (r["failures"], r["status"]) for r in quality.check_suite(tables, rules).collect()}
    assert got == {
        ("customers", "customer_id", "unique"): (1, "fail"),
        ("customers", "customer_id", "not_null"): (1, "fail"),
        ("orders", "order_id", "unique"): (1, "fail"),
        ("orders", "customer_id", "relationships"): (1, "fail"),
        ("orders", "order_status", "accepted_values"): (2, "fail"),
    }


def test_suite_passes_clean_data(spark):
    clean = {"t": spark.createDataFrame([(1, "a"), (2, "b")], "id bigint, s string")}
    rules = [Rule("t", "id", "unique"), Rule("t", "id", "not_null"), Rule("t", "s", "accepted_values", values=("a", "b"))]
    assert {r["status"] for r in quality.check_suite(clean, rules).collect()} == {"pass"}


def test_contact_conflicts(spark):
    # made-up customers: an exact repeat counts once, a conflicting row counts
    df = spark.createDataFrame(
        [
            (1, [("email", "a@x"), ("email", "b@x")], datetime(2024, 1, 1, tzinfo=timezone.utc)),
            (2, [("email", "c@x")], datetime(2024, 1, 1, tzinfo=timezone.utc)),
            (2, [("email", "c@x")], datetime(2024, 1, 1, tzinfo=timezone.utc)),
            (3, [("phone", "1")], datetime(2024, 1, 1, tzinfo=timezone.utc)),
            (3, [("phone", "2"), ("Phone", "3")], datetime(2024, 1, 2, tzinfo=timezone.utc)),
            (4, None, datetime(2024, 1, 1, tzinfo=timezone.utc)),
        ],
        "_id bigint, contact array<struct<type:string,value:string>>, _etl_loaded_at timestamp",
    )
    got = sorted((r["customer_id"], r["contact_type"], r["entries"]) for r in quality.contact_conflicts(df).collect())
    assert got == [(1, "email", 2), (3, "phone", 2)]
