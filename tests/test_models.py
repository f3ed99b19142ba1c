"""Marts on a small hand-made shop, including the cases the sample export lacks."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lakeloom.operators import models

WRAP = "struct<`$date`:string>"
DEC = "struct<`$numberDecimal`:string>"
ORDER_SCHEMA = (
    f"_id bigint, customerId bigint, totalPrice bigint, date {WRAP}, "
    f"productsList array<struct<productId:bigint,product:string,totalPrice:{DEC},quantity:bigint>>, status string"
)
PAYMENT_SCHEMA = f"_id bigint, orderId bigint, paymentMethod string, status string, amount bigint, date {WRAP}"
CUSTOMER_SCHEMA = "_id bigint, first_name string, last_name string, contact array<struct<type:string,value:string>>"


@pytest.fixture(scope="module")
def shop(spark):
    # made-up customers, orders and payments
    customers = spark.createDataFrame(
        [
            (1, "Ann", "Lee", [("email", "ann@example.com"), ("phone", "+1 555")]),
            (2, "Bo", "Ng", [("email", "bo@example.com")]),
            (3, "Cy", "Oh", [("email", "cy@example.com"), ("email", "cy2@example.com")]),
            (4, "Di", None, None),
            (5, "Ed", "Po", []),
        ],
        CUSTOMER_SCHEMA,
    )
    orders = spark.createDataFrame(
        [
            (10, 1, 3056, ("2024-08-28T00:00:00Z",), [(7, "lamp", ("3000.5",), 1), (8, "cord", ("55.999",), 2)], "completed"),
            (11, 1, 20, ("2024-09-01T10:00:00.250Z",), [], "returned"),
            (12, 3, 176, ("2024-08-28T00:00:00Z",), None, "completed"),
            (13, 4, 15, None, [(9, "pen", None, 1)], "return_pending"),
            (14, 99, 5, ("not a date",), None, "placed"),
            (15, None, 1, ("2024-08-30T00:00:00Z",), None, "Completed"),
        ],
        ORDER_SCHEMA,
    )
    payments = spark.createDataFrame(
        [
            (100, 10, "visa", "success", 3056, ("2024-08-28T00:00:00Z",)),
            (101, 12, "visa", "failed", 176, ("2024-08-28T00:00:00Z",)),
            (102, 12, "visa", "success", 176, ("2024-08-28T00:00:00Z",)),
            (103, 13, "paypal", "failed", 15, None),
            (104, 13, "paypal", "failed", 15, None),
            (105, 555, "visa", "success", 9, None),
            (106, 14, "visa", "success", 2, None),
            (107, 14, "visa", "success", 3, None),
            (108, 10, "visa", "SUCCESS", 1000, None),
        ],
        PAYMENT_SCHEMA,
    )
    return {
        "customers": models.stg_customers(customers),
        "orders": models.stg_orders(orders),
        "payments": models.stg_payments(payments),
    }


def test_order_payments_keeps_orders_with_only_failures(shop):
    paid = {r["order_id"]: r["amount"] for r in models.order_payments(shop["payments"]).collect()}
    assert paid[10] == 3056  # 'SUCCESS' is not 'success'
    assert paid[12] == 176
    assert paid[13] is None
    assert paid[14] == 5  # split over two successes
    assert paid[555] == 9


def test_fct_orders(shop):
    fct = {r["order_id"]: r for r in models.fct_orders(shop["orders"], shop["payments"]).collect()}
    assert set(fct) == {10, 11, 12, 13, 14, 15}
    assert fct[10]["amount"] == 3056 and fct[11]["amount"] == 0 and fct[13]["amount"] == 0
    assert fct[10]["productsList"][1]["totalPrice"] == Decimal("55.999")
    assert fct[11]["order_date"] == datetime(2024, 9, 1, 10, 0, 0, 250000)
    assert fct[14]["order_date"] is None
    assert fct[12]["productsList"] is None and fct[11]["productsList"] == []


def test_dim_customers_null_versus_zero(shop):
    fct = models.fct_orders(shop["orders"], shop["payments"])
    dim = {r["customer_id"]: r for r in models.dim_customers(shop["customers"], fct).collect()}
    assert len(dim) == 5
    assert dim[1]["number_of_orders"] == 2 and dim[1]["lifetime_value"] == 3056
    assert dim[1]["first_order_date"] == datetime(2024, 8, 28)
    assert dim[1]["most_recent_order_date"] == datetime(2024, 9, 1, 10, 0, 0, 250000)
    assert dim[2]["number_of_orders"] == 0 and dim[2]["lifetime_value"] is None and dim[2]["first_order_date"] is None
    assert dim[4]["number_of_orders"] == 1 and dim[4]["lifetime_value"] == 0
    assert 99 not in dim


def test_contact_mart_single_contacts(shop):
    fct = models.fct_orders(shop["orders"], shop["payments"])
    mart = {r["customer_id"]: r for r in models.customer_contact_mart(shop["customers"], fct).collect()}
    assert mart[1]["email"] == "ann@example.com" and mart[1]["phone"] == "+1 555"
    assert mart[3]["email"] is None  # two emails
    assert mart[4]["email"] is None and mart[5]["email"] is None


def test_marts_plan_has_no_python_and_no_cartesian(shop):
    fct = models.fct_orders(shop["orders"], shop["payments"])
    plan = models.dim_customers(shop["customers"], fct)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_staged_columns(shop):
    assert shop["orders"].columns == ["order_id", "customer_id", "totalPrice", "order_date", "productsList", "order_status"]
    assert shop["payments"].columns == [
        "payment_id", "order_id", "payment_method", "payment_status", "amount", "payment_date",
    ]
    assert shop["orders"].where(F.col("order_status") == "Completed").count() == 1


def test_sample_export_gives_documented_marts(spark):
    # the four customers, three orders and four payments of the sample export (values as documented)
    wrap = ("2024-08-28T00:00:00Z",)
    customers = spark.createDataFrame(
        [(1, "A", "B", [("email", "a@x"), ("phone", "1")]), (2, "C", "D", [("email", "c@x")]),
         (3, "E", "F", [("email", "e@x")]), (4, "G", "H", [("email", "g@x")])],
        CUSTOMER_SCHEMA,
    )
    lines = [(1, "p", ("1.0",), 1)]
    orders = spark.createDataFrame(
        [(1, 1, 3056, wrap, lines * 3, "completed"), (2, 3, 176, wrap, lines * 3, "completed"),
         (3, 4, 15, wrap, lines, "return_pending")],
        ORDER_SCHEMA,
    )
    payments = spark.createDataFrame(
        [(1, 1, "card", "success", 3056, wrap), (2, 2, "card", "success", 176, wrap),
         (3, 3, "card", "failed", 15, wrap), (4, 3, "card", "success", 15, wrap)],
        PAYMENT_SCHEMA,
    )
    fct = models.fct_orders(models.stg_orders(orders), models.stg_payments(payments))
    assert sorted((r["order_id"], r["customer_id"], r["amount"], len(r["productsList"]), r["order_status"]) for r in fct.collect()) == [
        (1, 1, 3056, 3, "completed"), (2, 3, 176, 3, "completed"), (3, 4, 15, 1, "return_pending"),
    ]
    dim = models.dim_customers(models.stg_customers(customers), fct)
    day = datetime(2024, 8, 28)
    assert sorted(
        (r["customer_id"], r["first_order_date"], r["most_recent_order_date"], r["number_of_orders"], r["lifetime_value"])
        for r in dim.collect()
    ) == [(1, day, day, 1, 3056), (2, None, None, 0, None), (3, day, day, 1, 176), (4, day, day, 1, 15)]
