"""Change capture scenarios on made-up change records."""

import json
import random

from pyspark.sql import functions as F

from lakeloom.operators import cdc
from tests.builders import doc_change, ms, records, row_change, tombstone

SHIP = "pgsrc.public.shipments"
SUP = "pgsrc.public.suppliers"
ORD = "docsrc.inventory.orders"
PROD = "docsrc.inventory.products"


def ship(i, status, order=1):
    return {"shipment_id": i, "order_id": order, "date_created": "2024-01-01", "status": status}


def shipment_log(spark):
    snap = ms(0)
    rows = [
        (SHIP, 0, 0, row_change("r", 30500, after=ship(30500, "COMPLETED"), ts_ms=snap), 0),
        (SHIP, 0, 1, row_change("r", 31500, after=ship(31500, "COMPLETED"), ts_ms=snap), 0),
        (SHIP, 0, 2, row_change("r", 32500, after=ship(32500, "PROCESSING"), ts_ms=snap), 0),
        (SHIP, 0, 3, row_change("r", 666, after=ship(666, "TEST"), ts_ms=snap), 0),
        (SHIP, 0, 4, row_change("d", 32500, before={"shipment_id": 32500, "order_id": None, "date_created": None, "status": None}, ts_ms=ms(1)), 1),
        (SHIP, 0, 6, row_change("u", 666, after=ship(666, "COMPLETED"), ts_ms=ms(2)), 2),
        # a late update of 666 that reached the log after the newer one: it must lose
        (SHIP, 0, 7, row_change("u", 666, after=ship(666, "LATE"), ts_ms=ms(1.5)), 3),
        # replay of position 6
        (SHIP, 0, 6, row_change("u", 666, after=ship(666, "COMPLETED"), ts_ms=ms(2)), 3),
        # delete of a key never seen, then re-insert after delete of 31500
        (SHIP, 0, 8, row_change("d", 777, before={"shipment_id": 777}, ts_ms=ms(3)), 3),
        (SHIP, 0, 9, row_change("d", 31500, before={"shipment_id": 31500}, ts_ms=ms(4)), 4),
        (SHIP, 0, 10, row_change("c", 31500, after=ship(31500, None), ts_ms=ms(5)), 5),
        # an unlisted topic
        ("pgsrc.public.audit_log", 0, 0, row_change("c", 1, after={"audit_id": 1}, table="audit_log", ts_ms=ms(1), key_field="audit_id"), 1),
    ]
    return records(spark, rows).unionByName(tombstone(spark, SHIP, 0, 5, '{"shipment_id":32500}', 1))


def test_mirror_delete_update_late_replay_reinsert(spark):
    m = {r["shipment_id"]: r for r in cdc.mirror(shipment_log(spark), cdc.SHIPMENTS).collect()}
    assert set(m) == {30500, 31500, 666}
    assert m[666]["status"] == "COMPLETED" and m[666]["__op"] == "u"
    assert m[30500]["__op"] == "r" and m[30500]["__table"] == "shipments" and m[30500]["__db"] == "pgsrc"
    assert m[31500]["__op"] == "c" and m[31500]["status"] is None  # field set to NULL
    assert list(cdc.mirror(shipment_log(spark), cdc.SHIPMENTS).columns) == [
        "shipment_id", "order_id", "date_created", "status", "__op", "__table", "__source_ts_ms", "__db", "__deleted", "__source_ts",
    ]


def test_delete_markers_and_cdc_delete(spark):
    state = cdc.mirror_state(shipment_log(spark), cdc.SHIPMENTS)
    deleted = {r["shipment_id"] for r in state.where("__deleted").collect()}
    assert deleted == {32500, 777}
    kept = cdc.cdc_delete(state, keep_deletes=True)
    assert kept.count() == 5


def test_result_does_not_depend_on_batches_or_order(spark):
    log = shipment_log(spark)
    whole = sorted(map(tuple, cdc.mirror_state(log, cdc.SHIPMENTS).drop("__partition").collect()))
    rows = log.collect()
    rng = random.Random(7)
    for _ in range(3):
        rng.shuffle(rows)
        cut = rng.randrange(1, len(rows))
        first = spark.createDataFrame(rows[:cut], log.schema)
        second = spark.createDataFrame(rows[cut:], log.schema)
        state = cdc.mirror_state(first, cdc.SHIPMENTS)
        merged = cdc.cdc_upsert(state, cdc.mirror_rows(cdc.keyed_changes(second, (SHIP,)), cdc.SHIPMENTS), ["shipment_id"])
        assert sorted(map(tuple, merged.drop("__partition").collect())) == whole
    empty = spark.createDataFrame([], log.schema)
    same = cdc.cdc_upsert(cdc.mirror_state(log, cdc.SHIPMENTS), cdc.mirror_rows(cdc.keyed_changes(empty, (SHIP,)), cdc.SHIPMENTS), ["shipment_id"])
    assert sorted(map(tuple, same.drop("__partition").collect())) == whole


def test_added_column_goes_last(spark):
    snap = ms(0)
    rows = [
        (SUP, 0, 0, row_change("r", 1, after={"supplier_id": 1, "supplier_name": "A"}, table="suppliers", ts_ms=snap, key_field="supplier_id"), 0),
        (SUP, 0, 1, row_change("r", 2, after={"supplier_id": 2, "supplier_name": "B"}, table="suppliers", ts_ms=snap, key_field="supplier_id"), 0),
        (SUP, 0, 2, row_change("c", 4, after={"supplier_id": 4, "supplier_name": "D", "email_address": "d@x"}, table="suppliers", ts_ms=ms(1), key_field="supplier_id"), 1),
    ]
    log = records(spark, rows)
    added = cdc.new_fields(log, cdc.SUPPLIERS)
    assert added == ["email_address"]
    m = cdc.mirror(log, cdc.SUPPLIERS, tuple(added))
    assert m.columns[-1] == "email_address" and m.columns[2] == "__op"
    got = {r["supplier_id"]: (r["__op"], r["email_address"]) for r in m.collect()}
    assert got == {1: ("r", None), 2: ("r", None), 4: ("c", "d@x")}
    frozen = cdc.schema_freeze(log, "supplier_id bigint, supplier_name string")
    assert frozen.columns == ["offset", "supplier_id", "supplier_name"]


def test_document_patch_null_versus_missing(spark):
    before = {"_id": 5, "name": "pump", "description": "old", "weight": {"$numberDecimal": "1.5"}, "quantity": 3}
    rows = [
        (PROD, 0, 0, doc_change("r", 5, after=before, collection="products", ts_ms=0), 0),
        (PROD, 0, 1, doc_change("u", 5, before=before, updated={"quantity": 7, "name": None}, removed=["description"], collection="products", ts_ms=ms(1)), 1),
    ]
    log = records(spark, rows)
    patched = cdc.apply_document_patch(log, cdc.DOCUMENT_PRODUCTS.row_schema).first()
    assert patched["quantity"] == 7 and patched["name"] is None and patched["description"] is None
    assert str(patched["weight"]) == "1.500"
    m = cdc.mirror(log, cdc.DOCUMENT_PRODUCTS).first()
    assert (m["_id"], m["quantity"], m["__op"], m["__collection"]) == (5, 7, "u", "products")


def test_document_orders_ties_and_delete(spark):
    order = lambda i, q: {"_id": i, "order_date": {"$date": 1704287621009}, "purchaser_id": 1, "quantity": q, "product_id": 2}
    rows = [(ORD, 0, i, doc_change("r", 10001 + i, after=order(10001 + i, 1), ts_ms=0), 0) for i in range(4)]
    rows += [
        (ORD, 0, 4, doc_change("u", 10004, before=order(10004, 1), updated={"quantity": 7}, ts_ms=ms(1)), 1),
        # same source second as the update: the larger offset wins
        (ORD, 0, 5, doc_change("d", 10004, before=order(10004, 7), ts_ms=ms(1)), 1),
    ]
    m = cdc.mirror(records(spark, rows), cdc.DOCUMENT_ORDERS)
    assert sorted(r["_id"] for r in m.collect()) == [10001, 10002, 10003]
    assert m.first()["order_date"] == 1704287621009


def test_filters_and_key_rename(spark):
    log = shipment_log(spark)
    docs = records(spark, [(ORD, 0, 0, doc_change("r", 1, after={"_id": 1}, ts_ms=0), 0)])
    both = log.unionByName(docs)
    assert cdc.topic_filter(both, "pgsrc\\.public\\.ship").count() == 0
    assert cdc.topic_filter(both, cdc.MIRROR_TOPIC_PATTERN).count() == log.where(F.col("topic") == SHIP).count() + 1
    assert cdc.capture_filter(both).where(F.col("topic") == "pgsrc.public.audit_log").count() == 0
    assert cdc.drop_tombstones(both).where(F.col("value").isNull()).count() == 0
    renamed = cdc.rename_key_field(docs).first()["key"]
    assert json.loads(renamed) == {"_id": "1"} and renamed == '{"_id":"1"}'


def test_latest_per_key_plans_a_partial_limit_before_the_shuffle(spark):
    keyed = cdc.keyed_changes(shipment_log(spark), (SHIP,))
    plan = cdc.latest_per_key(keyed, ["key_id"])._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_rename_key_keeps_json_types_and_other_fields(spark):
    from lakeloom.functions.envelope import RECORD_SCHEMA

    # made-up keys: text id, numeric id with another field, and a key without id
    rows = [(ORD, 0, i, k, None, None) for i, k in enumerate(['{"id":"7"}', '{"id":8,"shard":"a"}', '{"other":1}'])]
    out = [r["key"] for r in cdc.rename_key_field(spark.createDataFrame(rows, RECORD_SCHEMA)).orderBy("offset").collect()]
    assert out == ['{"_id":"7"}', '{"_id":8,"shard":"a"}', '{"other":1}']
