"""Snapshot changes of a relational table unwrap back to exactly its rows (made-up rows)."""

from pyspark.sql import functions as F

from lakeloom.functions.envelope import RECORD_COLUMNS
from lakeloom.operators.cdc import add_change_metadata, unwrap_row_change
from lakeloom.sources.jdbc import snapshot_changes


def test_snapshot_round_trip(spark):
    rows = spark.createDataFrame(
        [(1, "Hanana Supply", None), (2, "Ünïcode \"quoted\"", "x@y"), (3, None, None)],
        "supplier_id bigint, supplier_name string, email_address string",
    )
    changes = snapshot_changes(rows, "pgsrc.public.suppliers", "supplier_id", 1_704_074_400_000, "pgsrc", "public", "suppliers")
    records = changes.select(
        "topic", F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"), "key", "value",
        F.current_timestamp().alias("ts"),
    ).select(*RECORD_COLUMNS)
    back = unwrap_row_change(records, "supplier_id bigint, supplier_name string, email_address string")
    assert sorted(map(tuple, back.drop("offset", "op").collect())) == sorted(map(tuple, rows.collect()))
    meta = add_change_metadata(records).select("__op", "__table", "__source_ts_ms").distinct().collect()
    assert [tuple(r) for r in meta] == [("r", "suppliers", 1_704_074_400_000)]
    assert {r["key"] for r in changes.collect()} == {'{"supplier_id":1}', '{"supplier_id":2}', '{"supplier_id":3}'}
