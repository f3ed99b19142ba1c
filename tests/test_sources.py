"""Loading, listing and table helpers on small made-up files."""

import gzip
import os
import tempfile

from pyspark.sql import functions as F
from lakeloom.sources import tables


def test_load_json_exports_names_tables_by_stem(spark):
    root = tempfile.mkdtemp(prefix="exports-")
    path = os.path.join(root, "web_shop__orders.json")
    with open(path, "w") as f:  # made-up export lines
        f.write('{"_id": 1, "date": {"$date": "2024-08-28T00:00:00Z"}}\n{"_id": 2}\n')
    loaded = tables.load_json_exports(spark, [path], "stage_test", f"{root}/lake", stamp_column="_etl_loaded_at")
    df = loaded["web_shop__orders"]
    assert df.count() == 2 and "_etl_loaded_at" in df.columns
    assert dict(df.dtypes)["date"] == "struct<$date:string>"
    again = tables.load_json_exports(spark, [path], "stage_test", f"{root}/lake")
    assert again["web_shop__orders"].count() == 2  # replaced, not appended


def test_preview_orders_nulls_last(spark):
    df = spark.createDataFrame([(None,), (3,), (1,), (2,)], "k bigint")
    assert [r["k"] for r in tables.preview(df, 3, ["k"]).collect()] == [1, 2, 3]


def test_storage_listing_and_inventory(spark):
    root = tempfile.mkdtemp(prefix="listing-")
    spark.range(100).repartition(4).write.parquet(f"{root}/t")
    listing = tables.storage_listing(spark, f"{root}/t", "*.parquet")
    assert listing.count() == 4 and listing.where(F.col("file_size_in_bytes") <= 0).count() == 0
    inv = tables.parquet_file_inventory(spark, f"{root}/t")
    assert inv.agg(F.sum("record_count")).first()[0] == 100 and inv.count() == 4


def test_build_layers_rerun_gives_same_tables(spark, small_dir):
    from lakeloom.plans.io import SHOP_EXPORTS, read
    from lakeloom.plans.layers import build_layers

    root = tempfile.mkdtemp(prefix="layers-")
    exports = {n: read(spark, small_dir, n) for n in SHOP_EXPORTS}
    layers = {"stage": " stage_t ", "silver": "silver_t", "gold": "gold_t"}  # names are trimmed
    first = sorted(map(tuple, build_layers(spark, exports, root, layers).collect()))
    dim_first = sorted(map(tuple, spark.table("gold_t.dim_customers").collect()))
    second = sorted(map(tuple, build_layers(spark, exports, root, layers).collect()))
    assert first == second and len(first) == 10
    assert sorted(map(tuple, spark.table("gold_t.dim_customers").collect())) == dim_first
    assert spark.table("stage_t.shop_orders").count() == exports["shop_orders"].count()


def test_parquet_partition_stats(spark):
    root = tempfile.mkdtemp(prefix="parts-")
    df = spark.range(90).select((F.col("id") % 3).alias("day"), "id")
    df.repartition(2).write.partitionBy("day").parquet(f"{root}/t")
    stats = {r["day"]: r for r in tables.parquet_partition_stats(spark, f"{root}/t", ["day"]).collect()}
    assert sorted(stats) == [0, 1, 2]
    assert all(r["records"] == 30 and r["files"] >= 1 and r["bytes"] > 0 for r in stats.values())
    listed = tables.storage_listing(spark, f"{root}/t", "*.parquet")
    assert sum(r["files"] for r in stats.values()) == listed.count()


def test_a_table_can_replace_itself(spark):
    root = tempfile.mkdtemp(prefix="replace-")
    tables.table_replace(spark.range(5), "replace_test.numbers", root)
    again = tables.table_replace(spark.table("replace_test.numbers").where("id > 2"), "replace_test.numbers", root)
    assert again.count() == 2


def test_leftover_report_spares_young_and_current_files(spark, tmp_path):
    from datetime import datetime, timedelta, timezone

    from lakeloom.sources.tables import table_replace, unreferenced_table_files

    root, now = f"{tmp_path}/lake + more", datetime.now(timezone.utc)
    table_replace(spark.range(5).toDF("a"), "leftovers.t", f"{root}/t")
    table_replace(spark.range(3).toDF("b"), "leftovers.t", f"{root}/t")
    report = lambda as_of: tuple(unreferenced_table_files(spark, root, as_of, timedelta(days=7)).first())[:3]
    assert report(now + timedelta(days=8)) == ("t", 3, 5)
    assert report(now) == ("t", 3, 0)
    assert spark.table("leftovers.t").count() == 3
