"""Catalog tables, namespaces and views.

Tables are Parquet with an explicit location, registered in the session
catalog under ``namespace.name``.  A replace overwrites rows and schema in one
write; nothing is appended.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.session import in_parallel


def quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def ensure_namespace(spark: SparkSession, namespace: str, location: str | None = None) -> None:
    """Create the namespace if it is missing."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(namespace.strip())}{where}")


def new_version_path(location: str) -> str:
    """A fresh folder below ``location`` for one version of a table's data."""
    return f"{location.rstrip('/')}/v-{uuid.uuid4().hex}"


def table_replace(df: DataFrame, table: str, location: str) -> DataFrame:
    """Create ``table`` or replace its rows and schema with ``df``; returns the stored table.

    The rows go to a new version folder below ``location`` and the catalog
    entry is pointed at it.  Nothing is deleted: earlier versions stay on
    storage for the owner's retention policy, a reader of the old version is
    never cut off, and ``df`` may itself read the table it replaces.
    """
    spark = df.sparkSession
    namespace, _, _name = table.rpartition(".")
    if namespace:
        ensure_namespace(spark, namespace)
    path = new_version_path(location)
    df.write.parquet(path)
    spark.sql(f"DROP TABLE IF EXISTS {quote(table)}")
    spark.catalog.createTable(quote(table), path=path, source="parquet", schema=df.schema)
    return spark.table(quote(table))


def table_scan(spark: SparkSession, table: str, columns: list[str] | None = None) -> DataFrame:
    """Read a stored table by name, optionally only some columns (pruned at the scan)."""
    df = spark.table(quote(table))
    return df.select(*columns) if columns else df


def export_name(path: str) -> str:
    """Table name of an export file: its file name without directories and extension."""
    base = path.rstrip("/").rsplit("/", 1)[-1]
    return base.split(".", 1)[0]


def multi_file_load(spark: SparkSession, exports: dict[str, DataFrame], namespace: str, root: str) -> dict[str, DataFrame]:
    """Store each export as ``namespace.<name>`` below ``root``, replacing earlier contents."""
    ensure_namespace(spark, namespace)
    names = list(exports)
    stored = in_parallel(
        [lambda n=n: table_replace(exports[n], f"{namespace}.{n}", f"{root}/{namespace}/{n}") for n in names]
    )
    return dict(zip(names, stored))


def load_json_exports(
    spark: SparkSession, paths: list[str], namespace: str, root: str, stamp_column: str | None = None
) -> dict[str, DataFrame]:
    """Load each JSON-lines export into ``namespace.<file stem>``, optionally stamping the load time.

    Schemas are inferred and replaced on every load, as a full refresh does.
    """
    exports = {}
    for path in paths:
        df = spark.read.json(path)
        if stamp_column:
            df = df.withColumn(stamp_column, F.current_timestamp())
        exports[export_name(path)] = df
    return multi_file_load(spark, exports, namespace, root)


def preview(df: DataFrame, n: int = 5, order_by: list[str] | None = None) -> DataFrame:
    """Up to ``n`` rows; with ``order_by`` the first ``n`` in that order (NULLs last), so the result is stable."""
    if order_by:
        return df.orderBy(*[F.col(c).asc_nulls_last() for c in order_by]).limit(n)
    return df.limit(n)


def route_to_tables(changes: DataFrame, root: str, namespace: str, name_column: str = "target_table") -> DataFrame:
    """Write each group of ``changes`` (by ``name_column``) to its own table in one partitioned write.

    The write goes to a new version folder below ``root``; each table is
    (re)registered at its ``<name_column>=<name>`` folder there.  Returns
    records per table, read back from what was written.
    """
    spark = changes.sparkSession
    root = new_version_path(root)
    changes.write.partitionBy(name_column).parquet(root)
    counts = spark.read.parquet(root).groupBy(name_column).agg(F.count(F.lit(1)).alias("records"))
    ensure_namespace(spark, namespace)
    # one row per target table: a short list of names
    for row in counts.select(name_column).collect():
        name = row[name_column]
        spark.sql(f"DROP TABLE IF EXISTS {quote(namespace)}.{quote(name)}")
        spark.sql(f"CREATE TABLE {quote(namespace)}.{quote(name)} USING parquet LOCATION '{root}/{name_column}={name}'")
    return counts


def storage_listing(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """Files below ``path`` with size and modification time; file contents are never read."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(path).select(
        F.col("path").alias("file_path"),
        F.col("length").alias("file_size_in_bytes"),
        F.col("modificationTime").alias("modified_at"),
    )


def parquet_file_inventory(spark: SparkSession, path: str) -> DataFrame:
    """Data files of a Parquet table with their record counts and sizes, from file metadata columns.

    Files without rows do not appear, since the count comes from the rows.
    """
    df = spark.read.parquet(path)
    return df.groupBy(
        F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_size").alias("file_size_in_bytes")
    ).agg(F.count(F.lit(1)).alias("record_count")).select(
        F.lit(0).cast("int").alias("content"),
        "file_path",
        F.lit("PARQUET").alias("file_format"),
        "record_count",
        "file_size_in_bytes",
    )


def parquet_partition_stats(spark: SparkSession, path: str, by: list[str]) -> DataFrame:
    """Rows, files and bytes per partition value of a partitioned Parquet table.

    Rows are counted per file first, so each file's size is added once.
    """
    df = spark.read.parquet(path)
    per_file = df.groupBy(
        *by, F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_size").alias("_size")
    ).agg(F.count(F.lit(1)).alias("_rows"))
    return per_file.groupBy(*by).agg(
        F.sum("_rows").cast("bigint").alias("records"),
        F.count(F.lit(1)).alias("files"),
        F.sum("_size").cast("bigint").alias("bytes"),
    )


def catalog_locations(spark: SparkSession) -> DataFrame:
    """``(location)`` of every table in the catalog, one row per table."""
    found = []
    for namespace in spark.catalog.listDatabases():
        tables = spark.sql(f"SHOW TABLE EXTENDED IN {quote(namespace.name)} LIKE '*'").where("not isTemporary")
        found.append(tables.select(F.regexp_extract("information", r"(?m)^Location: (.+)$", 1).alias("location")))
    return reduce(DataFrame.unionByName, found).where("location <> ''")


def _plain_path(path: F.Column) -> F.Column:
    """A path in one spelling: ``file:///a``, ``file:/a`` and ``/a`` are the same folder."""
    return F.regexp_replace(F.regexp_replace(path, r"^(file:)?/+", "/"), r"/+$", "")


def unreferenced_table_files(spark: SparkSession, root: str, as_of: datetime, retention: timedelta) -> DataFrame:
    """Per table folder below ``root``: rows that the catalog still reads, and what replaced or dropped versions left behind.

    Every version of a table lies in its own folder.  A data file is in use if one
    of the folders above it is the location of a table in the catalog; other files
    count as unreferenced once they are older than ``retention`` before ``as_of``,
    which spares those of a write under way.  Nothing is changed or removed.
    """
    listing = storage_listing(spark, root, "*.parquet").withColumn("path", _plain_path(F.col("file_path")))
    parts = F.split("path", "/")
    folders = F.transform(F.sequence(F.lit(1), F.size(parts) - 1), lambda n: F.array_join(F.slice(parts, F.lit(1), n), "/"))
    used = (
        listing.select("path", F.explode(folders).alias("location"))
        .join(catalog_locations(spark).select(_plain_path(F.col("location")).alias("location")), "location", "left_semi")
        .select("path").distinct().withColumn("used", F.lit(True))
    )
    # rows are counted from file footers; a file without rows does not appear
    stored = spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet").parquet(root)
    rows = stored.groupBy(F.col("_metadata.file_path").alias("file")).agg(F.count(F.lit(1)).alias("rows"))
    # the file's metadata names it as a URI, in which only a plus sign is not escaped
    decoded = F.url_decode(F.replace("file", F.lit("+"), F.lit("%2B")))
    files = (
        listing.join(used, "path", "left")
        .join(rows.select(_plain_path(decoded).alias("path"), "rows"), "path", "left")
        .withColumn("table_name", F.regexp_extract("path", r"([^/]+)/v-[0-9a-f]{32}/", 1))
    )
    left = F.col("used").isNull() & (F.col("modified_at") < F.lit(as_of - retention))
    total = lambda when, value, name: F.coalesce(F.sum(F.when(when, value)), F.lit(0)).cast("bigint").alias(name)
    return files.where("table_name <> ''").groupBy("table_name").agg(
        total(F.col("used"), F.col("rows"), "current_rows"),
        total(left, F.col("rows"), "unreferenced_rows"),
        total(left, F.lit(1), "unreferenced_files"),
        total(left, F.col("file_size_in_bytes"), "unreferenced_bytes"),
    )


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Per top-level column: type, row count and non-NULL count, from one aggregate over ``df``."""
    fields = df.schema.fields
    agg = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(f"`{f.name}`")).alias(f"_nn{i}") for i, f in enumerate(fields)])
    rows = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col(f"_nn{i}").alias("non_null_count"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return agg.select(F.col("_rows").alias("row_count"), F.explode(rows).alias("c")).select(
        F.lit(table_name).alias("table_name"),
        "c.column_name",
        "c.data_type",
        F.col("row_count").cast("bigint").alias("row_count"),
        F.col("c.non_null_count").cast("bigint").alias("non_null_count"),
    )


def load_audit(spark: SparkSession, namespaces: list[str], only: set[tuple[str, str]] | None = None) -> DataFrame:
    """Per table of ``namespaces``: namespace, table name, number of columns and row count.

    ``only`` restricts the report to given ``(namespace, table)`` pairs, for
    example the tables one load wrote.
    """
    parts = []
    for ns in namespaces:
        for t in spark.catalog.listTables(ns):
            if t.tableType == "TEMPORARY" or (only is not None and (ns, t.name) not in only):
                continue
            df = spark.table(f"{quote(ns)}.{quote(t.name)}")
            parts.append(
                df.agg(F.count(F.lit(1)).alias("row_count")).select(
                    F.lit(ns).alias("namespace"),
                    F.lit(t.name).alias("table_name"),
                    F.lit(len(df.columns)).cast("int").alias("columns"),
                    F.col("row_count").cast("bigint").alias("row_count"),
                )
            )
    if not parts:
        return spark.createDataFrame([], "namespace string, table_name string, columns int, row_count bigint")
    return reduce(DataFrame.unionByName, parts)


def view_replace(spark: SparkSession, name: str, query: str) -> DataFrame:
    """Define or redefine a view; it reads its base tables each time it is queried."""
    namespace, _, _ = name.rpartition(".")
    if namespace:
        ensure_namespace(spark, namespace)
    spark.sql(f"CREATE OR REPLACE VIEW {quote(name)} AS {query}")
    return spark.table(quote(name))


def materialized_view(spark: SparkSession, name: str, query: str, path: str) -> DataFrame:
    """Store the result of ``query`` as table ``name``; it changes only when this runs again."""
    return table_replace(spark.sql(query), name, path)
