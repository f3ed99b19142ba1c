"""Gapless numbering of rows within groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeloom.llm.scratch import written

ROWS_PER_CELL = 20_000


def numbered(df: DataFrame, group: list[str], by: list[Column], spread: Column, rows: int, name: str = "slot") -> DataFrame:
    """Add ``name``: 0, 1, 2, ... within each ``group``, where a group may hold any share of all ``rows``.

    Groups are dealt into cells by ``spread`` (an even hash).  Rows are
    numbered within their cell, and a running total over the cells' counts
    gives each cell its first number, so no task sees a whole large group.
    """
    cells = 1 + rows // ROWS_PER_CELL
    df = df.withColumn("_cell", F.pmod(spread, F.lit(cells)).cast("int"))
    key = [*group, "_cell"]
    counts = df.groupBy(*key).agg(F.count("*").alias("_n"))
    before = Window.partitionBy(*group).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    first = counts.select(*key, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first"))
    own = df.withColumn("_own", F.row_number().over(Window.partitionBy(*key).orderBy(*by)) - 1)
    return own.join(first, key).withColumn(name, (F.col("_first") + F.col("_own")).cast("long")).drop("_cell", "_own", "_first")


def in_order(df: DataFrame, by: list[Column], rows: int, first: int = 1, name: str = "rank") -> DataFrame:
    """Add ``name``: ``first``, ``first`` + 1, ... over all ``rows`` in the order ``by``.

    Rows are dealt into ranges of the order and sorted within them; a running
    total over the ranges' counts gives each range its first number.
    """
    ranges = written(df.repartitionByRange(1 + rows // ROWS_PER_CELL, *by).withColumn("_range", F.spark_partition_id()), "ranges")
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.groupBy("_range").agg(F.count("*").alias("_n"))
    starts = starts.select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    own = ranges.withColumn("_own", F.row_number().over(Window.partitionBy("_range").orderBy(*by)) - 1)
    return own.join(starts, "_range").withColumn(name, (F.col("_before") + F.col("_own") + first).cast("long")).drop("_range", "_own", "_before")
