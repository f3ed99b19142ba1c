"""Connected components of a large graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.llm.scratch import written


def components(links: DataFrame) -> DataFrame:
    """(``id``, ``component``) for every id in ``links`` (``a``, ``b``): the smallest id it is connected to.

    Alternates two star steps that replace each link by one to the smallest
    known neighbour, until each component is a star around its smallest id.
    The number of links never grows and the rounds grow with the logarithm of a
    component's diameter.  A node with very many links is only ever reduced to
    its minimum.
    """
    edges = written(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u <> v").distinct(), "links")
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"), F.count("*").alias("n"))
        # in a star, only the smallest id has several neighbours
        if least.where("m < u and n > 1").isEmpty():
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v")).where("u <> v")
        edges = written(small.distinct(), "components")


def joined(labels: DataFrame, links: DataFrame) -> DataFrame:
    """``labels`` (``id``, ``component``) after further ``links`` (``a``, ``b``), as ``components`` of all links would give them.

    Only links between different components are followed.
    """
    label = lambda name: labels.select(F.col("id").alias(name), F.col("component").alias(f"of_{name}"))
    between = links.join(label("a"), "a", "left").join(label("b"), "b", "left")
    between = between.select(F.coalesce("of_a", "a").alias("a"), F.coalesce("of_b", "b").alias("b"))
    moved = components(between).withColumnRenamed("component", "to")
    old = labels.join(moved.withColumnRenamed("id", "component"), "component", "left").select("id", F.coalesce("to", "component").alias("component"))
    # ids that had no component yet, and former smallest ids of one
    new = moved.select("id", F.col("to").alias("component"))
    return written(old.unionByName(new), "labels")
