"""Customer records that belong to the same person, found through shared contacts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.operators.lake import chain_depths
from lakeloom.session import cut_lineage

CONTACT_KINDS = ("email", "phone")


def contact_values(customers: DataFrame) -> DataFrame:
    """Distinct ``(_id, kind, value)`` of contacts that can link customers: trimmed, emails in lower case, none empty."""
    each = customers.select("_id", F.explode("contact").alias("c")).where(F.col("c.type").isin(*CONTACT_KINDS))
    trimmed = F.trim("c.value")
    value = F.when(F.col("c.type") == "email", F.lower(trimmed)).otherwise(trimmed)
    return each.select("_id", F.col("c.type").alias("kind"), value.alias("value")).where("value <> ''").distinct()


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``(id, group)`` of every id in ``links`` (``a``, ``b``): the smallest id that it is connected to.

    Each round lets every id point at its smallest neighbour, if that is smaller
    than itself.  Pointers form trees, whose members merge into their roots, and
    only links between different roots go on to the next round.
    """
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    labels = cut_lineage(both.select(F.col("a").alias("id"), F.col("a").alias("group")).distinct())
    edges = cut_lineage(both.where("a <> b").distinct())
    while not edges.isEmpty():
        pointers = edges.groupBy("a").agg(F.min("b").alias("b")).select("a", F.when(F.col("b") < F.col("a"), F.col("b")).alias("b"))
        roots = chain_depths(pointers, "a", "b").select(F.col("a").alias("_id"), F.col("root").alias("_root"))
        labels = cut_lineage(
            labels.join(roots, F.col("group") == F.col("_id"), "left").select("id", F.coalesce("_root", "group").alias("group"))
        )
        start = edges.join(roots, F.col("a") == F.col("_id")).select(F.col("_root").alias("a"), "b")
        ends = start.join(roots, F.col("b") == F.col("_id")).select("a", F.col("_root").alias("b"))
        edges = cut_lineage(ends.where("a <> b").distinct())
    return labels


def linked_customers(customers: DataFrame) -> DataFrame:
    """Every customer with the smallest id of its group, and the group's size.

    Two customers are linked by a common email address or phone number, and links
    carry on from one to the next.  A contact links its customers to the smallest
    of them, so one that very many share adds one link for each, not one per pair.
    """
    contacts = contact_values(customers)
    first = contacts.groupBy("kind", "value").agg(F.min("_id").alias("b"), F.count(F.lit(1)).alias("n")).where("n > 1")
    links = contacts.join(first, ["kind", "value"]).select(F.col("_id").alias("a"), "b").where("a <> b").distinct()
    groups = smallest_reachable(links).select(F.col("id").alias("customer_id"), F.col("group").alias("person_id"))
    ids = customers.select(F.col("_id").alias("customer_id")).distinct()
    people = ids.join(groups, "customer_id", "left").withColumn("person_id", F.coalesce("person_id", "customer_id"))
    sizes = people.groupBy("person_id").agg(F.count(F.lit(1)).alias("group_size"))
    return people.join(sizes, "person_id").select("customer_id", "person_id", "group_size")


# ---------------------------------------------------------------- cross-check SQL (DuckDB dialect), used by the tests

LINKED_CUSTOMERS_SQL = """
WITH RECURSIVE c AS (SELECT _id, unnest(contact) AS c FROM shop_customers),
v AS (SELECT DISTINCT _id, c."type" AS kind, CASE WHEN c."type" = 'email' THEN lower(trim(c."value")) ELSE trim(c."value") END AS v
      FROM c WHERE c."type" IN ('email', 'phone') AND trim(c."value") <> ''),
e AS (SELECT DISTINCT a._id AS a, b._id AS b FROM v a JOIN v b ON a.kind = b.kind AND a.v = b.v),
r AS (SELECT DISTINCT _id AS id, _id AS reached FROM shop_customers UNION SELECT r.id, e.b FROM r JOIN e ON e.a = r.reached)
SELECT id AS customer_id, MIN(reached) AS person_id, COUNT(*) AS group_size FROM r GROUP BY id
"""
