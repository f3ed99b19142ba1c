"""Cut a corpus into shards of nearly equal size without splitting groups of equal texts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeloom.llm.ranks import numbered
from lakeloom.llm.scratch import written

GROUPS_PER_CELL = 10_000
TRIES = 32  # capacities checked side by side in one pass


def _positions(groups: DataFrame, count: int) -> DataFrame:
    """``groups`` (``key``, ``size``) in order of ``key``, with the running total ``upto``."""
    digits = 1
    while 16**digits * GROUPS_PER_CELL < count:
        digits += 1
    cell = F.substring("key", 1, digits)
    totals = groups.groupBy(cell.alias("cell")).agg(F.sum("size").alias("total"))
    before = Window.orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    first = totals.select("cell", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("first"))
    within = Window.partitionBy("cell").orderBy("key").rowsBetween(Window.unboundedPreceding, 0)
    own = groups.withColumn("cell", cell).withColumn("own", F.sum("size").over(within))
    return own.join(first, "cell").select("key", (F.col("first") + F.col("own")).alias("upto"))


def _greedy(positions: DataFrame, capacities: list[int], shards: int, largest: int, total: int) -> list[list[int]]:
    """Where shards end when each takes as many whole groups as its capacity allows, for several capacities at once."""
    ends: list[list[int]] = [[0] for _ in capacities]
    for _ in range(shards):
        limits = [min(e[-1] + c, total) for e, c in zip(ends, capacities, strict=True)]
        # The group that ends a shard lies less than one largest group below the limit.
        near = reduce(Column.__or__, (F.col("upto").between(x - largest, x) for x in limits))
        found = positions.where(near).agg(*(F.max(F.when(F.col("upto") <= x, F.col("upto"))).alias(f"c{i}") for i, x in enumerate(limits))).first()
        for e, x in zip(ends, found, strict=True):
            e.append(max(e[-1], x or 0))
    return ends


def shard_documents(documents: DataFrame, shards: int = 8) -> DataFrame:
    """Deal ``documents`` into ``shards`` so that the largest shard is as small as whole groups allow.

    A group is all rows with one text; groups stay together, in the order of
    their SHA-256.  A binary search finds the smallest capacity with which
    filling shards one after the other needs no more than ``shards``, and the
    corpus is cut there.  Returns ``doc_id``, ``size`` (UTF-8 bytes plus 1),
    ``text_crc32``, ``shard`` from 0 and ``slot``, gapless from 0 within the
    shard.  NULL text counts as empty, in a group with empty texts; rows that
    repeat stay separate rows of one group.  An empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    rows = documents.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.sha2(text, 256).alias("key"))
    rows = written(rows, "sizes")
    groups = written(rows.groupBy("key").agg(F.sum("size").alias("size")), "groups")
    count, total, largest = groups.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0)), F.coalesce(F.max("size"), F.lit(0))).first()
    positions = written(_positions(groups, count), "positions")

    low = max(-(-total // shards), largest)
    high = -(-total // shards) + largest  # always enough
    while low < high:
        step = max(1, -(-(high - low) // TRIES))
        tries = [*range(low, high, step)]
        fits = [e[-1] == total for e in _greedy(positions, tries, shards, largest, total)]
        first = fits.index(True) if True in fits else len(tries)
        high = tries[first] if first < len(tries) else high
        low = tries[first - 1] + 1 if first else low
    ends = _greedy(positions, [high], shards, largest, total)[0][1:-1] if count else []

    # Shards are ranges of the key, so rows find theirs by comparing it with the last key of each shard.
    cuts = {r.upto: r.key for r in positions.where(F.col("upto").isin(ends)).collect()} if ends else {}
    shard = reduce(Column.__add__, ((F.col("key") > cuts[e]).cast("int") for e in ends if e in cuts), F.lit(0))
    dealt = rows.withColumn("shard", shard)
    order = [F.col("doc_id"), F.col("key")]
    return numbered(dealt, ["shard"], order, F.xxhash64("doc_id", "key"), rows.count()).drop("key")
