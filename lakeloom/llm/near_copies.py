"""Near-duplicate documents by bottom-k sketches of their word shingles.

One hash function maps each document to a set of numbers, one per distinct
shingle; its ``SKETCH`` smallest numbers are its sketch.  Documents that share
enough retained numbers meet in those numbers' inverted lists, the sketch of
their union estimates the similarity, and the full sets confirm it.

First each list compares its members with the smallest one, which joins groups
of near copies at once.  From then on only members of different components are
compared.  Lists that hold few such pairs compare them all.  Members of longer
lists mostly share one common passage, so new lists over their full sets, of
the rarest quarter only, tell them apart.  There members meet a few others at
random, and at last all those outside the list's largest component meet
everyone whom the number of rarer shingles does not rule out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.llm.arrays import Ranges, blocks, flat, mix, windows, words
from lakeloom.llm.graph import components, joined
from lakeloom.llm.scratch import written

WORDS = 5
SIMILAR = 75  # percent
SKETCH = 64
SHARED = 30  # linked documents share fewer sketch values with a chance below one in a million
BLOCK = 2 << 20
FEW = 24  # a list is compared pair by pair once that takes at most so many pairs for each member
PIVOTS = 4  # members of a long list that all others meet before the last comparison
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def _shingles(texts: pa.Array) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text."""
    data, offsets = flat(texts)
    for a, b in blocks(offsets, BLOCK):
        own, cuts = LOWER[data[offsets[a] : offsets[b]]], offsets[a : b + 1] - offsets[a]
        start, end, doc = words(own, cuts)
        word = Ranges(own).of(start, end)
        found, at = windows(word, doc, WORDS)
        count = np.bincount(doc, minlength=b - a)
        first = np.searchsorted(doc, np.arange(b - a + 1))
        run = np.searchsorted(doc[at], np.arange(b - a + 1))
        for i in range(b - a):
            if 0 < count[i] < WORDS:
                short = word[first[i] : first[i + 1]]
                yield windows(short, np.zeros(len(short), np.int64), len(short))[0] ^ np.uint64(len(short))
            else:
                yield np.unique(found[run[i] : run[i + 1]])


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        size, one, two, low = [], [], [], []
        for s in _shingles(batch["text"]):
            size.append(len(s))
            one.append(int(mix(s).sum(dtype=np.uint64).view(np.int64)))
            two.append(int(mix(s ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64).view(np.int64)))
            low.append((s[:SKETCH] >> np.uint64(1)).view(np.int64))
        yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "n_shingles": pa.array(size, pa.int64()), "one": pa.array(one, pa.int64()), "two": pa.array(two, pa.int64()), "sketch": pa.array(low, pa.list_(pa.int64()))})


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_pydict({"id": batch["id"], "shingles": pa.array([s.view(np.int64) for s in _shingles(batch["text"])], pa.list_(pa.int64()))})


def _similarity(pairs: DataFrame, sketches: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``) that are linked: the sketch of the union sorts out, full sets confirm."""
    side = lambda df, name, column: df.select(F.col("id").alias(name), F.col(column).alias(f"{column}_{name}"))
    seen = pairs.join(side(sketches, "a", "sketch"), "a").join(side(sketches, "b", "sketch"), "b")
    union = F.slice(F.array_sort(F.array_union("sketch_a", "sketch_b")), 1, SKETCH)
    both = F.array_intersect("sketch_a", "sketch_b")
    near = seen.where(F.size(F.array_intersect(union, both)) * 2 >= F.size(union)).select("a", "b")
    exact = near.join(side(sets, "a", "shingles"), "a").join(side(sets, "b", "shingles"), "b")
    exact = exact.withColumn("common", F.size(F.array_intersect("shingles_a", "shingles_b")))
    total = F.size("shingles_a") + F.size("shingles_b") - F.col("common")
    return exact.where(100 * F.col("common") >= SIMILAR * total).select("a", "b")


def near_copies(documents: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked when the sets of their five-word shingles (A-Z in
    lower case; fewer words form one shingle) have a Jaccard similarity of at
    least 0.75.  ``component_id`` is the smallest ``doc_id`` reachable over
    links, and the document with that id is ``kept``.

    A text that is NULL or without words has no shingles and no links.  Rows
    without ``doc_id`` are kept and linked with nothing; rows that share a
    ``doc_id`` count as one document.
    """
    schema = "doc_id long, n_shingles long, one long, two long, sketch array<long>"
    rows = written(documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(_sketch, schema), "sketches")
    same = ["n_shingles", "one", "two"]
    # Equal sets form one class, named by its smallest document.
    classes = rows.where("n_shingles > 0 and doc_id is not null").groupBy(*same).agg(F.min_by("sketch", "doc_id").alias("sketch"), F.min("doc_id").alias("id"))
    classes = written(classes, "classes")

    # A list per value, for each class only the rarest of the values that it shares: linked classes still share one.
    values = classes.select("id", F.least("n_shingles", F.lit(SKETCH)).alias("size"), F.explode("sketch").alias("value"))
    shared = values.groupBy("value").agg(F.count("*").alias("n")).where("n > 1")
    needed = F.when(F.col("size") < SKETCH * SIMILAR // 100, F.ceil(F.col("size") * SIMILAR / 100)).otherwise(SHARED)
    ranked = values.join(shared, "value").groupBy("id", needed.alias("needed")).agg(F.array_sort(F.collect_list(F.struct("n", "value"))).alias("values"))
    kept = F.slice("values", 1, F.greatest(F.lit(0), F.size("values") - F.col("needed") + 1).cast("int"))
    lists = ranked.select("id", F.explode(kept).alias("v")).select(F.col("v.value").alias("list"), "id")
    lists = written(lists, "lists")

    involved = lists.select("id").distinct()
    texts = documents.select(F.col("doc_id").cast("long").alias("id"), "text").join(involved, "id")
    sets = written(texts.mapInArrow(_sets, "id long, shingles array<long>"), "shingles")
    sketches = classes.select("id", "sketch").join(involved, "id")
    labels = _link_lists(lists, sketches, sets)

    found = classes.select(*same, "id").join(labels, "id", "left").select(*same, F.coalesce("component", "id").alias("component_id"))
    result = rows.drop("sketch").join(found, same, "left")
    component = F.coalesce("component_id", "doc_id")
    return result.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))


def _open_lists(lists: DataFrame, labels: DataFrame) -> DataFrame:
    """Members of lists that span several components, with the list's length ``n``, ``main`` component and whether ``few`` pairs are open.

    Links within a component add nothing, and lists with the same members are compared once.
    """
    members = lists.join(labels, "id", "left").select(*lists.columns, F.coalesce("component", "id").alias("component"))
    parts = members.groupBy("list", "component").agg(F.count("*").alias("n"), F.sum("rest").alias("rest"), F.bit_xor(F.xxhash64("id")).alias("ids"))
    whole = parts.groupBy("list").agg(F.count("*").alias("parts"), F.sum("n").alias("n"), F.sum(F.col("n") * F.col("n")).alias("within"), F.sum("rest").alias("rest"), F.max_by("component", F.struct("n", "component")).alias("main"), F.bit_xor("ids").alias("ids"))
    # Of lists with the same members, the rarest value's rules out no link.
    whole = whole.where("parts > 1").groupBy("n", "ids").agg(F.max_by(F.struct("list", "within", "main"), F.struct("rest", "list")).alias("l")).select("n", "l.*")
    few = F.col("n") * F.col("n") - F.col("within") <= 2 * FEW * F.col("n")
    return written(members.join(whole.select("list", "n", "main", few.alias("few")), "list"), "open-lists")


def _rare_lists(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Lists over full sets: linked documents of different components share one of their rarest quarter of shingles."""
    values = sets.join(members.select("id", "component").distinct(), "id")
    values = written(values.select("id", "component", F.size("shingles").alias("size"), F.explode("shingles").alias("value")), "values")
    shared = values.groupBy("value").agg(F.count("*").alias("n"), F.min("component").alias("least"), F.max("component").alias("most")).where("least < most")
    ranked = values.join(shared.select("value", "n"), "value").groupBy("id", "size").agg(F.array_sort(F.collect_list(F.struct("n", "value"))).alias("values"))
    spare = F.size("values") - F.ceil(F.col("size") * SIMILAR / 100) + 1
    rare = F.slice("values", 1, F.greatest(F.lit(0), spare).cast("int"))
    ranked = ranked.select("id", "size", F.size("values").alias("shared"), F.posexplode(rare).alias("rarer", "v"))
    return written(ranked.select(F.col("v.value").alias("list"), "id", "size", (F.col("shared") - F.col("rarer")).alias("rest")), "rare-lists")


def _across(members: DataFrame, others: DataFrame) -> DataFrame:
    """Pairs of ``members`` and ``others`` of the same list in different components that may be linked.

    Linked sets of sizes x and y have at least s / (100 + s) * (x + y) shingles
    in common, s being ``SIMILAR``.  In the list of the rarest of these, both
    have as many from there on (``rest``).
    """
    others = others.select("list", F.col("id").alias("other"), F.col("component").alias("of"), F.col("size").alias("size_of"), F.col("rest").alias("rest_of"))
    enough = F.least("rest", "rest_of") * (100 + SIMILAR) >= SIMILAR * (F.col("size") + F.col("size_of"))
    pairs = members.join(others, "list").where("component <> of").where(enough)
    return pairs.select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b"))


def _link_lists(lists: DataFrame, sketches: DataFrame, sets: DataFrame) -> DataFrame:
    """(``id``, ``component``) of all linked documents that share a list.

    Every pair within a list is compared or already connected in the end.
    """
    smallest = lists.groupBy("list").agg(F.min("id").alias("a"))
    pairs = lists.join(smallest, "list").where("id <> a").select("a", F.col("id").alias("b"))
    labels = components(_similarity(pairs.distinct(), sketches, sets))

    # Sketches do not tell how many shingles follow: zeros rule nothing out.
    members = _open_lists(lists.withColumns({"size": F.lit(0), "rest": F.lit(0)}), labels)
    short = members.where("few")
    rare = _open_lists(_rare_lists(members.where("not few"), sets), labels)
    few, many = rare.where("few"), rare.where("not few")
    chosen = F.pmod(F.xxhash64("id", "list"), F.lit(1 << 30)) * F.col("n") < PIVOTS * (1 << 30)
    pairs = _across(short, short).unionByName(_across(few, few)).unionByName(_across(many, many.where(chosen)))
    labels = joined(labels, _similarity(pairs.distinct(), sketches, sets))

    many = _open_lists(many.select("list", "id", "size", "rest"), labels)
    if many.isEmpty():
        return labels
    return joined(labels, _similarity(_across(many, many.where("component <> main")).distinct(), sketches, sets))
