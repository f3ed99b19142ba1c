"""How the wording of each source differs from the other sources and from its language as a whole.

Map tasks split texts into terms and count them with Arrow's own functions, so
only partial counts are shuffled.  The merged counts are dealt into shards of
terms.  Each shard forms a matrix of terms by sources and adds its share to
every pair of sources.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeloom.llm.arrays import blocks, flat
from lakeloom.llm.scratch import written

BETWEEN_TERMS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
SCALE = 1000  # three steps of it give shares in billionths
BLOCK = 4 << 20  # bytes of text split at once
HELD = 1 << 19  # partial counts that a map task merges before it passes them on
SHARD = 200_000  # counts in a shard, about
CELLS = 1 << 21  # matrix cells held at once
COUNTS = "lang string, source string, term string, count long, docs long"


def _block_counts(batch: pa.RecordBatch) -> pa.Table:
    """Occurrences of each term, and documents that hold it, by language and source."""
    lists = pc.split_pattern_regex(pc.ascii_lower(batch["text"].cast(pa.large_string())), pattern=BETWEEN_TERMS)
    terms = pc.list_flatten(lists).dictionary_encode()
    found = pa.table({"doc": pc.list_parent_indices(lists), "term": terms.indices}).group_by(["doc", "term"], use_threads=False).aggregate([([], "count_all")])
    found = found.filter(pc.not_equal(terms.dictionary.take(found["term"]), ""))
    group = {name: batch[name].dictionary_encode() for name in ("lang", "source")}
    keys = {name: column.indices.take(found["doc"]) for name, column in group.items()}
    found = pa.table({**keys, "term": found["term"], "count": found["count_all"]}).group_by(["lang", "source", "term"], use_threads=False).aggregate([("count", "sum"), ([], "count_all")])
    names = {name: column.dictionary.take(found[name]) for name, column in group.items()}
    return pa.table({**names, "term": terms.dictionary.take(found["term"]).cast(pa.string()), "count": found["count_sum"], "docs": found["count_all"]})


def _merged(tables: list[pa.Table]) -> pa.Table:
    total = pa.concat_tables(tables).group_by(["lang", "source", "term"], use_threads=False).aggregate([("count", "sum"), ("docs", "sum")])
    return total.rename_columns(["lang", "source", "term", "count", "docs"])


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[pa.Table] = []
    for batch in batches:
        for a, b in blocks(flat(batch["text"])[1], BLOCK):
            held.append(_block_counts(batch.slice(a, b - a)))
            if sum(t.num_rows for t in held) > HELD:
                held = [_merged(held)]
                if held[0].num_rows > HELD // 2:
                    yield from held.pop().combine_chunks().to_batches()
    if held:
        yield from _merged(held).combine_chunks().to_batches()


def _share(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + floor(10**9 * (count + 1) / total), step by step so that no product overflows."""
    rest, share = count + 1, np.zeros_like(count)
    for _ in range(3):
        rest = rest * SCALE
        share = share * SCALE + rest // total
        rest = rest % total
    return share + 1


def _compare(top: int):
    """Compares the sources of one language over one shard of terms."""

    def compare(key: tuple[pa.Scalar, ...], counts: pa.Table, groups: pa.Table) -> pa.Table:
        sources = groups["source"].combine_chunks()
        total = groups["total"].to_numpy() + groups["terms"].to_numpy()
        whole = groups["total"].to_numpy().sum() + groups["terms"].to_numpy()[0]
        terms = counts["term"].combine_chunks().dictionary_encode()
        term, source = terms.indices.to_numpy(), pc.index_in(counts["source"], value_set=sources).to_numpy()
        order = np.argsort(term, kind="stable")
        term, source, count = term[order], source[order], counts["count"].to_numpy()[order]
        pairs = np.zeros((len(sources), len(sources)), np.int64)
        best = [pa.table({"source": pa.array([], pa.int64()), "item": pa.array([], pa.string()), "value": pa.array([], pa.int64())})]
        step = max(1, CELLS // len(sources))
        for first in range(0, len(terms.dictionary), step):
            a, b = np.searchsorted(term, [first, first + step])
            matrix = np.zeros((min(step, len(terms.dictionary) - first), len(sources)), np.int64)
            matrix[term[a:b] - first, source[a:b]] = count[a:b]
            own, common = _share(matrix, total), _share(matrix.sum(axis=1, keepdims=True), whole)
            for i in range(len(sources)):
                apart = own[:, i : i + 1] - own
                pairs[i] += (apart * apart // own).sum(axis=0)
            more = own - common
            row, column = np.nonzero((matrix > 0) & (more > 0))
            value = more[row, column] ** 2 // common[row, 0]
            best.append(pa.table({"source": column, "item": terms.dictionary.take(pa.array(row + first)), "value": value}))
        found = pa.concat_tables(best).sort_by([("source", "ascending"), ("value", "descending"), ("item", "ascending")])
        column = found["source"].to_numpy()
        found = found.filter(pa.array(np.arange(len(column)) - np.searchsorted(column, column) < top))
        i, j = np.nonzero(~np.eye(len(sources), dtype=bool))
        part = pa.array(["pair"] * len(i) + ["term"] * len(found), pa.string())
        source = sources.take(pa.array(np.r_[i, found["source"].to_numpy()]))
        item = pa.concat_arrays([sources.take(pa.array(j)), found["item"].combine_chunks()])
        value = pa.array(np.r_[pairs[i, j], found["value"].to_numpy()])
        return pa.table({"lang": pa.repeat(key[0], len(part)), "source": source, "part": part, "item": item, "value": value})

    return compare


def source_divergence(documents: DataFrame, least_documents: int = 3, top: int = 200) -> DataFrame:
    """Divergence between the sources of each language, and the terms that set a source apart.

    Terms are runs of letters (A-Z in lower case) and of characters beyond
    ASCII, counted over whole texts.  A language keeps the terms that at least
    ``least_documents`` of its documents hold.  With ``p`` and ``q`` the
    smoothed shares of a term in billionths, the divergence is the sum of
    ``(p - q)**2 / q`` over all kept terms, each rounded down.

    Columns: ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``
    (from 1 for each source and part).  ``part`` is ``pair`` with another source
    as ``item``, or ``term`` with one of the ``top`` terms that the source uses
    more than its language does.

    NULL in ``lang``, ``source`` or ``text`` reads as an empty string.  Sources
    without any term are compared as well; a language without kept terms has
    divergences of 0.  Repeated rows count as often as they occur, other
    columns are ignored, and an empty table gives no rows.  The work grows with
    the number of kept terms and with the square of a language's sources.
    """
    docs = documents.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counted = docs.mapInArrow(_count_terms, COUNTS).groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))
    terms = counted.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "count")).alias("uses"))
    terms = written(terms.where(F.col("docs") >= least_documents).select("lang", "term", "uses"), "terms")
    counts = terms.select("lang", "term", F.explode("uses").alias("use")).select("lang", "term", "use.*")

    totals = counts.groupBy("lang", "source").agg(F.sum("count").alias("total"), F.count("*").alias("rows"))
    sizes = terms.groupBy("lang").agg(F.count("*").alias("terms"))
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(sizes, "lang", "left")
    groups = written(groups.fillna(0, ["total", "rows", "terms"]), "sources")
    shards = 1 + (groups.agg(F.sum("rows")).first()[0] or 0) // SHARD
    dealt = counts.withColumn("shard", F.pmod(F.xxhash64("term"), F.lit(shards).cast("long")))
    each = groups.select("lang", "source", "total", "terms", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))).alias("shard"))
    found = dealt.groupBy("lang", "shard").cogroup(each.groupBy("lang", "shard")).applyInArrow(_compare(top), "lang string, source string, part string, item string, value long")
    found = found.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    return found.withColumn("rank", rank).where((F.col("part") == "pair") | (F.col("rank") <= top))
