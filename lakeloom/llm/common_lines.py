"""Removal of lines that many documents share, kept up to date as documents come and go.

An exact table counts the documents that hold each line.  Sharded cuckoo
filters hold the lines whose count has reached the limit.  Both take new
documents and deletions, and a deletion brings back what an earlier addition
removed.  To clean documents, the filters sort out the many lines that are not
common where they are read; the exact counts confirm the few that remain.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.llm.arrays import blocks, flat
from lakeloom.llm.cuckoo import CuckooFilter
from lakeloom.llm.scratch import written

BLANKS = " \t\n\x0b\x0c\r"
BLOCK = 4 << 20  # bytes of text split at once
SHARDS = 256
FILTER_BYTES = 32 << 20  # filters sent to the map tasks at once
DIGEST = pa.binary(16)


def _lines(texts: pa.Array) -> tuple[pa.Array, pa.Array, np.ndarray, np.ndarray]:
    """Lines of each text, digests of the distinct keys, each line's key, and which lines have one.

    A key is the line without white space at its ends, A-Z in lower case.
    """
    lists = pc.split_pattern(pc.fill_null(texts.cast(pa.large_string()), ""), "\n")
    keys = pc.ascii_lower(pc.ascii_trim(pc.list_flatten(lists), characters=BLANKS)).dictionary_encode()
    words = keys.dictionary.cast(pa.large_binary()).to_pylist()
    digests = pa.array([hashlib.blake2b(w, digest_size=16).digest() for w in words], DIGEST)
    number = keys.indices.to_numpy()
    return lists, digests, number, np.array([len(w) > 0 for w in words], bool)[number]


def _pairs(digests: pa.Array) -> np.ndarray:
    """Digests as rows of two numbers."""
    if len(digests) == 0:
        return np.zeros((0, 2), np.uint64)
    digests = digests.cast(DIGEST)
    return np.frombuffer(digests.buffers()[1], np.uint64).reshape(-1, 2)[digests.offset : digests.offset + len(digests)]


def _document_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Each document's distinct keys: number of the document and of the digest."""
    lists, digests, number, filled = _lines(texts)
    document = pc.list_parent_indices(lists).to_numpy()[filled]
    both = np.unique(document * max(len(digests), 1) + number[filled])
    return both // max(len(digests), 1), both % max(len(digests), 1), digests


def _count_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for a, b in blocks(flat(batch["text"])[1], BLOCK):
            _, line, digests = _document_lines(batch["text"].slice(a, b - a))
            count = np.bincount(line, minlength=len(digests))
            used = pa.array(count > 0)
            yield pa.RecordBatch.from_pydict({"line": digests.cast(pa.binary()).filter(used), "n": pa.array(count).filter(used)})


def _list_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for a, b in blocks(flat(batch["text"])[1], BLOCK):
            document, line, digests = _document_lines(batch["text"].slice(a, b - a))
            yield pa.RecordBatch.from_pydict({"document": batch["document"].slice(a, b - a).take(pa.array(document)), "line": digests.take(pa.array(line)).cast(pa.binary())})


def _shard(digests: np.ndarray, shards: int) -> np.ndarray:
    return (digests[:, 0] >> np.uint64(40)) % np.uint64(shards)


def _with_shard(shards: int) -> Callable:
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("shard", pa.array(_shard(_pairs(batch["line"]), shards).astype(np.int32)))

    return add


def _screen(filters: dict[int, list[bytes]], shards: int) -> Callable:
    """Keeps lines that the filters of their shard may hold."""

    def screen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets = {shard: CuckooFilter(tables) for shard, tables in filters.items()}
        for batch in batches:
            digests = _pairs(batch["line"])
            shard, found = _shard(digests, shards), np.zeros(len(digests), bool)
            order = np.argsort(shard, kind="stable")
            for own in np.split(order, np.flatnonzero(np.diff(shard[order])) + 1):
                if len(own) and int(shard[own[0]]) in sets:
                    found[own] = sets[int(shard[own[0]])].contains(digests[own])
            yield batch.filter(pa.array(found))

    return screen


def _update(key: tuple[pa.Scalar, ...], old: pa.Table, changes: pa.Table) -> pa.Table:
    """One shard's filter after lines have become common or ceased to be."""
    kept = CuckooFilter(old["tables"].to_pylist()[0])
    lines, common = changes["line"].combine_chunks(), changes["common"].combine_chunks()
    kept.remove(_pairs(lines.filter(pc.invert(common))))
    kept.add(_pairs(lines.filter(common)))
    return pa.table({"shard": pa.array([key[0].as_py()], pa.int32()), "tables": pa.array([kept.stored()], pa.list_(pa.binary()))})


def _drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without their common lines; ``common`` lists these lines' digests."""
    for batch in batches:
        for a, b in blocks(flat(batch["text"])[1], BLOCK):
            part = batch.slice(a, b - a)
            lists, digests, number, filled = _lines(part["text"])
            document = pc.list_parent_indices(lists).to_numpy()
            common = np.zeros(len(digests) + 1, bool)
            known = pc.index_in(pc.list_flatten(part["common"]).cast(DIGEST).unique(), value_set=digests)
            common[pc.fill_null(known, len(digests)).to_numpy()] = True
            gone = common[:-1][number] & filled if len(number) else filled
            n_lines, n_gone = np.bincount(document, minlength=b - a), np.bincount(document[gone], minlength=b - a)
            offsets = pa.array(np.r_[0, np.cumsum(n_lines - n_gone)], pa.int64())
            left = pa.LargeListArray.from_arrays(offsets, pc.list_flatten(lists).filter(pa.array(~gone)))
            text = pc.binary_join(left, pa.scalar("\n", pa.large_string())).cast(pa.string())
            columns = {name: part[name] for name in part.schema.names if name not in ("text", "common")}
            yield pa.RecordBatch.from_pydict({**columns, "text": text, "n_lines": pa.array(n_lines), "n_dropped": pa.array(n_gone)})


@dataclass(frozen=True)
class CommonLines:
    """Lines found in at least ``least`` of the documents added so far.

    ``counts`` (``line`` digest, ``documents``) is exact; ``filters`` has a row for
    each shard.  ``add`` and ``remove`` leave these tables as they are and return
    a new state, so an earlier state stays usable.  To keep one, write both tables.
    """

    counts: DataFrame
    filters: DataFrame
    least: int
    shards: int = SHARDS

    @classmethod
    def empty(cls, spark: SparkSession, least: int, shards: int = SHARDS) -> CommonLines:
        """No documents yet.  Choose ``shards`` for the size to come: a shard's filter takes two bytes for each common line."""
        filters = spark.range(shards).select(F.col("id").cast("int").alias("shard"), F.array().cast("array<binary>").alias("tables"))
        return cls(spark.createDataFrame([], "line binary, documents long"), filters, least, shards)

    def add(self, documents: DataFrame) -> CommonLines:
        """The state with ``documents`` (column ``text``) as well."""
        return self._changed(documents, 1)

    def remove(self, documents: DataFrame) -> CommonLines:
        """The state without ``documents``, which must have been added with the same texts."""
        return self._changed(documents, -1)

    def _changed(self, documents: DataFrame, sign: int) -> CommonLines:
        change = documents.select("text").mapInArrow(_count_lines, "line binary, n long").select("line", (sign * F.col("n")).alias("n"), F.lit(0).alias("before"))
        both = change.unionByName(self.counts.select("line", F.col("documents").alias("n"), F.col("documents").alias("before")))
        after = both.groupBy("line").agg(F.sum("n").alias("documents"), F.sum("before").alias("before"))
        wrong = F.raise_error(F.lit("documents to remove were never added"))
        after = after.select("line", F.when(F.col("documents") < 0, wrong).otherwise(F.col("documents")).cast("long").alias("documents"), "before")
        after = written(after.where("documents > 0 or before > 0"), "line-counts")
        common = F.col("documents") >= self.least
        crossed = after.where(common != (F.col("before") >= self.least)).select("line", common.alias("common"))
        crossed = crossed.mapInArrow(_with_shard(self.shards), "line binary, common boolean, shard int")
        filters = self.filters.groupBy("shard").cogroup(crossed.groupBy("shard")).applyInArrow(_update, "shard int, tables array<binary>")
        return CommonLines(after.where("documents > 0").select("line", "documents"), written(filters, "line-filters"), self.least, self.shards)

    def clean(self, documents: DataFrame) -> DataFrame:
        """``doc_id``, ``text`` without common lines, ``n_lines`` (before) and ``n_dropped`` of each document.

        Texts are split at ``\\n``.  Lines are compared without white space at
        their ends and with A-Z in lower case; lines of white space alone are
        never common.  The lines that stay keep their order and wording.  A NULL
        text reads as one empty line.  Repeated rows and rows without
        ``doc_id`` are cleaned like all others, other columns are left out, and
        an empty table gives no rows.
        """
        # Rows that share a number only share a list of lines that are common anyway.
        rows = documents.select("doc_id", "text", F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text")).alias("document"))
        sizes = self.filters.select("shard", F.aggregate("tables", F.lit(0).cast("long"), lambda n, t: n + F.length(t)).alias("bytes")).collect()
        turns = 1 + sum(r["bytes"] for r in sizes) // FILTER_BYTES
        lines = rows.select("document", "text").mapInArrow(_list_lines, "document long, line binary")
        if turns > 1:
            lines = written(lines, "document-lines")
        found = None
        for turn in range(turns):
            own = self.filters.where((F.col("shard") % turns == turn) & (F.size("tables") > 0)).collect()
            some = lines.mapInArrow(_screen({r["shard"]: r["tables"] for r in own}, self.shards), lines.schema)
            found = some if found is None else found.unionByName(some)
        common = found.join(self.counts.where(F.col("documents") >= self.least).select("line"), "line", "left_semi")
        common = common.groupBy("document").agg(F.collect_set("line").alias("common"))
        marked = rows.join(common, "document", "left").drop("document")
        kind = documents.schema["doc_id"].dataType.simpleString()
        return marked.mapInArrow(_drop, f"doc_id {kind}, text string, n_lines long, n_dropped long")
