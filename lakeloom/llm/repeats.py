"""Remove passages that an earlier document already holds, by prefix-free parsing.

A rolling hash over short byte strings triggers phrase boundaries, so equal
passages are cut into equal phrases wherever they stand.  Phrases overlap by a
match length less one: every string of ``MATCH`` bytes lies within exactly one
phrase, and equal strings share the phrase's trigger.  Repeated text therefore
shows up as repeated phrases, and each distinct phrase (the dictionary) needs
one look, however many documents hold it.  Only where one trigger leads into
different phrases - at the edges of copied passages - are the phrases' suffixes
themselves put in order, by their first ``MATCH`` bytes, to find the smallest
document of each.

Every exchange first keeps one entry per distinct phrase or suffix of a batch,
so a passage that a third of all documents share reaches a task once per batch.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StringType, StructField, StructType

from lakeloom.llm.arrays import Ranges, blocks, flat, mix, per_document
from lakeloom.llm.scratch import written

MATCH = 50
GRAM = 20
BLOCK = 2 << 20
GROUP_BYTES = 4 << 20
WHOLE, PARTS = 1, 2  # all suffixes of the phrase repeat an earlier document; look at each suffix
ENTRIES = "bucket int, kind int, triggers binary, phrases binary, docs binary"
FOUND = "part int, kind int, phrases binary, docs binary"
KEPT = [("n_bytes", "long"), ("n_removed", "long"), ("n_spans", "long"), ("kept_sha256", "string")]


def _pack(x: np.ndarray, width: int = 8) -> bytes:
    """The low ``width`` bytes of each number, byte by byte over all numbers so that they compress."""
    return x.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def _unpack(column: pa.ChunkedArray, width: int = 8) -> np.ndarray:
    parts = [np.frombuffer(b, np.uint8).reshape(width, -1).T for b in column.to_pylist() if b]
    out = np.zeros((sum(map(len, parts)), 8), np.uint8)
    if parts:
        out[:, :width] = np.concatenate(parts)
    return out.view("<u8").ravel()


def _low(x: np.ndarray) -> np.ndarray:
    return x & np.uint64(2**48 - 1)


def phrases(data: np.ndarray, offsets: np.ndarray) -> tuple[Ranges, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the block; and per phrase: document number, first and last suffix start, trigger and phrase hash."""
    hashes, n = Ranges(data), len(data) - MATCH + 1
    if n <= 0:
        return hashes, *[np.zeros(0, np.int64)] * 3, *[np.zeros(0, np.uint64)] * 2
    low = hashes.of(slice(0, len(data) - GRAM + 1), slice(GRAM, None)) if len(data) >= GRAM else np.zeros(0, np.uint64)
    reach, width = MATCH - GRAM + 1, 1
    while 2 * width <= reach:
        low, width = np.minimum(low[:-width], low[width:]), 2 * width
    low = np.minimum(low[: n], low[reach - width : reach - width + n])
    whole = np.zeros(n + 1, np.int8)
    lengths = np.diff(offsets)
    long = lengths >= MATCH
    np.add.at(whole, offsets[:-1][long], 1)
    np.add.at(whole, offsets[1:][long] - MATCH + 1, -1)
    valid = np.cumsum(whole[:-1]) > 0
    change = np.r_[True, (low[1:] != low[:-1]) | ~valid[:-1]] & valid
    change[offsets[:-1][long]] = True
    first = np.flatnonzero(change)
    doc = np.searchsorted(offsets, first, "right") - 1
    last = np.minimum(np.r_[first[1:], n] - 1, offsets[doc + 1] - MATCH)
    return hashes, doc, first, last, low[first], hashes.of(first, last + MATCH)


def _first_of(key: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order by key and document; the smallest document of each key, spread over its rows; where keys begin."""
    order = np.lexsort((doc, key))
    begins = np.r_[True, key[order][1:] != key[order][:-1]] if len(key) else np.zeros(0, bool)
    return order, doc[order][begins][np.cumsum(begins) - 1] if len(key) else doc, begins


def _rows(target: np.ndarray, name: str, kind: int, **columns: tuple[np.ndarray, int]) -> Iterator[dict]:
    """One row of packed arrays (values, bytes each) for every target."""
    if not len(target):
        return
    order = np.argsort(target, kind="stable")
    cuts = np.flatnonzero(np.r_[True, np.diff(target[order]) != 0])
    for a, b in zip(cuts, [*cuts[1:], len(target)], strict=True):
        yield {name: int(target[order[a]]), "kind": kind} | {k: _pack(v[order[a:b]], w) for k, (v, w) in columns.items()}


def _batch(rows: list[dict], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(rows, schema=schema)


_ENTRIES = pa.schema([("bucket", pa.int32()), ("kind", pa.int32()), *((k, pa.binary()) for k in ("triggers", "phrases", "docs"))])
_FOUND = pa.schema([("part", pa.int32()), ("kind", pa.int32()), ("phrases", pa.binary()), ("docs", pa.binary())])


def _prime(n: int) -> int:
    """The first prime from ``n`` on: ids with a regular step still spread evenly modulo it."""
    while n > 3 and any(n % i == 0 for i in range(2, int(n**0.5) + 1)):
        n += 1
    return n


def _part(doc: np.ndarray, parts: int) -> np.ndarray:
    return doc.astype(np.int64) % parts


def _known(key: np.ndarray, doc: np.ndarray, kind: int, parts: int) -> Iterator[dict]:
    """Results that a batch settles by itself; they travel with the rest and are only passed on."""
    yield from _rows(_part(doc, parts), "bucket", kind, phrases=(key, 6), docs=(doc, 8)) if len(doc) else ()


def _parse(parts: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"].to_numpy(zero_copy_only=False).astype(np.int64)
            data, offsets = flat(batch["text"])
            got = []
            for a, b in blocks(offsets, BLOCK):
                _, doc, _, _, trigger, phrase = phrases(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
                got.append((ids[a + doc], trigger, phrase))
            if not got:
                continue
            doc, trigger, phrase = map(np.concatenate, zip(*got, strict=True))
            order, least, begins = _first_of(phrase, doc)
            doc, trigger, phrase = doc[order], trigger[order], _low(phrase[order])
            later = doc > least
            rows = [*_known(phrase[later], doc[later], WHOLE, parts)]
            doc, trigger, phrase = doc[begins], trigger[begins], phrase[begins]
            order = np.argsort(trigger, kind="stable")
            doc, trigger, phrase = doc[order], trigger[order], phrase[order]
            starts = np.r_[True, trigger[1:] != trigger[:-1]] if len(trigger) else np.zeros(0, bool)
            several = np.diff(np.r_[np.flatnonzero(starts), len(trigger)])[np.cumsum(starts) - 1] > 1 if len(trigger) else starts
            rows += _known(phrase[several], doc[several], PARTS, parts)
            sent = ~several | starts  # a trigger with several phrases here says so once, as phrase 0
            doc, trigger, phrase = doc[sent], trigger[sent], np.where(several[sent], np.uint64(0), phrase[sent])
            order = np.argsort(doc, kind="stable")
            doc, trigger, phrase = doc[order], trigger[order], phrase[order]
            high = trigger >> np.uint64(24)
            rows += _rows((mix(trigger) % np.uint64(parts)).astype(np.int64), "bucket", 0, triggers=(high, 5), phrases=(phrase, 6), docs=(doc, 8))
            yield _batch(rows, _ENTRIES)

    return run


def _settled(table: pa.Table, parts: int) -> list[dict]:
    rows = []
    for kind in (WHOLE, PARTS):
        own = table.filter(pc.equal(table["kind"], kind))
        doc = _unpack(own["docs"]).view(np.int64)
        rows += _rows(_part(doc, parts), "part", kind, phrases=(_unpack(own["phrases"], 6), 6), docs=(doc, 8))
    return rows


def _match_phrases(parts: int):
    def run(table: pa.Table) -> pa.Table:
        rows, own = _settled(table, parts), table.filter(pc.equal(table["kind"], 0))
        trigger, phrase, doc = _unpack(own["triggers"], 5), _unpack(own["phrases"], 6), _unpack(own["docs"]).view(np.int64)
        order = np.lexsort((doc, phrase, trigger))
        trigger, phrase, doc = trigger[order], phrase[order], doc[order]
        if len(doc):
            group = np.r_[True, trigger[1:] != trigger[:-1]]
            same = group | np.r_[True, phrase[1:] != phrase[:-1]]
            least = doc[same][np.cumsum(same) - 1]
            number = np.cumsum(group) - 1
            several = np.bincount(number, same)[number] > 1
            real = phrase != 0
            for kind, chosen in ((WHOLE, real & (doc > least)), (PARTS, real & (doc == least) & several)):
                rows += _rows(_part(doc[chosen], parts), "part", kind, phrases=(phrase[chosen], 6), docs=(doc[chosen], 8))
        return pa.Table.from_pylist(rows, schema=_FOUND)

    return run


def _match_suffixes(parts: int):
    def run(table: pa.Table) -> pa.Table:
        known = table.filter(pc.equal(table["kind"], WHOLE))
        own = table.filter(pc.equal(table["kind"], 0))
        done = _unpack(known["docs"]).view(np.int64)
        rows = [*_rows(_part(done, parts), "part", 3, phrases=(_unpack(known["phrases"], 6), 6), docs=(done, 8))]
        suffix, doc = _unpack(own["phrases"]), _unpack(own["docs"]).view(np.int64)
        order, least, _ = _first_of(suffix, doc)
        later = doc[order] > least
        suffix, doc = _low(suffix[order][later]), doc[order][later]
        rows += _rows(_part(doc, parts), "part", 3, phrases=(suffix, 6), docs=(doc, 8))
        return pa.Table.from_pylist(rows, schema=_FOUND)

    return run


def _wanted(table: pa.Table, kind: int) -> np.ndarray:
    own = table.filter(pc.equal(table["kind"], kind))
    return np.unique(mix(_unpack(own["phrases"], 6) ^ mix(_unpack(own["docs"]))))


def _has(phrase: np.ndarray, doc: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    if not len(wanted):
        return np.zeros(len(phrase), bool)
    key = mix(_low(phrase) ^ mix(doc.astype(np.uint64)))
    return wanted[np.minimum(np.searchsorted(wanted, key), len(wanted) - 1)] == key


def _spread(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """All positions of the ranges, ends included."""
    size = last - first + 1
    return np.repeat(first - np.r_[0, np.cumsum(size)[:-1]], size) + np.arange(size.sum()) if len(size) else first


def _ids(texts: pa.Table) -> np.ndarray:
    """Document ids; a missing one becomes a number that no result carries."""
    return pc.fill_null(texts["doc_id"].cast(pa.int64()), -(2**63)).to_numpy()


def _suffixes(parts: int):
    def run(texts: pa.Table, found: pa.Table) -> pa.Table:
        wanted, rows = _wanted(found, PARTS), []
        if texts.num_rows and len(wanted):
            ids, (data, offsets) = _ids(texts), flat(texts["text"])
            got = []
            for a, b in blocks(offsets, BLOCK):
                hashes, doc, first, last, _, phrase = phrases(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
                chosen = _has(phrase, ids[a + doc], wanted)
                at = _spread(first[chosen], last[chosen])
                got.append((np.repeat(ids[a + doc[chosen]], (last - first + 1)[chosen]), hashes.of(at, at + MATCH)))
            doc, suffix = map(np.concatenate, zip(*got, strict=True))
            order, least, begins = _first_of(suffix, doc)
            doc, suffix = doc[order], suffix[order]
            later = doc > least
            rows = [*_known(_low(suffix[later]), doc[later], WHOLE, parts)]
            doc, suffix = doc[begins], suffix[begins]
            order = np.argsort(doc, kind="stable")
            doc, suffix = doc[order], suffix[order]
            rows += _rows((suffix % np.uint64(parts)).astype(np.int64), "bucket", 0, phrases=(suffix, 8), docs=(doc, 8))
        return pa.Table.from_pylist(rows, schema=_ENTRIES)

    return run


def _whole_characters(data: np.ndarray, removed: np.ndarray) -> np.ndarray:
    """Keep a character unless all of its bytes are removed."""
    starts = np.flatnonzero((data & 0xC0) != 0x80)
    if not len(starts):
        return removed
    gone = np.logical_and.reduceat(removed, starts)
    return np.repeat(gone, np.diff(np.r_[starts, len(data)]))


def _cut(schema: pa.Schema, with_text: bool):
    def run(texts: pa.Table, found: pa.Table) -> pa.Table:
        if not texts.num_rows:
            return schema.empty_table()
        whole, part, suffix = (_wanted(found, kind) for kind in (WHOLE, PARTS, 3))
        ids, (data, offsets) = _ids(texts), flat(texts["text"])
        size, gone, spans, digest, left = [], [], [], [], []
        for a, b in blocks(offsets, BLOCK):
            own, cuts = data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]
            removed = np.zeros(len(own), bool)
            if len(whole) or len(suffix):
                hashes, doc, first, last, _, phrase = phrases(own, cuts)
                all_of = _has(phrase, ids[a + doc], whole)
                some = _has(phrase, ids[a + doc], part) & ~all_of
                at = _spread(first[some], last[some])
                hit = _has(hashes.of(at, at + MATCH), np.repeat(ids[a + doc[some]], (last - first + 1)[some]), suffix)
                depth = np.zeros(len(own) + 1, np.int32)
                np.add.at(depth, np.r_[first[all_of], at[hit]], 1)
                np.add.at(depth, np.r_[last[all_of], at[hit]] + MATCH, -1)
                removed = np.cumsum(depth[:-1]) > 0
            begins = removed & ~np.r_[False, removed[:-1]]
            heads = cuts[:-1][np.diff(cuts) > 0]
            begins[heads] = removed[heads]
            size.append(np.diff(cuts))
            gone.append(per_document(removed, cuts))
            spans.append(per_document(begins, cuts))
            text = _whole_characters(own, removed) if with_text else None
            for x, y in zip(cuts[:-1], cuts[1:], strict=True):
                digest.append(hashlib.sha256(own[x:y][~removed[x:y]]).hexdigest())
                if with_text:
                    left.append(own[x:y][~text[x:y]].tobytes().decode())
        new = dict(zip((k for k, _ in KEPT), [np.concatenate(size), np.concatenate(gone), np.concatenate(spans), digest], strict=True))
        if with_text:
            new["text"] = pa.array([None if n else t for n, t in zip(texts["text"].is_null().to_pylist(), left, strict=True)], pa.string())
        return pa.table({f.name: new[f.name] if f.name in new else texts[f.name] for f in schema}).cast(schema)

    return run


def remove_repeats(documents: DataFrame, with_text: bool = False) -> DataFrame:
    """Cut from each text every byte of a 50-byte string that also starts in a document with a smaller ``doc_id``.

    Matches are judged on the texts as given, as UTF-8 bytes, and never cross
    documents.  Adds ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed
    runs) and ``kept_sha256`` of the remaining bytes; columns of these names
    are replaced, all others pass through.  With ``with_text``, ``text``
    becomes what is left, where a character cut in half stays whole.

    NULL text counts as empty and stays NULL.  A row without ``doc_id`` is
    returned as it is and is no source of matches.  Rows that share a
    ``doc_id`` don't count as earlier than each other.
    """
    documents = documents.drop(*(k for k, _ in KEPT), "_part")
    total = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = _prime(1 + total // GROUP_BYTES)
    usable = documents.where(f"doc_id is not null and octet_length(text) >= {MATCH}").select(F.col("doc_id").cast("long"), "text")
    entries = usable.mapInArrow(_parse(parts), ENTRIES)
    found = written(entries.groupBy("bucket").applyInArrow(_match_phrases(parts), FOUND), "repeats")
    # Both uses of this grouping have one plan, so the texts are shuffled once.
    part = F.coalesce(F.pmod("doc_id", F.lit(parts)), F.pmod(F.xxhash64("text"), F.lit(parts))).cast("int")
    texts = documents.withColumn("_part", part).groupBy("_part")
    suffixes = texts.cogroup(found.groupBy("part")).applyInArrow(_suffixes(parts), ENTRIES)
    ordered = suffixes.groupBy("bucket").applyInArrow(_match_suffixes(parts), FOUND)
    schema = StructType([*documents.schema.fields, *(StructField(k, LongType() if t == "long" else StringType()) for k, t in KEPT)])
    return texts.cogroup(found.unionByName(ordered).groupBy("part")).applyInArrow(_cut(to_arrow_schema(schema), with_text), schema)
