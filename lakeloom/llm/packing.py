"""Pack documents of tokens into training sequences of a fixed length.

Lengths are all that packing needs, and their histogram has a bounded size
however many documents there are.  Patterns of a few lengths that fill a
sequence exactly are fitted to the histogram by non-negative least squares;
the whole part of each fitted count is packed that way, and best fit packs the
pieces that remain, again by length.  Tasks then look up each piece's place
from its number among the pieces of its length.
"""

from __future__ import annotations

import sys
import zlib
from collections import defaultdict
from collections.abc import Iterator
from types import ModuleType

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.llm.arrays import Ranges, blocks, flat, words
from lakeloom.llm.ranks import numbered
from lakeloom.llm.scratch import written

END = 1
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
BLOCK = 2 << 20  # bytes of text that are tokenized at once
WORDS_KEPT = 1_000_000
JOINED = 2_000  # words that the tokenizer sees as one text
WORD_END = "</w>"
LETTER = np.zeros(256, bool)
LETTER[65:91] = LETTER[97:123] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
WHOLE = np.ones(256, bool)  # bytes that keep a word in one part: apostrophes, marks of special tokens, controls, other alphabets
WHOLE[32:127] = False
WHOLE[[39, 60, 62, 124]] = True
Pattern = tuple[int, ...]


def word_parts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Parts of words whose tokens never depend on their neighbours: text with A-Z in lower case, start, end and document.

    The vocabulary splits at white space and, within plain ASCII words, between
    letters and everything else.  Other words stay whole and as they are written.
    """
    start, end, doc = words(data, offsets)
    sums = np.r_[0, np.cumsum(WHOLE[data])]
    whole = sums[end] > sums[start]
    inside = np.zeros(len(data) + 1, np.int8)
    inside[start[~whole]] = 1
    np.subtract.at(inside, end[~whole], 1)
    plain = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)
    letter = LETTER[data]
    cut = plain.copy()
    cut[1:] &= letter[1:] != letter[:-1]
    cut[start] = True
    first = np.flatnonzero(cut)
    word = np.searchsorted(start, first, "right") - 1
    last = np.minimum(np.r_[first[1:], len(data)], end[word])
    return np.where(plain, LOWER[data], data), first, last, doc[word]


class WordIds:
    """Token ids of word parts.  Each distinct part goes through the tokenizer once, as long as it is remembered."""

    def __init__(self, tokenizer: str):
        from tokenizers import Tokenizer

        self.encoder = Tokenizer.from_str(tokenizer)
        vocabulary = self.encoder.get_vocab()
        self.ends = np.zeros(1 + max(vocabulary.values(), default=0), bool)
        self.ends[[i for word, i in vocabulary.items() if word.endswith(WORD_END)]] = True
        self.forget()

    def forget(self) -> None:
        self.keys, self.place = np.zeros(0, np.uint64), np.zeros(0, np.int64)  # hashes in order, and which part each is
        self.ids, self.bounds = np.zeros(0, np.uint32), np.zeros(1, np.int64)  # ids of all parts end to end

    def encode(self, parts: list[str]) -> list[np.ndarray]:
        """Ids of each part.  Plain words are joined; where each ends shows in the ids."""
        found: list[np.ndarray | None] = [None] * len(parts)
        plain = [i for i, part in enumerate(parts) if part.isalpha()]
        groups = [plain[i : i + JOINED] for i in range(0, len(plain), JOINED)]
        for group, result in zip(groups, self._ids([" ".join(parts[i] for i in g) for g in groups])):
            bounds = np.flatnonzero(self.ends[result]) + 1
            if len(bounds) == len(group):  # else a letter is split by the tokenizer's own rules
                for i, ids in zip(group, np.split(result, bounds)):
                    found[i] = ids
        left = [i for i, ids in enumerate(found) if ids is None]
        for i, ids in zip(left, self._ids([parts[i] for i in left])):
            found[i] = ids
        return found

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(x.ids, np.uint32) for x in self.encoder.encode_batch_fast(texts, add_special_tokens=False)]

    def of(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and the offsets between the texts."""
        text, start, end, doc = word_parts(data, offsets)
        keys, first, which = np.unique(Ranges(text).of(start, end), return_index=True, return_inverse=True)
        if len(self.keys) + len(keys) > WORDS_KEPT:
            self.forget()
        new = ~np.isin(keys, self.keys, assume_unique=True)
        if new.any():
            raw = text.tobytes()
            fresh = self.encode([raw[start[i] : end[i]].decode(errors="replace") for i in first[new]])
            place = np.r_[self.place, len(self.place) + np.arange(len(fresh))]
            merged = np.r_[self.keys, keys[new]]
            order = np.argsort(merged)
            self.keys, self.place = merged[order], place[order]
            self.ids = np.concatenate([self.ids, *fresh])
            self.bounds = np.r_[self.bounds, self.bounds[-1] + np.cumsum([len(x) for x in fresh])]
        part = self.place[np.searchsorted(self.keys, keys)][which]
        size = self.bounds[part + 1] - self.bounds[part]
        to = np.cumsum(size)
        ids = self.ids[np.repeat(self.bounds[part] - to + size, size) + np.arange(size.sum())]
        return ids, np.r_[0, to][np.searchsorted(doc, np.arange(len(offsets)))]


def kept_word_ids(tokenizer: str) -> WordIds:
    """One ``WordIds`` for each worker process.

    Spark loads this module anew for every task, so what should last is held in a
    module of its own.  It saves later tasks the common words, and a tokenizer
    does not give back all of its memory when it is dropped.
    """
    kept = sys.modules.setdefault("lakeloom_kept_words", ModuleType("lakeloom_kept_words"))
    if getattr(kept, "source", None) != tokenizer:
        kept.source, kept.word_ids = tokenizer, WordIds(tokenizer)
    return kept.word_ids


def _cut(tokenizer: str, size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words_of = kept_word_ids(tokenizer)
        for batch in batches:
            rows, docs = [], batch["doc_id"].to_pylist()
            data, offsets = flat(batch["text"])
            for a, b in blocks(offsets, BLOCK):
                ids, bounds = words_of.of(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
                for doc, first, last in zip(docs[a:b], bounds, bounds[1:]):
                    tokens = np.append(ids[first:last], np.uint32(END)).astype("<u4")
                    for piece, start in enumerate(range(0, len(tokens), size)):
                        part = tokens[start : start + size]
                        rows.append((doc, piece, start, len(part), zlib.crc32(part)))
            columns = list(zip(*rows, strict=True)) or [()] * 5
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            names = ("doc_id", "piece", "start", "length", "ids_crc32")
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)

    return run


def exact_patterns(counts: np.ndarray, size: int, partners: int = 24) -> list[Pattern]:
    """Patterns of one to four present lengths that fill ``size`` exactly; common lengths are tried as partners."""
    present = np.flatnonzero(counts)
    common = [int(x) for x in present[np.argsort(-counts[present], kind="stable")][:partners]]
    rest = [(x,) for x in common] + [(x, y) for i, x in enumerate(common) for y in common[i:]]
    found = {(size,)} if counts[size] else set()
    for a in map(int, present):
        for others in ((), *rest):
            last = size - a - sum(others)
            if last > 0 and counts[last]:
                found.add(tuple(sorted((a, last, *others), reverse=True)))
    return sorted(found)


def fit_counts(patterns: list[Pattern], counts: np.ndarray, rounds: int = 400) -> np.ndarray:
    """How often to use each pattern: non-negative least squares against the histogram, by multiplicative updates."""
    item = np.array([x for p in patterns for x in p])
    owner = np.repeat(np.arange(len(patterns)), [len(p) for p in patterns])
    target = np.bincount(owner, counts[item], len(patterns))
    x = np.bincount(owner, counts[item] / np.maximum(1, np.bincount(item, minlength=len(counts))[item]), len(patterns)) / np.bincount(owner)
    for _ in range(rounds):
        fitted = np.bincount(item, x[owner], len(counts))
        x *= target / np.maximum(np.bincount(owner, fitted[item], len(patterns)), 1e-12)
    return x


def plan_sequences(counts: np.ndarray, size: int) -> list[tuple[Pattern, int]]:
    """Patterns and how often each is packed, so that every length in ``counts`` is used up."""
    left, plan = counts.copy(), []
    patterns = exact_patterns(counts, size)
    if patterns:
        fitted = fit_counts(patterns, counts.astype(float))
        for i in np.argsort(-fitted, kind="stable"):
            need = np.bincount(patterns[i], minlength=len(left))
            used = need > 0
            often = min(int(round(fitted[i])), int((left[used] // need[used]).min()))
            if often > 0:
                plan.append((patterns[i], often))
                left -= often * need
    # Best fit over the histogram: equal pieces go into equal gaps together.
    gaps: dict[int, list[tuple[Pattern, int]]] = defaultdict(list)
    room = np.zeros(size + 1, bool)
    for length in map(int, np.flatnonzero(left)[::-1]):
        todo = int(left[length])
        while todo:
            open_ = np.flatnonzero(room[length:])
            if len(open_):
                gap = int(open_[0]) + length
                pattern, often = gaps[gap].pop()
                put = min(todo, often)
                if often > put:
                    gaps[gap].append((pattern, often - put))
                room[gap] = bool(gaps[gap])
                gaps[gap - length].append(((*pattern, length), put))
                room[gap - length] = True
                todo -= put
            else:
                fits = size // length
                full, over = divmod(todo, fits)
                for often, n in ((full, fits), (1, over)):
                    if often and n:
                        gaps[size - n * length].append(((length,) * n, often))
                        room[size - n * length] = True
                todo = 0
    return plan + [x for at in sorted(gaps) for x in gaps[at]]


def _places(plan: list[tuple[Pattern, int]]) -> dict[int, np.ndarray]:
    """Per length, rows of (first number, sequence of that number, offset), ordered by first number."""
    used: dict[int, int] = defaultdict(int)
    places, sequence = defaultdict(list), 0
    for pattern, often in plan:
        offset = 0
        for length in pattern:
            places[length].append((used[length], sequence, offset))
            used[length] += often
            offset += length
        sequence += often
    return {k: np.array(v, np.int64) for k, v in places.items()}


def _place(places: dict[int, np.ndarray]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, number = batch["length"].to_numpy(), batch["number"].to_numpy()
            sequence, offset = np.zeros(len(length), np.int64), np.zeros(len(length), np.int64)
            for n in np.unique(length):
                own, table = length == n, places[int(n)]
                row = table[np.searchsorted(table[:, 0], number[own], "right") - 1]
                sequence[own], offset[own] = row[:, 1] + number[own] - row[:, 0], row[:, 2]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(sequence), pa.array(offset)], names=[*batch.schema.names[:-1], "sequence_id", "offset"])

    return run


def pack_documents(documents: DataFrame, tokenizer: str, size: int = 4096) -> DataFrame:
    """Tokenize ``documents`` and pack them into few sequences of at most ``size`` tokens.

    ``tokenizer`` is the content of a tokenizer file whose pre-tokenizer splits
    at white space.  A document is its token ids and an end token; one longer
    than ``size`` is cut into pieces of ``size`` and a shorter last piece.
    Returns per piece ``doc_id``, ``piece``, ``start``, ``length``,
    ``ids_crc32``, ``sequence_id`` and ``offset``.

    NULL and empty texts are just the end token.  Repeated rows are packed as
    often as they occur, and rows without ``doc_id`` as well.
    """
    pieces = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(_cut(tokenizer, size), PIECES)
    pieces = written(pieces, "pieces")
    counts = np.zeros(size + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():
        counts[length] = n
    places = _places(plan_sequences(counts, size))
    spread = F.xxhash64("doc_id", "piece", "ids_crc32")
    ranked = numbered(pieces, ["length"], [F.col("doc_id"), F.col("piece")], spread, int(counts.sum()), "number")
    ranked = ranked.select("doc_id", "piece", "start", "length", "ids_crc32", "number")
    return ranked.mapInArrow(_place(places), f"{PIECES}, sequence_id long, offset long")
