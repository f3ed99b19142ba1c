"""Find license texts in documents: fingerprint candidates, then banded alignment."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from importlib.resources import files
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.llm.arrays import Ranges, blocks, flat, windows, words

BLOCK = 2 << 20
SHORT = 20  # words up to which a template has fingerprints of two words; longer ones have three
LONG = 200  # words from which on a template counts as a whole text, which has to share many fingerprints
BAND = 0.2  # words that may be added or lost, as a share of the template
COVERED = 0.7

# Public license notices and the core clauses of common licenses.
TEMPLATES = {
    "apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "apache-2.0-notice": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at",
    "mit": "Released under the MIT License.",
    "mit-text": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
    "gpl-notice": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
}
for _name, _title, _versions in [("gpl", "General", "123"), ("lgpl", "Lesser General", ("2.1", "3")), ("agpl", "Affero General", "3")]:
    for _v in _versions:
        _id = f"{_name}-{_v}" if "." in _v else f"{_name}-{_v}.0"
        TEMPLATES[_id] = f"This work is licensed under the GNU {_title} Public License, version {_v}."
        TEMPLATES[f"{_id}-notice"] = (
            f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {_title} Public License "
            f"as published by the Free Software Foundation, either version {_v} of the License, or (at your option) any later version."
        )
for _terms, _title in {"by": "Attribution", "by-sa": "Attribution-ShareAlike", "by-nd": "Attribution-NoDerivatives", "by-nc": "Attribution-NonCommercial", "by-nc-sa": "Attribution-NonCommercial-ShareAlike", "by-nc-nd": "Attribution-NonCommercial-NoDerivatives"}.items():
    for _v, _kind in (("4.0", "International"), ("3.0", "Unported")):
        TEMPLATES[f"cc-{_terms}-{_v}"] = f"Licensed under CC {_terms.upper()} {_v}."
        TEMPLATES[f"cc-{_terms}-{_v}-notice"] = f"This work is licensed under a Creative Commons {_title} {_v} {_kind} License."
TEMPLATES["mpl-2.0-notice"] = "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at"
# Full texts, named after their files.
TEMPLATES |= {f.name.removesuffix(".txt"): f.read_text("utf-8") for f in sorted(files("lakeloom.llm").joinpath("license_texts").iterdir(), key=lambda f: f.name) if f.name.endswith(".txt")}
FOUND = "doc_id long, license string, coverage double, start long, `end` long, matched long"

# Upper case folds to lower case, and marks other than points and dashes separate words.
FOLD = np.arange(256, dtype=np.uint8)
FOLD[65:91] += 32
FOLD[[*range(33, 45), 47, *range(58, 65), *range(91, 97), *range(123, 127)]] = 32


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start, end and document of each word; points and dashes at its end do not count."""
    own = FOLD[data]
    start, end, doc = words(own, offsets)
    edge = (own == 46) | (own == 45)
    while len(start) and (trim := edge[end - 1] & (end > start + 1)).any():
        end = end - trim
    return Ranges(own).of(start, end), start, end, doc


def align(template: np.ndarray, text: np.ndarray, shift: int) -> list[tuple[int, int]]:
    """Most equal words in order, where ``text`` runs at most a band ahead of or behind ``shift``."""
    n, band = len(template), max(2, int(BAND * len(template)))
    width, low = 2 * band + 1, shift - band
    near = np.zeros(n + width, text.dtype)  # zeros stand beyond the ends of the text
    a, b = max(low, 0), min(low + n + width, len(text))
    near[a - low : max(a, b) - low] = text[a : max(a, b)]
    best = np.zeros((n + 1, width + 2), np.int32)  # one column of zeros on either side
    for i in range(n - 1, -1, -1):
        taken = np.where(near[i : i + width] == template[i], best[i + 1, 1:-1] + 1, 0)
        best[i, 1:-1] = np.maximum.accumulate(np.maximum(taken, best[i + 1, :-2])[::-1])[::-1]
    i, k, pairs = 0, 1, []
    while i < n and k <= width and best[i, k]:
        if near[i + k - 1] == template[i] and best[i, k] == best[i + 1, k] + 1:
            pairs.append((i, low + i + k - 1))
            i += 1
        elif best[i, k] == best[i, k + 1]:
            k += 1
        else:
            i, k = i + 1, k - 1
    return pairs


def shared_prints(n: int) -> int:
    """Fingerprints that a covered template of ``n`` words shares at least: one, and in whole texts all but three for each lost word."""
    return 1 if n <= LONG else n - 2 - 3 * (n - ceil(COVERED * n))


def distinct(found: Iterable[tuple]) -> Iterator[tuple]:
    """The best of the matches that share most of their span: highest coverage, then most words."""
    kept: list[tuple] = []
    near: dict[tuple, list[tuple[int, int]]] = {}  # kept spans by document, magnitude of their length, and place in steps of it
    for row in sorted(found, key=lambda x: (-x[2], -x[5], x[1])):
        d, _, _, start, end, _ = row
        size = (end - start).bit_length()
        # spans that share over half of the longer one differ at most twofold in length, and start within the shorter's double
        cells = ((d, n, at) for n in (size - 1, size, size + 1) for at in range((start - (1 << size)) >> n, ((start + (1 << size)) >> n) + 1))
        if not any(2 * (min(end, y) - max(start, x)) > max(end - start, y - x) for cell in cells for x, y in near.get(cell, ())):
            kept.append(row)
            near.setdefault((d, size, start >> size), []).append((start, end))
    return iter(sorted(kept, key=lambda x: (x[0], x[3], x[1])))


def scan_licenses(documents: DataFrame, templates: dict[str, str] | None = None) -> DataFrame:
    """Occurrences of license ``templates`` (name to text) in ``documents``.

    Returns ``doc_id``, ``license``, ``coverage`` (share of the template's
    words found in order), the characters ``start`` to ``end`` they span, and
    the number of words ``matched``.  Case and punctuation do not count.  The
    version numbers of a notice have to match.  Where several templates match
    one span, the one with the highest coverage is reported; a notice within a
    longer text is reported besides it.  Documents without a match, among them NULL and empty texts, give no row; repeated rows are
    reported each.
    """
    names, known, versions, entries = [], [], [], {2: [], 3: []}
    for name, text in (templates or TEMPLATES).items():
        data = np.frombuffer(text.encode(), np.uint8)
        template, start, end, doc = _words(data, np.array([0, len(data)]))
        size = 2 if len(template) <= SHORT else 3
        entries[size] += [(int(g), len(names), int(i)) for g, i in zip(*windows(template, doc, size), strict=True)]
        names.append(name)
        known.append(template)
        digits = np.r_[0, np.cumsum((data >= 48) & (data <= 57))]
        versions.append(set(np.flatnonzero(digits[end] > digits[start]).tolist()) if len(template) <= LONG else set())
    index = {}
    for size, rows in entries.items():
        rows.sort()
        index[size] = np.array([g for g, *_ in rows], np.uint64), np.array([t for _, t, _ in rows], np.int64), np.array([i for *_, i in rows], np.int64)
    least = np.array([shared_prints(len(t)) for t in known])

    def candidates(word: np.ndarray, doc: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """Documents and templates that share enough fingerprints, with their places in the text and the shifts."""
        for size, (prints, template, place) in index.items():
            grams, at = windows(word, doc, size)
            hits = np.flatnonzero(np.isin(grams, prints))
            first = np.searchsorted(prints, grams[hits])
            many = np.searchsorted(prints, grams[hits], "right") - first
            entry = np.repeat(first - np.cumsum(many) + many, many) + np.arange(many.sum())
            where = np.repeat(at[hits], many)
            key = doc[where].astype(np.int64) * len(known) + template[entry]
            order = np.argsort(key, kind="stable")
            pairs, begin, count = np.unique(key[order], return_index=True, return_counts=True)
            for i in np.flatnonzero(count >= least[pairs % len(known)]):
                own = order[begin[i] : begin[i] + count[i]]
                yield *map(int, divmod(pairs[i], len(known))), where[own], where[own] - place[entry[own]]

    def search(own: np.ndarray, cuts: np.ndarray) -> Iterator[tuple]:
        word, start, end, doc = _words(own, cuts)
        first = np.searchsorted(doc, np.arange(len(cuts)))
        chars = np.r_[0, np.cumsum((own & 0xC0) != 0x80)]  # characters before each byte
        for d, t, where, shift in candidates(word, doc):
            a, b, template = int(first[d]), int(first[d + 1]), known[t]
            band, ranked = max(2, int(BAND * len(template))), np.sort(shift)
            near = np.searchsorted(ranked, shift + band, "right") - np.searchsorted(ranked, shift - band)
            tried, whole = [], len(template) > LONG  # shifts in order
            apart, found = band // 2 if whole else 0, np.zeros(b - a, bool)  # words within a match
            hits = np.flatnonzero(near >= least[t])
            for i in hits[np.argsort(-near[hits], kind="stable")] if whole else hits:
                at = int(shift[i])
                after = bisect_left(tried, at - apart)
                if found[where[i] - a] or (after < len(tried) and tried[after] <= at + apart):
                    continue
                insort(tried, at)
                around = word[max(a, at - band) : min(b, max(a, at + len(template) + band + 1))]
                if np.isin(template, around).sum() < COVERED * len(template):
                    continue
                pairs = align(template, word[a:b], at - a)
                if len(pairs) >= COVERED * len(template) and versions[t] <= {x for x, _ in pairs}:
                    x, y = a + pairs[0][1], a + pairs[-1][1]
                    found[x - a : y + 1 - a] = True
                    yield d, names[t], len(pairs) / len(template), *(int(chars[i] - chars[cuts[d]]) for i in (start[x], end[y])), len(pairs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, (data, offsets) = batch["doc_id"].to_pylist(), flat(batch["text"])
            rows = [(ids[a + d], *rest) for a, b in blocks(offsets, BLOCK) for d, *rest in distinct(search(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]))]
            columns = list(zip(*rows, strict=True)) or [()] * 6
            types = {"doc_id": pa.int64(), "license": pa.string(), "coverage": pa.float64(), "start": pa.int64(), "end": pa.int64(), "matched": pa.int64()}
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types.values(), strict=True)], names=list(types))

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, FOUND)
