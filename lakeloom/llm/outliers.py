"""Quality rules: documents whose text statistics lie far from those of their language and source."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeloom.llm.arrays import Ranges, blocks, flat, mix, per_document, windows, words
from lakeloom.llm.scratch import written

BLOCK = 2 << 20
WINDOW = 5
SYMBOL = np.zeros(256, bool)
SYMBOL[list(b"#*$%&|<>")] = True
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# What is compared, and the spread that is always allowed: rates of zero throughout a source say nothing about one above.
FEATURES = {
    "log_words": ("ln(n_words)", 0.7),
    "word_length": ("ln(word_chars / n_words)", 0.15),
    "symbols": ("sqrt(n_symbols / n_words)", 0.08),
    "dup_lines": ("sqrt(n_dup_lines / n_words)", 0.12),
    "repeats": ("sqrt(n_repeat_words / n_words)", 0.1),
}
COVERED = 0.75  # share of documents that the estimates rest on
CHI2_COVERED = 6.626  # chi-square with five degrees of freedom, at that share
LIMIT = 40.0  # squared distance beyond which a document is rejected
STEPS = 4
PRIOR = 200  # documents that the language counts as in the estimates of a source, and the whole corpus in those of a language


def _count(own: np.ndarray, cuts: np.ndarray) -> list[np.ndarray]:
    """The five statistics of each document of a block."""
    hashes, n = Ranges(own), len(cuts) - 1
    start, end, doc = words(own, cuts)
    inside = np.zeros(len(own) + 1, np.int32)
    inside[start] += 1
    inside[end] -= 1
    letters = (np.cumsum(inside[:-1]) > 0) & ((own & 0xC0) != 0x80)

    lines = np.union1d(cuts[:-1], np.flatnonzero(own == 10) + 1)
    lines = lines[lines < len(own)]
    line_doc = np.searchsorted(cuts, lines, "right") - 1
    stop = np.minimum(np.r_[lines[1:], len(own)], cuts[line_doc + 1])
    stop = np.where((stop > lines) & (own[stop - 1] == 10), stop - 1, stop)
    full = np.searchsorted(start, lines) < np.searchsorted(start, stop)
    line = mix(hashes.of(lines, stop) ^ mix(line_doc.astype(np.uint64)))[full]
    distinct = np.bincount(line_doc[full][np.unique(line, return_index=True)[1]], minlength=n)

    run, at = windows(hashes.of(start, end), doc, WINDOW)
    order = np.argsort(run := mix(run ^ mix(doc[at].astype(np.uint64))), kind="stable")
    same = run[order][1:] == run[order][:-1]
    again = at[order][np.r_[False, same] | np.r_[same, False]] if len(at) else at
    covered = np.zeros(len(start) + 1, np.int32)
    np.add.at(covered, again, 1)
    np.add.at(covered, again + WINDOW, -1)
    repeated = np.cumsum(covered[:-1]) > 0
    return [
        np.bincount(doc, minlength=n),
        per_document(letters, cuts),
        per_document(SYMBOL[own], cuts),
        np.bincount(line_doc[full], minlength=n) - distinct,
        np.bincount(doc[repeated], minlength=n),
    ]


def _statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = flat(batch["text"])
        parts = [_count(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]) for a, b in blocks(offsets, BLOCK)]
        counts = [np.concatenate(c) for c in zip(*parts, strict=True)] or [np.zeros(0, np.int64)] * 5
        yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["lang"], batch["source"], *(pa.array(c, pa.int64()) for c in counts)], names=["doc_id", "lang", "source", *STATISTICS])


def _estimates(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Centre and inverse covariance of each cell from its average values and products."""
    d = len(FEATURES)
    floor = np.diag([s**2 for _, s in FEATURES.values()])
    for frame in batches:
        centre, inverse = [], []
        for averages in frame["blend"]:
            mean, spread = np.asarray(averages[:d]), np.zeros((d, d))
            spread[np.triu_indices(d)] = averages[d:]
            spread = spread + np.triu(spread, 1).T - np.outer(mean, mean)
            centre.append(mean)
            inverse.append(np.linalg.inv(spread + floor).ravel())
        yield pd.DataFrame({"cell": frame["cell"], "centre": centre, "inverse": inverse})


def _distance() -> Column:
    d = len(FEATURES)
    away = [F.col("x")[i] - F.col("centre")[i] for i in range(d)]
    return reduce(Column.__add__, (away[i] * away[j] * F.col("inverse")[i * d + j] for i in range(d) for j in range(d)))


def _blended(rows: DataFrame, values: list[Column]) -> DataFrame:
    """``values`` of each cell, mixed with those of its language, and these with those of all documents.

    The wider group counts as ``PRIOR`` documents, so that a cell speaks for
    itself the more, the more documents it has.  Rows without ``x`` do not count.
    """
    levels = written(rows.rollup("language", "cell").agg(F.count("x").alias("n"), F.array(*values).alias("own")), "levels")
    mixed = F.zip_with("own", "wide", lambda own, wide: (F.col("n") * F.coalesce(own, F.lit(0.0)) + PRIOR * wide) / (F.col("n") + PRIOR))
    whole = levels.where("language is null").select(F.col("own").alias("wide"))
    languages = levels.where("language is not null and cell is null").crossJoin(F.broadcast(whole)).select("language", mixed.alias("wide"))
    return written(levels.where("cell is not null").join(languages, "language").select("cell", mixed.alias("blend")), "blend")


def _reach(near: DataFrame) -> DataFrame:
    """Distance within which the closest documents of each cell lie; logarithms keep a few far ones from stretching it."""
    blend = _blended(near, [F.log1p(F.percentile_approx("distance", COVERED))])
    return blend.select("cell", (F.expm1(F.col("blend")[0]) * (1 + 1e-9)).alias("reach"))


def _robust(rows: DataFrame) -> DataFrame:
    """Minimum covariance determinant per cell: estimates that rest on the closest three quarters of the documents.

    Starts at the medians and repeats concentration steps: distances from the
    present estimates pick the closest documents, whose moments give the next.
    """
    d = len(FEATURES)
    x = [F.col("x")[i] for i in range(d)]
    start = _blended(rows, [F.percentile_approx(x[i], q) for i in range(d) for q in (0.25, 0.5, 0.75)])
    low, middle, high = ([F.col("blend")[3 * i + k] for i in range(d)] for k in range(3))
    width = [F.pow((high[i] - low[i]) / 1.35, 2) + s**2 for i, (_, s) in enumerate(FEATURES.values())]
    inverse = F.array(*((1 / width[i]) if i == j else F.lit(0.0) for i in range(d) for j in range(d)))
    estimates = written(start.select("cell", F.array(*middle).alias("centre"), inverse.alias("inverse")), "estimates")
    averages = [*map(F.avg, x), *(F.avg(x[i] * x[j]) for i in range(d) for j in range(i, d))]
    for _ in range(STEPS):
        near = rows.join(estimates, "cell").select("language", "cell", "x", _distance().alias("distance"))
        chosen = near.join(_reach(near), "cell").select("language", "cell", F.when(F.col("distance") <= F.col("reach"), F.col("x")).alias("x"))
        estimates = written(_blended(chosen, averages).mapInPandas(_estimates, "cell long, centre array<double>, inverse array<double>"), "estimates")
    near = rows.join(estimates, "cell").select("language", "cell", "x", _distance().alias("distance"))
    return written(estimates.join(_reach(near), "cell"), "estimates")


def quality_rules(documents: DataFrame) -> DataFrame:
    """Statistics of every text, whether it fails the base rules, and whether it is kept.

    Words are runs of characters other than ASCII white space.  The base rules
    reject fewer than 10 words, and texts where over 20 % of the words lie in
    five-word windows that occur twice or more.  All others are compared with
    the documents of their language and source: beyond a squared Mahalanobis
    distance of ``LIMIT`` from robust estimates they are outliers.

    The estimates of a small source lean on those of its language, and the
    estimates of a rare language on the whole corpus, so every text that passes
    the base rules has a distance.  A missing language or source is a value of
    its own.  NULL text has no words.  Repeated rows count and are judged each.
    """
    columns = "doc_id long, lang string, source string, " + ", ".join(f"{c} long" for c in STATISTICS)
    counted = documents.select(F.col("doc_id").cast("long"), F.col("lang").cast("string"), F.col("source").cast("string"), "text").mapInArrow(_statistics, columns)
    failed = F.expr("n_words < 10 or 100 * n_repeat_words > 20 * n_words")
    x = F.when(~failed, F.array(*(F.expr(f"cast({e} as double)") for e, _ in FEATURES.values())))
    language = F.xxhash64(F.coalesce("lang", F.lit("")), F.col("lang").isNull())
    cell = F.xxhash64(language, F.coalesce("source", F.lit("")), F.col("source").isNull())
    rows = written(counted.select("doc_id", *STATISTICS, failed.alias("base_failed"), x.alias("x"), language.alias("language"), cell.alias("cell")), "statistics")
    estimates = _robust(rows.where("not base_failed").select("language", "cell", "x"))

    distance = _distance() * CHI2_COVERED / F.greatest("reach", F.lit(CHI2_COVERED))
    judged = rows.join(estimates, "cell", "left").withColumn("distance", F.when(~F.col("base_failed"), distance))
    kept = ~F.col("base_failed") & (F.col("distance") <= LIMIT)
    return judged.select("doc_id", *STATISTICS, "base_failed", kept.alias("kept"), "distance")
