"""Documents drawn so that their word sequences resemble those of a target corpus.

Hashed counts of all runs of one to three words describe both corpora.  Their
log ratios, held in one array, weigh every document.  With random noise added,
the highest weights are a draw without replacement in proportion to importance.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.llm.arrays import blocks, flat, words
from lakeloom.llm.ranks import in_order
from lakeloom.llm.scratch import written

BUCKETS = 10_000
LONGEST = 3  # words in a feature
BLOCK = 2 << 20
NOISE = 2.0**32  # numbers that the noise is made from
LONG_WORD = 32  # bytes; longer words are hashed one by one

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
SEPARATOR = np.ones(256, bool)  # all but digits, letters and bytes of characters beyond ASCII
SEPARATOR[48:58] = SEPARATOR[97:123] = SEPARATOR[128:] = False
ALL = np.uint32(0xFFFFFFFF)
CRC = np.arange(256, dtype=np.uint32)  # CRC-32 of single bytes
for _ in range(8):
    CRC = np.where(CRC & 1, CRC >> 1 ^ np.uint32(0xEDB88320), CRC >> 1).astype(np.uint32)


def _extended(crc: np.ndarray, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """CRC-32 of longer texts: of those that ``crc`` stands for, each followed by a range of ``data``."""
    length = np.minimum(end - start, LONG_WORD + 1).astype(np.uint8)
    order = np.argsort(LONG_WORD + 1 - length, kind="stable")  # longest first: the words with a byte left come first
    at, state = start[order], crc[order] ^ ALL
    n_long, left = np.count_nonzero(length > LONG_WORD), len(order) - np.cumsum(np.bincount(length, minlength=LONG_WORD + 2))
    for i in range(LONG_WORD):
        k = left[i]
        if k == n_long:
            break
        state[n_long:k] = CRC[(state[n_long:k] ^ data[at[n_long:k] + i]) & np.uint32(255)] ^ state[n_long:k] >> np.uint32(8)
    result = np.empty_like(crc)
    result[order] = state ^ ALL
    for i in order[:n_long]:
        result[i] = zlib.crc32(data[start[i] : end[i]], int(crc[i]))
    return result


def _features(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For blocks of texts: how many, the number of words of each, and document and bucket of every feature."""
    data, offsets = flat(texts)
    for a, b in blocks(offsets, BLOCK):
        own, cuts = LOWER[data[offsets[a] : offsets[b]]], offsets[a : b + 1] - offsets[a]
        start, end, doc = words(own, cuts, SEPARATOR)
        crc, found = _extended(np.zeros(len(start), np.uint32), own, start, end), []
        for n in range(LONGEST):
            if n:
                inside = doc[: len(crc) - 1] == doc[n:] if len(crc) else np.zeros(0, bool)
                crc = crc[:-1] ^ ALL  # one space, then the next word
                crc = CRC[(crc ^ np.uint32(32)) & np.uint32(255)] ^ crc >> np.uint32(8) ^ ALL
                crc = _extended(crc, own, start[n:], end[n:])
            else:
                inside = np.ones(len(crc), bool)
            found.append((doc[: len(crc)][inside], crc[inside] % np.uint32(BUCKETS)))
        yield b - a, np.bincount(doc, minlength=b - a), np.concatenate([d for d, _ in found]), np.concatenate([c for _, c in found])


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for _, _, _, bucket in _features(batch["text"]):
            total += np.bincount(bucket, minlength=BUCKETS)
    yield pa.RecordBatch.from_pydict({"bucket": pa.array(np.flatnonzero(total), pa.int32()), "n": pa.array(total[total > 0])})


def feature_counts(texts: DataFrame) -> np.ndarray:
    """How often each bucket occurs among the features of all texts (column ``text``)."""
    counts = texts.select("text").mapInArrow(_count_features, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    total = np.zeros(BUCKETS, np.int64)
    for row in counts.collect():  # at most one row for each bucket
        total[row["bucket"]] = row["n"]
    return total


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Smoothed log ratio of each bucket's share in the target to that in the corpus, in whole thousandths."""
    s, t = int(corpus.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log((int(b) + 1) * s / ((int(a) + 1) * t))) for a, b in zip(corpus, target)], np.int64)


def _weigh(gain: np.ndarray) -> Callable:
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns: list[list[np.ndarray]] = [[], [], []]
            for n, n_words, doc, bucket in _features(batch["text"]):
                sums = np.zeros(n, np.int64)
                order = np.argsort(doc, kind="stable")
                running = np.r_[0, np.cumsum(gain[bucket[order]])]
                ends = np.cumsum(np.bincount(doc, minlength=n))
                sums += running[ends] - running[np.r_[0, ends[:-1]]]
                for column, values in zip(columns, (n_words, np.bincount(doc, minlength=n), sums)):
                    column.append(values)
            whole = [pa.array(np.concatenate(c) if c else np.zeros(0, np.int64), pa.int64()) for c in columns]
            yield pa.RecordBatch.from_pydict(dict(zip(["doc_id", "n_words", "n_features", "weight"], [batch["doc_id"], *whole])))

    return weigh


def highest(rows: DataFrame, score: str, ties: str, share: tuple[int, int]) -> DataFrame:
    """``rank`` (1, 2, ...) for the highest floor(share * rows) rows by ``score``, NULL for the others.

    Equal scores go to the smaller ``ties``.  Merged quantile sketches bracket
    the cutoff, exact counts outside confirm the bracket or widen it, and only
    the bracket is sorted to find where the draw ends.  Rows with a NULL
    ``score`` are never drawn.
    """
    sketches = rows.where(F.col(score).isNotNull()).groupBy(F.pmod(F.spark_partition_id(), F.lit(256))).agg(F.kll_sketch_agg_bigint(score).alias("sketch"), F.count("*").alias("n"))
    sketch, total = sketches.agg(F.kll_merge_agg_bigint("sketch"), F.sum("n")).first()
    wanted = share[0] * (total or 0) // share[1]
    undrawn = F.lit(None).cast("long").alias("rank")
    if not wanted:
        return rows.select("*", undrawn)
    at, margin = 1 - wanted / total, 0.02
    while True:
        bounds = [F.kll_sketch_get_quantile_bigint(F.lit(bytes(sketch)), F.lit(float(q))) for q in (max(at - margin, 0), min(at + margin, 1))]
        low, high = rows.sparkSession.range(1).select(*bounds).first()
        above, inside = rows.agg(F.count_if(F.col(score) > high), F.count_if(F.col(score).between(low, high))).first()
        if above < wanted <= above + inside:
            break
        margin *= 2
    order = [F.desc(score), F.asc_nulls_last(ties)]
    bracket = in_order(rows.where(F.col(score).between(low, high)), order, inside, above + 1)
    bracket = bracket.withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank")))
    drawn = in_order(rows.where(F.col(score) > high), order, above)
    rest = rows.where(F.col(score).isNull() | (F.col(score) < low)).select("*", undrawn)
    return drawn.unionByName(bracket).unionByName(rest)


def importance_sample(documents: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42) -> DataFrame:
    """Draw ``percent`` % of the documents with at least ``least_words`` words so that they resemble ``target``.

    Words are runs of letters (A-Z in lower case), digits and characters beyond
    ASCII of whole texts; features are all runs of one to three words.

    Columns: ``doc_id``, ``n_features``, ``weight`` (sum of the features' gains),
    ``score`` (weight plus noise that depends on ``seed`` and ``doc_id`` alone)
    and ``rank`` among the drawn, NULL for all others.

    A NULL text has no words and no features.  A NULL ``doc_id`` reads as empty
    text for the noise and comes last among equal scores.  Repeated rows count
    and are drawn one by one, other columns are ignored, and empty tables give
    no rows or, as a target, gains from smoothing alone.
    """
    gain = gains(feature_counts(documents), feature_counts(target))
    kind = documents.schema["doc_id"].dataType.simpleString()
    weighed = documents.select("doc_id", "text").mapInArrow(_weigh(gain), f"doc_id {kind}, n_words long, n_features long, weight long")
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8)
    noise = F.floor(-1000 * F.log(-F.log((F.conv(digits, 16, 10).cast("double") + 0.5) / NOISE)))
    scored = weighed.withColumn("score", (F.col("weight") + noise).cast("long"))
    scored = written(scored.withColumn("_score", F.when(F.col("n_words") >= least_words, F.col("score"))), "scores")
    return highest(scored, "_score", "doc_id", (percent, 100)).select("doc_id", "n_features", "weight", "score", "rank")
