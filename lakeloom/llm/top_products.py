"""Exact top-k inner products between query vectors and all vectors."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

QUERIES = 4096  # query vectors per block
VECTORS = 16384  # candidate vectors per block
CHUNK = 1024
HEAD = 0.5  # share of the rotated components in the first partial sum


def _search(rotation: np.ndarray, k: int):
    """Best ``k`` candidates of a block for each query of a block."""
    head = max(1, int(len(rotation) * HEAD))

    def run(queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        none = pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype("int64")
        if queries.empty or vectors.empty:
            return none
        stack = lambda df: np.vstack([np.pad(np.asarray(v, np.float64), (0, len(rotation) - len(v))) for v in df["vector"]])
        q, x, qid, xid = stack(queries), stack(vectors), queries["vec_id"].to_numpy(), vectors["vec_id"].to_numpy()
        length = np.linalg.norm(x, axis=1)
        order = np.lexsort((xid, -length))
        x, xid, length = x[order], xid[order], length[order]
        q_turned, x_turned = q @ rotation, x @ rotation
        q_length = np.linalg.norm(q, axis=1)
        q_rest, x_rest = np.linalg.norm(q_turned[:, head:], axis=1), np.linalg.norm(x_turned[:, head:], axis=1)
        best, ids = np.full((len(q), k), -np.inf), np.full((len(q), k), np.iinfo(np.int64).max)
        for a in range(0, len(x), CHUNK):
            least = best.min(axis=1)
            slack = 1e-9 * (1 + q_length * length[a])
            live = np.flatnonzero(q_length * length[a] + slack >= least)  # lengths only fall from here on
            if not len(live):
                break
            b = slice(a, a + CHUNK)
            bound = q_turned[live, :head] @ x_turned[b, :head].T + np.outer(q_rest[live], x_rest[b]) + slack[live, None]
            open_ = (bound >= least[live, None]) & (qid[live, None] != xid[None, b])
            columns = np.flatnonzero(open_.any(axis=0))
            live, open_ = live[open_.any(axis=1)], open_[open_.any(axis=1)][:, columns]
            if not len(live):
                continue
            exact = np.where(open_, q[live] @ x[b][columns].T, -np.inf)
            score = np.hstack([best[live], exact])
            names = np.hstack([ids[live], np.broadcast_to(xid[b][columns], exact.shape)])
            top = np.lexsort((names, -score), axis=1)[:, :k]
            best[live], ids[live] = np.take_along_axis(score, top, 1), np.take_along_axis(names, top, 1)
        found = np.isfinite(best)
        return pd.DataFrame({"query_id": np.repeat(qid, k)[found.ravel()], "vec_id": ids[found], "score": best[found].astype(np.int64)})

    return run


def top_products(vectors: DataFrame, is_query: str, k: int = 20) -> DataFrame:
    """For each row of ``vectors`` (``vec_id``, ``vector``) where ``is_query`` holds, the ``k`` largest inner products.

    Vectors are compared in blocks.  Within a block, candidates come by
    descending length; a rotation by the corpus's singular vectors puts most of
    each product into the first components, and the Cauchy-Schwarz bound on
    the rest skips pairs that cannot reach the query's ``k`` best.  Scores are
    exact for whole-number components while products stay below 2^53.

    Rows without an id, without a vector or with NULL or non-finite components
    take no part.  Shorter vectors count as padded with zeros.  A row that
    repeats exactly counts once, and a query never meets its own id.  Ties go
    to the smaller ``vec_id``.
    """
    usable = F.expr("vec_id is not null and vector is not null and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    rows = vectors.select("vec_id", "vector").where(usable).distinct()
    count, asked, width = rows.agg(F.count("*"), F.count_if(F.expr(is_query)), F.max(F.size("vector"))).first()
    rotation = _rotation(rows, width or 1)
    across, down = 1 + asked // QUERIES, 1 + count // VECTORS
    deal = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    queries = rows.where(is_query).select("vec_id", "vector", deal(across).alias("query_block"), every(down).alias("block"))
    others = rows.select("vec_id", "vector", deal(down).alias("block"), every(across).alias("query_block"))
    blocks = ["query_block", "block"]
    found = queries.groupBy(*blocks).cogroup(others.groupBy(*blocks)).applyInPandas(_search(rotation, k), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _rotation(rows: DataFrame, width: int) -> np.ndarray:
    """Right singular vectors of all vectors, from their summed outer products."""

    def outer(frames):
        total = np.zeros((width, width))
        for frame in frames:
            x = np.vstack([np.pad(np.asarray(v, np.float64), (0, width - len(v))) for v in frame["vector"]]) if len(frame) else np.zeros((0, width))
            total += x.T @ x
        yield pd.DataFrame({"row": np.repeat(np.arange(width), width), "col": np.tile(np.arange(width), width), "v": total.ravel()})

    sums = rows.select("vector").mapInPandas(outer, "row int, col int, v double").groupBy("row", "col").agg(F.sum("v")).collect()
    gram = np.zeros((width, width))
    for i, j, v in sums:
        gram[i, j] = v
    return np.linalg.svd(gram)[0]
