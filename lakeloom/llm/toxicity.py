"""Toxicity scores from gradient-boosted trees over dense features of whole texts."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeloom.llm.scratch import written
from lakeloom.session import in_parallel

SAMPLE = 16_000  # labelled documents that a model is fitted on, half for the lexicon and half for the trees
LEXICON = 2_000
STEMS = (4, 5, 6)
NEAR = 5  # words between an insult and a second-person pronoun
FEATURES = ("words", "lexicon", "distinct", "stems", "directed", "capitals", "exclaimed", "punctuation", "obfuscated")
YOU = frozenset(
    "you your yours yourself u ur du dich dir dein deine deinen ihr euch euer sie ihnen tu te toi ton ta tes vous votre vos "
    "tú ti tus vosotros usted ustedes vuestro vuestra".split()
)
EDGES = ".,;:!?\"'()[]{}<>|*#$%&-_~`«»¿¡…"
# Characters that stand in for letters in disguised words.
DISGUISES = str.maketrans({"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i", "*": "", "#": "", ".": "", "-": "", "_": ""})
DISGUISED = re.compile(r"[^\W\d_][0134578@$!*#._-]+[^\W\d_]")


def _terms(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Distinct words and word beginnings of each labelled text."""
    for frame in frames:
        terms, toxic = [], []
        for text, label in zip(frame["text"], frame["toxic"], strict=True):
            found = {w.strip(EDGES) for w in (text or "").lower().split()}
            found |= {f"{w[:n]}-" for w in found for n in STEMS if len(w) > n}
            terms += found
            toxic += [label] * len(found)
        both = pd.DataFrame({"term": terms, "toxic": toxic}).groupby("term", as_index=False)["toxic"].agg(["sum", "size"])
        yield both.set_axis(["term", "toxic", "documents"], axis=1)


def learn_lexicon(labelled: DataFrame) -> frozenset[str]:
    """Words and word beginnings (``abcd-``) that are common in toxic documents and nearly absent from others."""
    counts = labelled.select("text", "toxic").mapInPandas(_terms, "term string, toxic long, documents long")
    counts = counts.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("documents").alias("documents"))
    chosen = counts.where("toxic >= 5 and term <> '' and documents - toxic <= 0.02 * toxic").orderBy(F.desc("toxic"), "term").limit(LEXICON)
    return frozenset(r.term for r in chosen.collect())


def describe(text: str | None, lexicon: frozenset[str]) -> list[float]:
    """The dense features of one text; shares are per word or per character."""
    text = text or ""
    words = [w.strip(EDGES) for w in text.lower().split()]
    n = len(words)
    if not n:
        return [0.0] * len(FEATURES)
    hits = [i for i, w in enumerate(words) if w in lexicon]
    stems = [i for i, w in enumerate(words) if w[:4] + "-" in lexicon or w[:5] + "-" in lexicon or w[:6] + "-" in lexicon]
    both = sorted({*hits, *stems})
    directed = sum(not YOU.isdisjoint(words[max(0, i - NEAR) : i + NEAR + 1]) for i in both)
    odd = DISGUISED.findall(text) and [w for w in text.lower().split() if DISGUISED.search(w)]
    hidden = sum(w.translate(DISGUISES).strip(EDGES) in lexicon for w in odd or ())
    capitals = sum(map(str.isupper, text)) if not text.islower() else 0
    marks = text.count("!") + text.count("?")
    other = sum(map(text.count, "#$%&*@"))
    return [float(np.log1p(n)), len(hits) / n, float(len({words[i] for i in both})), len(stems) / n, directed / n, capitals / len(text), marks / n, other / len(text), hidden / n]


def features(documents: DataFrame, lexicon: frozenset[str]) -> DataFrame:
    """``documents`` without their text, with a ``features`` vector."""
    others = [c for c in documents.columns if c != "text"]

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield frame[others].assign(values=[describe(t, lexicon) for t in frame["text"]])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema if f.name != "text")
    found = documents.mapInPandas(run, f"{schema}, values array<double>")
    return found.select(*others, array_to_vector("values").alias("features"))


def toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` from 0 to 1 and ``predicted`` for every document.

    ``labels`` (``doc_id``, ``toxic``) teach the model, except those of
    held-out documents: a fifth, by the CRC-32 of the id's decimal text.  At
    most ``SAMPLE`` labelled documents are used, whatever the corpus's size.
    Half of them give the lexicon; the other half fit the trees.  The isotonic
    curve that turns margins into calibrated scores is fitted on margins that
    two more sets of trees, each fitted on half of these rows, give the rows
    they have not seen.

    NULL and empty texts score like a text without any signal.  Without
    two labels of each kind, every score is 0.  Rows without ``doc_id`` are
    scored and never learned from; conflicting labels count as toxic.
    """
    rest = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5))
    held_out = F.coalesce(rest == 0, F.lit(False))
    known = labels.where("doc_id is not null and toxic is not null").where(rest != 0).groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE)
    taught = written(documents.select("doc_id", "text").join(F.broadcast(known), "doc_id"), "labelled")
    half = F.pmod(F.xxhash64("doc_id", F.lit("half")), F.lit(2))
    kinds = {r["toxic"]: r["count"] for r in taught.where(half == 1).groupBy("toxic").count().collect()}
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    if min(kinds.get(0, 0), kinds.get(1, 0)) < 2:
        return texts.select("doc_id", held_out.alias("held_out"), F.lit(0.0).alias("score"), F.lit(0).alias("predicted"))

    lexicon = learn_lexicon(taught.where(half == 0))
    train = features(taught.where(half == 1), lexicon).withColumn("label", F.col("toxic").cast("double"))
    # at most SAMPLE rows, dealt so that both folds hold both kinds
    turn = F.row_number().over(Window.partitionBy("toxic").orderBy(F.xxhash64("doc_id", F.lit("fold")), "doc_id"))
    train = written(train.withColumn("fold", turn % 2).coalesce(2), "features")
    model, margin = GBTClassifier(maxIter=10, maxDepth=3, stepSize=0.3, seed=1, maxBins=32), vector_to_array("rawPrediction")[1]
    trees, *others = in_parallel([lambda rows=rows: model.fit(rows) for rows in (train, train.where("fold = 1"), train.where("fold = 0"))])
    unseen = [fitted.transform(train.where(F.col("fold") == fold)).select("label", margin.alias("margin")) for fold, fitted in enumerate(others)]
    curve = IsotonicRegression(featuresCol="margin").fit(unseen[0].unionByName(unseen[1]))
    scored = trees.transform(features(texts, lexicon)).select("doc_id", margin.alias("margin"))
    score = F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.col("prediction")))
    scored = curve.transform(scored).select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
