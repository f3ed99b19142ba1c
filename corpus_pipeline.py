"""Prepare a corpus for training: drop toxic and poor documents, remove copies and repeated passages, pack the rest."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.llm.near_copies import near_copies
from lakeloom.llm.outliers import quality_rules
from lakeloom.llm.packing import pack_documents
from lakeloom.llm.queries import tokenizer_file
from lakeloom.llm.repeats import remove_repeats
from lakeloom.llm.scratch import written
from lakeloom.llm.toxicity import toxicity
from lakeloom.plans.io import read

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` whose id is not in ``rejected``; documents without an id stay."""
    return docs.join(rejected.select("doc_id").distinct(), "doc_id", "left_anti").select(*COLUMNS)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are not predicted to be toxic."""
    return _without(docs, toxicity(docs, read(spark, data_dir, "labels")).where("predicted = 1"))


def drop_poor(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return _without(docs, quality_rules(docs).where("not kept"))


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return _without(docs, near_copies(docs).where("not kept"))


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages that earlier ones hold; ``n_chars`` follows the text."""
    left = remove_repeats(docs.select(*COLUMNS), with_text=True)
    return left.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place of every document in training sequences of 4096 tokens."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json").decode())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_poor),
    ("near-duplicates", drop_copies),
    ("repeated passages", cut_repeats),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents``, each written before the next one reads it."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
