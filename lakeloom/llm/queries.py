"""Corpus jobs over a folder of Parquet tables: each takes a session and the folder and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.llm import divergence, importance, licenses, main_text, near_copies, outliers, packing, repeats, sentence_pieces, shards, top_products, toxicity
from lakeloom.llm.common_lines import CommonLines
from lakeloom.plans.io import read


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Content of a tokenizer file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document, and whether it passes the quality rules."""
    return outliers.quality_rules(read(spark, data_dir, "documents"))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in eight shards of nearly equal size, equal texts together."""
    dealt = shards.shard_documents(read(spark, data_dir, "documents"), 8)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices and texts in every document, with coverage and position."""
    return licenses.scan_licenses(read(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrated toxicity score of every document."""
    return toxicity.toxicity(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))


def sentence_piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as SentencePiece ids, checked by decoding them again."""
    return sentence_pieces.encode_documents(read(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document's tokens in training sequences of 4096."""
    return packing.pack_documents(read(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json").decode(), 4096)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the passages that earlier documents hold."""
    return repeats.remove_repeats(read(spark, data_dir, "documents").select("doc_id", "text")).drop("text")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents, and the one that is kept of each."""
    return near_copies.near_copies(read(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return main_text.extract_main_text(read(spark, data_dir, "pages"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 largest inner products of every twentieth vector with all others, in whole 64ths."""
    whole = F.transform("embedding", lambda x: F.floor(64 * x.cast("double")).cast("double"))
    finite = F.expr("forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    vectors = read(spark, data_dir, "embeddings").where(finite).select("vec_id", whole.alias("vector"))
    return top_products.top_products(vectors, "vec_id % 20 = 0", 20)


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divergence between the sources of each language, and the terms that set each source apart."""
    return divergence.source_divergence(read(spark, data_dir, "documents"))


def without_common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that at least ten documents hold."""
    documents = read(spark, data_dir, "documents")
    left = CommonLines.empty(spark, 10).add(documents).clean(documents)
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A twentieth of the documents, drawn to resemble the benchmark's texts."""
    return importance.importance_sample(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
