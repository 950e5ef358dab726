"""The operators over a folder of tables, each as ``job(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from troika.llm import bpe, line_dedup, mixing, nearest, packing, quality, sharding, simhash, vector_join
from troika.sources.tables import read_table

SHARDS = 40
VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.json"


def vocabulary_text(spark: SparkSession, folder: str | None = None, name: str = VOCABULARY) -> str:
    """The vocabulary ``name``, by default that of ``encoded_documents``, from ``folder`` or else $TOKENIZER_DIR.

    A folder without a scheme is read on the machine that starts the job.
    """
    folder = folder or os.environ["TOKENIZER_DIR"]
    if "://" in folder:
        return bpe.read_definition(spark, f"{folder}/{name}")
    with open(os.path.join(folder, name), encoding="utf-8") as f:
        return f.read()


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix weighted 1, 2, 3 by source takes from every document."""
    mixed = mixing.mix(read_table(spark, tables_dir, "documents").select("doc_id", "source", "text"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard among 40, and with one shard more."""
    tree = sharding.even_tree(SHARDS)
    return sharding.shard_documents(read_table(spark, tables_dir, "documents"), tree, sharding.with_own_region(tree))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of vectors with one label and a cosine of at least 0.98."""
    return vector_join.near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"))


def encoded_documents(spark: SparkSession, tables_dir: str, vocabulary_dir: str | None = None) -> DataFrame:
    """Number of tokens, and digests of the ids and of the decoded text, of every document."""
    return bpe.digests(read_table(spark, tables_dir, "documents"), vocabulary_text(spark, vocabulary_dir))


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without lines that repeat an earlier one but for one character at most."""
    return line_dedup.dedup_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels that aren't held out."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = quality.score(docs, quality.train(docs, read_table(spark, tables_dir, "labels")))
    return scored.select(
        "doc_id",
        quality.held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= quality.THRESHOLD).cast("int").alias("predicted"),
    )


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors found for every vector whose id is divisible by 20."""
    return nearest.nearest(read_table(spark, tables_dir, "embeddings"), "vec_id % 20 = 0")


def packed_documents(spark: SparkSession, tables_dir: str, vocabulary_dir: str | None = None) -> DataFrame:
    """Every document's tokens in pieces of up to 2,048, packed into sequences of that length."""
    vocabulary = vocabulary_text(spark, vocabulary_dir, BYTE_VOCABULARY)
    pieces = packing.token_pieces(read_table(spark, tables_dir, "documents"), vocabulary)
    digests = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack(digests)
