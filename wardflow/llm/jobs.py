"""One job per corpus operator, over the tables of a folder.

Each applies its operator to the whole table and reports on every row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm import jaccard, lines, mixing, packing, quality, records, sharding, substrings, token_counts, toxicity, vectors
from wardflow.llm.common import documents
from wardflow.llm.tokens import tokenizer_file

TOKEN_LIMIT = 1024
SHARDS = tuple(f"shard-{k:04}" for k in range(256))


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its lines, how many were later copies, and a digest of the text that stays."""
    return lines.delete_repeats(spark, documents(spark, folder)).select(
        "doc_id", "n_lines", "n_deleted", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its size, its source's size and target, the words that the mix takes, and when."""
    return mixing.plan_mix(documents(spark, folder)).select("doc_id", "size", "source_size", "target", "taken", "uses")


def ngram_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its distinct 4-grams of words and its group at a Jaccard similarity of 0.85."""
    return jaccard.near_duplicates(spark, documents(spark, folder), n=4, percent=85)


def shard_table(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its slot and shard."""
    return sharding.assign_shards(documents(spark, folder), SHARDS).select("doc_id", "source", "n_chars", "slot", "shard")


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Per piece of a document: where it starts, its ids' checksum, and its place in a sequence."""
    return packing.pack(spark, documents(spark, folder), tokenizer_file()).drop("ids")


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the bytes removed as copies of earlier ones, and a digest of the rest."""
    return substrings.remove_repeats(spark, documents(spark, folder)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its toxicity, the nearest examples, and whether its label was held out."""
    docs = documents(spark, folder)
    index = toxicity.fit(spark, docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return toxicity.score(spark, docs, index).select(
        "doc_id", toxicity.held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "evidence")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: word, symbol and repetition counts and the verdict of the rules."""
    return quality.judge(documents(spark, folder)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def token_records(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, from record files written and read back: its ids' place, number and checksum."""
    return records.store_records(spark, documents(spark, folder), tokenizer_file())


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Per vector: its near-duplicates at a cosine of 0.95, their group, and whether it represents it."""
    return vectors.near_vectors(spark, spark.read.parquet(f"{folder}/embeddings.parquet"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its bytes and tokens, and whether it has more tokens than a sequence holds."""
    return token_counts.count_tokens(documents(spark, folder), tokenizer_file()).withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
