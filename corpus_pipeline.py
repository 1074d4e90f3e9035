"""From raw documents to packed training sequences, in five stages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm import jaccard, lines, mixing, packing, quality
from wardflow.llm.common import WORD_GAP, documents, written
from wardflow.llm.tokens import tokenizer_file


def with_lengths(docs: DataFrame) -> DataFrame:
    """Bring ``n_chars`` in line with the text, where there is such a column."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def aside(docs: DataFrame, *used: str) -> DataFrame:
    """The text and the ``used`` columns; all others wait in ``_row``, where no stage overwrites them."""
    return docs.select("text", *(c for c in used if c in docs.columns), F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text")).alias("_row"))


def restored(rows: DataFrame, columns: list[str]) -> DataFrame:
    return rows.select(*(F.col("text" if c == "text" else f"_row.`{c}`").alias(c) for c in columns))


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return restored(quality.judge(aside(docs, "lang")).where("kept"), docs.columns)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without later copies of repeated lines; those with no word left go."""
    cut = lines.delete_repeats(spark, aside(docs, "doc_id")).where((F.col("n_deleted") == 0) | F.col("text").rlike(f"[^{WORD_GAP[1:]}"))
    return with_lengths(restored(cut, docs.columns))


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return jaccard.keep_one(spark, docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in training order, repeated as their source's weight asks."""
    return with_lengths(mixing.mix(docs))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token sequences of 1024 ids, piece by piece."""
    return packing.pack(spark, docs, tokenizer_file())


STAGES = [
    ("quality rules", good_quality),
    ("line dedup", without_repeated_lines),
    ("near duplicates", one_of_each_group),
    ("source mix", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents, each to what the one before it wrote."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = written(spark, stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
