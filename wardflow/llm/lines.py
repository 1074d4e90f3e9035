"""Delete repeated runs of lines, later copies only.

A suffix array over the documents' line ids is built by prefix doubling, as
joins and running sums: in each round a suffix's rank by its first k lines and
the rank by m lines of the suffix k lines on give the rank by k + m lines.  Suffixes of equal
rank form an interval with a common prefix of that many lines; all of an
interval but its first suffix begin later copies.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm.common import RANGES, WORD_GAP, hash_range, settled, total_before, written

#: A document: repeated rows with the same id and text are one.
KEY = ["_doc", "_text"]


def keyed(docs: DataFrame) -> DataFrame:
    """Add the columns of KEY; a null id sorts first."""
    return docs.withColumns({"_doc": F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))), "_text": F.xxhash64("text")})


def repeated_lines(docs: DataFrame) -> DataFrame:
    """The lines that occur twice or more anywhere: KEY, i (place in the text), words, and a
    64-bit and a second hash of the line."""
    lines = docs.where("text is not null").select(*KEY, F.posexplode(F.split("text", "\n")).alias("i", "line")).select(
        *KEY, "i", F.xxhash64("line").alias("id"), F.xxhash64(F.lit(1), "line").alias("id2"),
        F.size(F.filter(F.split("line", WORD_GAP + "+"), lambda w: w != "")).alias("words"))
    twice = lines.groupBy("id", "id2").count().where("count > 1").select("id", "id2")
    return lines.join(twice, ["id", "id2"])


def first_ranks(spark: SparkSession, lines: DataFrame) -> DataFrame:
    """Each line's rank: the number of lines with a smaller id."""
    ids = lines.groupBy("id", "id2").agg(F.count("*").alias("n"))
    ranks = total_before(ids, [], hash_range("id"), ["id", "id2"], "n", "rank").select("id", "id2", "rank")
    return written(spark, lines.join(ranks, ["id", "id2"]).select(*KEY, "i", "words", "rank"), "line-ranks")


def doubled(spark: SparkSession, ranks: DataFrame, following: DataFrame, length: int) -> DataFrame:
    """From ranks by ``length`` lines, and those of the lines after them, to ranks by both together.

    ``words`` are added up likewise.  Suffixes that occur once, end or meet an
    unrepeated line before that drop out.
    """
    later = following.select(*KEY, (F.col("i") - length).alias("i"), F.col("rank").alias("next"), F.col("words").alias("more"))
    pairs = ranks.join(later, [*KEY, "i"])
    counts = pairs.groupBy("rank", "next").agg(F.count("*").alias("n")).where("n > 1")
    top = following.agg(F.max("rank")).first()[0] or 0
    new = total_before(counts, ["rank"], F.floor(F.col("next") * RANGES / (top + 1)), ["next"], "n", "smaller").select("rank", "next", (F.col("rank") + F.col("smaller")).alias("new"))
    return written(spark, pairs.join(new, ["rank", "next"]).select(*KEY, "i", (F.col("words") + F.col("more")).alias("words"), F.col("new").alias("rank")), "line-ranks")


def later_copies(ranks: DataFrame, length: int) -> DataFrame:
    """KEY and i of all lines in runs of ``length`` that began earlier elsewhere."""
    place = F.struct(*KEY, "i")
    first = ranks.groupBy("rank").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").select("rank", "first")
    return (ranks.join(first, "rank").where(place != F.col("first"))
            .select(*KEY, F.explode(F.sequence(F.col("i"), F.col("i") + length - 1)).alias("i")))


def deleted_lines(spark: SparkSession, docs: DataFrame, min_lines: int = 4, min_words: int = 20) -> DataFrame:
    """Per document (KEY) the sorted places of the lines to delete."""
    ranks = {1: first_ranks(spark, repeated_lines(docs))}
    for length in range(2, min_lines + 1):
        half = (length + 1) // 2
        ranks[length] = doubled(spark, ranks[half], ranks[length - half], half)
    found = [later_copies(r if length >= min_lines else r.where(F.col("words") >= min_words), length) for length, r in ranks.items()]
    return reduce(DataFrame.union, found).groupBy(*KEY).agg(F.sort_array(F.collect_set("i")).alias("_deleted"))


def delete_repeats(spark: SparkSession, docs: DataFrame, min_lines: int = 4, min_words: int = 20) -> DataFrame:
    """The documents without later copies of repeated lines.

    Deleted is every line within a run of ``min_lines`` lines, or of fewer lines
    with ``min_words`` words together, that occurs earlier: in a document with a
    smaller id or further up.  The first copy stays.  Added are ``n_lines`` and ``n_deleted``
    (of a null text 0); existing columns of these names are replaced.  Rows
    repeated with the same id and text count as one document and are treated
    alike; a text of which nothing is left becomes empty.
    """
    rows = keyed(docs.drop("n_lines", "n_deleted"))
    joined = rows.join(deleted_lines(spark, rows, min_lines, min_words), KEY, "left")
    lines = joined.withColumn("_lines", F.split("text", "\n"))
    kept = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), "_deleted")
    text = F.when(F.col("_deleted").isNull(), F.col("text")).otherwise(F.array_join(F.transform(kept, lambda i: F.get("_lines", i)), "\n"))
    cut = lines.withColumns({"text": text, "n_lines": F.coalesce(F.size("_lines"), F.lit(0)).cast("long"),
                             "n_deleted": F.coalesce(F.size("_deleted"), F.lit(0)).cast("long")})
    return settled(cut.drop(*KEY, "_lines", "_deleted"), ["text", "n_lines", "n_deleted"]).select(*rows.drop(*KEY).columns, "n_lines", "n_deleted")
