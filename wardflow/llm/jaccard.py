"""Find near-duplicate documents by the Jaccard similarity of their word n-grams.

Two sets that are similar enough share an n-gram among the first few of each,
in any common order.  The order here puts n-grams that many documents hold
last.  Sets that meet this way are checked for length, position and a
signature, and then verified once on their whole sets.

Only the components of the links are asked for.  So groups of copies are not
expanded: sets are first compared with one member of each group in which they
meet, and after that only across components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from wardflow.llm.common import bucket_count, mixed, ragged, text_blocks, written
from wardflow.llm.components import components
from wardflow.llm.shingles import shingle_sets

FREQUENT = 0.001  # share of the documents from which an n-gram is ordered by frequency
SIGNATURE = 512  # bits at least; twice the size of the set otherwise

POSTING = np.dtype([("shingle", "<u8"), ("set", "<i8"), ("place", "<i4")])


def frequent_shingles(docs: DataFrame, n: int) -> DataFrame:
    """N-grams in a thousandth of the documents or more, with their counts.

    Counts start from those that stand out in a block of texts, which any
    n-gram this frequent does somewhere.  There can't be more than a thousand
    times a document's average number of n-grams, however many documents.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, bounds in text_blocks(batch, "text"):
                found, times = np.unique(np.concatenate(list(shingle_sets(data, bounds, n))), return_counts=True)
                high = times >= max(2, FREQUENT * (last - first))
                yield pa.RecordBatch.from_arrays([pa.array(found[high].view(np.int64)), pa.array(times[high])], ["shingle", "n"])

    total = docs.count()
    return (docs.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
            .where(F.col("n") >= max(2, FREQUENT * total)))


def identity(shingles: np.ndarray) -> int:
    """A set's number, the same for equal sets."""
    total = mixed(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))
    return int(mixed(np.array([total], np.uint64)).view(np.int64)[0])


def signature(shingles: np.ndarray) -> bytes:
    """The parity of the number of n-grams that fall on each bit."""
    bits = max(SIGNATURE, 1 << (2 * len(shingles)).bit_length())
    at = (shingles >> np.uint64(20)).astype(np.int64) % bits
    return np.packbits(np.bincount(at, minlength=bits) & 1).tobytes()


def prefixes(docs: DataFrame, n: int, percent: int, frequent: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """Per document: size and identity of its set, a signature and the first n-grams in order.

    Two sets differ in as many n-grams as their signatures in bits, or more.
    """
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, rank = shared.value
        for batch in batches:
            names = batch.column(0)
            for first, last, data, bounds in text_blocks(batch, "text"):
                sizes, sets, signs, heads = [], [], [], []
                for s in shingle_sets(data, bounds, n):
                    sizes.append(len(s))
                    sets.append(identity(s) if len(s) else None)
                    signs.append(signature(s))
                    if len(known) and len(s):
                        at = np.minimum(np.searchsorted(known, s), len(known) - 1)
                        s = s[np.argsort(np.where(known[at] == s, rank[at], -1), kind="stable")]
                    heads.append(s[:len(s) - -(-percent * len(s) // 100) + 1].view(np.int64) if len(s) else s.view(np.int64))
                lengths = np.concatenate([[0], np.cumsum([len(h) for h in heads])]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [names.slice(first, last - first), pa.array(sizes, pa.int64()), pa.array(sets, pa.int64()), pa.array(signs, pa.binary()),
                     pa.ListArray.from_arrays(pa.array(lengths), pa.array(np.concatenate(heads)))], ["doc_id", "n_shingles", "set_id", "signature", "head"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        take, "doc_id long, n_shingles long, set_id long, signature binary, head array<long>")


def repeated_postings(found: DataFrame) -> DataFrame:
    """(shingle, set_id, place) of the n-grams that begin several different sets.

    N-grams meet in buckets by hash, each one task's work.
    """
    found = found.where("set_id is not null")
    buckets = bucket_count(found, F.size("head"))

    def unique(rows: np.ndarray) -> np.ndarray:
        rows = rows[np.lexsort((rows["set"], rows["shingle"]))]
        return rows[np.append(True, (rows["shingle"][1:] != rows["shingle"][:-1]) | (rows["set"][1:] != rows["set"][:-1]))] if len(rows) else rows

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            heads = batch.column(1)
            counts = np.diff(heads.offsets.to_numpy())
            rows = np.empty(int(counts.sum()), POSTING)
            rows["shingle"] = heads.flatten().to_numpy().view(np.uint64)
            rows["set"] = np.repeat(batch.column(0).to_numpy(), counts)
            rows["place"] = ragged(np.zeros(len(counts), np.int64), counts)
            rows = unique(rows)
            bucket = (mixed(rows["shingle"]) % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            rows, cuts = rows[order], np.searchsorted(bucket[order], np.arange(buckets + 1))
            full = np.flatnonzero(np.diff(cuts))
            yield pa.RecordBatch.from_arrays([pa.array(full.astype(np.int32)), pa.array([rows[cuts[k]:cuts[k + 1]].tobytes() for k in full.tolist()], pa.binary())], ["bucket", "rows"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = unique(np.frombuffer(b"".join(b for batch in batches for b in batch.column(1).to_pylist()), POSTING))
        same = np.append(False, rows["shingle"][1:] == rows["shingle"][:-1]) if len(rows) else np.zeros(0, bool)
        rows = rows[same | np.append(same[1:], False)[:len(rows)]]
        yield pa.RecordBatch.from_arrays([pa.array(rows["shingle"].view(np.int64)), pa.array(rows["set"]), pa.array(rows["place"])], ["shingle", "set_id", "place"])

    return (found.select("set_id", "head").mapInArrow(deal, "bucket int, rows binary")
            .repartitionById(buckets, F.col("bucket")).mapInArrow(meet, "shingle long, set_id long, place int"))


def whole_sets(docs: DataFrame, wanted: DataFrame, n: int) -> DataFrame:
    """(set_id, shingles) of the documents in ``wanted`` (doc_id)."""

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, bounds in text_blocks(batch, "text"):
                found = [s for s in shingle_sets(data, bounds, n) if len(s)]
                yield pa.RecordBatch.from_arrays([pa.array([identity(s) for s in found], pa.int64()), pa.array([s.tobytes() for s in found], pa.binary())], ["set_id", "shingles"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(wanted, "doc_id", "left_semi")
    return texts.select("text").mapInArrow(take, "set_id long, shingles binary")


@F.pandas_udf(LongType())
def common(a: pd.Series, b: pd.Series) -> pd.Series:
    """The number of n-grams that two sets share."""
    both = (np.concatenate([np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)]) for x, y in zip(a, b, strict=True))
    return pd.Series([int((np.diff(np.sort(s, kind="stable")) == 0).sum()) for s in both], dtype="int64")


@F.pandas_udf(LongType())
def differing_bits(a: pd.Series, b: pd.Series) -> pd.Series:
    """In how many bits two signatures differ, the longer one folded to the other's length."""
    found = []
    for x, y in zip(a, b, strict=True):
        x, y = sorted((np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)), key=len)
        while len(y) > len(x):
            y = y[:len(y) // 2] ^ y[len(y) // 2:]
        found.append(int(np.bitwise_count(x ^ y).sum()))
    return pd.Series(found, dtype="int64")


class _Join:
    """One run: postings (shingle, set_id, n, place), what has been verified, and the links."""

    def __init__(self, spark: SparkSession, docs: DataFrame, n: int, percent: int, postings: DataFrame, owners: DataFrame):
        self.spark, self.docs, self.n, self.percent, self.postings, self.owners = spark, docs, n, percent, postings, owners
        self.links = spark.createDataFrame([], "a long, b long")

    def enough(self, inter: Column, n: Column, m: Column) -> Column:
        return 100 * inter >= self.percent * (n + m - inter)

    def verified(self, pairs: DataFrame) -> DataFrame:
        """The pairs (a, n, b, m) that are similar enough."""
        sign = lambda k: self.owners.select(F.col("set_id").alias(k), F.col("signature").alias(f"sign_{k}"))
        near = pairs.join(sign("a"), "a").join(sign("b"), "b").withColumn("bits", differing_bits("sign_a", "sign_b"))
        near = near.where(self.enough(F.floor((F.col("n") + F.col("m") - F.col("bits")) / 2), F.col("n"), F.col("m"))).select("a", "n", "b", "m")
        near = written(self.spark, near, "near-pairs")
        members = near.select(F.explode(F.array("a", "b")).alias("set_id")).distinct().join(self.owners, "set_id")
        sets = written(self.spark, whole_sets(self.docs, members.select(F.col("first_doc").alias("doc_id")), self.n), "sets")
        whole = lambda k: sets.select(F.col("set_id").alias(k), F.col("shingles").alias(f"set_{k}"))
        return near.join(whole("a"), "a").join(whole("b"), "b").where(self.enough(common("set_a", "set_b"), F.col("n"), F.col("m"))).select("a", "b")

    def possible(self, n: Column, i: Column, m: Column, j: Column) -> Column:
        """Whether sets of sizes n and m that meet at places i and j can be similar enough."""
        return self.enough(F.least(n - i, m - j), n, m)

    def labelled(self) -> DataFrame:
        """The postings of n-grams at which different components meet."""
        found = components(self.spark, self.links).select(F.col("node").alias("set_id"), "component")
        p = self.postings.join(found, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
        mixed_up = p.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high").select("shingle")
        return written(self.spark, p.join(mixed_up, "shingle"), "postings")

    def with_pivots(self) -> None:
        """Link sets to the first one in each group that shares an n-gram."""
        pivot = self.postings.groupBy("shingle").agg(F.min(F.struct("first_doc", "set_id", "n", "place")).alias("pivot"))
        p = self.postings.join(pivot, "shingle").where(F.col("set_id") != F.col("pivot.set_id"))
        pairs = p.where(self.possible(F.col("n"), F.col("place"), F.col("pivot.n"), F.col("pivot.place"))).select(
            F.col("set_id").alias("a"), "n", F.col("pivot.set_id").alias("b"), F.col("pivot.n").alias("m")).distinct()
        self.links = written(self.spark, self.verified(pairs), "jaccard-links")

    def across(self) -> None:
        """Link all other sets that share an n-gram and lie in different components."""
        p = self.labelled()
        sizes = p.groupBy("shingle", "component").count()
        largest = sizes.groupBy("shingle").agg(F.max(F.struct("count", "component"))["component"].alias("largest"))
        some = p.join(largest, "shingle").where("component != largest").drop("largest")
        other = p.select("shingle", *(F.col(c).alias(f"{c}_b") for c in p.columns if c != "shingle"))
        c = F.col
        once = (c("component") != c("component_b")) & self.possible(c("n"), c("place"), c("n_b"), c("place_b"))
        pairs = some.join(other, "shingle").where(once).select(
            F.least("set_id", "set_id_b").alias("a"), F.when(c("set_id") < c("set_id_b"), c("n")).otherwise(c("n_b")).alias("n"),
            F.greatest("set_id", "set_id_b").alias("b"), F.when(c("set_id") < c("set_id_b"), c("n_b")).otherwise(c("n")).alias("m")).distinct()
        self.links = self.links.union(written(self.spark, self.verified(pairs), "jaccard-links"))


def near_duplicates(spark: SparkSession, docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Per document: doc_id, n_shingles, component_id.

    Documents link when ``percent`` of their joint n-grams are common to both;
    ``component_id`` is the smallest doc_id that links lead to.  Texts without
    words have no n-grams and no links.  Rows with the same id and text give
    equal rows; a null id is returned and never names a component of others.
    """
    counts = frequent_shingles(docs, n).orderBy("n", "shingle").select("shingle").toPandas()["shingle"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(counts)
    found = written(spark, prefixes(docs, n, percent, (counts[order], order)), "prefixes")
    owners = found.where("set_id is not null and doc_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("first_doc"), F.min("n_shingles").alias("n"), F.min("signature").alias("signature"))
    owners = written(spark, owners, "owners")
    postings = written(spark, repeated_postings(found).join(owners.drop("signature"), "set_id"), "postings")
    join = _Join(spark, docs, n, percent, postings, owners)
    join.with_pivots()
    join.across()
    groups = components(spark, join.links).select(F.col("node").alias("set_id"), "component")
    owned = written(spark, owners.join(groups, "set_id", "left").withColumn("component", F.coalesce("component", "set_id")), "owners")
    smallest = owned.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    named = owned.join(smallest, "component").select("set_id", "component_id")
    return found.join(named, "set_id", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_one(spark: SparkSession, docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """The documents that name their component, and those without words.

    Of rows with the same id and text one stays.
    """
    first = near_duplicates(spark, docs, n, percent).where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("_kept")).distinct()
    return docs.join(first, F.col("doc_id").eqNullSafe(F.col("_kept")), "left_semi").dropDuplicates(["doc_id", "text"])
