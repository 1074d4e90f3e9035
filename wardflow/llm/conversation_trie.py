"""The trie of all conversations' prefixes, with totals over its subtrees.

Every turn needs the name of the turns before it, and every node the total of
what hangs below it.  Both come from cutting sequences at half their depth, as in
a van Emde Boas layout: the turns of an upper half name the forest that the lower
half belongs to, and what a lower half holds is grafted onto the whole upper half.
The halves are cut again in the same way, all of one height together, until single
turns are left.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardflow.llm.common import total_before, words, written

#: Turns of one conversation that a task takes together (a power of two).
CHUNK = 4096
#: A parent with more than this share of all turns below it is broadcast to its children.
HOT_SHARE = 0.001
#: Conversations whose numbers differ in these last bits alone are listed together.
ID_RANGE_BITS = 16

NODE = ("depth", "name_a", "name_b")


def numbered(turns: DataFrame) -> DataFrame:
    """Add ``at``: each turn's place in its conversation, from 1.

    Turns go by ``turn``, null first, equal ones by role and text; null roles and
    texts become empty.  A conversation with many turns is numbered in ranges.
    """
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")))
    spread = F.coalesce(F.shiftright("turn", CHUNK.bit_length() - 1), F.lit(-1 << 62))
    ranked = total_before(rows.withColumn("_one", F.lit(1)), ["conv_id"], spread, ["turn", "role", "text"], "_one", "at")
    return ranked.withColumn("at", (F.col("at") + 1).cast("long")).drop("_one")


def cut_in_halves(rows: DataFrame, height: int, chunk: int, step: str, columns: list[str]) -> DataFrame:
    """Pass ``columns`` between the halves of every conversation, cut again and again.

    ``step`` "name" gives each lower turn the combined hashes of the upper half;
    "graft" gives each upper turn the sum over the lower half.  In the end each
    row has what lies before it, or what lies after it, in its conversation.
    Columns named after the input with an underscore receive the result.
    """
    def combined(c: Column | str, at: Column | None = None):
        return F.bit_xor(c) if step == "name" else F.sum(c)

    def joined(a: Column, b: Column) -> Column:
        return a.bitwiseXOR(b) if step == "name" else a + b

    rows = rows.withColumns({f"_{c}": F.lit(0).cast("long") for c in columns} | {"_chunk": F.shiftright("depth", chunk.bit_length() - 1)})
    if height > chunk:  # whole chunks first, of which there are few
        one = Window.partitionBy("conv_id").orderBy("_chunk")
        side = one.rowsBetween(Window.unboundedPreceding, -1) if step == "name" else one.rowsBetween(1, Window.unboundedFollowing)
        sums = rows.groupBy("conv_id", "_chunk").agg(*(combined(c).alias(c) for c in columns))
        sums = sums.select("conv_id", "_chunk", *(F.coalesce(combined(c).over(side), F.lit(0)).alias(f"_{c}") for c in columns))
        rows = rows.drop(*(f"_{c}" for c in columns)).join(sums.repartition("conv_id", "_chunk"), ["conv_id", "_chunk"])
    rows = rows.repartition("conv_id", "_chunk")
    height = min(height, chunk)
    while height > 1:
        half = height // 2
        upper = F.col("depth").bitwiseAND(F.lit(half)) == 0
        block = Window.partitionBy("conv_id", "_chunk", F.shiftright("depth", height.bit_length() - 1))
        gives, takes = (upper, ~upper) if step == "name" else (~upper, upper)
        rows = rows.withColumns({f"_{c}": F.when(takes, joined(F.col(f"_{c}"), F.coalesce(combined(F.when(gives, F.col(c))).over(block), F.lit(0))))
                                 .otherwise(F.col(f"_{c}")) for c in columns})
        height = half
    return rows.drop("_chunk")


def with_parents(nodes: DataFrame, n_rows: int) -> DataFrame:
    """Add ``parent_conv_id`` to nodes.

    At most ``1 / HOT_SHARE`` nodes of a depth can hold more than that share of the
    conversations; those are broadcast, so no parent's children meet in one task.
    """
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("name_a").alias("before_a"), F.col("name_b").alias("before_b"),
                           F.col("conv_id").alias("parent"), "n_convs")
    keys = ["depth", "before_a", "before_b"]
    hot = F.col("n_convs") > HOT_SHARE * n_rows
    found = nodes.join(F.broadcast(parents.where(hot).drop("n_convs").withColumnRenamed("parent", "parent_conv_id")), keys, "left")
    rest = found.where("parent_conv_id IS NULL").drop("parent_conv_id").join(parents.where(~hot).drop("n_convs").withColumnRenamed("parent", "parent_conv_id"), keys, "left")
    return found.where("parent_conv_id IS NOT NULL").unionByName(rest)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One SHA-256 for each node from its sorted pieces, of which one at a time is in memory."""
    node, digest = None, None
    for batch in batches:
        done = []
        for *key, piece in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if key != node:
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = key, hashlib.sha256(piece.encode())
            else:
                digest.update(b"," + piece.encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done, strict=True)], [*NODE, "ends_sha256"])
    if node:
        yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (*node, digest.hexdigest())], [*NODE, "ends_sha256"])


def ends_digest(ends: DataFrame) -> DataFrame:
    """Per node, the SHA-256 of the numbers of the conversations that end there, ascending, with commas between."""
    pieces = (ends.groupBy(*NODE, F.shiftright("conv_id", ID_RANGE_BITS).alias("_range"))
              .agg(F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string")), ",").alias("_piece")))
    return (pieces.repartition(*NODE).sortWithinPartitions(*NODE, "_range").select(*NODE, "_piece")
            .mapInArrow(_digests, "depth long, name_a long, name_b long, ends_sha256 string"))


def prefix_trie(spark: SparkSession, turns: DataFrame, conversations: DataFrame | None = None, chunk: int = CHUNK) -> DataFrame:
    """One row per distinct sequence of first turns (role and text), the empty one included.

    ``turns`` has conv_id, turn, role and text; ``conversations`` can name further
    conv_ids, which then have no turns.  Columns: ``conv_id`` (the smallest
    conversation that starts so), ``depth``, ``parent_conv_id``, ``n_convs``,
    ``n_children``, ``n_leaves`` (ends of branches below or at the node),
    ``saved_tokens`` (words that needn't be repeated if each node below or at this one
    is kept once) and ``ends_sha256`` (which conversations end here).  Rows without a
    conv_id are left out; without any conversation there is no row.  Names of
    prefixes are 128 bits of hashes.
    """
    turns = turns.where("conv_id IS NOT NULL")
    named = [F.xxhash64(F.lit(k), "at", "role", "text").alias(c) for k, c in enumerate(("a", "b"))]
    placed = numbered(turns).select("conv_id", F.col("at").alias("depth"), *named, F.size(words("text")).cast("long").alias("n_words"))
    everyone = turns.select("conv_id") if conversations is None else turns.select("conv_id").union(conversations.select("conv_id").where("conv_id IS NOT NULL"))
    root = everyone.distinct().select("conv_id", *(F.lit(0).cast("long").alias(c) for c in placed.columns[1:]))
    rows = written(spark, placed.union(root), "turns")
    found = rows.agg(F.count("*").alias("n"), F.max("depth").alias("deepest")).first()
    height = 1 << int(found.deepest or 0).bit_length()

    prefixes = cut_in_halves(rows, height, chunk, "name", ["a", "b"]).select(
        "conv_id", "depth", "n_words", F.col("_a").alias("before_a"), F.col("_b").alias("before_b"),
        F.col("_a").bitwiseXOR(F.col("a")).alias("name_a"), F.col("_b").bitwiseXOR(F.col("b")).alias("name_b"))
    prefixes = written(spark, prefixes, "prefixes")

    nodes = prefixes.groupBy(*NODE).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), *(F.max(c).alias(c) for c in ("n_words", "before_a", "before_b")))
    children = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("before_a").alias("name_a"), F.col("before_b").alias("name_b")).agg(
        F.count("*").alias("n_children"))
    nodes = written(spark, nodes.join(children, list(NODE), "left").fillna(0, ["n_children"]), "nodes")

    # Each node's own figures lie on the path of its smallest conversation alone.
    own = nodes.select("conv_id", "depth", (F.col("n_children") == 0).cast("long").alias("leaves"), ((F.col("n_convs") - 1) * F.col("n_words")).alias("saved"))
    paths = prefixes.select("conv_id", *NODE).join(own, ["conv_id", "depth"], "left").fillna(0, ["leaves", "saved"])
    totals = cut_in_halves(paths, height, chunk, "graft", ["leaves", "saved"]).groupBy(*NODE).agg(
        F.sum(F.col("leaves") + F.col("_leaves")).alias("n_leaves"), F.sum(F.col("saved") + F.col("_saved")).alias("saved_tokens"))

    last = prefixes.groupBy("conv_id").agg(F.max_by(F.struct(*NODE), "depth").alias("end")).select("conv_id", "end.*")
    return (with_parents(nodes, found.n).join(totals, list(NODE)).join(ends_digest(last), list(NODE), "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("ends_sha256")))
