"""Find near-duplicate embedding vectors by tiled comparison in PCA order.

Vectors are turned onto their principal axes and sorted along the first.  Tiles
of neighbours are compared with each other, many by one task, the leading axes first: a pair's
cosine is at most its product so far plus the product of the lengths that are
left, and most pairs stop there.  Tiles too far apart on the first axis never
meet.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardflow.llm.common import written
from wardflow.llm.components import components, roots

SAMPLE = 20_000  # vectors, picked by hash, from which the axes are computed
TILE = 2048  # vectors compared at a time
BLOCK = 65_536  # vectors of each side that one task compares
BLOCKS = 8  # at least so many blocks, if there are as many tiles, so that several tasks share the work
MANY = 32  # if more than one in so many pairs passes the first bound, all are multiplied
SLACK = 1e-9  # for rounding in bounds, never in the final cosine


def usable(column: str, size: int | Column) -> Column:
    """Whether a vector has this size, only finite components, and one that isn't 0."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return (F.size(column) == size) & ~F.exists(column, lambda x: F.coalesce(bad(x), F.lit(True))) & F.exists(column, lambda x: x != 0)


def unit(vectors: np.ndarray) -> np.ndarray:
    large = np.abs(vectors).max(axis=1, keepdims=True)
    scaled = vectors / large
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)


def principal_axes(rows: DataFrame, size: int) -> np.ndarray:
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("embedding").toArrow()
    x = unit(_matrix(sample.column(0).combine_chunks(), size))
    return np.linalg.eigh(x.T @ x)[1][:, ::-1].copy()


def similar(x: np.ndarray, y: np.ndarray, axes: np.ndarray, least: float) -> np.ndarray:
    """Whether each row of ``x`` has a cosine of ``least`` or more with each of ``y``."""
    step = max(1, len(axes) // 4)
    a, b = x @ axes, y @ axes
    rest = [np.sqrt(np.maximum((v[:, step:] ** 2).sum(axis=1), 0)) for v in (a, b)]
    open_ = a[:, :step] @ b[:, :step].T + np.outer(*rest) >= least - SLACK
    if np.count_nonzero(open_) > open_.size // MANY:  # one product of matrices costs less than so many pairs
        cosine = x @ y.T
        near = cosine >= least + SLACK
        i, j = np.nonzero(np.abs(cosine - least) < SLACK)
    else:
        near = np.zeros(open_.shape, bool)
        i, j = np.nonzero(open_)
    for k in range(0, len(i), 1 << 17):  # some pairs at a time, to bound memory
        p, q = i[k:k + (1 << 17)], j[k:k + (1 << 17)]
        total = (a[p, :step] * b[q, :step]).sum(axis=1)
        for at in range(step, len(axes), step):
            total += (a[p, at:at + step] * b[q, at:at + step]).sum(axis=1)
            left = np.sqrt((a[:, at + step:] ** 2).sum(axis=1))[p] * np.sqrt((b[:, at + step:] ** 2).sum(axis=1))[q]
            open_ = total + left >= least - SLACK
            p, q, total = p[open_], q[open_], total[open_]
        sure = np.einsum("ij,ij->i", x[p], y[q]) >= least
        near[p[sure], q[sure]] = True
    return near


def connecting(near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Few of the links in ``near`` that join the same groups as all of them.

    Every row and column keeps its first link; of the others only those stay
    that lead from one of the groups so made to another.
    """
    rows, columns = np.flatnonzero(near.any(axis=1)), np.flatnonzero(near.any(axis=0))
    i = np.concatenate([rows, near.argmax(axis=0)[columns]])
    j = np.concatenate([near.argmax(axis=1)[rows], columns])
    nodes, root = roots(i, j + len(near))
    group = np.full(sum(near.shape), -1)
    group[nodes] = root
    more = np.nonzero(near & (group[:len(near), None] != group[None, len(near):]))
    return np.concatenate([i, more[0]]), np.concatenate([j, more[1]])


def linked(spark: SparkSession, good: DataFrame, size: int, least: float) -> DataFrame:
    """Links (a, b) that join the groups among usable vectors of one size, and the number n of all links of a."""
    axes = spark.sparkContext.broadcast(principal_axes(good, size))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = unit(_matrix(batch.column(1), size))
            raw = x.tobytes()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(x @ axes.value[:, 0]), pa.array([raw[k:k + size * 8] for k in range(0, len(raw), size * 8)], pa.binary())],
                ["vec_id", "first", "unit"])

    def tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, TILE):
                part = batch.slice(k, TILE)
                first = part.column(1).to_numpy()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([float(first[0])]), pa.array([float(first[-1])]), pa.array([part.column(0).to_numpy().tobytes()], pa.binary()),
                     pa.array([b"".join(part.column(2).to_pylist())], pa.binary())], ["low", "high", "ids", "units"])

    placed = good.select("vec_id", "embedding").mapInArrow(place, "vec_id long, first double, unit binary")
    cut = placed.repartitionByRange("first", "vec_id").sortWithinPartitions("first", "vec_id").mapInArrow(tile, "low double, high double, ids binary, units binary")
    tiles = written(spark, cut.withColumn("tile", F.monotonically_increasing_id()), "tiles")

    # Unit vectors with this cosine are at most this far apart, on any axis.
    reach = float(np.sqrt(max(2 - 2 * least, 0))) + 1e-6
    # Neighbouring tiles form blocks.  A task compares two of these, so a vector travels once for each block, not for each tile.
    spans = tiles.select("tile", "low", "high", (F.length("ids") / 8).cast("long").alias("size"))
    most = max(TILE, min(BLOCK, -(-(spans.agg(F.sum("size")).first()[0] or 0) // BLOCKS)))
    before = F.sum("size").over(Window.orderBy("low", "tile")) - F.col("size")  # over one small row per tile
    spans = spans.select("tile", "low", "high", F.floor(before / most).alias("block"))
    ends = spans.groupBy("block").agg(F.min("low").alias("low"), F.max("high").alias("high"))
    pairs = ends.toDF("p", "low_p", "high_p").join(ends.toDF("q", "low_q", "high_q"), F.expr(f"p <= q and low_q <= high_p + {reach!r}")).select("p", "q")

    def compare(mine: pa.Table, theirs: pa.Table) -> pa.Table:
        def side(table: pa.Table) -> list[tuple]:
            columns = (table.column(c).to_pylist() for c in ("tile", "low", "high", "ids", "units"))
            return [(t, low, high, np.frombuffer(i, np.int64), np.frombuffer(u).reshape(-1, size)) for t, low, high, i, u in zip(*columns, strict=True)]

        first = side(mine)
        second = side(theirs) if theirs.num_rows else first  # a block compared with itself comes once
        links, counts = [], []
        for tile_a, low_a, high_a, ids, x in first:
            for tile_b, low_b, high_b, other_ids, y in second:
                if second is first and tile_b < tile_a or low_b > high_a + reach or low_a > high_b + reach:
                    continue
                near = similar(x, y, axes.value, least)
                if tile_a == tile_b:
                    near = np.triu(near, 1)
                if not near.any():
                    continue
                i, j = connecting(near)
                links.append((ids[i], other_ids[j]))
                for names, n in ((ids, near.sum(axis=1)), (other_ids, near.sum(axis=0))):
                    counts.append((names[n > 0], n[n > 0]))
        if not links:
            return pa.table({c: pa.array([], pa.int64()) for c in ("a", "b", "n")})
        nodes, root = roots(*(np.concatenate(ends) for ends in zip(*links, strict=True)))
        n = np.zeros(len(nodes), np.int64)
        for names, more in counts:
            n[np.searchsorted(nodes, names)] += more
        return pa.table({"a": nodes, "b": root, "n": n})

    data = tiles.join(F.broadcast(spans.select("tile", "block")), "tile")
    mine = data.join(F.broadcast(pairs), F.col("block") == F.col("p"))
    theirs = data.join(F.broadcast(pairs.where("p < q")), F.col("block") == F.col("q"))
    columns = ["p", "q", "tile", "low", "high", "ids", "units"]
    theirs = theirs.select([F.col(c).alias(c) for c in columns])  # columns of its own, as both sides stem from the same tiles
    found = mine.select(columns).groupBy("p", "q").cogroup(theirs.groupBy("p", "q")).applyInArrow(compare, "a long, b long, n long")
    return written(spark, found, "vector-links")


def near_vectors(spark: SparkSession, vectors: DataFrame, least: float = 0.95) -> DataFrame:
    """Per ``vec_id``: n_links, component_id, kept.

    Vectors of the same size link when their cosine, in double precision, is
    ``least`` or more.  Null, zero and non-finite vectors link with nothing.
    Rows that share a vec_id count as one, with the smallest of their vectors;
    a null vec_id is left out.
    """
    rows = vectors.where("vec_id is not null").groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min("embedding").alias("embedding"))
    rows = written(spark, rows, "vectors")
    good = rows.where(usable("embedding", F.size("embedding")))
    sizes = [r[0] for r in good.groupBy(F.size("embedding")).count().where("count > 1").collect()]
    if not sizes:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    found = reduce(DataFrame.union, [linked(spark, good.where(F.size("embedding") == size), size, least) for size in sizes])
    counts = found.groupBy(F.col("a").alias("vec_id")).agg(F.sum("n").alias("n_links"))
    groups = components(spark, found.select("a", "b")).select(F.col("node").alias("vec_id"), "component")
    return (rows.select("vec_id").join(counts, "vec_id", "left").join(groups, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
