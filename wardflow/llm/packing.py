"""Pack token sequences into windows of one length.

Documents are cut into whole windows and a rest.  How often to use each short
combination of rests that fills a window is the non-negative least squares
solution for the histogram of their lengths; what rounding leaves over is
packed greedily.  The plan's size depends on the window, not on the data.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm.common import hash_range, text_blocks, total_before, written
from wardflow.llm.tokens import encoder

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, ids binary"


def combinations(window: int) -> np.ndarray:
    """All ways to fill a window with two or three lengths (first 0 for two)."""
    a = np.arange(window // 3 + 1)
    n = (window - a) // 2 - np.maximum(a, 1) + 1
    first = np.repeat(a, n)
    second = np.concatenate([np.arange(max(x, 1), (window - x) // 2 + 1) for x in a])
    return np.stack([first, second, window - first - second], axis=1)


def repeat_counts(histogram: np.ndarray, parts: np.ndarray, steps: int = 400) -> np.ndarray:
    """Minimise the squared difference between the lengths that combinations use
    and the histogram, over repeat counts of 0 or more (accelerated projected
    gradient)."""
    size = len(histogram)
    use = lambda x: sum(np.bincount(parts[:, k], x, size) for k in range(3))
    pull = lambda r: r[parts].sum(axis=1)
    want = histogram.astype(float)
    want[0] = 0  # stands for "no third part"
    probe = np.ones(len(parts))
    for _ in range(20):  # largest eigenvalue, for the step length
        r = use(probe)
        r[0] = 0
        probe = pull(r)
        top = np.linalg.norm(probe)
        probe /= top
    x = y = np.zeros(len(parts))
    t = 1.0
    for _ in range(steps):
        r = use(y) - want
        r[0] = 0
        new = np.maximum(y - pull(r) / top, 0)
        faster = (1 + np.sqrt(1 + 4 * t * t)) / 2
        y, x, t = new + (t - 1) / faster * (new - x), new, faster
    return x


@dataclass
class Plan:
    """Where the pieces of each length go: the piece of rank r among those of a
    length lies in the row with the greatest ``key`` up to ``length << 40 | r``."""

    key: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray
    sequences: int

    def place(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        wanted = (length << 40) | rank
        row = np.searchsorted(self.key, wanted, "right") - 1
        return self.sequence[row] + wanted - self.key[row], self.offset[row]


def plan(histogram: np.ndarray) -> Plan:
    """``histogram[l]`` pieces have length l, shorter than the window, which is its size."""
    window = len(histogram)
    left = histogram.astype(np.int64).copy()
    taken = np.zeros(window, np.int64)
    rows: list[tuple[int, int, int]] = []
    sequences = 0

    def use(parts: list[int], times: int) -> None:
        nonlocal sequences
        offset = 0
        for length in parts:
            rows.append(((length << 40) | int(taken[length]), sequences, offset))
            taken[length] += times
            left[length] -= times
            offset += length
        sequences += times

    parts = combinations(window)
    counts = repeat_counts(histogram, parts)
    for k in np.argsort(-counts, kind="stable")[:int((counts > 1e-3).sum())]:
        mine = [int(p) for p in parts[k] if p]
        times = min(int(np.ceil(counts[k] - 0.05)), *(int(left[p]) // mine.count(p) for p in mine))
        if times > 0:
            use(mine, times)
    for longest in range(window - 1, 0, -1):  # the residue: fill up with the longest that fits
        while left[longest]:
            mine, room = [longest], window - longest
            while room:
                fits = np.flatnonzero(left[1:room + 1] > np.bincount(mine, minlength=window)[1:room + 1])
                if not len(fits):
                    break
                mine.append(int(fits[-1]) + 1)
                room -= mine[-1]
            use(mine, min(int(left[p]) // mine.count(p) for p in mine))
    rows.sort()
    key, sequence, offset = np.array(rows or [(0, 0, 0)], np.int64).T
    return Plan(key, sequence, offset, sequences)


def token_pieces(docs: DataFrame, tokenizer: str, window: int, end: int) -> DataFrame:
    """Each document's ids with ``end`` after them, cut into windows and a rest.

    ``ids`` holds them as little-endian unsigned 32-bit numbers.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        for batch in batches:
            names = batch.column(0)
            for first, _, data, bounds in text_blocks(batch, "text"):
                ids, at = encode(data, bounds)
                ids = np.insert(ids.astype("<u4"), at[1:], end)
                at = at + np.arange(len(at))
                totals = np.diff(at)
                n = -(-totals // window)
                row = np.repeat(np.arange(len(n)), n)
                start = (np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)) * window
                length = np.minimum(totals[row] - start, window)
                raw, begin = memoryview(ids).cast("B"), (at[row] + start) * 4
                found = [bytes(raw[a:b]) for a, b in zip(begin.tolist(), (begin + length * 4).tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [names.take(pa.array(first + row)), pa.array(start), pa.array(length),
                     pa.array([zlib.crc32(x) for x in found], pa.int64()), pa.array(totals[row]), pa.array(found, pa.binary())],
                    ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


def pack(spark: SparkSession, docs: DataFrame, tokenizer: str, window: int = 1024, end: int = 0) -> DataFrame:
    """One row per piece of a document, with its ids and its place.

    Every id lies in exactly one piece, and a sequence's pieces follow each
    other from offset 0.  Null and empty texts consist of the end id.  Repeated
    rows are packed each on their own.  Sequence numbers are unique, with gaps.
    """
    pieces = written(spark, token_pieces(docs, tokenizer, window, end), "pieces")
    rests = pieces.where(F.col("length") < window)
    histogram = np.zeros(window, np.int64)
    for length, n in rests.groupBy("length").count().collect():  # at most one row per length
        histogram[length] = n
    layout = spark.sparkContext.broadcast(plan(histogram))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        sequence, offset = layout.value.place(length.to_numpy(), rank.to_numpy())
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    ranked = total_before(rests.withColumns({"_draw": F.xxhash64("doc_id", "start", "ids_crc32"), "_one": F.lit(1).cast("long")}),
                          ["length"], hash_range("_draw"), ["_draw", "doc_id", "start"], "_one", "rank")
    columns = pieces.columns
    placed = ranked.withColumn("_at", place("length", "rank")).select(*columns, "_at.*")
    whole = pieces.where(F.col("length") == window).select(
        *columns, (F.monotonically_increasing_id() + layout.value.sequences).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return placed.unionByName(whole)
