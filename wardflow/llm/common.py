"""Helpers that several corpus operators share."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardflow.session import work_dir

#: White space that separates words, as a character class of a regular expression.
WORD_GAP = r"[\x20\x09-\x0D]"
#: A key's rows are spread over this many ranges of their order before they are summed up.
RANGES = 4096
#: Small rows that one task sorts in memory.
SORTED_AT_ONCE = 1 << 20


def written(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    Lost executors then cost a re-read, not a recomputation, and values that
    depend on the order of rows are fixed.
    """
    path = f"{work_dir(spark, f'llm-{name}')}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def bucket_count(df: DataFrame, rows: Column) -> int:
    """Into how many buckets to deal rows by hash, so that each fits one task however many there are.

    ``rows`` is how many of them a row of ``df`` stands for.
    """
    return max(1, -(-int(df.agg(F.sum(rows)).first()[0] or 0) // SORTED_AT_ONCE))


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def words(text: str | Column) -> Column:
    """The words of a text; none for null."""
    parts = F.split(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")), WORD_GAP + "+")
    return F.filter(parts, lambda w: w != "")


def settled(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The same rows, with ``columns`` computed before any later filter.

    A filter on an array expression would otherwise be moved below it and
    evaluate its parts anew for every element.
    """
    rest = [c for c in df.columns if c not in columns]
    return df.select(*(F.col(f"`{c}`") for c in rest), F.inline(F.array(F.struct(*columns))))


def hash_range(column: str) -> Column:
    """The range, of ``RANGES`` equal ones, in which a signed 64-bit hash lies."""
    return F.shiftright(F.col(column), 52) + RANGES // 2


def total_before(df: DataFrame, keys: Sequence[str], spread: Column, order: Sequence[str], value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the key's earlier rows in ``order``.

    ``spread`` numbers ranges of the order, ascending.  Each range is summed up
    on its own and then moved by the total of the ranges before it, so that a
    key with most of the rows isn't one task's work.
    """
    ranged = df.withColumn("_range", spread)
    totals = ranged.groupBy(*keys, "_range").agg(F.sum(value).alias("_total"))
    before = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(*(F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)), F.col("_range").alias("_at"),
                           F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_start"))
    # Otherwise the join would adopt these rows' partitioning, by key alone.
    starts = starts.repartition(*(f"_k{i}" for i in range(len(keys))), "_at")
    same = F.col("_range") == F.col("_at")
    for i, k in enumerate(keys):
        same &= F.col(k).eqNullSafe(F.col(f"_k{i}"))
    within = Window.partitionBy(*keys, "_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (ranged.join(starts, same)
            .withColumn(name, F.col("_start") + F.coalesce(F.sum(value).over(within), F.lit(0)))
            .drop("_range", "_at", "_start", *(f"_k{i}" for i in range(len(keys)))))


def text_blocks(batch: pa.RecordBatch, column: str, most: int = 2 << 20) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a batch's texts into blocks of about ``most`` bytes, whole rows each.

    Gives first row, last row (exclusive), the block's UTF-8 bytes and each
    row's bounds in them.  Null texts are empty.  No Python strings are made.
    """
    texts = batch.column(batch.schema.get_field_index(column)).cast(pa.large_binary()).fill_null(b"")
    n = len(texts)
    if not n:
        return
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, n + 1, texts.offset * 8)
    everything = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + most, "right")) - 1)
        yield first, last, everything[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first]
        first = last


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit numbers (an invertible finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_STEP = np.uint64(0x9E3779B97F4A7C55)  # odd, so that its powers can be divided by
_BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))
_powers: dict[str, np.ndarray] = {}


def _power(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the step and of its inverse, modulo 2**64."""
    if len(_powers.get("up", ())) < n:
        size = 1 << max(16, (n - 1).bit_length())
        inverse = np.uint64(pow(int(_STEP), -1, 1 << 64))
        for name, base in (("up", _STEP), ("down", inverse)):
            p = np.full(size, base, np.uint64)
            p[0] = 1
            _powers[name] = np.multiply.accumulate(p)
    return _powers["up"][:n], _powers["down"][:n]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes, by content alone.

    Works on running sums, so overlapping spans cost no more than others.
    """
    up, down = _power(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[:-1], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices of all spans, one after another."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(total)
