"""Nearest neighbours between two sets of profiles, exact and in blocks."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 32_768  # profiles of each side that one task compares
AT_ONCE = 1 << 21  # distances held in memory


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The distance of each row of ``a`` from each row of ``b``, rounded to 6 decimals.

    A value that only one of two rows has counts as a difference of 1, one that both
    lack (NaN) as none.
    """
    total = np.zeros((len(a), len(b)))
    for x, y in zip(a.T, b.T, strict=True):
        apart = (x[:, None] - y) ** 2
        total += np.where(np.isnan(apart), np.isnan(x)[:, None] != np.isnan(y), apart)
    return np.round(np.sqrt(total), 6)


def _nearest_in_block(near: np.ndarray, k: int) -> np.ndarray:
    """The places of the k smallest values, ties to the first."""
    if k < len(near):
        candidates = np.flatnonzero(near <= np.partition(near, k - 1)[k - 1])
        return candidates[np.argsort(near[candidates], kind="stable")[:k]]
    return np.argsort(near, kind="stable")


def nearest_profiles(cases: DataFrame, others: DataFrame, key: str, columns: list[str], k: int, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """For each case its ``k`` nearest rows of ``others``: ``key``, ``other``, ``distance``, ``match_no`` from 1.

    ``key`` is a bigint and unique on both sides.  Ties go to the lower key.  Both sides are
    dealt into blocks of about ``block_rows``; a task compares two blocks and passes on only
    the best of each case, so no pairs are shuffled.  Both sides are counted first and
    read again, so pass tables that are written.
    """
    n_cases, n_others = (max(1, -(-side.count() // block_rows)) for side in (cases, others))

    def block(n: int) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(n)).cast("int")

    def each(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    a = cases.select(key, *columns, block(n_cases).alias("_a"), each(n_others).alias("_b"))
    # Under names of its own, as both sides may stem from one table.
    b = others.select(F.col(key).alias("other"), *[F.col(c).alias(f"other_{c}") for c in columns],
                      block(n_others).alias("_b"), each(n_cases).alias("_a"))

    def compare(mine: pd.DataFrame, theirs: pd.DataFrame) -> pd.DataFrame:
        theirs = theirs.sort_values("other")
        ids, names = mine[key].to_numpy(np.int64), theirs["other"].to_numpy(np.int64)
        x, y = mine[columns].to_numpy(np.float64), theirs[[f"other_{c}" for c in columns]].to_numpy(np.float64)
        found = []
        step = max(1, AT_ONCE // max(1, len(y)))
        for first in range(0, len(x) if len(y) else 0, step):
            for case, near in zip(ids[first:first + step], distances(x[first:first + step], y), strict=True):
                best = _nearest_in_block(near, k)
                found.append(pd.DataFrame({key: case, "other": names[best], "distance": near[best]}))
        return pd.concat(found) if found else pd.DataFrame({key: [], "other": [], "distance": []})

    best = a.groupBy("_a", "_b").cogroup(b.groupBy("_a", "_b")).applyInPandas(compare, f"{key} long, other long, distance double")
    order = Window.partitionBy(key).orderBy("distance", "other")
    return best.withColumn("match_no", F.row_number().over(order).cast("bigint")).filter(F.col("match_no") <= k)
