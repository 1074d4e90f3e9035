"""The partner's record: unit conversion, ventilation, renaming and conformance."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schemas import FEED_FIELDS

ML_PER_L = 1000.0


def feed_values(get: Callable[[str], Column] = F.col) -> dict[str, Column]:
    """The measurements of a feed record from those of the snapshot, which ``get`` looks up.

    ``vt`` leaves in litres; ``mve`` is the product of the median rate and the
    median volume (a product of medians, not a median of products).
    """
    vt_l = get("vt") / F.lit(ML_PER_L)
    same = ("etco2", "fio2", "hr", "map_value", "peep", "pip", "spo2", "vbg_pco2", "vbg_ph")
    return {c: get(c) for c in same} | {"mve": get("resp_rate") * vt_l, "rr": get("resp_rate"), "vt": vt_l}


def feed_columns(study: Column) -> list[Column]:
    """The 18 feed fields, in contract order, from snapshot columns.

    The three venous fields the snapshot never computes are typed nulls.
    """
    exprs = feed_values() | {"studyID": study, "minimumTime": F.col("minimumtime"), "BloodGasTime": F.col("bloodgastime")}
    return [
        (exprs[name] if name in exprs else F.lit(None)).cast(dtype).alias(name)
        for name, dtype in FEED_FIELDS
    ]


def to_feed(snapshot: DataFrame, study: Column, leading: list[Column] = (), trailing: list[Column] = ()) -> DataFrame:
    return snapshot.select(*leading, *feed_columns(study), *trailing)


def sort_records(df: DataFrame) -> DataFrame:
    """Study ascending, gas time descending with nulls last: the order in which
    records are reviewed (only for presentation; top-1 uses a window)."""
    return df.orderBy(F.col("studyID").asc_nulls_last(), F.col("BloodGasTime").desc_nulls_last())


def union_batches(*dfs: DataFrame) -> DataFrame:
    """Union by column name; a column missing from one side becomes null."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d, allowMissingColumns=True)
    return out
