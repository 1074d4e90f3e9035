"""Joins on time ranges as equi-joins on time buckets.

A range condition alone would compare every pair of a key's rows.  Here both
sides carry the buckets that they touch, so only rows close in time meet, and a
hot key spreads over its buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .sequences import DAY_US


def _bucket(ts: Column, length_us: int) -> Column:
    us = F.unix_micros(ts)
    return us - F.pmod(us, F.lit(length_us))


def rows_up_to(points: DataFrame, rows: DataFrame, key: str, point_ts: str, row_ts: str, length_us: int) -> DataFrame:
    """Each point with the rows of its key from ``length_us`` before it up to it, both ends included.

    A row can serve several points.  A point meets the rows of two buckets, each as
    long as the window.
    """
    at = F.col(point_ts)
    buckets = F.array(_bucket(at, length_us), _bucket(at, length_us) - F.lit(length_us))
    return (rows.withColumn("_bucket", _bucket(F.col(row_ts), length_us))
            .join(points.withColumn("_bucket", F.explode(buckets)), [key, "_bucket"])
            .filter((F.col(row_ts) <= at) & (F.unix_micros(row_ts) >= F.unix_micros(at) - F.lit(length_us)))
            .drop("_bucket"))


def inside_periods(points: DataFrame, periods: DataFrame, key: str, ts: str, start: str, end: str,
                   bucket_us: int = DAY_US) -> DataFrame:
    """Each point with every period of its key that holds it, both ends included.

    A period is listed once for each bucket that it touches, so make buckets about as
    long as usual periods.
    """
    touched = F.sequence(_bucket(F.col(start), bucket_us), _bucket(F.col(end), bucket_us), F.lit(bucket_us).cast("bigint"))
    return (points.withColumn("_bucket", _bucket(F.col(ts), bucket_us))
            .join(periods.filter(F.col(start) <= F.col(end)).withColumn("_bucket", F.explode(touched)), [key, "_bucket"])
            .filter(F.col(ts).between(F.col(start), F.col(end))).drop("_bucket"))
