"""Upkeep of the hourly vitals table as readings arrive, late ones included."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..catalogue import Catalogue
from ..functions.timefns import instant, utc_date
from ..operators.vitals import accepted_readings
from ..sources.loaders import merge_by_day, staged
from .clinical import hourly_vitals


def refreshed_hours(landed: DataFrame, encounters: DataFrame, catalogue: Catalogue, since, until) -> DataFrame:
    """The hourly vitals of every stay and hour with a reading stored after ``since`` and by ``until``.

    ``landed`` is the day-partitioned readings table, where a re-sent copy keeps the
    time it was first stored.  Only the changed hours are computed, from all their
    readings stored by ``until``; days without a change aren't read for it.
    """
    known = accepted_readings(landed, catalogue).filter(F.col("stored_at") <= instant(until)).withColumn("hour", F.date_trunc("hour", "ts"))
    changed = known.filter(F.col("stored_at") > instant(since)).select("day", "encounter_id", "hour").distinct()
    return hourly_vitals(known.join(changed, ["day", "encounter_id", "hour"], "left_semi").drop("hour"), encounters, catalogue)


def refresh(spark: SparkSession, landed: DataFrame, encounters: DataFrame, catalogue: Catalogue, since, until, table: str) -> DataFrame:
    """Merge the refreshed hours into the lasting table at ``table``; returns them.

    Each row keeps ``known_until``, the time it was computed for, and is replaced only by
    a later one.  All other hours stay as they are.
    """
    rows = refreshed_hours(landed, encounters, catalogue, since, until).withColumns({"known_until": instant(until), "day": utc_date(F.col("hour"))})
    rows = staged(rows, table)  # computed once, then merged and returned
    merge_by_day(rows, table, ["patient", "hour"], "known_until")
    return rows.drop("known_until", "day")
