"""Approximate statistics: bounded-error sketches instead of exact buffers.

``percentile_approx`` keeps a fixed-size quantile summary per group (rank
error 1/accuracy) and merges partial summaries before the shuffle;
``approx_count_distinct`` is a HyperLogLog++ sketch.  Both stay small however
hot a stay or an hour is.
"""

from __future__ import annotations

import sys

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..catalogue import Catalogue
from ..functions.timefns import epoch_micros, minutes, within
from ..operators.vitals import accepted_readings, harmonised_readings, known_stays_only, pivot_vitals
from ..schemas import VITAL_COLUMNS

QUANTILE_ACCURACY = 10_000  # rank error 1e-4
QUANTILES = [0.05, 0.25, 0.5, 0.75, 0.95]


def sketched_median(column: str, accuracy: int = QUANTILE_ACCURACY) -> Column:
    """The approximate median, with NaN above every number.

    The sketch can't order NaN, so the largest double stands for it.
    """
    most = F.lit(sys.float_info.max)
    middle = F.percentile_approx(F.when(F.isnan(column), most).otherwise(F.col(column)), 0.5, accuracy)
    return F.when(middle == most, F.lit(float("nan"))).otherwise(middle)


def approx_window_medians(readings, encounters, catalogue: Catalogue, as_of, window_minutes: int = 5,
                          accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per known stay, approximate window medians (a value of the data within
    rank error 1/accuracy of the middle)."""
    end = epoch_micros(as_of)
    r = within(accepted_readings(readings, catalogue), end - minutes(window_minutes), end)
    piv = pivot_vitals(r, catalogue, ["encounter_id", "ts"])
    med = piv.groupBy("encounter_id").agg(
        F.min("ts").alias("minimumtime"),
        *[sketched_median(c, accuracy).alias(c) for c in VITAL_COLUMNS])
    med = known_stays_only(med, encounters)
    return med.select(F.col("encounter_id").alias("patient"), "minimumtime", *VITAL_COLUMNS)


def metric_quantiles(readings, catalogue: Catalogue, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Population quantiles of each metric's real values, with exact counts."""
    h = harmonised_readings(readings, catalogue).filter(F.col("value").isNotNull() & ~F.isnan("value"))
    agg = h.groupBy("metric").agg(
        F.percentile_approx("value", QUANTILES, accuracy).alias("_values"), F.count(F.lit(1)).alias("n"))
    return agg.select("metric", F.posexplode("_values").alias("_i", "value"), "n").select(
        "metric", F.element_at(F.array(*[F.lit(q) for q in QUANTILES]), F.col("_i") + 1).alias("q"), "value", "n")


def approx_active_stays(readings, encounters, rsd: float = 0.005) -> DataFrame:
    """Distinct stays and patients charting per UTC hour (HyperLogLog++)."""
    r = readings.select("encounter_id", F.date_trunc("hour", F.col("ts")).alias("hour"))
    stays = r.groupBy("hour").agg(F.approx_count_distinct("encounter_id", rsd).alias("stays"))
    stay_hours = r.distinct()
    known = stay_hours.join(encounters.filter(F.col("record_no").isNotNull()), "encounter_id")
    patients = known.groupBy("hour").agg(F.approx_count_distinct("record_no", rsd).alias("patients"))
    return stays.join(patients, "hour", "left").select(
        "hour", "stays", F.coalesce("patients", F.lit(0)).cast("bigint").alias("patients"))


def approx_top_labels(readings, min_share: float = 0.01) -> DataFrame:
    """Labels holding at least ``min_share`` of all readings, with their counts.

    Per-label counts are combined map-side, so the shuffle carries one row per
    label and task; the total is one scalar.
    """
    counts = readings.groupBy("label").agg(F.count(F.lit(1)).alias("count"))
    total = readings.agg(F.count(F.lit(1)).alias("n")).first().n
    return counts.filter(F.col("count") >= F.lit(min_share * total))
