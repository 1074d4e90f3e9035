"""Research data sets: readings under a study's pseudonym, responses to ventilator settings, control groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..catalogue import Catalogue
from ..functions.timefns import WINDOW_MINUTES, minutes, shift
from ..operators.enrolments import enrolled_stays, roster_load
from ..operators.nearest import nearest_profiles
from ..operators.sequences import DAY_US, rows_from_to
from ..operators.timejoins import rows_up_to
from ..operators.vitals import accepted_readings, harmonised_readings, known_stays_only, medians_of_few, pivot_vitals
from ..schemas import VITAL_COLUMNS

READINGS_PER_TASK = 1 << 20  # of a study's readings that one task groups
RESPONSE_VITALS = ["spo2", "resp_rate", "hr", "vt", "etco2"]


def study_readings(readings: DataFrame, encounters: DataFrame, roster_text: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Every reading of a study's patients while they were enrolled, without identifiers.

    One row per study, stay, instant and metric: the largest value.  Stays are numbered
    within each study from 1, in the order of their encounter numbers, counting only
    those with rows.
    """
    stays = enrolled_stays(roster_load(roster_text), encounters).select("encounter_id", "study_id", "start_ts", "end_ts").distinct()
    enrolled = (harmonised_readings(readings, catalogue).select("encounter_id", "ts", "metric", "value").join(stays, "encounter_id")
                .filter(F.col("ts").between(F.col("start_ts"), F.col("end_ts"))))
    # More readings make more tasks, not larger ones.
    dealt = enrolled.repartition(readings.count() // READINGS_PER_TASK + 1, "study_id", "encounter_id", "ts")
    rows = dealt.groupBy("study_id", "encounter_id", "ts", "metric").agg(F.max("value").alias("value"))
    # One row per study and stay is all that the numbering sorts.
    numbers = enrolled.select("study_id", "encounter_id").distinct().withColumn(
        "stay_no", F.row_number().over(Window.partitionBy("study_id").orderBy("encounter_id")).cast("bigint"))
    return rows.join(numbers, ["study_id", "encounter_id"]).select("study_id", "stay_no", "ts", "metric", "value")


def write_study_readings(rows: DataFrame, path: str) -> None:
    """Write one folder per study to a new place, in several files where a study has many rows."""
    rows.hint("rebalance", "study_id").write.partitionBy("study_id").parquet(path)


def setting_response(changes: DataFrame, readings: DataFrame, encounters: DataFrame, catalogue: Catalogue, delay_minutes: int = 15) -> DataFrame:
    """Each change of a ventilator setting with the stay's vitals before it and some time after.

    ``changes`` are rows of ``setting_changes``.  Vitals are medians of the five minutes up
    to the change, and up to ``delay_minutes`` later.  ``n_other`` counts the stay's other
    changes in between.
    """
    delay = minutes(delay_minutes)
    changes = known_stays_only(changes, encounters)
    later = shift(F.col("ts"), delay)
    points = changes.select("encounter_id", F.explode(F.array("ts", later)).alias("at")).distinct()
    labels = sorted(lab for v in RESPONSE_VITALS for lab in catalogue.labels_for(v))
    # Readings become one row per instant first, as a busy stay has many of both readings and changes.
    instants = pivot_vitals(readings.filter(F.col("label").isin(labels)), catalogue, ["encounter_id", "ts"]).select("encounter_id", "ts", *RESPONSE_VITALS)
    near = rows_up_to(points, instants, "encounter_id", "at", "ts", minutes(WINDOW_MINUTES))
    medians = medians_of_few(near, ["encounter_id", "at"], RESPONSE_VITALS)

    def at(moment: str) -> DataFrame:
        return medians.select("encounter_id", F.col("at").alias(f"_{moment}"), *[F.col(v).alias(f"{v}_{moment}") for v in RESPONSE_VITALS])

    others = rows_from_to(changes, "encounter_id", "ts", delay).withColumn("n_other", F.col("n") - 1).drop("n")
    both = [F.col(f"{v}_{moment}") for v in RESPONSE_VITALS for moment in ("before", "after")]
    return (changes.withColumns({"_before": F.col("ts"), "_after": later})
            .join(others, ["encounter_id", "ts"])
            .join(at("before"), ["encounter_id", "_before"], "left").join(at("after"), ["encounter_id", "_after"], "left")
            .select("encounter_id", "setting", "ts", "prev_value", "new_value", "n_other", *both))


def stay_profiles(readings: DataFrame, encounters: DataFrame, roster_text: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Per stay of a known patient, the median vitals of its first 24 hours and whether the patient is in a study.

    NaN and infinite values are left out; a vital without others is null.
    """
    accepted = accepted_readings(readings, catalogue).select("encounter_id", "ts", "label", "value")
    first_day_end = accepted.groupBy("encounter_id").agg(shift(F.min("ts"), DAY_US).alias("_until"))
    first_day = pivot_vitals(rows_up_to(first_day_end, accepted, "encounter_id", "_until", "ts", DAY_US), catalogue, ["encounter_id", "ts"])
    finite = [F.median(F.when(F.abs(v) < float("inf"), F.col(v))).alias(v) for v in VITAL_COLUMNS]
    enrolled = roster_load(roster_text).select("record_no").distinct().withColumn("_enrolled", F.lit(True))
    stays = encounters.filter(F.col("record_no").isNotNull()).join(enrolled, "record_no", "left")
    return (first_day.groupBy("encounter_id").agg(*finite).join(stays, "encounter_id")
            .select("encounter_id", F.coalesce("_enrolled", F.lit(False)).alias("enrolled"), *VITAL_COLUMNS))


def matched_controls(profiles: DataFrame, k: int = 3) -> DataFrame:
    """For each stay of an enrolled patient, the ``k`` most similar stays of patients in no study.

    ``profiles`` are written rows of :func:`stay_profiles`.  Each vital is divided by its
    standard deviation over all stays, so that they weigh alike; a vital that never
    differs counts for nothing where both stays have it.  A control can serve several stays.
    """
    deviations = profiles.agg(*[F.stddev_pop(v).alias(v) for v in VITAL_COLUMNS]).first()
    scaled = profiles.select("encounter_id", "enrolled", *[(F.col(v) * 0 if not deviations[v] else F.col(v) / deviations[v]).alias(v) for v in VITAL_COLUMNS])
    found = nearest_profiles(scaled.filter("enrolled"), scaled.filter("not enrolled"), "encounter_id", VITAL_COLUMNS, k)
    return found.select("encounter_id", "match_no", F.col("other").alias("control_id"), "distance")
