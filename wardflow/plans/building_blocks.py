"""The feed's building blocks exposed as queries of their own: filtered,
windowed, harmonised and joined readings, the two pivots, active enrolments
and the windowed reading-to-gas pairing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..catalogue import Catalogue
from ..functions.timefns import LOOKBACK_MINUTES, WINDOW_MINUTES, epoch_micros, minutes, within
from ..operators.enrolments import active_enrolments as _active, roster_load
from ..operators.labs import lab_pivot as _lab_pivot
from ..operators.labs import labs_in_lookback
from ..operators.vitals import accepted_readings as _accepted
from ..operators.vitals import harmonised_readings as _harmonised
from ..operators.vitals import known_stays_only, pivot_vitals

READING_COLUMNS = ["encounter_id", "ts", "label", "value"]


def accepted_readings(readings: DataFrame, catalogue: Catalogue) -> DataFrame:
    return _accepted(readings, catalogue).select(*READING_COLUMNS)


def window_readings(readings: DataFrame, as_of, length_minutes: int = WINDOW_MINUTES) -> DataFrame:
    end = epoch_micros(as_of)
    return within(readings, end - minutes(length_minutes), end).select(*READING_COLUMNS)


def harmonised_readings(readings: DataFrame, catalogue: Catalogue) -> DataFrame:
    return _harmonised(readings, catalogue).select("encounter_id", "ts", "metric", "value")


def known_stay_readings(readings: DataFrame, encounters: DataFrame) -> DataFrame:
    """Readings of known stays with the patient's record number (inner join).

    Adaptive execution broadcasts a small encounter table and otherwise splits
    a skewed stay across tasks."""
    return readings.select(*READING_COLUMNS).join(encounters, "encounter_id")


def vitals_pivot(readings: DataFrame, catalogue: Catalogue) -> DataFrame:
    return pivot_vitals(_accepted(readings, catalogue), catalogue, ["encounter_id", "ts"])


def lab_pivot(labs: DataFrame) -> DataFrame:
    return _lab_pivot(labs)


def active_enrolments(roster_text: DataFrame, as_of) -> DataFrame:
    return _active(roster_load(roster_text), as_of)


def readings_with_recent_labs(readings: DataFrame, labs: DataFrame, encounters: DataFrame, catalogue: Catalogue,
                              as_of, window_minutes: int = WINDOW_MINUTES,
                              lookback_minutes: int = LOOKBACK_MINUTES) -> DataFrame:
    """Each accepted windowed reading of a known stay with every sample of its
    stay from the lookback (left join; repeats multiply)."""
    end = epoch_micros(as_of)
    r = within(_accepted(readings, catalogue), end - minutes(window_minutes), end).select(*READING_COLUMNS)
    r = known_stays_only(r, encounters)
    b = labs_in_lookback(labs, as_of, lookback_minutes).select(
        "encounter_id", F.col("ts").alias("lab_ts"), "site", "ph", "pco2", "hco3", "po2")
    return r.join(b, "encounter_id", "left")
