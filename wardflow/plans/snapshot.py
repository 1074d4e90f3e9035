"""Point-in-time plans: the snapshot, one patient's records and the study feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..catalogue import Catalogue
from ..functions.timefns import LOOKBACK_MINUTES, WINDOW_MINUTES
from ..operators.enrolments import active_enrolments, enrolled_stays, of_stays, roster_load
from ..operators.feed import to_feed
from ..operators.labs import lab_pivot, labs_in_lookback
from ..operators.ranking import latest_per_key
from ..operators.vitals import window_medians
from ..schemas import LAB_COLUMN_NAMES, SNAPSHOT_COLUMNS


def feed_order() -> list:
    """Which stay and gas time an enrolment keeps: latest gas time (nulls
    last), then the higher stay number."""
    return [F.col("bloodgastime").desc_nulls_last(), F.col("patient").desc()]


def encounter_snapshot(readings: DataFrame, labs: DataFrame, encounters: DataFrame, catalogue: Catalogue,
                       as_of, window_minutes: int = WINDOW_MINUTES,
                       lookback_minutes: int = LOOKBACK_MINUTES) -> DataFrame:
    """Per stay, the window medians with each blood-gas time of the lookback.

    Readings are reduced to one row per stay before meeting the labs: the lab
    join does not depend on the reading's instant, so every gas time pairs
    with the same medians.  Stays without a sample keep one row with null gas
    columns.  Respiratory orders only multiply rows that a maximum then
    collapses, so they are not joined.
    """
    med = window_medians(readings, encounters, catalogue, as_of, window_minutes)
    gases = lab_pivot(labs_in_lookback(labs, as_of, lookback_minutes)).select(
        F.col("encounter_id").alias("patient"), F.col("ts").alias("bloodgastime"), *LAB_COLUMN_NAMES
    )
    return med.join(gases, "patient", "left").select(*SNAPSHOT_COLUMNS)


def study_feed(readings: DataFrame, labs: DataFrame, encounters: DataFrame, roster_text: DataFrame,
               catalogue: Catalogue, as_of, window_minutes: int = WINDOW_MINUTES,
               lookback_minutes: int = LOOKBACK_MINUTES) -> DataFrame:
    """One pseudonymised record per active enrolment with data.

    The roster loop becomes a join of active enrolments to every stay of the
    patient; the stay and gas time kept per enrolment are the latest gas time
    (nulls last), then the higher stay number.  Two patients sharing a study
    id each give a row; repeated enrolments collapse.
    """
    enrol = active_enrolments(roster_load(roster_text), as_of).select("record_no", "study_id").distinct()
    stays = enrolled_stays(enrol, encounters)
    snap = encounter_snapshot(of_stays(readings, stays), of_stays(labs, stays), encounters, catalogue, as_of, window_minutes, lookback_minutes)
    named = stays.select(F.col("encounter_id").alias("patient"), "record_no", "study_id")
    top = latest_per_key(snap.join(named, "patient"), ["record_no", "study_id"], feed_order())
    return to_feed(top, F.col("study_id"), leading=[F.col("record_no")])


def skipped_enrolments(readings: DataFrame, labs: DataFrame, encounters: DataFrame, roster_text: DataFrame,
                       catalogue: Catalogue, as_of, window_minutes: int = WINDOW_MINUTES) -> DataFrame:
    """Active enrolments that get no record, with ``no_stay`` or ``no_readings``."""
    enrol = active_enrolments(roster_load(roster_text), as_of).select("record_no", "study_id").distinct()
    stays = enrolled_stays(enrol, encounters)
    med = window_medians(of_stays(readings, stays), encounters, catalogue, as_of, window_minutes)
    with_data = stays.join(med.select(F.col("patient").alias("encounter_id")), "encounter_id", "left_semi").select("record_no", "study_id")
    return without_record(enrol, with_data, encounters)


def without_record(enrolments: DataFrame, served: DataFrame, encounters: DataFrame) -> DataFrame:
    """Enrolments that aren't among those served, with the reason: ``no_stay`` or ``no_readings``."""
    known = encounters.filter(F.col("record_no").isNotNull()).select("record_no").distinct().withColumn("_known", F.lit(True))
    return (
        enrolments.join(served, ["record_no", "study_id"], "left_anti").join(known, "record_no", "left")
        .select("record_no", "study_id",
                F.when(F.col("_known"), F.lit("no_readings")).otherwise(F.lit("no_stay")).alias("reason"))
    )


def patient_stays(encounters: DataFrame, record_no: str) -> DataFrame:
    """The stays of one patient."""
    return encounters.filter(F.col("record_no") == F.lit(record_no))


def patient_records(readings: DataFrame, labs: DataFrame, encounters: DataFrame, catalogue: Catalogue,
                    record_no: str, as_of, study_id: str | None = None,
                    window_minutes: int = WINDOW_MINUTES, lookback_minutes: int = LOOKBACK_MINUTES) -> DataFrame:
    """Every feed record of one patient's stays, one per stay and gas time.

    Readings and samples of other stays are left out first.  Without a study id the stay number goes out as ``studyID``.
    """
    stays = patient_stays(encounters, record_no)
    snap = encounter_snapshot(of_stays(readings, stays), of_stays(labs, stays), stays, catalogue,
                              as_of, window_minutes, lookback_minutes)
    study = F.lit(study_id) if study_id is not None else F.col("patient").cast("string")
    return to_feed(snap, study, leading=[F.lit(record_no).alias("record_no")],
                   trailing=[F.col("patient").alias("encounter_id")])
