"""Clinical reports: competing stays, gas staleness, vitals trends, setting
changes, charting periods, stay and enrolment facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..catalogue import METRIC_COLUMN, VENTILATOR_METRICS, Catalogue
from ..functions.timefns import LOOKBACK_MINUTES, instant, local_date, minutes, whole_minutes_between
from ..operators.enrolments import active_enrolments, roster_load
from ..operators.sequences import HOUR_US, bucket_extents, merged_periods, periods_from_extents, previous_in_sequence, runs_where
from ..operators.vitals import accepted_readings, harmonised_readings, known_stays_only, pivot_vitals
from ..schemas import VITAL_COLUMNS
from .snapshot import encounter_snapshot, feed_order

SETTINGS = ["peep", "fio2", "setvte", "inspiratory_time", "vent_rate"]


def competing_stays(readings, labs, encounters, catalogue: Catalogue, as_of) -> DataFrame:
    """Patients with several stays that have data at ``as_of``, the stay the
    feed keeps and whether the top two tie on gas time."""
    snap = encounter_snapshot(readings, labs, encounters, catalogue, as_of)
    per_stay = snap.groupBy("patient").agg(F.max("bloodgastime").alias("bloodgastime"))
    stays = per_stay.join(encounters.filter(F.col("record_no").isNotNull())
                          .select(F.col("encounter_id").alias("patient"), "record_no"), "patient")
    w = Window.partitionBy("record_no").orderBy(*feed_order())
    ranked = (stays.withColumn("_rank", F.row_number().over(w))
              .withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("record_no")))
              .withColumn("_second", F.lead("bloodgastime").over(w)))
    return (ranked.filter((F.col("_rank") == 1) & (F.col("_n") >= 2))
            .select("record_no", F.col("_n").cast("bigint").alias("n_stays"),
                    F.col("patient").alias("chosen_encounter"),
                    F.col("bloodgastime").eqNullSafe(F.col("_second")).alias("tied")))


def gas_staleness(roster_text, encounters, labs, as_of, lookback_minutes: int = LOOKBACK_MINUTES) -> DataFrame:
    """Age of each active enrolment's latest blood gas at ``as_of``."""
    enrol = active_enrolments(roster_load(roster_text), as_of).select("record_no", "study_id").distinct()
    last_per_stay = (labs.filter(F.col("ts") <= instant(as_of)).groupBy("encounter_id")
                     .agg(F.max("ts").alias("last_gas")))
    per_patient = (encounters.filter(F.col("record_no").isNotNull()).join(last_per_stay, "encounter_id")
                   .groupBy("record_no").agg(F.max("last_gas").alias("last_gas")))
    j = enrol.join(per_patient, "record_no", "left")
    age = whole_minutes_between(instant(as_of), F.col("last_gas"))
    return j.select("record_no", "study_id", "last_gas", age.alias("age_min"),
                    (age <= F.lit(lookback_minutes)).alias("in_lookback"))


def hourly_vitals(readings, encounters, catalogue: Catalogue) -> DataFrame:
    """Per known stay and UTC hour, median vitals over the hour's instants."""
    r = accepted_readings(readings, catalogue).withColumn("hour", F.date_trunc("hour", F.col("ts")))
    piv = pivot_vitals(r, catalogue, ["encounter_id", "hour", "ts"])
    med = piv.groupBy("encounter_id", "hour").agg(
        F.count(F.lit(1)).alias("n_instants"), *[F.median(c).alias(c) for c in VITAL_COLUMNS])
    med = known_stays_only(med, encounters)
    return med.select(F.col("encounter_id").alias("patient"), "hour", "n_instants", *VITAL_COLUMNS)


def daily_vitals(readings, encounters, catalogue: Catalogue) -> DataFrame:
    """Per patient, Montreal day and metric: median, minimum, maximum, instants.

    All metrics are reduced together, one row per patient and day, and listed apart after that.
    """
    piv = pivot_vitals(accepted_readings(readings, catalogue), catalogue, ["encounter_id", "ts"])
    piv = piv.join(encounters.filter(F.col("record_no").isNotNull()), "encounter_id")
    summaries = [F.struct(F.lit(v).alias("metric"), F.median(v).alias("median"), F.min(v).alias("min"), F.max(v).alias("max"),
                          F.count(v).alias("n")).alias(v) for v in VITAL_COLUMNS]
    days = piv.groupBy("record_no", local_date(F.col("ts")).alias("day")).agg(*summaries)
    return days.select("record_no", "day", F.inline(F.array(*VITAL_COLUMNS))).filter(F.col("n") > 0)


def setting_changes(readings, catalogue: Catalogue) -> DataFrame:
    """Each change of a ventilator setting per stay (NaN equals NaN)."""
    metrics = [m for m, column in METRIC_COLUMN.items() if column in SETTINGS]
    labels = sorted(lab for m in metrics for lab in catalogue.labels_for(m))
    charted = harmonised_readings(readings.filter(F.col("label").isin(labels)), catalogue, accepted_only=True)
    setting = F.create_map(*[F.lit(x) for m in metrics for x in (m, METRIC_COLUMN[m])])[F.col("metric")]
    values = (charted.groupBy("encounter_id", setting.alias("setting"), "ts").agg(F.max("value").alias("value"))
              .filter(F.col("value").isNotNull()))
    seq = previous_in_sequence(values, ["encounter_id", "setting"], "ts", "value", bucket_us=HOUR_US)
    return (seq.filter(F.col("prev_value").isNotNull() & ~F.col("prev_value").eqNullSafe(F.col("value")))
            .select("encounter_id", "setting", "ts", "prev_value", F.col("value").alias("new_value")))


def patient_timeline(readings, encounters, gap_minutes: int = 30) -> DataFrame:
    """Per patient, the periods with charted data across stays, merged when the
    gap between consecutive instants is at most ``gap_minutes``.

    Readings are reduced per stay and gap-sized bucket before meeting the
    encounter table, then merged into periods per patient.
    """
    gap = minutes(gap_minutes)
    per_stay = bucket_extents(readings, ["encounter_id"], "ts", gap).join(
        encounters.filter(F.col("record_no").isNotNull()), "encounter_id")
    periods = periods_from_extents(per_stay, ["record_no"], gap, distinct_of="encounter_id")
    return periods.select("record_no", "period_start", "period_end", "n_rows",
                          F.col("n_distinct").alias("n_stays"))


def ventilation_episodes(readings, encounters, catalogue: Catalogue, gap_minutes: int = 60) -> DataFrame:
    """Per known stay, the periods in which ventilator metrics were charted,
    merged while gaps are at most ``gap_minutes``: when and how long each
    stay was ventilated, for research extracts and order reconciliation."""
    vent_labels = sorted({lab for lab, m, _ in catalogue.entries if m in VENTILATOR_METRICS})
    vent = readings.filter(F.col("label").isin(vent_labels))
    periods = merged_periods(vent, ["encounter_id"], "ts", minutes(gap_minutes))
    periods = known_stays_only(periods, encounters)
    return periods.select("encounter_id", F.col("period_start").alias("episode_start"),
                          F.col("period_end").alias("episode_end"), "n_rows",
                          whole_minutes_between(F.col("period_end"), F.col("period_start")).alias("duration_min"))


def stay_summary(readings, labs, encounters, resp_orders, catalogue: Catalogue) -> DataFrame:
    """One descriptive row per stay; each source is reduced per stay first."""
    vent_labels = sorted({lab for lab, m, _ in catalogue.entries if m in VENTILATOR_METRICS})
    r = readings.groupBy("encounter_id").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count(F.lit(1)).alias("n_readings"),
        F.max(F.col("label").isin(vent_labels)).alias("_vent_reading"))
    g = labs.groupBy("encounter_id").agg(F.count_distinct("ts").alias("n_gases"))
    o = resp_orders.select("encounter_id").distinct().withColumn("_order", F.lit(True))
    j = encounters.join(r, "encounter_id", "left").join(g, "encounter_id", "left").join(o, "encounter_id", "left")
    return j.select("encounter_id", "record_no", "first_ts", "last_ts",
                    F.coalesce("n_readings", F.lit(0)).cast("bigint").alias("n_readings"),
                    (F.coalesce("_vent_reading", F.lit(False)) | F.coalesce("_order", F.lit(False)))
                    .alias("ventilated"),
                    F.coalesce("n_gases", F.lit(0)).cast("bigint").alias("n_gases"))


def enrolment_overlaps(roster_text) -> DataFrame:
    """Pairs of a patient's enrolments whose closed intervals overlap.

    The join is on the patient, so only one patient's few enrolments meet;
    the overlap test keeps the pairs that matter.
    """
    e = roster_load(roster_text)
    a = e.select("record_no", *[F.col(c).alias(f"a_{c}") for c in ["study_id", "start_ts", "end_ts"]])
    b = e.select("record_no", *[F.col(c).alias(f"b_{c}") for c in ["study_id", "start_ts", "end_ts"]])
    first = F.struct("a_study_id", "a_start_ts", "a_end_ts") < F.struct("b_study_id", "b_start_ts", "b_end_ts")
    lo = F.greatest("a_start_ts", "b_start_ts")
    hi = F.least("a_end_ts", "b_end_ts")
    return (a.join(b, "record_no").filter(first & (lo <= hi))
            .select("record_no", F.col("a_study_id").alias("study_a"), F.col("b_study_id").alias("study_b"),
                    lo.alias("overlap_start"), hi.alias("overlap_end")))



def desaturation_episodes(readings, catalogue: Catalogue, limit: float = 90.0, gap_minutes: int = 10) -> DataFrame:
    """Per stay, the periods in which every oxygen saturation was below ``limit``.

    Saturations of 0 and below, above 100, NaN and null count as not charted.  A value
    at the limit ends an episode, and so do more than ``gap_minutes`` without one.
    """
    labels = catalogue.labels_for("spo2", accepted_only=True)
    spo2 = (readings.filter(F.col("label").isin(labels)).groupBy("encounter_id", "ts").agg(F.max("value").alias("spo2"))
            .filter((F.col("spo2") > 0) & (F.col("spo2") <= 100)))
    runs = runs_where(spo2, "encounter_id", "ts", F.col("spo2") < F.lit(limit), minutes(gap_minutes), {"lowest_spo2": ("min", "spo2")})
    return runs.select("encounter_id", F.col("run_start").alias("started"), F.col("run_end").alias("ended"), "n_instants", "lowest_spo2")
