"""Plans over a period: every five-minute tick computed together in one plan.

A reading is assigned to the tick(s) whose closed window holds it (two when
it falls exactly on a tick), so one grouping by (stay, tick) replaces one run
per tick.  Gas samples reach ticks by equi-joins on (stay, time bucket): the
latest sample by day, through non-overlapping validity intervals, every sample by
buckets as long as the lookback.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..catalogue import Catalogue
from ..functions.timefns import (LOOKBACK_MINUTES, WINDOW_MINUTES, covered_ticks, local_date, minutes, shift,
                                 tick_range, window_ticks, within)
from ..operators.enrolments import enrolled_stays, of_stays, roster_load
from ..operators.feed import to_feed
from ..operators.labs import with_latest_lab, with_recent_labs
from ..operators.ranking import latest_per_key
from ..operators.vitals import accepted_readings, known_stays_only, median_vitals, pivot_vitals
from ..schemas import SNAPSHOT_COLUMNS, VITAL_COLUMNS
from .snapshot import feed_order, patient_stays


def tick_medians(readings: DataFrame, encounters: DataFrame, catalogue: Catalogue, start, end,
                 window_minutes: int = WINDOW_MINUTES, prepartition: bool = False) -> DataFrame:
    """Per known stay and tick in ``[start, end]``: window medians and ``minimumtime``.

    Both groupings share the (stay, tick) prefix; the first one is
    pre-aggregated map-side, so only one wide row per instant is shuffled
    into the median.
    """
    lo, hi = tick_range(start, end)
    lo_ts, hi_ts = instant_us(lo), instant_us(hi)
    length = minutes(window_minutes)
    r = within(accepted_readings(readings, catalogue), lo - length, hi)
    r = r.withColumn("tick", F.explode(window_ticks(F.col("ts"), length))).filter(
        F.col("tick").between(lo_ts, hi_ts))
    if prepartition:
        r = r.repartition("encounter_id", "tick")
    piv = pivot_vitals(r, catalogue, ["encounter_id", "tick", "ts"])
    med = median_vitals(piv, ["encounter_id", "tick"])
    med = known_stays_only(med, encounters)
    return med.select(F.col("encounter_id").alias("patient"), "tick", "minimumtime", *VITAL_COLUMNS)


def instant_us(us: int):
    return F.timestamp_micros(F.lit(us))


def periodic_snapshot(readings: DataFrame, labs: DataFrame, encounters: DataFrame, catalogue: Catalogue,
                      start, end, window_minutes: int = WINDOW_MINUTES,
                      lookback_minutes: int = LOOKBACK_MINUTES) -> DataFrame:
    """The 26-column snapshot at every tick of the period, plus ``tick``."""
    lo, hi = tick_range(start, end)
    med = tick_medians(readings, encounters, catalogue, start, end, window_minutes)
    return with_recent_labs(med, labs, _dt(lo), _dt(hi), lookback_minutes).select("tick", *SNAPSHOT_COLUMNS)


def _dt(us: int):
    from ..functions.timefns import as_datetime_utc

    return as_datetime_utc(us)


def periodic_feed(readings: DataFrame, labs: DataFrame, encounters: DataFrame, roster_text: DataFrame,
                  catalogue: Catalogue, start, end, window_minutes: int = WINDOW_MINUTES,
                  lookback_minutes: int = LOOKBACK_MINUTES) -> DataFrame:
    """The records a run every five minutes would send over the period."""
    stays = enrolled_stays(roster_load(roster_text), encounters)
    med = tick_medians(of_stays(readings, stays), encounters, catalogue, start, end, window_minutes)
    lo, hi = tick_range(start, end)
    return feed_from_medians(med, labs, encounters, roster_text, _dt(lo), _dt(hi), lookback_minutes)


def feed_from_medians(med: DataFrame, labs: DataFrame, encounters: DataFrame, roster_text: DataFrame,
                      first_tick, last_tick, lookback_minutes: int = LOOKBACK_MINUTES) -> DataFrame:
    """Feed records from per-(stay, tick) medians.

    Each (stay, tick) meets its latest gas sample by stay and day.  Enrolment intervals are joined on the stay and filtered on
    the tick, so each tick sees the enrolments active at it; top-1 runs per
    (enrolment, tick), which spreads a hot patient over its ticks.
    """
    stays = enrolled_stays(roster_load(roster_text), encounters)
    snap = with_latest_lab(med, of_stays(labs, stays), first_tick, last_tick, lookback_minutes)
    named = stays.select(
        F.col("encounter_id").alias("patient"), "record_no", "study_id", "start_ts", "end_ts")
    j = snap.join(named, "patient").filter(F.col("tick").between(F.col("start_ts"), F.col("end_ts")))
    top = latest_per_key(j, ["record_no", "study_id", "tick"], feed_order())
    return to_feed(top, F.col("study_id"), leading=[F.col("tick"), F.col("record_no")])


def patient_history(readings: DataFrame, labs: DataFrame, encounters: DataFrame, catalogue: Catalogue,
                    record_no: str, start, end, study_id: str | None = None,
                    window_minutes: int = WINDOW_MINUTES, lookback_minutes: int = LOOKBACK_MINUTES) -> DataFrame:
    """One patient's records at every tick of the period (all gas times)."""
    stays = patient_stays(encounters, record_no)
    snap = periodic_snapshot(of_stays(readings, stays), of_stays(labs, stays), stays, catalogue,
                             start, end, window_minutes, lookback_minutes)
    study = F.lit(study_id) if study_id is not None else F.col("patient").cast("string")
    return to_feed(snap, study, leading=[F.col("tick"), F.lit(record_no).alias("record_no")],
                   trailing=[F.col("patient").alias("encounter_id")])


def minute_ventilation_trend(readings: DataFrame, encounters: DataFrame, catalogue: Catalogue, start, end) -> DataFrame:
    med = tick_medians(readings, encounters, catalogue, start, end)
    vt = F.col("vt") / F.lit(1000.0)
    return med.select("patient", "tick", F.col("resp_rate").alias("rr"), vt.alias("vt"),
                      (F.col("resp_rate") * vt).alias("mve"))


def metric_coverage(readings: DataFrame, encounters: DataFrame, catalogue: Catalogue, start, end) -> DataFrame:
    """Share of stay-windows in which each metric has a median."""
    med = tick_medians(readings, encounters, catalogue, start, end)
    agg = med.agg(F.count(F.lit(1)).alias("windows"), *[F.count(c).alias(c) for c in VITAL_COLUMNS])
    pairs = ", ".join(f"'{c}', `{c}`" for c in VITAL_COLUMNS)
    return agg.selectExpr("windows", f"stack({len(VITAL_COLUMNS)}, {pairs}) AS (metric, filled)").select(
        "metric", "windows", "filled",
        F.when(F.col("windows") > 0, F.col("filled") / F.col("windows")).alias("share"))


def enrolment_ticks(roster_text: DataFrame, start, end) -> DataFrame:
    """Every (record_no, study_id, tick) of the period at which the enrolment is active, once.

    Where enrolments of a patient and study overlap, the later one counts from the end of
    those before it, so no ticks need to be compared.
    """
    lo, hi = tick_range(start, end)
    lo_ts, hi_ts = instant_us(lo), instant_us(hi)
    keys = ["record_no", "study_id"]
    # A few enrolments give many ticks, so the number of tasks is given: Spark would merge them into one.
    tasks = int(roster_text.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    e = roster_load(roster_text).filter(F.col("start_ts") <= F.col("end_ts")).repartition(tasks, *keys)
    earlier = Window.partitionBy(*keys).orderBy("start_ts").rowsBetween(Window.unboundedPreceding, -1)
    first = F.greatest("start_ts", shift(F.max("end_ts").over(earlier), 1), lo_ts)
    return (e.withColumn("_first", first)
            .select(*keys, F.explode(covered_ticks(F.col("_first"), F.least("end_ts", hi_ts))).alias("tick")))


def feed_completeness(readings: DataFrame, labs: DataFrame, encounters: DataFrame, roster_text: DataFrame,
                      catalogue: Catalogue, start, end) -> DataFrame:
    """Per enrolment and Montreal day: active ticks, ticks sent and fields filled."""
    active = enrolment_ticks(roster_text, start, end).withColumn("day", local_date(F.col("tick")))
    active = active.groupBy("record_no", "study_id", "day").agg(F.count(F.lit(1)).alias("ticks_active"))
    feed = periodic_feed(readings, labs, encounters, roster_text, catalogue, start, end)
    sent = feed.withColumn("day", local_date(F.col("tick"))).groupBy(
        "record_no", F.col("studyID").alias("study_id"), "day").agg(
        F.count(F.lit(1)).alias("ticks_sent"), F.count("spo2").alias("n_spo2"), F.count("hr").alias("n_hr"),
        F.count("rr").alias("n_rr"), F.count("vt").alias("n_vt"), F.count("BloodGasTime").alias("n_gas"))
    j = active.join(sent, ["record_no", "study_id", "day"], "left")
    return j.select("record_no", F.col("study_id").alias("studyID"), "day", "ticks_active",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                      for c in ["ticks_sent", "n_spo2", "n_hr", "n_rr", "n_vt", "n_gas"]])
