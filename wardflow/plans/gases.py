"""Blood-gas plans: the as-of sample per tick and venous values it hides, gases
with the vitals before them, and how often ventilated patients are sampled."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..catalogue import VENTILATOR_METRICS, Catalogue
from ..functions.timefns import LOOKBACK_MINUTES, WINDOW_MINUTES, as_datetime_utc, covered_ticks, minutes, shift, tick_range, within
from ..operators.labs import days_touched, lab_pivot, latest_lab_per_tick, next_sample_time, valid_samples
from ..operators.sequences import DAY_US, merged_periods
from ..operators.timejoins import inside_periods, rows_up_to
from ..operators.vitals import accepted_readings, known_stays_only, median_vitals, pivot_vitals
from ..schemas import LAB_COLUMN_NAMES, VITAL_COLUMNS


def latest_lab_asof(labs: DataFrame, start, end, lookback_minutes: int = LOOKBACK_MINUTES) -> DataFrame:
    """Per stay and tick of the period, the latest sample of any site within the lookback."""
    lo, hi = tick_range(start, end)
    return latest_lab_per_tick(labs, as_datetime_utc(lo), as_datetime_utc(hi), lookback_minutes)


def venous_masked_ticks(labs: DataFrame, start, end, lookback_minutes: int = LOOKBACK_MINUTES) -> DataFrame:
    """Ticks where the latest sample has no venous values although a venous
    sample with a pH or pCO2 is still inside the lookback."""
    lo, hi = tick_range(start, end)
    first, last = as_datetime_utc(lo), as_datetime_utc(hi)

    def by_day(valid: DataFrame, name: str) -> DataFrame:
        return valid.select("encounter_id", F.col("ts").alias(name), F.struct("valid_from", "valid_to").alias(f"_{name}"),
                            F.explode(days_touched(F.col("valid_from"), F.col("valid_to"))).alias("_day"))

    latest = valid_samples(lab_pivot(within(labs, lo - minutes(lookback_minutes), hi)), first, last, lookback_minutes).filter(
        F.col("vbg_ph").isNull() & F.col("vbg_pco2").isNull())
    venous = (labs.filter((F.col("site") == F.lit("VEINEUX"))
                          & (F.col("ph").isNotNull() | F.col("pco2").isNotNull()))
              .select("encounter_id", "ts").distinct())
    # Samples meet before they are shown to ticks, each day's part of their common time on its own.
    venous = valid_samples(venous, first, last, lookback_minutes)
    both = by_day(latest, "masked_by").join(by_day(venous, "venous_ts").hint("merge"), ["encounter_id", "_day"])
    start_of_day = F.timestamp_micros("_day")
    common = covered_ticks(F.greatest("_masked_by.valid_from", "_venous_ts.valid_from", start_of_day),
                           F.least("_masked_by.valid_to", "_venous_ts.valid_to", shift(start_of_day, DAY_US - 1)))
    return both.select("encounter_id", F.explode(common).alias("tick"), "masked_by", "venous_ts")


def gas_with_vitals(readings: DataFrame, labs: DataFrame, encounters: DataFrame, catalogue: Catalogue,
                    window_minutes: int = WINDOW_MINUTES) -> DataFrame:
    """Each gas sample of a known stay with the median vitals of the minutes before it.

    Every sample has a window of its own that ends with it.  Samples without an
    accepted reading in it give no row.  Readings meet the samples before they are
    pivoted, so only those near a sample are shuffled any further.
    """
    gases = known_stays_only(lab_pivot(labs), encounters).withColumnRenamed("ts", "bloodgastime")
    near = rows_up_to(gases.select("encounter_id", "bloodgastime"), accepted_readings(readings, catalogue).select("encounter_id", "ts", "label", "value"),
                      "encounter_id", "bloodgastime", "ts", minutes(window_minutes))
    keys = ["encounter_id", "bloodgastime"]
    med = median_vitals(pivot_vitals(near, catalogue, [*keys, "ts"]), keys)
    return med.join(gases, keys).select(F.col("encounter_id").alias("patient"), "bloodgastime", "minimumtime", *VITAL_COLUMNS, *LAB_COLUMN_NAMES)


def gas_turnaround(readings: DataFrame, labs: DataFrame, encounters: DataFrame, catalogue: Catalogue, gap_minutes: int = 60) -> DataFrame:
    """Minutes between consecutive gas samples of a stay within one ventilated period.

    A period lasts while ventilator readings are at most ``gap_minutes`` apart.  Two
    samples with a break in ventilation between them give no row.
    """
    labels = sorted({lab for lab, m, _ in catalogue.entries if m in VENTILATOR_METRICS})
    periods = merged_periods(readings.filter(F.col("label").isin(labels)), ["encounter_id"], "ts", minutes(gap_minutes))
    samples = known_stays_only(labs.select("encounter_id", "ts").distinct(), encounters)
    pairs = next_sample_time(samples).filter(F.col("next_ts").isNotNull()).withColumnRenamed("ts", "prev_ts")
    together = inside_periods(pairs, periods, "encounter_id", "prev_ts", "period_start", "period_end").filter(F.col("next_ts") <= F.col("period_end"))
    return together.select("encounter_id", "prev_ts", F.col("next_ts").alias("ts"),
                           ((F.unix_micros("next_ts") - F.unix_micros("prev_ts")) / F.lit(60e6)).alias("minutes"))
