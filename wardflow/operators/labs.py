"""Blood gases: site pivot and the as-of join to the latest sample."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timefns import ceil_tick, covered_ticks, epoch_micros, floor_tick_us, instant, minutes, shift, within
from ..schemas import LAB_COLUMN_NAMES, LAB_COLUMNS
from .sequences import DAY_US


def lab_pivot(labs: DataFrame) -> DataFrame:
    """One row per (stay, sample time), any site; a column per site and
    analyte holds the maximum over the rows whose site matches exactly."""
    aggs = [F.max(F.when(F.col("site") == F.lit(site), F.col(analyte))).alias(col)
            for col, site, analyte in LAB_COLUMNS]
    return labs.groupBy("encounter_id", "ts").agg(*aggs)


def labs_in_lookback(labs: DataFrame, as_of, lookback_minutes: int) -> DataFrame:
    end = epoch_micros(as_of)
    return within(labs, end - minutes(lookback_minutes), end)


def next_sample_time(samples: DataFrame, key: str = "encounter_id", ts: str = "ts",
                     bucket_us: int = 86_400_000_000) -> DataFrame:
    """Add ``next_ts``: the following distinct sample time of the same key.

    A plain ``lead`` over ``partition by key`` would put every sample of a hot
    stay in one task.  Instead the window runs per (key, day bucket), and the
    last sample of each bucket takes the first sample of the next non-empty
    bucket from a small per-bucket table, so no task holds more than one
    bucket of one key.
    """
    b = samples.withColumn("_bucket", F.unix_micros(F.col(ts)) - F.pmod(F.unix_micros(F.col(ts)), F.lit(bucket_us)))
    w_in = Window.partitionBy(key, "_bucket").orderBy(ts)
    b = b.withColumn("_next_in", F.lead(ts).over(w_in))
    firsts = b.groupBy(key, "_bucket").agg(F.min(ts).alias("_first"))
    w_b = Window.partitionBy(key).orderBy("_bucket")
    firsts = firsts.select(key, "_bucket", F.lead("_first").over(w_b).alias("_next_bucket_first"))
    return (
        b.join(firsts, [key, "_bucket"], "left")
        .withColumn("next_ts", F.coalesce("_next_in", "_next_bucket_first"))
        .drop("_bucket", "_next_in", "_next_bucket_first")
    )


def valid_samples(samples: DataFrame, first_tick, last_tick, lookback_minutes: int = 3600,
                  key: str = "encounter_id", ts: str = "ts") -> DataFrame:
    """Samples with the first and last instant at which they are their key's latest: ``valid_from``, ``valid_to``.

    ``samples`` holds one row per (key, ts).  Each is valid from its own time until just
    before the next sample of the key, for at most ``lookback`` and within the period, so
    a key's intervals don't overlap.  Samples that no tick of the period sees are left out.
    """
    lb = minutes(lookback_minutes)
    lo, hi = instant(first_tick), instant(last_tick)
    s = next_sample_time(samples.filter(F.col(ts).between(shift(lo, -lb), hi)), key, ts)
    until = F.least(shift(F.col(ts), lb), shift(F.col("next_ts"), -1), hi)
    return (s.withColumns({"valid_from": F.greatest(F.col(ts), lo), "valid_to": until}).drop("next_ts")
            .filter(ceil_tick(F.col("valid_from")) <= F.col("valid_to")))


def days_touched(start: Column, end: Column) -> Column:
    """Array of the UTC days, as their first microsecond, from ``start`` to ``end``."""
    return F.sequence(floor_tick_us(F.unix_micros(start), DAY_US), floor_tick_us(F.unix_micros(end), DAY_US), F.lit(DAY_US))


def asof_per_tick(samples: DataFrame, first_tick, last_tick, lookback_minutes: int = 3600,
                  key: str = "encounter_id", ts: str = "ts") -> DataFrame:
    """Every tick of the period with the key's latest sample within the lookback, one row per (key, tick).

    A sample gives a row for each tick it serves, up to hundreds, which Spark's size estimate
    doesn't count.  To join samples with ticks use :func:`with_latest_lab`, not these rows.
    """
    return (valid_samples(samples, first_tick, last_tick, lookback_minutes, key, ts)
            .withColumn("tick", F.explode(covered_ticks(F.col("valid_from"), F.col("valid_to")))).drop("valid_from", "valid_to"))


def latest_lab_per_tick(labs: DataFrame, first_tick, last_tick, lookback_minutes: int = 3600) -> DataFrame:
    """Per stay and tick, the latest pivoted sample of any site in the lookback.

    A newer sample of any site wins, so a newer arterial sample nulls the
    venous columns.
    """
    samples = lab_pivot(within(labs, epoch_micros(first_tick) - minutes(lookback_minutes), epoch_micros(last_tick)))
    return asof_per_tick(samples, first_tick, last_tick, lookback_minutes).select(
        "encounter_id", "tick", F.col("ts").alias("bloodgastime"), *LAB_COLUMN_NAMES)


def with_latest_lab(per_tick: DataFrame, labs: DataFrame, first_tick, last_tick, lookback_minutes: int = 3600,
                    key: str = "patient") -> DataFrame:
    """Each row of ``per_tick`` (``key``, ``tick``) with its stay's latest pivoted sample of any site in the
    lookback, if there is one.

    Ticks and samples meet by stay and day, so a sample travels once for each day that it
    serves.  Both sides are shuffled: samples are many more bytes than their file's size
    tells, too many to be gathered on the driver for a broadcast.
    """
    samples = lab_pivot(within(labs, epoch_micros(first_tick) - minutes(lookback_minutes), epoch_micros(last_tick)))
    samples = valid_samples(samples, first_tick, last_tick, lookback_minutes).select(
        F.col("encounter_id").alias("_stay"), F.col("ts").alias("bloodgastime"), *LAB_COLUMN_NAMES, "valid_from", "valid_to",
        F.explode(days_touched(F.col("valid_from"), F.col("valid_to"))).alias("_day"))
    latest = ((F.col(key) == F.col("_stay")) & (floor_tick_us(F.unix_micros("tick"), DAY_US) == F.col("_day"))
              & F.col("tick").between(F.col("valid_from"), F.col("valid_to")))
    return per_tick.join(samples.hint("merge"), latest, "left").drop("_stay", "_day", "valid_from", "valid_to")


def with_recent_labs(per_tick: DataFrame, labs: DataFrame, first_tick, last_tick, lookback_minutes: int = 3600,
                     key: str = "patient") -> DataFrame:
    """Each row of ``per_tick`` (``key``, ``tick``) with every pivoted sample of its stay that its
    lookback holds (``tick - lookback <= ts <= tick``); rows without samples stay.

    Ticks and samples meet by stay and time bucket, each as long as the lookback: a
    sample travels twice, not once for every tick that it serves.
    """
    lb = minutes(lookback_minutes)
    samples = lab_pivot(within(labs, epoch_micros(first_tick) - lb, epoch_micros(last_tick)))
    bucket = floor_tick_us(F.unix_micros("ts"), lb)
    samples = samples.select(F.col("encounter_id").alias("_stay"), F.col("ts").alias("bloodgastime"), *LAB_COLUMN_NAMES,
                             F.explode(F.array(bucket, bucket + F.lit(lb))).alias("_bucket"))
    near = ((F.col(key) == F.col("_stay")) & (floor_tick_us(F.unix_micros("tick"), lb) == F.col("_bucket"))
            & F.col("bloodgastime").between(shift(F.col("tick"), -lb), F.col("tick")))
    return per_tick.join(samples, near, "left").drop("_stay", "_bucket")
