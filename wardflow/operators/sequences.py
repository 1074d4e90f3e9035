"""Ordered neighbours within a key without putting a hot key in one task.

A plain ``lag`` over ``partition by key`` sends every row of a key to one
task.  Here the window runs per (key, time bucket); the first row of each
bucket takes its predecessor from a small per-bucket table (the last row of
the previous non-empty bucket), so no task holds more than one bucket of one
key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY_US = 86_400_000_000
HOUR_US = 3_600_000_000


def previous_in_sequence(df: DataFrame, keys: list[str], ts: str, value: str,
                         bucket_us: int = DAY_US) -> DataFrame:
    """Add ``prev_value``: ``value`` of the previous row (by ``ts``) of the same keys.

    ``ts`` must be unique within the keys.
    """
    us = F.unix_micros(F.col(ts))
    b = df.withColumn("_bucket", us - F.pmod(us, F.lit(bucket_us)))
    w_in = Window.partitionBy(*keys, "_bucket").orderBy(ts)
    b = b.withColumn("_prev_in", F.lag(value).over(w_in)).withColumn("_pos", F.row_number().over(w_in))
    lasts = b.groupBy(*keys, "_bucket").agg(F.max_by(F.col(value), F.col(ts)).alias("_last"))
    w_b = Window.partitionBy(*keys).orderBy("_bucket")
    lasts = lasts.select(*keys, "_bucket", F.lag("_last").over(w_b).alias("_prev_bucket_last"))
    return (b.join(lasts, [*keys, "_bucket"], "left")
            .withColumn("prev_value", F.when(F.col("_pos") == 1, F.col("_prev_bucket_last"))
                        .otherwise(F.col("_prev_in")))
            .drop("_bucket", "_prev_in", "_pos", "_prev_bucket_last"))


def bucket_extents(events: DataFrame, keys: list[str], ts: str, gap_us: int) -> DataFrame:
    """First and last instant and row count per key and gap-sized time bucket."""
    us = F.unix_micros(F.col(ts))
    return (events.withColumn("_bucket", us - F.pmod(us, F.lit(gap_us)))
            .groupBy(*keys, "_bucket")
            .agg(F.min(ts).alias("_lo"), F.max(ts).alias("_hi"), F.count(F.lit(1)).alias("_n")))


def periods_from_extents(fine: DataFrame, keys: list[str], gap_us: int, distinct_of: str | None = None) -> DataFrame:
    """Merge bucket extents (``_bucket``, ``_lo``, ``_hi``, ``_n`` per key and
    bucket, optionally split by ``distinct_of``) into periods whose
    consecutive instants are at most ``gap_us`` apart.

    A gap larger than the bucket cannot lie inside one bucket, so periods
    follow from bucket ends alone; the window runs over a few rows per key
    and bucket, never over a hot key's events.
    """
    buckets = fine.groupBy(*keys, "_bucket").agg(
        F.min("_lo").alias("_lo"), F.max("_hi").alias("_hi"), F.sum("_n").alias("_n"))
    w = Window.partitionBy(*keys).orderBy("_bucket")
    prev_hi = F.lag("_hi").over(w)
    starts = F.when(prev_hi.isNull() | ((F.unix_micros("_lo") - F.unix_micros(prev_hi)) > F.lit(gap_us)), 1) \
        .otherwise(0)
    buckets = buckets.withColumn("_start", starts).withColumn(
        "_period", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    periods = buckets.groupBy(*keys, "_period").agg(
        F.min("_lo").alias("period_start"), F.max("_hi").alias("period_end"),
        F.sum("_n").cast("bigint").alias("n_rows"))
    if distinct_of:
        d = (fine.join(buckets.select(*keys, "_bucket", "_period"), [*keys, "_bucket"])
             .groupBy(*keys, "_period").agg(F.count_distinct(distinct_of).alias("n_distinct")))
        periods = periods.join(d, [*keys, "_period"])
    return periods.drop("_period")


def merged_periods(events: DataFrame, keys: list[str], ts: str, gap_us: int) -> DataFrame:
    """Periods of activity per key: instants merged while consecutive ones are
    at most ``gap_us`` apart (``period_start``, ``period_end``, ``n_rows``)."""
    return periods_from_extents(bucket_extents(events, keys, ts, gap_us), keys, gap_us)


def silences(events: DataFrame, keys: list[str], ts: str, gap_us: int) -> DataFrame:
    """Per key, each stretch of more than ``gap_us`` between two instants (``silence_start``, ``resumed_at``)."""
    periods = merged_periods(events.filter(F.col(ts).isNotNull()), keys, ts, gap_us)
    resumed = F.lead("period_start").over(Window.partitionBy(*keys).orderBy("period_start"))
    return (periods.select(*keys, F.col("period_end").alias("silence_start"), resumed.alias("resumed_at"))
            .filter(F.col("resumed_at").isNotNull()))


def running_total(df: DataFrame, keys: list[str], order: list[Column | str], bucket: Column, value: str) -> DataFrame:
    """Add ``running_total``: the sum of ``value`` over the rows of the keys up to and including each one.

    ``bucket`` numbers stretches of the order, ascending.  Stretches are summed up on
    their own and moved by the total of those before, so a task holds one stretch of
    one key.  Give rows that share their place in the order a further order column.
    """
    b = df.withColumn("_bucket", bucket)
    totals = b.groupBy(*keys, "_bucket").agg(F.sum(value).alias("_sum"))
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(*keys, "_bucket", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    within_bucket = Window.partitionBy(*keys, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (b.join(totals.repartition(*keys, "_bucket"), [*keys, "_bucket"])
            .withColumn("running_total", F.col("_before") + F.sum(value).over(within_bucket))
            .drop("_bucket", "_before"))


def rows_from_to(df: DataFrame, key: str, ts: str, length_us: int, bucket_us: int = HOUR_US) -> DataFrame:
    """Per key and instant of its rows, how many of them (``n``) lie from it to ``length_us`` later, both ends included.

    The count is the running total at the end less the one before the start, so rows
    are never paired, however many are close together.
    """
    counts = df.groupBy(key, ts).agg(F.count(F.lit(1)).alias("_n"))
    end = F.timestamp_micros(F.unix_micros(ts) + F.lit(length_us))
    # At one instant a start comes before the rows and an end after them.
    ends = counts.select(key, ts, F.inline(F.array(
        F.struct(F.col(ts).alias("_at"), F.lit(0).alias("_place"), F.lit(-1).alias("_sign")),
        F.struct(end.alias("_at"), F.lit(2).alias("_place"), F.lit(1).alias("_sign"))))).withColumn("_n", F.lit(0).cast("bigint"))
    events = counts.withColumns({"_at": F.col(ts), "_place": F.lit(1), "_sign": F.lit(0)}).unionByName(ends)
    us = F.unix_micros("_at")
    totals = running_total(events, [key], ["_at", "_place"], us - F.pmod(us, F.lit(bucket_us)), "_n").filter(F.col("_place") != 1)
    return totals.groupBy(key, ts).agg(F.sum(F.col("_sign") * F.col("running_total")).alias("n"))


def runs_where(events: DataFrame, key: str, ts: str, holds: Column, gap_us: int, extra: dict[str, tuple[str, str]],
               bucket_us: int = HOUR_US) -> DataFrame:
    """Longest runs of consecutive instants of a key at which ``holds`` is true.

    An instant at which it isn't ends a run, and so does a gap longer than ``gap_us``.
    ``events`` has one row per key and instant.  Gives ``run_start``, ``run_end``,
    ``n_instants`` and the columns of ``extra`` (name: aggregate, column), whose
    aggregate must be min, max or sum.

    Runs are first cut at the ends of buckets, then the pieces are joined: what one
    task sorts is a bucket of a key, or a key's pieces, never all its events.
    """
    marked = events.withColumn("_now", F.struct(F.col(ts).alias("at"), F.coalesce(holds, F.lit(False)).alias("holds")))
    seq = previous_in_sequence(marked, [key], ts, "_now", bucket_us).filter(F.col("_now.holds"))
    near = F.unix_micros(ts) - F.unix_micros("prev_value.at") <= F.lit(gap_us)
    starts = F.when(F.col("prev_value.holds") & near, 0).otherwise(1)
    us = F.unix_micros(ts)
    seq = seq.withColumns({"_bucket": us - F.pmod(us, F.lit(bucket_us)), "_start": starts})
    seq = seq.withColumn("_piece", F.sum("_start").over(
        Window.partitionBy(key, "_bucket").orderBy(ts).rowsBetween(Window.unboundedPreceding, 0)))
    pieces = seq.groupBy(key, "_bucket", "_piece").agg(
        F.min(ts).alias("run_start"), F.max(ts).alias("run_end"), F.count(F.lit(1)).alias("n_instants"), F.max("_start").alias("_start"),
        *[getattr(F, how)(column).alias(name) for name, (how, column) in extra.items()])
    pieces = pieces.withColumn("_run", F.sum("_start").over(
        Window.partitionBy(key).orderBy("run_start").rowsBetween(Window.unboundedPreceding, 0)))
    return pieces.groupBy(key, "_run").agg(
        F.min("run_start").alias("run_start"), F.max("run_end").alias("run_end"), F.sum("n_instants").alias("n_instants"),
        *[getattr(F, how)(name).alias(name) for name, (how, _) in extra.items()]).drop("_run")
