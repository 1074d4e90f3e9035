"""Tick-finalising streams: window medians and the feed, produced continuously.

A reading counts for a tick only if it was stored no later than ``tick + delay``;
a tick is final once the stream has seen a reading stored after ``tick + delay``.
Both rules depend only on the rows, not on their order or on how the stream is cut
into micro-batches.

Each micro-batch only stages its readings, assigned to their ticks and filtered by
the delay rule, in a table partitioned by tick day and batch.  When a run has read
all input that is there, it closes the ticks that have become final: the batch plans
compute them together from the staged rows.  So later rows of the same input can't
come too late for a tick.  Progress is noted after the output is written, and a close
that is repeated after a failure replaces its own output, so a restart repeats and
loses nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..catalogue import Catalogue
from ..functions.timefns import TICK_US, WINDOW_MINUTES, minutes, shift, window_ticks
from ..operators.vitals import accepted_readings, known_stays_only, median_vitals, pivot_vitals
from ..schemas import VITAL_COLUMNS
from .sources import StreamRun, read_batches, run_to_end, stream_table, write_batch

DEFAULT_DELAY_MINUTES = 10

SEEN = T.StructType([
    T.StructField("high_water", T.TimestampType()),
    T.StructField("batch_id", T.LongType()),
])
CLOSED = T.StructType([
    T.StructField("closed_to", T.TimestampType()),
    T.StructField("batch_id", T.LongType()),
])

STAGED = T.StructType([
    T.StructField("encounter_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("label", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("stored_at", T.TimestampType()),
    T.StructField("tick", T.TimestampType()),
    T.StructField("tick_day", T.DateType()),
    T.StructField("batch_id", T.LongType()),
])


def stage_readings(readings: DataFrame, catalogue: Catalogue, delay_minutes: int,
                   window_minutes: int = WINDOW_MINUTES) -> DataFrame:
    """Accepted readings with the tick(s) they count for under the delay rule."""
    return (accepted_readings(readings, catalogue)
            .withColumn("tick", F.explode(window_ticks(F.col("ts"), minutes(window_minutes))))
            .filter(F.col("stored_at") <= shift(F.col("tick"), minutes(delay_minutes)))
            .select("encounter_id", "ts", "label", "value", "stored_at", "tick",
                    F.to_date("tick").alias("tick_day")))


class TickFinaliser:
    """Stages the micro-batches of a stream and closes ticks at the end of a run."""

    def __init__(self, spark: SparkSession, run: StreamRun, catalogue: Catalogue, delay_minutes: int):
        self.spark = spark
        self.run = run
        self.catalogue = catalogue
        self.delay_minutes = delay_minutes

    def stage(self, batch: DataFrame, batch_id: int) -> None:
        """Keep a micro-batch's readings; a replayed batch replaces its own.

        Readings arrive about in order of time, so each task writes a day or two and they
        needn't be moved first.
        """
        staged = stage_readings(batch, self.catalogue, self.delay_minutes)
        (staged.withColumn("batch_id", F.lit(batch_id)).write
         .mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("tick_day", "batch_id").parquet(self.run.out("staged")))
        write_batch(batch.agg(F.max("stored_at").alias("high_water")), self.run.out("seen"), batch_id)

    def close(self, emit) -> None:
        """Call ``emit(rows, first, last, close_id)`` with the staged rows of the ticks that are final and not yet closed.

        A close is named by its first tick, so a repeated one has the same name.
        """
        seen = read_batches(self.spark, self.run.out("seen"), SEEN)
        staged = read_batches(self.spark, self.run.out("staged"), STAGED)
        if seen is None or staged is None:
            return
        high = seen.agg(F.max("high_water").alias("m")).first().m
        closed = read_batches(self.spark, self.run.out("closed"), CLOSED)
        if closed is not None:
            first = _us(closed.agg(F.max("closed_to").alias("m")).first().m) + TICK_US
        else:
            first = staged.agg(F.min(F.unix_micros("tick")).alias("m")).first().m
        if high is None or first is None:
            return
        before = _us(high) - minutes(self.delay_minutes) - 1  # ticks with tick + delay < high
        last = before - before % TICK_US
        if first > last:
            return
        rows = staged.filter(F.col("tick_day").between(_day(first), _day(last))).filter(F.unix_micros("tick").between(first, last))
        emit(rows, first, last, first // TICK_US)
        write_batch(self.spark.createDataFrame([(_dt(last),)], "closed_to timestamp"), self.run.out("closed"), first // TICK_US)


def finalise(spark: SparkSession, source: str, run: StreamRun, delay_minutes: int, max_files_per_trigger: int | None, emit) -> None:
    """Stage all readings that have arrived, then close the ticks that are final."""
    from ..sources.tables import load_tables

    finaliser = TickFinaliser(spark, run, load_tables(spark, source).catalogue, delay_minutes)
    readings = stream_table(spark, source, "readings", max_files_per_trigger)
    run_to_end(readings.writeStream.option("checkpointLocation", run.checkpoint).foreachBatch(finaliser.stage))
    finaliser.close(emit)


def _us(ts) -> int:
    from ..functions.timefns import epoch_micros

    return epoch_micros(ts)


def _dt(us: int):
    from ..functions.timefns import as_datetime_utc

    return as_datetime_utc(us)


def _day(us: int):
    return _dt(us).date()


def medians_of_staged(rows: DataFrame, encounters: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Per known stay and tick, the window medians of the staged rows."""
    piv = pivot_vitals(rows, catalogue, ["encounter_id", "tick", "ts"])
    med = median_vitals(piv, ["encounter_id", "tick"])
    med = known_stays_only(med, encounters)
    return med.select(F.col("encounter_id").alias("patient"), "tick", "minimumtime", *VITAL_COLUMNS)


def stream_window_medians(spark: SparkSession, source: str, run: StreamRun,
                          delay_minutes: int = DEFAULT_DELAY_MINUTES,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Per stay and closed window, medians emitted once the window is final."""
    from ..sources.tables import load_tables

    t = load_tables(spark, source)
    catalogue = t.catalogue

    def emit(rows, first, last, close_id):
        write_batch(medians_of_staged(rows, t.encounters, catalogue), run.out("medians"), close_id)

    finalise(spark, source, run, delay_minutes, max_files_per_trigger, emit)
    out = read_batches(spark, run.out("medians"))
    if out is None:
        return medians_of_staged(spark.createDataFrame([], STAGED), t.encounters, catalogue)
    return out.drop("batch_id")


def stream_feed(spark: SparkSession, source: str, run: StreamRun, delay_minutes: int = DEFAULT_DELAY_MINUTES,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """The five-minute feed produced continuously; each final tick's records go
    to the outbox and ledger (by tick) and to the stream's output."""
    from ..plans.dispatch import payload_rows
    from ..plans.periodic import feed_from_medians
    from ..sinks.dispatch import dispatch, tick_key_of
    from ..sources.tables import load_tables

    catalogue = load_tables(spark, source).catalogue

    def emit(rows, first, last, close_id):
        t = load_tables(spark, source)  # roster, labs and encounters as they are now
        med = medians_of_staged(rows, t.encounters, catalogue)
        feed = feed_from_medians(med, t.labs, t.encounters, t.roster, _dt(first), _dt(last))
        write_batch(feed, run.out("feed"), close_id)
        written = read_batches(spark, f"{run.out('feed')}/batch_id={close_id}")
        keys = [tick_key_of(u) for u in range(first, last + 1, TICK_US)]
        dispatch(payload_rows(written, F.col("tick")), run.out("ledger"), run.out("outbox"), run.out("audit"), keys)

    finalise(spark, source, run, delay_minutes, max_files_per_trigger, emit)
    out = read_batches(spark, run.out("feed"))
    if out is None:
        return spark.createDataFrame([], _feed_schema())
    return out.drop("batch_id")


def _feed_schema():
    from ..schemas import FEED_FIELDS

    return T.StructType([T.StructField("tick", T.TimestampType()), T.StructField("record_no", T.StringType()),
                         *[T.StructField(n, t) for n, t in FEED_FIELDS]])
