"""Streams over readings: landing, late-arrival counts, label counts.

The counting streams write each micro-batch's partial counts under its batch
id; the running totals are the sums over all batches, so a replayed batch
replaces its own partials and the totals never double-count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timefns import ceil_tick, minutes, shift, utc_date
from ..sources.loaders import READING_KEY, first_copies
from .sources import StreamRun, read_batches, run_to_end, stream_table, write_batch


def stream_readings_load(spark: SparkSession, source: str, run: StreamRun,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Land readings by UTC day as they arrive; re-sent copies collapse to one
    row per (encounter_id, ts, label, value) with the earliest ``stored_at``.

    Each micro-batch writes its own earliest rows under its batch id, and the
    landed table is the earliest row per key over those writes.  So the result
    doesn't depend on arrival order or delay, and no state is kept.
    Keyless rows are quarantined.  Batch folders are replaced on replay.
    """
    readings = stream_table(spark, source, "readings", max_files_per_trigger)
    keyed = readings.filter(F.col("encounter_id").isNotNull() & F.col("ts").isNotNull())
    bad = readings.filter(F.col("encounter_id").isNull() | F.col("ts").isNull())

    def land(df: DataFrame, batch_id: int) -> None:
        write_batch(first_copies(df).sortWithinPartitions("day", "ts"), run.out("readings"), batch_id, partition_by=["day"])

    def quarantine(df: DataFrame, batch_id: int) -> None:
        write_batch(df, run.out("quarantine"), batch_id)

    run_to_end(keyed.writeStream.option("checkpointLocation", f"{run.checkpoint}/landed")
               .foreachBatch(land))
    run_to_end(bad.writeStream.option("checkpointLocation", f"{run.checkpoint}/quarantine").foreachBatch(quarantine))
    out = read_batches(spark, run.out("readings"))
    if out is None:
        return spark.createDataFrame([], "encounter_id bigint, ts timestamp, label string, value double, "
                                         "stored_at timestamp, day date")
    if out.select("batch_id").distinct().limit(2).count() == 1:  # one batch has no copies left
        return out.select(*READING_KEY, "stored_at", "day")
    return (out.groupBy(*READING_KEY).agg(F.min("stored_at").alias("stored_at"))
            .withColumn("day", utc_date(F.col("ts"))))


def _partial_counts(spark: SparkSession, stream: DataFrame, run: StreamRun, name: str, keys: list[str],
                    aggs: list) -> DataFrame | None:
    def sink(df: DataFrame, batch_id: int) -> None:
        write_batch(df.groupBy(*keys).agg(*aggs), run.out(name), batch_id)

    run_to_end(stream.writeStream.option("checkpointLocation", run.checkpoint).foreachBatch(sink))
    return read_batches(spark, run.out(name))


def stream_late_readings(spark: SparkSession, source: str, run: StreamRun, delay_minutes: int = 0,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Per stay and tick, readings stored after ``tick + delay``."""
    r = stream_table(spark, source, "readings", max_files_per_trigger)
    late = (r.withColumn("tick", ceil_tick(F.col("ts")))
            .filter(F.col("stored_at") > shift(F.col("tick"), minutes(delay_minutes))))
    parts = _partial_counts(spark, late, run, "late", ["encounter_id", "tick"],
                            [F.count(F.lit(1)).alias("n_late")])
    if parts is None:
        return spark.createDataFrame([], "encounter_id bigint, tick timestamp, n_late bigint")
    return parts.groupBy("encounter_id", "tick").agg(F.sum("n_late").cast("bigint").alias("n_late"))


def stream_label_counts(spark: SparkSession, source: str, run: StreamRun,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Running count of readings (and null values) per raw label and UTC hour."""
    r = stream_table(spark, source, "readings", max_files_per_trigger).withColumn(
        "hour", F.date_trunc("hour", F.col("ts")))
    parts = _partial_counts(spark, r, run, "counts", ["label", "hour"],
                            [F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("value").isNull(), 1)).alias("n_null")])
    if parts is None:
        return spark.createDataFrame([], "label string, hour timestamp, n bigint, n_null bigint")
    return parts.groupBy("label", "hour").agg(F.sum("n").cast("bigint").alias("n"),
                                              F.sum("n_null").cast("bigint").alias("n_null"))
