"""Streams over the dispatch ledger: live status, audit lines, silence alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.sequences import silences
from ..plans.ledger import audit_log, dispatch_status
from .sources import StreamRun, read_batches, run_to_end, stream_table, write_batch

STATUS = T.StructType([
    T.StructField("study_id", T.StringType()),
    T.StructField("record_no", T.StringType()),
    T.StructField("sent_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])


def stream_status(spark: SparkSession, source: str, run: StreamRun,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Latest dispatch per study, kept in keyed streaming state.

    The state store holds one best row per study (latest instant, then lowest
    record number); each micro-batch emits the studies it changed, and the
    status is the best of those rows, so arrival order does not matter.
    """
    ledger = stream_table(spark, source, "ledger", max_files_per_trigger)
    rank = F.struct((-F.unix_micros("sent_at")).alias("t"), F.col("record_no"), F.col("payload"))
    best = ledger.groupBy("study_id").agg(
        F.min_by(F.struct("record_no", "sent_at", "payload"), rank).alias("best"))

    def sink(df: DataFrame, batch_id: int) -> None:
        write_batch(df.select("study_id", "best.*"), run.out("updates"), batch_id)

    run_to_end(best.writeStream.outputMode("update").option("checkpointLocation", run.checkpoint)
               .foreachBatch(sink))
    updates = read_batches(spark, run.out("updates"))
    if updates is None:
        return spark.createDataFrame([], STATUS)
    return dispatch_status(updates.drop("batch_id"))


def stream_audit_log(spark: SparkSession, source: str, run: StreamRun,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Audit lines appended as dispatches reach the ledger: a text log plus a
    typed copy, both written per micro-batch and replaced on replay."""
    ledger = stream_table(spark, source, "ledger", max_files_per_trigger)
    lines = audit_log(ledger)

    def sink(df: DataFrame, batch_id: int) -> None:
        write_batch(df, run.out("lines"), batch_id)
        write_batch(df.select(F.col("line").alias("value")), run.out("audit_text"), batch_id, fmt="text")

    run_to_end(lines.writeStream.option("checkpointLocation", run.checkpoint).foreachBatch(sink))
    out = read_batches(spark, run.out("lines"))
    if out is None:
        return spark.createDataFrame([], "record_no string, sent_at timestamp, line string")
    return out.drop("batch_id")


SILENCE = T.StructType([
    T.StructField("study_id", T.StringType()),
    T.StructField("silence_start", T.TimestampType()),
    T.StructField("resumed_at", T.TimestampType()),
])
SEND = T.StructType([T.StructField("study_id", T.StringType()), T.StructField("sent_at", T.TimestampType())])


def stream_dispatch_monitor(spark: SparkSession, source: str, run: StreamRun, silence_seconds: int = 900,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """One alert per silence: a study's dispatch followed by none within
    ``silence_seconds``, reported when the study resumes.

    Each batch stores its distinct sends, and the silences follow from all of
    them, so a send that arrives late ends or splits the silence it falls in.
    """
    sends = stream_table(spark, source, "ledger", max_files_per_trigger).select("study_id", "sent_at")

    def sink(df: DataFrame, batch_id: int) -> None:
        write_batch(df.distinct(), run.out("sends"), batch_id)

    run_to_end(sends.writeStream.outputMode("append").option("checkpointLocation", run.checkpoint)
               .foreachBatch(sink))
    out = read_batches(spark, run.out("sends"), SEND)
    if out is None:
        return spark.createDataFrame([], SILENCE)
    return silences(out, ["study_id"], "sent_at", silence_seconds * 1_000_000).select(*SILENCE.names)
