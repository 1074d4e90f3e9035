"""Outbox, ledger and audit log as partitioned tables.

The ledger is the record of what was sent: one row per dispatch, kept in a
Parquet table partitioned by tick.  It only grows: rows are added when their
patient, study and send time are new, so rerunning a tick, or replaying it after
an executor or driver failure, leaves exactly one copy.  The audit log grows in the
same way.  The outbox holds what the ledger has for each tick, and is replaced tick
by tick; it never carries the patient's record number.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.timefns import floor_tick, local_time
from ..schemas import LEDGER

# Partition value of a tick, as a Spark pattern and as the same text built in Python.
TICK_KEY_FORMAT = "yyyyMMdd'_'HHmm"
TICK_KEY_STRFTIME = "%Y%m%d_%H%M"
NO_TICK = "none"  # partition of rows without a send time
AUDIT_TEMPLATE = "%s avec StudyID %s a envoyé un JSON le %s"

LEDGER_STORED = T.StructType([*LEDGER.fields, T.StructField("tick_utc", T.StringType())])
OUTBOX_STORED = T.StructType([
    T.StructField("study_id", T.StringType()),
    T.StructField("tick", T.TimestampType()),
    T.StructField("payload", T.StringType()),
    T.StructField("tick_utc", T.StringType()),
])
SKIPPED_STORED = T.StructType([
    *(T.StructField(c, T.StringType()) for c in ("record_no", "study_id", "reason")),
    T.StructField("as_of", T.TimestampType()),
    T.StructField("tick_utc", T.StringType()),
])
AUDIT_STORED = T.StructType([T.StructField("value", T.StringType()), T.StructField("tick_utc", T.StringType())])


def tick_key(ts: Column) -> Column:
    """Partition value of the tick holding ``ts`` (text, so it is never re-typed)."""
    return F.coalesce(F.date_format(floor_tick(ts), TICK_KEY_FORMAT), F.lit(NO_TICK))


def tick_key_of(tick_us: int) -> str:
    """Partition value of the tick at ``tick_us`` epoch microseconds."""
    from ..functions.timefns import as_datetime_utc

    return as_datetime_utc(tick_us).strftime(TICK_KEY_STRFTIME)


def _by_tick(rows: DataFrame) -> DataFrame:
    """A tick's rows in one task, so that it gets one file.

    The number of tasks is given, as Spark would otherwise merge small ones and write a
    long replay's files one after another.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), "tick_utc")


def _add_missing(rows: DataFrame, path: str, stored: T.StructType, keys: list[str], fmt: str = "parquet") -> None:
    """Append the rows whose ``keys`` the table at ``path`` lacks; nothing in it is removed.

    Only the ticks that ``rows`` touches are read.
    """
    spark = rows.sparkSession
    if is_table(spark, path, fmt):
        there = spark.read.schema(stored).format(fmt).load(path).join(rows.select("tick_utc").distinct(), "tick_utc", "left_semi")
        there = there.select(*(F.col(k).alias(f"_{k}") for k in ["tick_utc", *keys]))
        same = F.col("tick_utc") == F.col("_tick_utc")
        for k in keys:
            same &= F.col(k).eqNullSafe(F.col(f"_{k}"))
        rows = rows.join(there, same, "left_anti")
    _by_tick(rows).write.mode("append").partitionBy("tick_utc").format(fmt).save(path)


def audit_line(record_no: Column, study_id: Column, sent_at: Column) -> Column:
    """The French audit sentence, with the send time in Montreal local time."""
    return F.format_string(AUDIT_TEMPLATE, record_no, study_id,
                           F.date_format(local_time(sent_at), "yyyy-MM-dd HH:mm:ss"))


def is_table(spark: SparkSession, path: str, fmt: str = "parquet") -> bool:
    """Whether a table can be read at ``path``, in any store Spark reaches."""
    try:
        spark.read.format(fmt).load(path)
    except AnalysisException:
        return False
    return True


def write_ledger(rows: DataFrame, ledger_path: str) -> None:
    """Add the rows whose (record_no, study_id, sent_at) the ledger lacks, one per key."""
    keys = ["record_no", "study_id", "sent_at"]
    new = rows.groupBy(*keys).agg(F.min("payload").alias("payload")).withColumn("tick_utc", tick_key(F.col("sent_at")))
    _add_missing(new, ledger_path, LEDGER_STORED, keys)


def write_outbox(rows: DataFrame, outbox_path: str) -> None:
    """One payload entry per enrolment and tick; record numbers stay out.

    ``rows`` are all dispatches of their ticks: what the outbox held for these ticks is
    replaced, other ticks stay.
    """
    entries = rows.select("study_id", F.col("sent_at").alias("tick"), "payload", tick_key(F.col("sent_at")).alias("tick_utc")).distinct()
    (_by_tick(entries).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("tick_utc").parquet(outbox_path))


def write_audit(rows: DataFrame, audit_path: str) -> None:
    """Audit lines of the ledger rows, as UTF-8 text partitioned by tick."""
    new = rows.select(audit_line(F.col("record_no"), F.col("study_id"), F.col("sent_at")).alias("value"),
                      tick_key(F.col("sent_at")).alias("tick_utc"))
    _add_missing(new, audit_path, AUDIT_STORED, ["value"], "text")


def write_skipped(rows: DataFrame, as_of: Column, path: str) -> None:
    """Report enrolments left out at ``as_of``; the first reason reported stays."""
    new = rows.select("record_no", "study_id", "reason", as_of.alias("as_of"), tick_key(as_of).alias("tick_utc"))
    _add_missing(new, path, SKIPPED_STORED, ["record_no", "study_id", "as_of"])


def write_rejected(rows: DataFrame, as_of: Column, path: str) -> None:
    """Report roster rows that a run at ``as_of`` couldn't use, each with its reason, once."""
    new = rows.distinct().select("*", as_of.alias("as_of"), tick_key(as_of).alias("tick_utc"))
    _add_missing(new, path, new.schema, new.columns[:-1])


def read_ledger(spark: SparkSession, ledger_path: str) -> DataFrame:
    return spark.read.schema(LEDGER_STORED).parquet(ledger_path)


def read_outbox(spark: SparkSession, outbox_path: str) -> DataFrame:
    return spark.read.schema(OUTBOX_STORED).parquet(outbox_path)


def dispatch(rows: DataFrame, ledger_path: str, outbox_path: str, audit_path: str, tick_keys: list[str]) -> DataFrame:
    """Record the dispatch rows of some ticks, then derive outbox and audit
    from what the ledger holds for those ticks.  Returns those ledger rows."""
    spark = rows.sparkSession
    write_ledger(rows, ledger_path)
    written = read_ledger(spark, ledger_path).filter(F.col("tick_utc").between(min(tick_keys), max(tick_keys)))
    write_outbox(written, outbox_path)
    write_audit(written, audit_path)
    return written.drop("tick_utc")


def deliver(outbox: DataFrame, send) -> None:
    """Hand each outbox entry to a caller-supplied sender, from the executors.

    ``send(study_id, tick, payload)`` is called once per entry; it must be
    idempotent for a (study_id, tick) pair, since a retried task sends its
    entries again.  The patient's record number is never passed.
    """
    def per_partition(rows):
        for r in rows:
            send(r.study_id, r.tick, r.payload)

    outbox.select("study_id", "tick", "payload").foreachPartition(per_partition)
