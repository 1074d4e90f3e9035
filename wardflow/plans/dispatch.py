"""Dispatching the feed: one tick end to end, a replay over a period, a catch-up.

Every path computes feed records with the batch plans, encodes payloads,
records them in the ledger and derives outbox entries and audit lines from
the ledger, tick partition by tick partition, so any rerun is idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..catalogue import Catalogue
from ..functions.payloads import encode_record
from ..functions.timefns import TICK_US, as_datetime_utc, epoch_micros, instant, tick_range
from ..session import work_dir
from ..operators.enrolments import active_enrolments, roster_load, roster_quarantine
from ..sinks.dispatch import dispatch, is_table, read_ledger, tick_key_of, write_rejected, write_skipped
from .ledger import dispatch_status
from .periodic import periodic_feed
from .snapshot import study_feed, without_record

# A replay computes a week of ticks per step; a stop loses at most one step.
TICKS_PER_STEP = 2016


def _tick_keys(first_us: int, last_us: int) -> list[str]:
    return [tick_key_of(u) for u in range(first_us, last_us + 1, TICK_US)]


def payload_rows(feed: DataFrame, sent_at) -> DataFrame:
    """Ledger rows of feed records: the payload is a one-record JSON array."""
    return feed.select("record_no", F.col("studyID").alias("study_id"), sent_at.alias("sent_at"),
                       encode_record().alias("payload"))


def _stored(rows: DataFrame, name: str) -> DataFrame:
    """The rows written to a working folder: computed once, then read by every sink."""
    path = f"{work_dir(rows.sparkSession, name)}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def feed_dispatch(readings, labs, encounters, roster_text, catalogue: Catalogue, tick,
                  ledger_path: str, outbox_path: str, audit_path: str) -> DataFrame:
    """Run one feed tick: records, payloads, ledger, outbox and audit."""
    feed = study_feed(readings, labs, encounters, roster_text, catalogue, tick)
    us = epoch_micros(tick)
    return dispatch(payload_rows(feed, instant(tick)), ledger_path, outbox_path, audit_path, [tick_key_of(us - us % TICK_US)])


def study_run(readings, labs, encounters, roster_text, catalogue: Catalogue, as_of, folder: str) -> DataFrame:
    """One complete run of the feed; returns its records.

    Under ``folder`` it adds the payloads to ``outbox``, one row per payload to
    ``ledger``, one line each to ``audit`` and the active enrolments without a
    record to ``skipped``.  Running the same instant again adds nothing.
    """
    spark = readings.sparkSession
    feed = study_feed(readings, labs, encounters, roster_text, catalogue, as_of)
    records = _stored(feed, "study_run")
    us = epoch_micros(as_of)
    dispatch(payload_rows(records, instant(as_of)), f"{folder}/ledger", f"{folder}/outbox", f"{folder}/audit", [tick_key_of(us - us % TICK_US)])
    active = active_enrolments(roster_load(roster_text), as_of).select("record_no", "study_id").distinct()
    served = records.select("record_no", F.col("studyID").alias("study_id"))
    write_skipped(without_record(active, served, encounters), instant(as_of), f"{folder}/skipped")
    return records


def feed_run(readings, labs, encounters, roster_text, catalogue: Catalogue, as_of, folder: str) -> DataFrame:
    """One complete run that accounts for every enrolment of the roster.

    Does what ``study_run`` does and adds the roster rows that can't be used to
    ``rejected``.  Returns each patient and study of the usable rows with its outcome:
    ``inactive`` at ``as_of``, ``sent``, ``no_stay`` or ``no_readings``.
    """
    records = study_run(readings, labs, encounters, roster_text, catalogue, as_of, folder)
    write_rejected(roster_quarantine(roster_text), instant(as_of), f"{folder}/rejected")
    keys = ["record_no", "study_id"]
    now = instant(as_of)
    listed = roster_load(roster_text).groupBy(*keys).agg(F.max(now.between(F.col("start_ts"), F.col("end_ts"))).alias("active"))
    served = records.select("record_no", F.col("studyID").alias("study_id")).withColumn("sent_at", now)
    left_out = without_record(listed.filter("active").select(*keys), served, encounters)
    return (listed.join(served, keys, "left").join(left_out, keys, "left")
            .select(*keys, F.when(~F.col("active"), F.lit("inactive")).when(F.col("sent_at").isNotNull(), F.lit("sent")).otherwise(F.col("reason")).alias("outcome"),
                    F.when(F.col("active"), F.col("sent_at")).alias("sent_at")))


def own_status(readings, labs, encounters, roster_text, catalogue: Catalogue, start, end, folder: str) -> DataFrame:
    """Run the feed at every tick of a period, then each study's latest dispatch from the ledger these runs keep.

    The ledger, outbox and audit log are those under ``folder``.  Ticks done before, by
    this call or an earlier one, aren't sent again but count.
    """
    sent = feed_backfill(readings, labs, encounters, roster_text, catalogue, start, end, f"{folder}/ledger", f"{folder}/outbox", f"{folder}/audit")
    n = sent.groupBy("study_id").agg(F.count(F.lit(1)).alias("n_sent"))
    return dispatch_status(sent).join(n, "study_id").select("study_id", "record_no", "sent_at", "n_sent", "payload")


def progress_path(ledger_path: str) -> str:
    return f"{ledger_path.rstrip('/')}_ticks_done"


def ticks_to_do(spark: SparkSession, ledger_path: str, first_us: int, last_us: int) -> DataFrame:
    """The ticks of a period that no replay has finished."""
    ticks = spark.range(first_us, last_us + 1, TICK_US).select(F.timestamp_micros("id").alias("tick"))
    if not is_table(spark, progress_path(ledger_path)):
        return ticks
    return ticks.join(spark.read.parquet(progress_path(ledger_path)), "tick", "left_anti")


def feed_backfill(readings, labs, encounters, roster_text, catalogue: Catalogue, start, end,
                  ledger_path: str, outbox_path: str, audit_path: str,
                  ticks_per_step: int = TICKS_PER_STEP) -> DataFrame:
    """Replay the feed over ``[start, end]``, leaving out the ticks already done.

    Each step computes the records of many ticks in one plan, adds them to the
    ledger, writes those ticks' outbox and audit entries and records the ticks as
    done.  Periods can come in any order and overlap; no tick is left out or
    recorded twice.
    """
    spark = readings.sparkSession
    lo, hi = tick_range(start, end)
    step_us = ticks_per_step * TICK_US
    for s in range(lo, hi + 1, step_us):
        e = min(hi, s + step_us - TICK_US)
        todo = ticks_to_do(spark, ledger_path, s, e).collect()  # at most ``ticks_per_step`` rows
        if not todo:
            continue
        ticks = spark.createDataFrame(todo, "tick timestamp")
        feed = periodic_feed(readings, labs, encounters, roster_text, catalogue, as_datetime_utc(s), as_datetime_utc(e))
        dispatch(_stored(payload_rows(feed.join(ticks, "tick", "left_semi"), F.col("tick")), "feed_backfill"), ledger_path, outbox_path, audit_path, _tick_keys(s, e))
        ticks.write.mode("append").parquet(progress_path(ledger_path))
    if not is_table(spark, ledger_path):  # no tick of the period has had a record yet
        return _empty_ledger(spark)
    return read_ledger(spark, ledger_path).filter(F.col("tick_utc").between(tick_key_of(lo), tick_key_of(hi))).drop("tick_utc")


def catch_up_range(ledger: DataFrame, now) -> tuple[int, int]:
    """Ticks to dispatch after a stop: after the last one in the ledger, up to ``now``."""
    now_us = epoch_micros(now)
    last_now = now_us - now_us % TICK_US
    row = ledger.agg(F.max(F.unix_micros("sent_at")).alias("m")).first()
    if row.m is None:
        return last_now, last_now
    last = row.m - row.m % TICK_US
    return last + TICK_US, last_now


def feed_catch_up(readings, labs, encounters, roster_text, catalogue: Catalogue, ledger: DataFrame, now,
                  ledger_path: str, outbox_path: str, audit_path: str) -> DataFrame:
    """Dispatch, in order, every tick after the last dispatch up to ``now``; returns
    only the new ledger rows.

    The last dispatch is the latest of ``ledger``, which earlier runs kept, and of the
    ledger at ``ledger_path``, which this one writes.
    """
    if is_table(ledger.sparkSession, ledger_path):
        ledger = ledger.select("sent_at").union(read_ledger(ledger.sparkSession, ledger_path).select("sent_at"))
    first, last = catch_up_range(ledger, now)
    if first > last:
        return _empty_ledger(readings.sparkSession)
    return feed_backfill(readings, labs, encounters, roster_text, catalogue, as_datetime_utc(first),
                         as_datetime_utc(last), ledger_path, outbox_path, audit_path)


def _empty_ledger(spark: SparkSession) -> DataFrame:
    from ..schemas import LEDGER

    return spark.createDataFrame([], LEDGER)

