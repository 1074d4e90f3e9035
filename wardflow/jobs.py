"""Runnable jobs: each takes a session and the folder holding the source tables.

These are the entry points a scheduler calls.  Instants default to the data
itself, so a job run without parameters reports on the newest data landed:

* ``as_of`` defaults to the latest tick at or before the newest reading;
* a period (``start``, ``end``) defaults to every tick the readings cover, and
  for reports on blood gases alone also every tick the gases cover.

Either can be given explicitly, or through the session settings
``wardflow.as_of``, ``wardflow.start`` and ``wardflow.end``.

Jobs that write take ``target``, the folder to write to; without it they use a new
working folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .functions.timefns import TICK_US, as_datetime_utc, instant, to_utc_datetime
from .plans import snapshot as snap
from .session import use_utc
from .sources.tables import ClinicalTables, load_tables


def _tables(spark: SparkSession, source: str) -> ClinicalTables:
    use_utc(spark)
    return load_tables(spark, source)


def latest_tick(t: ClinicalTables):
    """Latest tick at or before the newest reading."""
    setting = t.spark.conf.get("wardflow.as_of", None)
    if setting:
        return setting
    us = t.readings.select(F.max(F.unix_micros("ts")).alias("m")).first().m or 0
    return as_datetime_utc(us - us % TICK_US)


def readings_span(t: ClinicalTables, ts: str = "ts"):
    """The first and last instant of the readings; without readings the epoch, where nothing is found."""
    row = t.readings.select(F.min(F.unix_micros(ts)).alias("lo"), F.max(F.unix_micros(ts)).alias("hi")).first()
    return as_datetime_utc(row.lo or 0), as_datetime_utc(row.hi or 0)


def reading_period(t: ClinicalTables, gases: bool = False):
    """Every tick whose window can hold a reading: from the first reading's
    tick to the tick closing on the last reading.

    With ``gases`` the period is widened to the first and last blood gas, which
    may come days before the readings.
    """
    start = t.spark.conf.get("wardflow.start", None)
    end = t.spark.conf.get("wardflow.end", None)
    if start and end:
        return start, end
    times = t.readings.select("ts").union(t.labs.select("ts")) if gases else t.readings
    row = times.select(F.min(F.unix_micros("ts")).alias("lo"), F.max(F.unix_micros("ts")).alias("hi")).first()
    return _ticks_around(row)


def _ticks_around(row):
    """The ticks at or around the instants ``lo`` and ``hi``; the epoch, where nothing is found, for an empty table."""
    lo, hi = row.lo or 0, row.hi or 0
    return as_datetime_utc(lo - lo % TICK_US), as_datetime_utc(hi + -hi % TICK_US)


# --- point in time -----------------------------------------------------------

def encounter_snapshot(spark: SparkSession, source: str, as_of=None) -> DataFrame:
    """Per stay: medians of the last five minutes with each gas time of the last 60 hours."""
    t = _tables(spark, source)
    return snap.encounter_snapshot(t.readings, t.labs, t.encounters, t.catalogue, as_of or latest_tick(t))


def study_feed(spark: SparkSession, source: str, as_of=None, target: str | None = None) -> DataFrame:
    """The complete run: one pseudonymised record per active enrolment with data.

    The records are also handed to the outbox, entered in the ledger and the
    audit log, and enrolments without a record are reported, all under
    ``target`` (a new working folder if not given).
    """
    from .plans import dispatch
    from .session import work_dir

    t = _tables(spark, source)
    return dispatch.study_run(t.readings, t.labs, t.encounters, t.roster, t.catalogue, as_of or latest_tick(t),
                              target or work_dir(spark, "study_feed"))


def window_medians(spark: SparkSession, source: str, as_of=None) -> DataFrame:
    """Per known stay, median vitals over the five minutes up to ``as_of``."""
    from .operators.vitals import window_medians as wm

    t = _tables(spark, source)
    return wm(t.readings, t.encounters, t.catalogue, as_of or latest_tick(t))


def skipped_enrolments(spark: SparkSession, source: str, as_of=None) -> DataFrame:
    """Active enrolments that get no record at ``as_of``, with the reason."""
    t = _tables(spark, source)
    return snap.skipped_enrolments(t.readings, t.labs, t.encounters, t.roster, t.catalogue, as_of or latest_tick(t))


def busiest_recent_patient(t: ClinicalTables) -> str:
    """Default patient: the record number of the known stay with the newest reading."""
    setting = t.spark.conf.get("wardflow.record_no", None)
    if setting:
        return setting
    per_stay = t.readings.groupBy("encounter_id").agg(F.max("ts").alias("last_ts"))
    row = (per_stay.join(t.encounters.filter(F.col("record_no").isNotNull()), "encounter_id")
           .orderBy(F.col("last_ts").desc(), F.col("encounter_id").desc()).select("record_no").first())
    return row.record_no if row else ""


def patient_records(spark: SparkSession, source: str, as_of=None, record_no: str | None = None,
                    study_id: str | None = None) -> DataFrame:
    """All feed records of one patient's stays at ``as_of``."""
    t = _tables(spark, source)
    return snap.patient_records(t.readings, t.labs, t.encounters, t.catalogue,
                                record_no if record_no is not None else busiest_recent_patient(t),
                                as_of or latest_tick(t), study_id)


# --- periods -----------------------------------------------------------------

def _period(t: ClinicalTables, start, end, gases: bool = False):
    if start is not None and end is not None:
        return start, end
    return reading_period(t, gases)


def periodic_snapshot(spark: SparkSession, source: str, start=None, end=None) -> DataFrame:
    """The full snapshot at every five-minute tick of the period."""
    from .plans import periodic

    t = _tables(spark, source)
    s, e = _period(t, start, end)
    return periodic.periodic_snapshot(t.readings, t.labs, t.encounters, t.catalogue, s, e)


def periodic_feed(spark: SparkSession, source: str, start=None, end=None) -> DataFrame:
    """The feed records a run every five minutes would give over the period."""
    from .plans import periodic

    t = _tables(spark, source)
    s, e = _period(t, start, end)
    return periodic.periodic_feed(t.readings, t.labs, t.encounters, t.roster, t.catalogue, s, e)


def patient_history(spark: SparkSession, source: str, record_no: str | None = None, start=None, end=None,
                    study_id: str | None = None) -> DataFrame:
    """One patient's records at every tick of the period."""
    from .plans import periodic

    t = _tables(spark, source)
    s, e = _period(t, start, end)
    return periodic.patient_history(t.readings, t.labs, t.encounters, t.catalogue,
                                    record_no if record_no is not None else busiest_recent_patient(t), s, e,
                                    study_id)


def minute_ventilation_trend(spark: SparkSession, source: str, start=None, end=None) -> DataFrame:
    """Minute ventilation per stay and tick, as the feed computes it."""
    from .plans import periodic

    t = _tables(spark, source)
    s, e = _period(t, start, end)
    return periodic.minute_ventilation_trend(t.readings, t.encounters, t.catalogue, s, e)


def metric_coverage(spark: SparkSession, source: str, start=None, end=None) -> DataFrame:
    """Share of stay-windows in which each metric has a median."""
    from .plans import periodic

    t = _tables(spark, source)
    s, e = _period(t, start, end)
    return periodic.metric_coverage(t.readings, t.encounters, t.catalogue, s, e)


def feed_completeness(spark: SparkSession, source: str, start=None, end=None) -> DataFrame:
    """Per enrolment and Montreal day: ticks active, ticks sent, fields filled."""
    from .plans import periodic

    t = _tables(spark, source)
    s, e = _period(t, start, end)
    return periodic.feed_completeness(t.readings, t.labs, t.encounters, t.roster, t.catalogue, s, e)


def latest_lab_asof(spark: SparkSession, source: str, start=None, end=None) -> DataFrame:
    """Per stay and tick, the latest blood gas within the lookback."""
    from .plans import gases

    t = _tables(spark, source)
    s, e = _period(t, start, end, gases=True)
    return gases.latest_lab_asof(t.labs, s, e)


def venous_masked_ticks(spark: SparkSession, source: str, start=None, end=None) -> DataFrame:
    """Ticks where a newer non-venous sample hides a venous gas still in the lookback."""
    from .plans import gases

    t = _tables(spark, source)
    s, e = _period(t, start, end, gases=True)
    return gases.venous_masked_ticks(t.labs, s, e)


# --- dispatch ----------------------------------------------------------------

def _dispatch_paths(spark: SparkSession, name: str) -> tuple[str, str, str]:
    from .session import work_dir

    base = work_dir(spark, name)
    return f"{base}/ledger", f"{base}/outbox", f"{base}/audit"


def feed_dispatch(spark: SparkSession, source: str, tick=None, paths: tuple[str, str, str] | None = None) -> DataFrame:
    """Run one tick end to end; returns the ledger rows written for the tick."""
    from .plans import dispatch

    t = _tables(spark, source)
    ledger, outbox, audit = paths or _dispatch_paths(spark, "feed_dispatch")
    return dispatch.feed_dispatch(t.readings, t.labs, t.encounters, t.roster, t.catalogue,
                                  tick or latest_tick(t), ledger, outbox, audit)


def feed_backfill(spark: SparkSession, source: str, start=None, end=None,
                  paths: tuple[str, str, str] | None = None) -> DataFrame:
    """Replay the feed over a period, tick partition by tick partition."""
    from .plans import dispatch

    t = _tables(spark, source)
    s, e = _period(t, start, end)
    ledger, outbox, audit = paths or _dispatch_paths(spark, "feed_backfill")
    return dispatch.feed_backfill(t.readings, t.labs, t.encounters, t.roster, t.catalogue, s, e,
                                  ledger, outbox, audit)


def feed_catch_up(spark: SparkSession, source: str, now=None, paths: tuple[str, str, str] | None = None) -> DataFrame:
    """Dispatch the ticks missing from the persisted ledger up to ``now``."""
    from .plans import dispatch

    t = _tables(spark, source)
    ledger, outbox, audit = paths or _dispatch_paths(spark, "feed_catch_up")
    return dispatch.feed_catch_up(t.readings, t.labs, t.encounters, t.roster, t.catalogue, t.ledger,
                                  now or latest_tick(t), ledger, outbox, audit)


def payload_encode(spark: SparkSession, source: str, as_of=None) -> DataFrame:
    """Feed records at ``as_of`` serialised as the partner's JSON array."""
    from .functions.payloads import encode_record

    t = _tables(spark, source)
    feed = snap.study_feed(t.readings, t.labs, t.encounters, t.roster, t.catalogue, as_of or latest_tick(t))
    return feed.select("record_no", "studyID", encode_record().alias("payload"))


def payload_decode(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Stored payloads back to typed feed rows; unparseable ones are quarantined."""
    from .functions.payloads import decode_payloads, unparseable_payloads
    from .session import work_dir

    t = _tables(spark, source)
    bad = unparseable_payloads(t.ledger)
    bad.write.mode("append").parquet(f"{target or work_dir(spark, 'payload_decode')}/bad_payloads")
    return decode_payloads(t.ledger)


def outbox_write(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Put ledger rows into the outbox tick by tick and read back what it holds."""
    from .session import work_dir
    from .sinks.dispatch import read_outbox, write_outbox

    t = _tables(spark, source)
    path = f"{target or work_dir(spark, 'outbox_write')}/outbox"
    write_outbox(t.ledger, path)
    return read_outbox(spark, path).select("study_id", "tick", "payload")


def ledger_merge(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Merge a batch of dispatch rows into a persisted ledger; once per key."""
    from .session import work_dir
    from .sinks.dispatch import read_ledger, write_ledger

    t = _tables(spark, source)
    path = f"{target or work_dir(spark, 'ledger_merge')}/ledger"
    write_ledger(t.ledger, path)
    write_ledger(t.ledger, path)
    return read_ledger(spark, path).drop("tick_utc")


# --- ledger reports ----------------------------------------------------------

def dispatch_status(spark: SparkSession, source: str) -> DataFrame:
    """Latest dispatch per study with its payload: the status page's data."""
    from .plans import ledger

    return ledger.dispatch_status(_tables(spark, source).ledger)


def audit_log(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """One audit sentence per dispatch, also appended to the text log ``target``."""
    from .plans import ledger
    from .session import work_dir

    lines = ledger.audit_log(_tables(spark, source).ledger)
    lines.select(F.col("line").alias("value")).write.mode("append").text(target or f"{work_dir(spark, 'audit_log')}/audit")
    return lines


def dispatch_counts_daily(spark: SparkSession, source: str) -> DataFrame:
    from .plans import ledger

    return ledger.dispatch_counts_daily(_tables(spark, source).ledger)


def dispatch_gaps(spark: SparkSession, source: str) -> DataFrame:
    from .plans import ledger

    return ledger.dispatch_gaps(_tables(spark, source).ledger)


def dispatch_duplicates(spark: SparkSession, source: str) -> DataFrame:
    from .plans import ledger

    return ledger.dispatch_duplicates(_tables(spark, source).ledger)


def payload_validation(spark: SparkSession, source: str) -> DataFrame:
    from .plans import ledger

    return ledger.payload_validation(_tables(spark, source).ledger)


def ledger_period(t: ClinicalTables):
    start = t.spark.conf.get("wardflow.start", None)
    end = t.spark.conf.get("wardflow.end", None)
    if start and end:
        return start, end
    row = t.ledger.select(F.min(F.unix_micros("sent_at")).alias("lo"),
                          F.max(F.unix_micros("sent_at")).alias("hi")).first()
    return _ticks_around(row)


def study_extract(spark: SparkSession, source: str, start=None, end=None, target: str | None = None) -> DataFrame:
    """Decoded records sent over a period, written to ``target`` as one folder per study, in time order."""
    from .plans import ledger
    from .session import work_dir

    t = _tables(spark, source)
    s, e = (start, end) if start is not None and end is not None else ledger_period(t)
    out = ledger.study_extract(t.ledger, s, e)
    path = target or f"{work_dir(spark, 'study_extract')}/extract"
    # Ranges of time, each sorted: a study's files follow one another, and a large study has several.
    (out.repartitionByRange("study_id", "sent_at").sortWithinPartitions("study_id", "sent_at", F.col("BloodGasTime").desc_nulls_last())
     .write.partitionBy("study_id").parquet(path))
    return out


def status_history(spark: SparkSession, source: str, start=None, end=None) -> DataFrame:
    from .plans import ledger

    t = _tables(spark, source)
    s, e = (start, end) if start is not None and end is not None else ledger_period(t)
    return ledger.status_history(t.ledger, s, e)


def study_summary(spark: SparkSession, source: str) -> DataFrame:
    from .plans import ledger

    t = _tables(spark, source)
    return ledger.study_summary(t.roster, t.ledger)


def ledger_reconcile(spark: SparkSession, source: str, start=None, end=None) -> DataFrame:
    """Records due per tick against the ledger, over the readings' period."""
    from .plans import ledger, periodic

    t = _tables(spark, source)
    s, e = _period(t, start, end)
    due = periodic.periodic_feed(t.readings, t.labs, t.encounters, t.roster, t.catalogue, s, e)
    return ledger.ledger_reconcile(due, t.ledger, s, e)


# --- building blocks ---------------------------------------------------------

def accepted_readings(spark: SparkSession, source: str) -> DataFrame:
    """Readings whose label passes the feed's filter."""
    from .plans import building_blocks as bb

    t = _tables(spark, source)
    return bb.accepted_readings(t.readings, t.catalogue)


def window_readings(spark: SparkSession, source: str, as_of=None, length_minutes: int = 5) -> DataFrame:
    """Readings in the closed window ending at ``as_of``."""
    from .plans import building_blocks as bb

    t = _tables(spark, source)
    return bb.window_readings(t.readings, as_of or latest_tick(t), length_minutes)


def harmonised_readings(spark: SparkSession, source: str) -> DataFrame:
    """Readings tagged with the metric their label feeds."""
    from .plans import building_blocks as bb

    t = _tables(spark, source)
    return bb.harmonised_readings(t.readings, t.catalogue)


def known_stay_readings(spark: SparkSession, source: str) -> DataFrame:
    """Readings of known stays, with the patient's record number."""
    from .plans import building_blocks as bb

    t = _tables(spark, source)
    return bb.known_stay_readings(t.readings, t.encounters)


def vitals_pivot(spark: SparkSession, source: str) -> DataFrame:
    """One wide row per stay and instant."""
    from .plans import building_blocks as bb

    t = _tables(spark, source)
    return bb.vitals_pivot(t.readings, t.catalogue)


def lab_pivot(spark: SparkSession, source: str) -> DataFrame:
    """One wide row per stay and sample time."""
    from .plans import building_blocks as bb

    return bb.lab_pivot(_tables(spark, source).labs)


def active_enrolments(spark: SparkSession, source: str, as_of=None) -> DataFrame:
    """Enrolments active at ``as_of``."""
    from .plans import building_blocks as bb

    t = _tables(spark, source)
    return bb.active_enrolments(t.roster, as_of or latest_tick(t))


def readings_with_recent_labs(spark: SparkSession, source: str, as_of=None) -> DataFrame:
    """Windowed accepted readings paired with every gas sample of the lookback."""
    from .plans import building_blocks as bb

    t = _tables(spark, source)
    return bb.readings_with_recent_labs(t.readings, t.labs, t.encounters, t.catalogue, as_of or latest_tick(t))


# --- loaders -----------------------------------------------------------------

def roster_load(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Typed enrolments; rejected rows go to a quarantine table with the reason."""
    from .operators.enrolments import roster_load as load
    from .operators.enrolments import roster_quarantine
    from .session import work_dir

    t = _tables(spark, source)
    roster_quarantine(t.roster).write.mode("append").parquet(f"{target or work_dir(spark, 'roster_load')}/quarantine")
    return load(t.roster)


def readings_load(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Land readings by UTC day, copies once, keyless rows quarantined."""
    from .session import work_dir
    from .sources.loaders import readings_landed, write_by_day

    t = _tables(spark, source)
    base = target or work_dir(spark, "readings_load")
    good, bad = readings_landed(t.readings)
    write_by_day(good, f"{base}/readings", in_time_order=True)
    bad.write.mode("append").parquet(f"{base}/quarantine")
    return spark.read.parquet(f"{base}/readings").select(
        "encounter_id", "ts", "label", "value", "stored_at", "day")


def labs_load(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Land blood-gas samples by UTC day, exact repeats removed."""
    from .session import work_dir
    from .sources.loaders import labs_landed, write_by_day

    t = _tables(spark, source)
    base = target or work_dir(spark, "labs_load")
    good, bad = labs_landed(t.labs)
    write_by_day(good, f"{base}/labs")
    bad.write.mode("append").parquet(f"{base}/quarantine")
    return spark.read.parquet(f"{base}/labs").select(
        "encounter_id", "ts", "site", "ph", "pco2", "hco3", "po2", "day")


def source_extract(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Copy the four clinical tables to columnar tables with declared types.

    Here the source is a folder of tables; against a database the same copy
    reads each table with :func:`wardflow.sources.loaders.extract_jdbc` in
    parallel key ranges.
    """
    from .session import work_dir

    t = _tables(spark, source)
    base = target or work_dir(spark, "source_extract")
    out = None
    for name in ["readings", "labs", "encounters", "resp_orders"]:
        t.table(name).write.parquet(f"{base}/{name}")
        n = spark.read.parquet(f"{base}/{name}").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table"), "rows")
        out = n if out is None else out.unionByName(n)
    return out


# --- data quality ------------------------------------------------------------

def unmapped_labels(spark: SparkSession, source: str) -> DataFrame:
    from .plans import quality

    t = _tables(spark, source)
    return quality.unmapped_labels(t.readings, t.catalogue)


def label_usage(spark: SparkSession, source: str) -> DataFrame:
    from .plans import quality

    t = _tables(spark, source)
    return quality.label_usage(t.readings, t.catalogue)


def duplicate_readings(spark: SparkSession, source: str) -> DataFrame:
    from .plans import quality

    return quality.duplicate_readings(_tables(spark, source).readings)


def conflicting_readings(spark: SparkSession, source: str) -> DataFrame:
    from .plans import quality

    t = _tables(spark, source)
    return quality.conflicting_readings(t.readings, t.catalogue)


def orphan_readings(spark: SparkSession, source: str) -> DataFrame:
    from .plans import quality

    t = _tables(spark, source)
    return quality.orphan_readings(t.readings, t.labs, t.resp_orders, t.encounters)


def late_readings(spark: SparkSession, source: str) -> DataFrame:
    from .plans import quality

    return quality.late_readings(_tables(spark, source).readings)


def lab_site_values(spark: SparkSession, source: str) -> DataFrame:
    from .plans import quality

    return quality.lab_site_values(_tables(spark, source).labs)


def roster_issues(spark: SparkSession, source: str) -> DataFrame:
    from .plans import quality

    return quality.roster_issues(_tables(spark, source).roster)


def shared_study_ids(spark: SparkSession, source: str) -> DataFrame:
    from .plans import quality

    return quality.shared_study_ids(_tables(spark, source).roster)


def fio2_unit_suspects(spark: SparkSession, source: str) -> DataFrame:
    from .plans import quality

    t = _tables(spark, source)
    return quality.fio2_unit_suspects(t.readings, t.catalogue)


def stay_extremes(spark: SparkSession, source: str) -> DataFrame:
    from .plans import quality

    t = _tables(spark, source)
    return quality.stay_extremes(t.readings, t.catalogue)


def ventilated_without_order(spark: SparkSession, source: str) -> DataFrame:
    from .plans import quality

    t = _tables(spark, source)
    return quality.ventilated_without_order(t.readings, t.resp_orders, t.encounters, t.catalogue)


# --- clinical reports --------------------------------------------------------

def competing_stays(spark: SparkSession, source: str, as_of=None) -> DataFrame:
    from .plans import clinical

    t = _tables(spark, source)
    return clinical.competing_stays(t.readings, t.labs, t.encounters, t.catalogue, as_of or latest_tick(t))


def gas_staleness(spark: SparkSession, source: str, as_of=None) -> DataFrame:
    from .plans import clinical

    t = _tables(spark, source)
    return clinical.gas_staleness(t.roster, t.encounters, t.labs, as_of or latest_tick(t))


def hourly_vitals(spark: SparkSession, source: str) -> DataFrame:
    from .plans import clinical

    t = _tables(spark, source)
    return clinical.hourly_vitals(t.readings, t.encounters, t.catalogue)


def daily_vitals(spark: SparkSession, source: str) -> DataFrame:
    from .plans import clinical

    t = _tables(spark, source)
    return clinical.daily_vitals(t.readings, t.encounters, t.catalogue)


def setting_changes(spark: SparkSession, source: str) -> DataFrame:
    from .plans import clinical

    t = _tables(spark, source)
    return clinical.setting_changes(t.readings, t.catalogue)


def patient_timeline(spark: SparkSession, source: str) -> DataFrame:
    from .plans import clinical

    t = _tables(spark, source)
    return clinical.patient_timeline(t.readings, t.encounters)


def stay_summary(spark: SparkSession, source: str) -> DataFrame:
    from .plans import clinical

    t = _tables(spark, source)
    return clinical.stay_summary(t.readings, t.labs, t.encounters, t.resp_orders, t.catalogue)


def enrolment_overlaps(spark: SparkSession, source: str) -> DataFrame:
    from .plans import clinical

    return clinical.enrolment_overlaps(_tables(spark, source).roster)


# --- approximate statistics and scores ---------------------------------------

def approx_window_medians(spark: SparkSession, source: str, as_of=None) -> DataFrame:
    from .plans import approximate

    t = _tables(spark, source)
    return approximate.approx_window_medians(t.readings, t.encounters, t.catalogue, as_of or latest_tick(t))


def metric_quantiles(spark: SparkSession, source: str) -> DataFrame:
    from .plans import approximate

    t = _tables(spark, source)
    return approximate.metric_quantiles(t.readings, t.catalogue)


def approx_active_stays(spark: SparkSession, source: str) -> DataFrame:
    from .plans import approximate

    t = _tables(spark, source)
    return approximate.approx_active_stays(t.readings, t.encounters)


def approx_top_labels(spark: SparkSession, source: str) -> DataFrame:
    from .plans import approximate

    return approximate.approx_top_labels(_tables(spark, source).readings)


def vital_anomaly_scores(spark: SparkSession, source: str, start=None, end=None) -> DataFrame:
    """Score every stay-window of the period against a robust population model."""
    from .plans import anomaly, periodic
    from .session import work_dir

    t = _tables(spark, source)
    s, e = _period(t, start, end)
    medians = periodic.tick_medians(t.readings, t.encounters, t.catalogue, s, e)
    path = f"{work_dir(spark, 'vital_anomaly_scores')}/windows"  # learning takes two passes and scoring one
    medians.write.parquet(path)
    windows = spark.read.schema(medians.schema).parquet(path)
    model = anomaly.learn_robust_scales(windows)
    return anomaly.score_windows(windows, model, ["patient", "tick"])


# --- streams -------------------------------------------------------------------
# Each call runs the stream over everything available and returns its output;
# pass ``run_dir`` to resume a stream from its checkpoint.

def _run(spark: SparkSession, name: str, run_dir: str | None):
    from .session import work_dir
    from .streaming.sources import StreamRun

    return StreamRun(run_dir or work_dir(spark, name))


def stream_feed(spark: SparkSession, source: str, delay_minutes: int = 10, run_dir: str | None = None) -> DataFrame:
    """The feed produced continuously from the readings stream."""
    from .streaming import ticks

    use_utc(spark)
    return ticks.stream_feed(spark, source, _run(spark, "stream_feed", run_dir), delay_minutes)


def stream_window_medians(spark: SparkSession, source: str, delay_minutes: int = 10,
                          run_dir: str | None = None) -> DataFrame:
    """Per-stay window medians emitted once per final window."""
    from .streaming import ticks

    use_utc(spark)
    return ticks.stream_window_medians(spark, source, _run(spark, "stream_window_medians", run_dir), delay_minutes)


def stream_status(spark: SparkSession, source: str, run_dir: str | None = None) -> DataFrame:
    """Latest dispatch per study, kept up to date from the ledger stream."""
    from .streaming import ledger

    use_utc(spark)
    return ledger.stream_status(spark, source, _run(spark, "stream_status", run_dir))


def stream_audit_log(spark: SparkSession, source: str, run_dir: str | None = None) -> DataFrame:
    """Audit lines appended as dispatches reach the ledger."""
    from .streaming import ledger

    use_utc(spark)
    return ledger.stream_audit_log(spark, source, _run(spark, "stream_audit_log", run_dir))


def stream_dispatch_monitor(spark: SparkSession, source: str, run_dir: str | None = None) -> DataFrame:
    """One alert per silence of a study's dispatches."""
    from .streaming import ledger

    use_utc(spark)
    return ledger.stream_dispatch_monitor(spark, source, _run(spark, "stream_dispatch_monitor", run_dir))


def stream_readings_load(spark: SparkSession, source: str, run_dir: str | None = None) -> DataFrame:
    """Readings landed continuously by day, copies once."""
    from .streaming import readings

    use_utc(spark)
    return readings.stream_readings_load(spark, source, _run(spark, "stream_readings_load", run_dir))


def stream_late_readings(spark: SparkSession, source: str, delay_minutes: int = 0,
                         run_dir: str | None = None) -> DataFrame:
    """Readings that arrived too late for their tick, per stay and tick."""
    from .streaming import readings

    use_utc(spark)
    return readings.stream_late_readings(spark, source, _run(spark, "stream_late_readings", run_dir), delay_minutes)


def stream_label_counts(spark: SparkSession, source: str, run_dir: str | None = None) -> DataFrame:
    """Running count of readings per raw label and UTC hour."""
    from .streaming import readings

    use_utc(spark)
    return readings.stream_label_counts(spark, source, _run(spark, "stream_label_counts", run_dir))


# --- further reports ---------------------------------------------------------

def dispatch_latency(spark: SparkSession, source: str) -> DataFrame:
    """Per study and day, seconds from each tick to its dispatch."""
    from .plans import ledger

    return ledger.dispatch_latency(_tables(spark, source).ledger)


def ventilation_episodes(spark: SparkSession, source: str) -> DataFrame:
    """Per stay, the periods in which ventilator metrics were charted."""
    from .plans import clinical

    t = _tables(spark, source)
    return clinical.ventilation_episodes(t.readings, t.encounters, t.catalogue)


# --- research and upkeep -------------------------------------------------------

def gas_with_vitals(spark: SparkSession, source: str) -> DataFrame:
    """Each blood gas with the stay's median vitals of the five minutes before it."""
    from .plans import gases

    t = _tables(spark, source)
    return gases.gas_with_vitals(t.readings, t.labs, t.encounters, t.catalogue)


def gas_turnaround(spark: SparkSession, source: str) -> DataFrame:
    """Minutes between consecutive blood gases of ventilated patients."""
    from .plans import gases

    t = _tables(spark, source)
    return gases.gas_turnaround(t.readings, t.labs, t.encounters, t.catalogue)


def _landed_readings(t: ClinicalTables, landed: str | None, base: str) -> DataFrame:
    """The day-partitioned readings of the folder ``landed``; without one they are landed under ``base`` first."""
    from .sources.loaders import readings_landed, write_by_day

    if landed is None:
        landed = f"{base}/landed"
        write_by_day(readings_landed(t.readings)[0], f"{landed}/readings", in_time_order=True)
    return load_tables(t.spark, landed, landed=("readings",)).readings


def vitals_refresh(spark: SparkSession, source: str, since=None, until=None, landed: str | None = None,
                   table: str | None = None) -> DataFrame:
    """Bring the hourly vitals at ``table`` up to date; returns the hours that changed.

    ``landed`` is the folder that ``readings_load`` keeps; without it the readings are
    landed first.  By default the last 24 hours' arrivals are taken in.
    """
    from datetime import timedelta

    from .plans.refresh import refresh
    from .session import work_dir

    t = _tables(spark, source)
    base = work_dir(spark, "vitals_refresh")
    rows = _landed_readings(t, landed, base)
    if until is None:
        until = as_datetime_utc(rows.agg(F.max(F.unix_micros("stored_at")).alias("m")).first().m or 0)
    since = since if since is not None else to_utc_datetime(until) - timedelta(hours=24)
    return refresh(spark, rows, t.encounters, t.catalogue, since, until, table or f"{base}/hourly")


def feed_corrections(spark: SparkSession, source: str, start=None, end=None) -> DataFrame:
    """Fields of sent records that late readings would have changed."""
    from .plans import corrections

    t = _tables(spark, source)
    s, e = (start, end) if start is not None and end is not None else readings_span(t)
    return corrections.feed_corrections(t.readings, t.labs, t.encounters, t.roster, t.catalogue, s, e)


def pco2_estimate(spark: SparkSession, source: str, model: str | None = None) -> DataFrame:
    """Blood pCO2 estimated from bedside vitals, each stay by a model that hasn't seen it; saves one of all stays at ``model``."""
    from .plans import estimates, gases
    from .session import work_dir

    t = _tables(spark, source)
    rows = gases.gas_with_vitals(t.readings, t.labs, t.encounters, t.catalogue)
    return estimates.pco2_estimates(spark, rows, model or f"{work_dir(spark, 'pco2_estimate')}/model")


def desaturation_episodes(spark: SparkSession, source: str, limit: float = 90.0, gap_minutes: int = 10) -> DataFrame:
    """Per stay, the periods of low oxygen saturation."""
    from .plans import clinical

    t = _tables(spark, source)
    return clinical.desaturation_episodes(t.readings, t.catalogue, limit, gap_minutes)


def enrolment_coverage(spark: SparkSession, source: str) -> DataFrame:
    """Per enrolment, the share of its active ticks with a dispatch."""
    from .plans import ledger

    t = _tables(spark, source)
    return ledger.enrolment_coverage(t.roster, t.ledger)


def study_readings(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Each study's readings without patient identifiers, written to ``target`` as one folder per study."""
    from .plans import research
    from .schemas import STUDY_READINGS
    from .session import work_dir

    t = _tables(spark, source)
    path = target or f"{work_dir(spark, 'study_readings')}/studies"
    research.write_study_readings(research.study_readings(t.readings, t.encounters, t.roster, t.catalogue), path)
    return spark.read.schema(STUDY_READINGS).parquet(path).select(*STUDY_READINGS.names)


def audit_log_import(spark: SparkSession, log: str, target: str | None = None) -> DataFrame:
    """Dispatches recovered from the text log at ``log``; lines that can't be read go to ``quarantine`` under ``target``."""
    from .session import work_dir
    from .sources.audit_log import parse_audit_log, read_audit_log

    use_utc(spark)
    good, bad = parse_audit_log(read_audit_log(spark, log))
    bad.write.mode("append").text(f"{target or work_dir(spark, 'audit_log_import')}/quarantine")
    return good


def feed_run(spark: SparkSession, source: str, roster: str, as_of=None, target: str | None = None) -> DataFrame:
    """Run the feed once from the roster's CSV file and account for every enrolment.

    Under ``target`` it adds to ``outbox``, ``ledger``, ``audit``, ``skipped`` and
    ``rejected``; running the same instant again adds nothing.
    """
    from .plans import dispatch
    from .session import work_dir
    from .sources.tables import read_roster_csv

    t = _tables(spark, source)
    return dispatch.feed_run(t.readings, t.labs, t.encounters, read_roster_csv(spark, roster), t.catalogue, as_of or latest_tick(t),
                             target or work_dir(spark, "feed_run"))


def feed_own_status(spark: SparkSession, source: str, start=None, end=None, target: str | None = None) -> DataFrame:
    """Run the feed over a period and show each study's latest dispatch from the ledger it keeps under ``target``."""
    from .plans import dispatch
    from .session import work_dir

    t = _tables(spark, source)
    s, e = (start, end) if start is not None and end is not None else readings_span(t)
    return dispatch.own_status(t.readings, t.labs, t.encounters, t.roster, t.catalogue, s, e, target or work_dir(spark, "feed_own_status"))


def vitals_grid(spark: SparkSession, source: str, start=None, end=None, hold_minutes: int = 60, landed: str | None = None,
                table: str | None = None) -> DataFrame:
    """Vitals on an even five-minute grid with their ages, written by day to ``table`` in place of the period's earlier rows.

    ``landed`` is the folder that ``readings_load`` keeps, of which only the days that
    the period needs are read; without it the readings are landed first.
    """
    from datetime import timedelta

    from .functions.timefns import utc_date
    from .plans import grid
    from .session import work_dir
    from .sources.loaders import replace_period

    t = _tables(spark, source)
    base = work_dir(spark, "vitals_grid")
    rows = _landed_readings(t, landed, base)
    if start is None or end is None:
        first, last = readings_span(t)
        start, end = first, last + timedelta(minutes=hold_minutes)  # values are held after the last reading
    out = grid.vitals_grid(rows, t.encounters, t.catalogue, start, end, hold_minutes)
    path = table or f"{base}/grid"
    replace_period(out.withColumn("day", utc_date(F.col("tick"))), path, "tick", start, end)
    written = spark.read.schema(out.schema).parquet(path).select(*out.columns)
    return written.filter(F.col("tick").between(instant(start), instant(end)))


def setting_response(spark: SparkSession, source: str, delay_minutes: int = 15) -> DataFrame:
    """How the patient's vitals responded to each change of a ventilator setting."""
    from .plans import clinical, research
    from .session import work_dir

    t = _tables(spark, source)
    path = f"{work_dir(spark, 'setting_response')}/changes"  # they are read several times
    changes = clinical.setting_changes(t.readings, t.catalogue)
    changes.write.parquet(path)
    return research.setting_response(spark.read.schema(changes.schema).parquet(path), t.readings, t.encounters, t.catalogue, delay_minutes)


def matched_controls(spark: SparkSession, source: str, k: int = 3) -> DataFrame:
    """For each stay of an enrolled patient, the ``k`` most similar stays of patients in no study."""
    from .plans import research
    from .session import work_dir

    t = _tables(spark, source)
    profiles = research.stay_profiles(t.readings, t.encounters, t.roster, t.catalogue)
    path = f"{work_dir(spark, 'matched_controls')}/profiles"  # they are read several times
    profiles.write.parquet(path)
    return research.matched_controls(spark.read.schema(profiles.schema).parquet(path), k)


def catalogue_impact(spark: SparkSession, source: str, start=None, end=None) -> DataFrame:
    """What the feed would send differently with a mended label catalogue."""
    from .plans import corrections

    t = _tables(spark, source)
    s, e = (start, end) if start is not None and end is not None else readings_span(t)
    return corrections.catalogue_impact(t.readings, t.labs, t.encounters, t.roster, t.catalogue, s, e)


def privacy_audit(spark: SparkSession, source: str) -> DataFrame:
    """Dispatches without a valid enrolment, or with an identifier where the pseudonym belongs."""
    from .plans import privacy

    t = _tables(spark, source)
    return privacy.privacy_audit(t.ledger, t.roster, t.encounters)


def roster_suggestions(spark: SparkSession, source: str) -> DataFrame:
    """For enrolments whose record number matches no patient, the patients probably meant."""
    from .plans import roster_slips

    t = _tables(spark, source)
    return roster_slips.roster_suggestions(t.roster, t.encounters, t.readings)


def desaturation_risk(spark: SparkSession, source: str, horizon_minutes: int = 60, model: str | None = None) -> DataFrame:
    """At every tick, how likely a stay's oxygen saturation is to fall within the horizon; saves the model at ``model``."""
    from datetime import timedelta

    from .operators.vitals import accepted_readings
    from .plans import clinical, estimates, grid
    from .session import work_dir

    t = _tables(spark, source)
    first, last = readings_span(t)
    ticks = grid.vitals_grid(t.readings, t.encounters, t.catalogue, first, last + timedelta(minutes=60))
    last_seen = accepted_readings(t.readings, t.catalogue).groupBy("encounter_id").agg(F.max("ts").alias("last_ts"))
    return estimates.desaturation_risks(spark, ticks, clinical.desaturation_episodes(t.readings, t.catalogue), last_seen,
                                        model or f"{work_dir(spark, 'desaturation_risk')}/model", horizon_minutes)
