"""Reports over the dispatch ledger: status, audit, counts, gaps, faults, extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.payloads import TIME_FORMAT, TIME_SHAPE, decode_payloads, one_json_value
from ..functions.timefns import TICK_US, covered_ticks, floor_tick, floor_tick_us, instant, local_date, shift, tick_range, within
from ..operators.enrolments import roster_load
from ..operators.labs import next_sample_time
from ..operators.ranking import latest_per_key
from ..operators.sequences import DAY_US, running_total, silences
from ..schemas import FEED_COLUMNS
from ..sinks.dispatch import audit_line

def dispatch_status(ledger: DataFrame) -> DataFrame:
    """Latest dispatch per study, compared as instants; ties go to the lowest
    record number (binary order)."""
    top = latest_per_key(ledger.select("study_id", "record_no", "sent_at", "payload"), ["study_id"],
                         [F.col("sent_at").desc(), F.col("record_no").asc(), F.col("payload").asc()])
    return top


def audit_log(ledger: DataFrame) -> DataFrame:
    """One French sentence per ledger row, send time in Montreal local time."""
    return ledger.select("record_no", "sent_at",
                         audit_line(F.col("record_no"), F.col("study_id"), F.col("sent_at")).alias("line"))


def dispatch_counts_daily(ledger: DataFrame) -> DataFrame:
    return (ledger.withColumn("day", local_date(F.col("sent_at")))
            .groupBy("study_id", "day")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.count_distinct("record_no", "sent_at").alias("n_distinct"),
                 F.min("sent_at").alias("first_sent"), F.max("sent_at").alias("last_sent")))


def dispatch_gaps(ledger: DataFrame, gap_seconds: int = 450) -> DataFrame:
    """Consecutive distinct send times of an enrolment more than ``gap_seconds`` apart."""
    gaps = silences(ledger, ["record_no", "study_id"], "sent_at", gap_seconds * 1_000_000)
    secs = (F.unix_micros("resumed_at") - F.unix_micros("silence_start")) / F.lit(1_000_000.0)
    return gaps.select("record_no", "study_id", F.col("silence_start").alias("gap_start"), F.col("resumed_at").alias("gap_end"),
                       (F.floor(secs / F.lit(300.0) + F.lit(0.5)) - 1).cast("bigint").alias("missed_ticks"))


def dispatch_duplicates(ledger: DataFrame) -> DataFrame:
    return (ledger.groupBy("study_id", "sent_at")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("record_no").alias("n_patients"),
                 (F.min("payload") == F.max("payload")).alias("same_payload"))
            .filter(F.col("n_rows") > 1))


def payload_validation(ledger: DataFrame) -> DataFrame:
    """The first fault of each stored payload against the 18-field contract."""
    p = F.col("payload")
    valid = one_json_value(p)
    n = F.json_array_length(p)
    keys = F.expr("transform(from_json(payload, 'array<map<string,string>>'), e -> map_keys(e))")
    objects = F.expr("from_json(payload, 'array<map<string,string>>')")
    expected = F.array(*[F.lit(c) for c in FEED_COLUMNS])
    missing = F.exists(keys, lambda k: F.size(F.array_except(expected, k)) > 0)
    extra = F.exists(keys, lambda k: F.size(F.array_except(k, expected)) > 0)
    studies = F.transform(objects, lambda e: e["studyID"])
    mismatch = F.exists(studies, lambda s: ~s.eqNullSafe(F.col("study_id")))

    def bad_time(field: str):
        vals = F.transform(objects, lambda e: e[field])
        return F.exists(vals, lambda v: v.isNotNull() & (
            ~v.rlike(TIME_SHAPE) | F.try_to_timestamp(v, F.lit(TIME_FORMAT)).isNull()))

    fault = (F.when(~valid, F.lit("invalid_json"))
             .when(n.isNull(), F.lit("not_array"))
             .when(n == 0, F.lit("empty"))
             .when(objects.isNull() | F.exists(objects, lambda e: e.isNull()), F.lit("missing_field"))
             .when(missing, F.lit("missing_field"))
             .when(extra, F.lit("extra_field"))
             .when(mismatch, F.lit("study_mismatch"))
             .when(bad_time("minimumTime") | bad_time("BloodGasTime"), F.lit("bad_time")))
    return (ledger.select("record_no", "study_id", "sent_at", fault.alias("fault"))
            .filter(F.col("fault").isNotNull()))


def study_extract(ledger: DataFrame, start, end) -> DataFrame:
    """Every distinct decoded record sent in ``[start, end]``, per study."""
    rows = decode_payloads(ledger.filter(F.col("sent_at").between(instant(start), instant(end))),
                           keep=["study_id", "sent_at"])
    return rows.distinct()


def status_history(ledger: DataFrame, start, end) -> DataFrame:
    """Per tick of the period, the status page as it stood: for each study the
    latest dispatch sent at or before the tick.

    Each study's dispatches are given validity intervals (until the next later
    dispatch) and exploded into the ticks they cover, so the result is built
    without pairing every tick with every earlier dispatch.
    """
    lo, hi = tick_range(start, end)
    lo_ts, hi_ts = F.timestamp_micros(F.lit(lo)), F.timestamp_micros(F.lit(hi))
    best = latest_per_key(ledger.select("study_id", "record_no", "sent_at"), ["study_id", "sent_at"],
                          [F.col("record_no").asc()])
    best = next_sample_time(best, "study_id", "sent_at")
    until = F.coalesce(shift(F.col("next_ts"), -1), hi_ts)
    return (best.filter(F.col("sent_at") <= hi_ts)
            .withColumn("tick", F.explode(covered_ticks(F.greatest("sent_at", lo_ts), F.least(until, hi_ts))))
            .select("tick", "study_id", "record_no", "sent_at"))


def study_summary(roster_text: DataFrame, ledger: DataFrame) -> DataFrame:
    r = roster_load(roster_text).groupBy("study_id").agg(
        F.count_distinct("record_no").alias("n_patients"), F.min("start_ts").alias("first_start"),
        F.max("end_ts").alias("last_end"))
    l_ = ledger.groupBy("study_id").agg(F.count(F.lit(1)).alias("n_dispatches"),
                                        F.max("sent_at").alias("last_sent"))
    j = r.join(l_, "study_id", "full")
    return j.select("study_id", F.coalesce("n_patients", F.lit(0)).cast("bigint").alias("n_patients"),
                    "first_start", "last_end",
                    F.coalesce("n_dispatches", F.lit(0)).cast("bigint").alias("n_dispatches"), "last_sent")


def ledger_reconcile(due: DataFrame, ledger: DataFrame, start, end) -> DataFrame:
    """Compare records due per tick with what the ledger shows was sent."""
    lo, hi = tick_range(start, end)
    d = due.select("record_no", F.col("studyID").alias("study_id"), "tick").distinct().withColumn("_due", F.lit(True))
    sent = within(ledger, lo, hi + TICK_US - 1, "sent_at")  # on the stored column, so that it reaches the scan
    s = (sent.select("record_no", "study_id", floor_tick(F.col("sent_at")).alias("tick")).distinct().withColumn("_sent", F.lit(True)))
    j = d.join(s, ["record_no", "study_id", "tick"], "full")
    return j.select("record_no", "study_id", "tick",
                    F.when(F.col("_due") & F.col("_sent"), F.lit("both"))
                    .when(F.col("_due"), F.lit("due_only")).otherwise(F.lit("sent_only")).alias("status"))



def dispatch_latency(ledger: DataFrame, late_seconds: int = 60) -> DataFrame:
    """Per study and UTC day of the tick: how long after its five-minute tick
    each dispatch was sent (mean and maximum seconds, and how many were more
    than ``late_seconds`` late), to watch the feed's punctuality."""
    tick = floor_tick(F.col("sent_at"))
    delay = (F.unix_micros("sent_at") - F.unix_micros(tick)) / F.lit(1_000_000.0)
    return (ledger.withColumn("_delay", delay).withColumn("day", F.to_date(tick))
            .groupBy("study_id", "day")
            .agg(F.count(F.lit(1)).alias("n"), F.avg("_delay").alias("mean_delay_s"),
                 F.max("_delay").alias("max_delay_s"),
                 F.count(F.when(F.col("_delay") > late_seconds, 1)).alias("n_late")))


def enrolment_coverage(roster_text: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per enrolment, the share of its active ticks at which a record was sent.

    Sent ticks are counted once, by running totals over each patient and study; an
    enrolment takes the total at its end less the total before its start.  So it costs
    two rows, however long it is and however many enrolments overlap.
    """
    keys = ["record_no", "study_id"]
    enrolments = roster_load(roster_text)
    sent = ledger.filter(F.col("sent_at").isNotNull()).select(*keys, floor_tick(F.col("sent_at")).alias("at")).distinct()
    # At one instant a start comes before the tick and an end after it.
    ends = enrolments.select(*keys, "start_ts", "end_ts", F.inline(F.array(
        F.struct(F.col("start_ts").alias("at"), F.lit(0).alias("place"), F.lit(-1).alias("sign")),
        F.struct(F.col("end_ts").alias("at"), F.lit(2).alias("place"), F.lit(1).alias("sign")))))
    events = (sent.withColumns({"place": F.lit(1), "n": F.lit(1)})
              .unionByName(ends.withColumn("n", F.lit(0)), allowMissingColumns=True))
    us = F.unix_micros("at")
    totals = running_total(events, keys, ["at", "place"], us - F.pmod(us, F.lit(DAY_US)), "n").filter(F.col("place") != 1)
    counted = totals.groupBy(*keys, "start_ts", "end_ts").agg(F.sum(F.col("sign") * F.col("running_total")).alias("n"))
    first = floor_tick_us(F.unix_micros("start_ts") + F.lit(TICK_US - 1))
    active = F.greatest(F.lit(0), (floor_tick_us(F.unix_micros("end_ts")) - first) / F.lit(TICK_US) + 1).cast("bigint")
    return (counted.withColumn("ticks_active", active)
            .withColumn("ticks_sent", F.when(F.col("ticks_active") > 0, F.col("n")).otherwise(0).cast("bigint"))
            .select(*keys, "start_ts", "end_ts", "ticks_active", "ticks_sent",
                    F.when(F.col("ticks_active") > 0, F.col("ticks_sent") / F.col("ticks_active")).alias("share")))
