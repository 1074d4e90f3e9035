"""Late and out-of-order data is added to what is there; nothing recorded is lost."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from wardflow import jobs
from wardflow.functions.payloads import decode_payloads
from wardflow.operators.enrolments import blank_to_null
from wardflow.plans.ledger import payload_validation
from wardflow.sinks.dispatch import read_ledger, write_ledger
from wardflow.streaming.ledger import stream_dispatch_monitor
from wardflow.streaming.sources import StreamRun

LEDGER = "record_no string, study_id string, sent_at timestamp, payload string"
NOON = dt.datetime(2025, 11, 2, 12, 0, 3)


def test_earlier_period_is_filled_after_a_later_one(spark, sf001):
    base = tempfile.mkdtemp(prefix="late-")
    p = f"{base}/ledger", f"{base}/outbox", f"{base}/audit"
    jobs.feed_backfill(spark, sf001, "2025-11-01T03:00:00", "2025-11-01T03:30:00", paths=p)
    both = jobs.feed_backfill(spark, sf001, "2025-11-01T02:00:00", "2025-11-01T03:30:00", paths=p).count()
    assert both == jobs.periodic_feed(spark, sf001, "2025-11-01T02:00:00", "2025-11-01T03:30:00").count()


def test_ledger_keeps_earlier_rows_of_a_tick(spark):
    path = tempfile.mkdtemp(prefix="late-") + "/ledger"
    for record in ("1", "2", "2"):  # made-up patients
        write_ledger(spark.createDataFrame([(record, "s", NOON, "[]")], LEDGER), path)
    assert {r.record_no for r in read_ledger(spark, path).collect()} == {"1", "2"}
    assert read_ledger(spark, path).count() == 2


def test_payload_with_text_after_it_is_invalid(spark):
    # Deliberately damaged payloads, made up for this test.
    good = '[{"studyID":"s","minimumTime":"2025-11-02T12:00:00Z"}]'
    rows = spark.createDataFrame([("1", "s", NOON, p) for p in (good, good + " x", good + good)], LEDGER)
    assert payload_validation(rows).filter("fault = 'invalid_json'").count() == 2
    assert [r.minimumTime for r in decode_payloads(rows).collect()] == [dt.datetime(2025, 11, 2, 12)]


def test_any_white_space_is_trimmed(spark):
    rows = spark.createDataFrame([("\t",), (" 12\t",)], "c string").select(blank_to_null(F.col("c")).alias("c"))
    assert [r.c for r in rows.collect()] == [None, "12"]


def test_a_late_send_ends_the_silence_it_falls_in(spark):
    folder = tempfile.mkdtemp(prefix="sends-")
    at = lambda minute: NOON + dt.timedelta(minutes=minute)
    for minutes in [(0, 20, 60), (10,)]:  # made-up sends; the last one arrives late
        rows = [("1", "s", at(m), "[]") for m in minutes]
        spark.createDataFrame(rows, LEDGER).coalesce(1).write.mode("append").parquet(f"{folder}/ledger.parquet")
    run = StreamRun(tempfile.mkdtemp(prefix="run-"))
    found = stream_dispatch_monitor(spark, folder, run, max_files_per_trigger=1).selectExpr(
        "unix_seconds(resumed_at) - unix_seconds(silence_start) AS seconds").collect()
    assert [r.seconds for r in found] == [2400]
