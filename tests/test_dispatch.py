"""Dispatch sinks: a rerun of a tick changes nothing; a replay resumes."""

import tempfile

from pyspark.sql import functions as F

from wardflow import jobs
from wardflow.sinks.dispatch import read_ledger, read_outbox


def paths():
    base = tempfile.mkdtemp(prefix="dispatch-")
    return f"{base}/ledger", f"{base}/outbox", f"{base}/audit"


def test_feed_dispatch_is_idempotent(spark, sf001):
    p = paths()
    first = jobs.feed_dispatch(spark, sf001, paths=p).collect()
    again = jobs.feed_dispatch(spark, sf001, paths=p).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, again))
    ledger = read_ledger(spark, p[0])
    assert ledger.count() == len(first)
    assert ledger.select("record_no", "study_id", "sent_at").distinct().count() == len(first)
    outbox = read_outbox(spark, p[1])
    assert outbox.count() == len(first)
    assert "record_no" not in outbox.columns
    feed = jobs.study_feed(spark, sf001).count()
    assert feed == len(first)
    assert spark.read.text(p[2]).count() == len(first)


def test_backfill_resumes_and_adds_no_duplicates(spark, sf001):
    p = paths()
    start, end = "2025-11-01T00:00:00", "2025-11-01T06:00:00"
    part = jobs.feed_backfill(spark, sf001, start, "2025-11-01T03:00:00", paths=p).count()
    full = jobs.feed_backfill(spark, sf001, start, end, paths=p)
    rows = full.collect()
    keys = {(r.record_no, r.study_id, r.sent_at) for r in rows}
    assert len(keys) == len(rows) >= part
    expected = jobs.periodic_feed(spark, sf001, start, end).count()
    assert len(rows) == expected
    again = jobs.feed_backfill(spark, sf001, start, end, paths=p).count()
    assert again == expected


def test_catch_up_dispatches_only_missing_ticks(spark, sf001):
    p = paths()
    new = jobs.feed_catch_up(spark, sf001, paths=p)
    last = jobs._tables(spark, sf001).ledger.agg(F.max("sent_at")).first()[0]
    assert new.filter(F.col("sent_at") <= last).count() == 0
    assert new.count() > 0


def test_outbox_holds_each_entry_once(spark, sf001):
    from wardflow.sinks.dispatch import write_outbox

    path = tempfile.mkdtemp(prefix="outbox-") + "/outbox"
    ledger = jobs._tables(spark, sf001).ledger
    write_outbox(ledger, path)
    first = read_outbox(spark, path).count()
    write_outbox(ledger, path)
    assert read_outbox(spark, path).count() == first
    assert first == ledger.select("study_id", "sent_at", "payload").distinct().count()


def test_a_complete_run_leaves_everything_on_disk_once(spark, sf001):
    target = tempfile.mkdtemp(prefix="run-")
    records = jobs.study_feed(spark, sf001, target=target).count()
    skipped = jobs.skipped_enrolments(spark, sf001).count()
    assert records > 0
    for _ in range(2):
        assert read_ledger(spark, f"{target}/ledger").count() == records
        assert read_outbox(spark, f"{target}/outbox").count() == records
        assert spark.read.text(f"{target}/audit").count() == records
        assert spark.read.parquet(f"{target}/skipped").count() == skipped
        jobs.study_feed(spark, sf001, target=target)


def test_audit_log_keeps_earlier_lines(spark, sf001):
    target = tempfile.mkdtemp(prefix="audit-") + "/log"
    lines = jobs.audit_log(spark, sf001, target=target).count()
    jobs.audit_log(spark, sf001, target=target)
    assert spark.read.text(target).count() == 2 * lines
