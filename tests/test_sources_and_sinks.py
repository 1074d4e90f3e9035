"""Roster CSV, delivery to a sender, ordering and unions, and the period plan
at one tick against the point-in-time plan."""

import os
import tempfile
from datetime import datetime

from oracle import rows
from wardflow import jobs
from wardflow.operators.enrolments import roster_load
from wardflow.operators.feed import sort_records, union_batches
from wardflow.sinks.dispatch import deliver
from wardflow.sources.tables import read_roster_csv


def test_roster_csv_keeps_text(spark):
    # A made-up roster file, as saved from a spreadsheet.
    folder = tempfile.mkdtemp(prefix="roster-")
    path = os.path.join(folder, "roster.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("numero_dossier,studyID,date_debut,date_fin\n")
        f.write("007,ST2,2024-01-01T00:00,2024-03-01T12:00\n")
        f.write(" R01 ,ST1,2024-01-01T00:00-05:00,TBD\n")
    raw = read_roster_csv(spark, path)
    assert [r.record_no for r in raw.collect()] == ["007", " R01 "]
    loaded = roster_load(raw).collect()
    assert [(r.record_no, r.study_id, r.start_ts) for r in loaded] == [("007", "ST2", datetime(2024, 1, 1))]


def test_deliver_calls_sender_per_entry(spark, sf001):
    outbox = jobs.outbox_write(spark, sf001)
    sent = spark.sparkContext.accumulator(0)

    def send(study_id, tick, payload):
        assert study_id and payload.startswith("[")
        sent.add(1)

    deliver(outbox, send)
    assert sent.value == outbox.count()


def test_sort_and_union(spark, sf001):
    feed = jobs.study_feed(spark, sf001)
    ordered = sort_records(feed).collect()
    assert [r.studyID for r in ordered] == sorted(r.studyID for r in ordered)
    both = union_batches(feed, feed.drop("vbg_po2"))
    assert both.count() == 2 * feed.count() and "vbg_po2" in both.columns


def test_one_period_tick_equals_point_in_time_feed(spark, sf001):
    tick = "2025-11-02T06:00:00"
    period = jobs.periodic_feed(spark, sf001, tick, tick).drop("tick")
    point = jobs.study_feed(spark, sf001, tick)
    assert rows(period.toPandas()) == rows(point.toPandas())
    assert point.count() > 0
