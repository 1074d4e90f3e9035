"""A hand-worked example: every row below is made up for the test.

As of 2024-03-01 12:00 the expected feed follows from the rules by hand:
closed windows, per-instant maxima, interpolated medians, the latest gas of
any site, a product of medians for minute ventilation, UTC enrolments.
"""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from wardflow.catalogue import Catalogue
from wardflow.plans import ledger as ledger_plans
from wardflow.plans import snapshot
from wardflow.schemas import ENCOUNTERS, LABS, LEDGER, READINGS, ROSTER_TEXT

AS_OF = datetime(2024, 3, 1, 12, 0, 0)


def ts(s):
    return datetime.fromisoformat(s)


READING_ROWS = [
    (1, "2024-03-01 11:54:59", "FC", 200.0),
    (1, "2024-03-01 11:55:00", "PEEP reglee", 9.0),
    (1, "2024-03-01 11:56:00", "FC", 100.0),
    (1, "2024-03-01 11:56:00", "FC", 110.0),
    (1, "2024-03-01 11:56:00", "FR", 20.0),
    (1, "2024-03-01 11:56:00", "Expiratory Tidal Volume", 200.0),
    (1, "2024-03-01 11:56:00", "O2 Concentration Setting", 40.0),
    (1, "2024-03-01 11:56:00", "Inspired O2 (FiO2) Setting", 50.0),
    (1, "2024-03-01 11:58:00", "Expired Tidal Volume", 900.0),
    (1, "2024-03-01 11:58:00", "SpO2", None),
    (1, "2024-03-01 12:00:00", "FC", 121.0),
    (1, "2024-03-01 12:00:00", "FR", 30.0),
    (1, "2024-03-01 12:00:00", "Expiratory Tidal Volume", 300.0),
    (1, "2024-03-01 12:00:01", "FC", 10.0),
    (2, "2024-03-01 11:57:00", "SpO2", 95.0),
    (2, "2024-03-01 11:58:00", "spo2", 50.0),
    (3, "2024-03-01 11:58:00", "SpO2", 91.0),
    (4, "2024-03-01 11:00:00", "FC", 80.0),
    (5, "2024-03-01 11:59:00", "FC", 90.0),
    (6, "2024-03-01 11:59:00", "SpO2", 98.0),
    (9, "2024-03-01 11:59:00", "FC", 70.0),
]

LAB_ROWS = [
    (1, "2024-02-28 00:00:00", "VEINEUX", 7.30, 50.0, 24.0, 40.0),
    (1, "2024-03-01 09:00:00", "ARTERIEL", 7.40, 40.0, 25.0, 90.0),
    (2, "2024-03-01 08:00:00", "VEINEUX", 7.35, 45.0, 23.0, 38.0),
    (2, "2024-03-01 08:00:00", "CAPILLAIRE", 7.38, 42.0, 22.0, 60.0),
    (3, "2024-02-27 23:59:59", "VEINEUX", 7.20, 60.0, 20.0, 35.0),
    (4, "2024-03-01 10:00:00", "VEINEUX", 7.33, 47.0, 22.0, 39.0),
]

ENCOUNTER_ROWS = [(1, "R01"), (2, "007"), (3, "R03"), (4, "R04"), (5, "R05"), (6, "R03")]

ROSTER_ROWS = [
    ("R04", "ST4", "2024-01-01T00:00", "2024-12-31T23:59"),
    ("R01", "ST1", "2024-01-01T00:00", "2024-12-31T23:59"),
    ("007", "ST2", "2024-01-01T00:00", "2024-03-01T12:00"),
    ("R03", "ST3", "2024-03-01T12:00", "2024-12-31T23:59"),
    ("R05", "ST5", "2024-01-01T00:00", "2024-03-01T11:59"),
]


@pytest.fixture(scope="module")
def tables(spark):
    readings = spark.createDataFrame(
        [(e, ts(t), lab, v, ts(t)) for e, t, lab, v in READING_ROWS], READINGS)
    labs = spark.createDataFrame([(e, ts(t), s, a, b, c, d) for e, t, s, a, b, c, d in LAB_ROWS], LABS)
    encounters = spark.createDataFrame(ENCOUNTER_ROWS, ENCOUNTERS)
    roster = spark.createDataFrame(ROSTER_ROWS, ROSTER_TEXT)
    return readings, labs, encounters, roster


def test_snapshot_rows(tables):
    readings, labs, encounters, _ = tables
    snap = snapshot.encounter_snapshot(readings, labs, encounters, Catalogue.default(), AS_OF)
    got = sorted((r.patient, r.bloodgastime) for r in snap.collect())
    assert got == sorted([
        (1, ts("2024-02-28 00:00:00")), (1, ts("2024-03-01 09:00:00")),
        (2, ts("2024-03-01 08:00:00")), (3, None), (5, None), (6, None)])


def test_study_feed(tables):
    readings, labs, encounters, roster = tables
    feed = snapshot.study_feed(readings, labs, encounters, roster, Catalogue.default(), AS_OF)
    rows = {r.studyID: r for r in feed.collect()}
    assert sorted(rows) == ["ST1", "ST2", "ST3"]
    st1 = rows["ST1"]
    assert st1.minimumTime == ts("2024-03-01 11:55:00")
    assert st1.fio2 == pytest.approx(0.5)
    assert st1.hr == pytest.approx(115.5)
    assert st1.rr == pytest.approx(25.0)
    assert st1.vt == pytest.approx(0.25)
    assert st1.mve == pytest.approx(6.25)
    assert st1.spo2 is None
    assert st1.BloodGasTime == ts("2024-03-01 09:00:00")
    assert st1.vbg_ph is None and st1.vbg_pco2 is None
    st2 = rows["ST2"]
    assert st2.record_no == "007"
    assert st2.minimumTime == ts("2024-03-01 11:57:00")
    assert st2.spo2 == pytest.approx(95.0)
    assert (st2.vbg_pco2, st2.vbg_ph) == (pytest.approx(45.0), pytest.approx(7.35))
    st3 = rows["ST3"]
    assert st3.minimumTime == ts("2024-03-01 11:59:00") and st3.spo2 == pytest.approx(98.0)
    assert st3.BloodGasTime is None
    for r in rows.values():
        assert r.vbg_be is None and r.vbg_o2sat is None and r.vbg_po2 is None


def test_skipped_enrolments(tables):
    readings, labs, encounters, roster = tables
    skipped = snapshot.skipped_enrolments(readings, labs, encounters, roster, Catalogue.default(), AS_OF)
    assert [(r.record_no, r.study_id, r.reason) for r in skipped.collect()] == [("R04", "ST4", "no_readings")]


def test_shuffled_and_repeated_readings_change_nothing(tables):
    readings, labs, encounters, roster = tables
    cat = Catalogue.default()
    base = snapshot.study_feed(readings, labs, encounters, roster, cat, AS_OF)
    noisy = readings.unionByName(readings).orderBy(F.rand(7))
    again = snapshot.study_feed(noisy, labs, encounters, roster, cat, AS_OF)
    assert sorted(map(tuple, base.collect())) == sorted(map(tuple, again.collect()))


def test_feed_equals_patient_records_plus_top1(tables):
    readings, labs, encounters, roster = tables
    cat = Catalogue.default()
    recs = snapshot.patient_records(readings, labs, encounters, cat, "R01", AS_OF, study_id="ST1").collect()
    assert len(recs) == 2
    best = max(recs, key=lambda r: r.BloodGasTime)
    feed = {r.studyID: r for r in snapshot.study_feed(readings, labs, encounters, roster, cat, AS_OF).collect()}
    assert best.BloodGasTime == feed["ST1"].BloodGasTime and best.hr == feed["ST1"].hr
    plain = snapshot.patient_records(readings, labs, encounters, cat, "R01", AS_OF).collect()
    assert {r.studyID for r in plain} == {"1"}


def test_dispatch_status_and_audit(spark):
    rows = [
        ("R01", "ST1", ts("2023-11-05 05:50:00"), "[]"),
        ("R01", "ST1", ts("2023-11-05 06:10:00"), "[]"),
        ("R06", "ST6", ts("2024-03-01 12:00:00"), "[]"),
        ("R07", "ST6", ts("2024-03-01 12:00:00"), "[]"),
    ]
    ledger = spark.createDataFrame(rows, LEDGER)
    status = {r.study_id: r for r in ledger_plans.dispatch_status(ledger).collect()}
    assert status["ST1"].sent_at == ts("2023-11-05 06:10:00")
    assert status["ST6"].record_no == "R06"
    lines = sorted(r.line for r in ledger_plans.audit_log(ledger).collect())
    assert "R01 avec StudyID ST1 a envoyé un JSON le 2023-11-05 01:50:00" in lines
    assert "R01 avec StudyID ST1 a envoyé un JSON le 2023-11-05 01:10:00" in lines
