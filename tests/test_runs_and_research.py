"""Feed runs, corrections and research data sets on rows made up for the tests, with results worked out by hand."""

import json
import os
import tempfile
from datetime import datetime, timedelta

import pytest
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import functions as F

from wardflow import jobs
from wardflow.catalogue import Catalogue
from wardflow.operators.nearest import nearest_profiles
from wardflow.operators.sequences import running_total
from wardflow.plans import clinical, corrections, estimates, gases, ledger, privacy, research, roster_slips
from wardflow.plans.dispatch import feed_run, own_status
from wardflow.schemas import ENCOUNTERS, LABS, LEDGER, READINGS, ROSTER_TEXT
from wardflow.sinks.dispatch import read_ledger, read_outbox, write_outbox
from wardflow.sources.audit_log import parse_audit_log
from wardflow.sources.tables import read_roster_csv

CAT = Catalogue.default()


def at(text, day="2024-03-01"):
    return datetime.fromisoformat(f"{day} {text}")


def readings(spark, rows):
    """(stay, time, label, value, minutes until it was stored)."""
    return spark.createDataFrame([(e, at(t), lab, v, at(t) + timedelta(minutes=late)) for e, t, lab, v, late in rows], READINGS)


def tables(spark):
    r = readings(spark, [(1, "11:58:00", "FC", 100.0, 0), (1, "11:59:00", "FC", 120.0, 30), (1, "11:59:00", "FC", 120.0, 60),
                         (2, "11:57:00", "SpO2", 95.0, 20), (3, "11:57:00", "SpO2", 91.0, 0), (9, "11:57:00", "SpO2", 90.0, 0)])
    labs = spark.createDataFrame([(3, at("09:00:00"), "VEINEUX", 7.3, 50.0, 24.0, 40.0)], LABS)
    stays = spark.createDataFrame([(1, "R1"), (2, "R2"), (3, "R3"), (4, "R3"), (5, "R5")], ENCOUNTERS)
    day = ("2024-03-01T00:00", "2024-03-01T23:00")
    roster = spark.createDataFrame([("R1", "S1", *day), ("R1", "S1", *day), ("R2", "S2", *day), ("R3", "S1", *day), ("R5", "S3", *day), ("R7", "S3", *day),
                                    ("R1", "S9", "2024-03-02T00:00", "2024-03-03T00:00"), ("R1", " ", *day), ("R1", "S1", "TBD", day[1])], ROSTER_TEXT)
    return r, labs, stays, roster


def found(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_corrections_of_late_readings(spark):
    r, labs, stays, roster = tables(spark)
    got = corrections.feed_corrections(r, labs, stays, roster, CAT, at("11:55:00"), at("12:00:00"))
    noon = at("12:00:00")
    assert found(got) == sorted([(noon, "R1", "S1", "hr", 100.0, 110.0, True), (noon, "R2", "S2", "spo2", None, 95.0, False)], key=str)


def test_run_accounts_for_every_enrolment_and_can_be_repeated(spark):
    r, labs, stays, roster = tables(spark)
    base = tempfile.mkdtemp(prefix="run-")
    roster.coalesce(1).write.option("header", True).csv(f"{base}/roster.csv")
    noon = at("12:00:00")
    expected = sorted([("R1", "S1", "sent", noon), ("R2", "S2", "sent", noon), ("R3", "S1", "sent", noon), ("R5", "S3", "no_readings", None),
                       ("R7", "S3", "no_stay", None), ("R1", "S9", "inactive", None)], key=str)
    for _ in range(2):
        assert found(feed_run(r, labs, stays, read_roster_csv(spark, f"{base}/roster.csv"), CAT, noon, f"{base}/out")) == expected
        assert read_ledger(spark, f"{base}/out/ledger").count() == read_outbox(spark, f"{base}/out/outbox").count() == 3
        assert spark.read.text(f"{base}/out/audit").count() == 3
        assert sorted(x.reason for x in spark.read.parquet(f"{base}/out/rejected").collect()) == ["bad_start", "missing_study_id"]
    feed_run(r, labs, stays, roster, CAT, at("12:01:00"), f"{base}/out")  # other runs' entries stay
    assert read_ledger(spark, f"{base}/out/ledger").count() == 6


def test_status_of_own_runs_has_the_latest_gas_of_an_earlier_day(spark):
    r, _, stays, roster = tables(spark)
    labs = spark.createDataFrame([(2, at(t, d), "VEINEUX", ph, 50.0, 24.0, 40.0) for t, d, ph in [
        ("08:00:00", "2024-02-29", 7.1), ("23:59:00", "2024-02-29", 7.2), ("12:01:00", "2024-03-01", 7.4)]], LABS)
    got = own_status(r, labs, stays, roster, CAT, at("12:00:00"), at("12:00:00"), tempfile.mkdtemp(prefix="own-"))
    assert [json.loads(x.payload)[0]["vbg_ph"] for x in got.collect() if x.study_id == "S2"] == [7.2]


def test_status_of_own_runs_in_any_order(spark):
    r, labs, stays, roster = tables(spark)
    pieces = [("12:00:00", "12:05:00"), ("11:55:00", "12:00:00")]
    results = []
    for order in (pieces, pieces[::-1]):
        folder = tempfile.mkdtemp(prefix="own-")
        for lo, hi in order:
            own_status(r, labs, stays, roster, CAT, at(lo), at(hi), folder)
        results.append(found(own_status(r, labs, stays, roster, CAT, at("11:55:00"), at("12:05:00"), folder)))
    assert results[0] == results[1]
    assert [x[:4] for x in results[0]] == [("S1", "R1", at("12:00:00"), 2), ("S2", "R2", at("12:00:00"), 1)]


def test_rewriting_a_tick_replaces_its_outbox_entries(spark):
    path = tempfile.mkdtemp(prefix="outbox-") + "/outbox"
    rows = lambda *x: spark.createDataFrame([("R", s, at(t), p) for s, t, p in x], LEDGER)
    write_outbox(rows(("a", "12:00:01", "old"), ("b", "12:00:01", "old"), ("a", "12:05:01", "other tick")), path)
    write_outbox(rows(("a", "12:00:02", "new")), path)
    assert sorted(x.payload for x in read_outbox(spark, path).collect()) == ["new", "other tick"]


def test_desaturations_across_buckets(spark):
    times = [("10:55:00", 89.0), ("10:59:00", 85.0), ("11:01:00", 88.0), ("11:02:00", 0.0), ("11:11:00", 80.0), ("11:12:00", 90.0), ("11:13:00", 70.0),
             ("11:24:00", 60.0), ("11:25:00", float("nan")), ("11:26:00", None), ("11:34:00", 61.0)]
    r = readings(spark, [(1, t, "SpO2", v, 0) for t, v in times] * 2)
    assert found(clinical.desaturation_episodes(r, CAT)) == sorted(
        [(1, at("10:55:00"), at("11:11:00"), 4, 80.0), (1, at("11:13:00"), at("11:13:00"), 1, 70.0), (1, at("11:24:00"), at("11:34:00"), 2, 60.0)], key=str)


def test_gases_of_ventilated_patients(spark):
    r = readings(spark, [(1, t, "PEEP Setting", None, 0) for t in ("08:00:00", "09:00:00", "10:00:01", "10:30:00")] + [(1, "08:56:00", "FC", 90.0, 0)])
    labs = spark.createDataFrame([(1, at(t), s, None, 40.0, None, None) for t, s in [("08:10:00", None), ("09:00:00", "ARTERIEL"), ("09:00:00", "VEINEUX"),
                                                                                 ("10:10:00", "x"), ("10:30:00", "x"), ("10:31:00", "x")]], LABS)
    stays = spark.createDataFrame([(1, "R1")], ENCOUNTERS)
    assert found(gases.gas_turnaround(r, labs, stays, CAT)) == sorted([(1, at("08:10:00"), at("09:00:00"), 50.0), (1, at("10:10:00"), at("10:30:00"), 20.0)], key=str)
    near = gases.gas_with_vitals(r, labs, stays, CAT).select("bloodgastime", "minimumtime", "hr", "abg_pco2", "vbg_pco2", "cbg_pco2")
    assert found(near) == sorted([(at("09:00:00"), at("08:56:00"), 90.0, 40.0, 40.0, None), (at("10:30:00"), at("10:30:00"), None, None, None, None),
                                  (at("10:31:00"), at("10:30:00"), None, None, None, None)], key=str)


def test_coverage_counts_each_tick_once(spark):
    roster = spark.createDataFrame([("1", "s", "2024-03-01T12:00", "2024-03-01T12:10"), ("1", "s", "2024-03-01T12:01", "2024-03-02T12:04"),
                                    ("1", "s", "2024-03-01T13:00", "2024-03-01T12:00"), ("2", "s", "2024-03-01T12:01", "2024-03-01T12:04")], ROSTER_TEXT)
    sent = spark.createDataFrame([("1", "s", at(t), "[]") for t in ("12:00:03", "12:00:09", "12:04:59", "12:10:00", "12:14:59")] + [("1", "other", at("12:05:00"), "[]")], LEDGER)
    got = {(r.record_no, r.start_ts): (r.ticks_active, r.ticks_sent, r.share) for r in ledger.enrolment_coverage(roster, sent).collect()}
    assert got == {("1", at("12:00:00")): (3, 2, 2 / 3), ("1", at("12:01:00")): (288, 1, 1 / 288), ("1", at("13:00:00")): (0, 0, None), ("2", at("12:01:00")): (0, 0, None)}


def test_running_total_over_stretches(spark):
    rows = spark.createDataFrame([("a", i, i) for i in range(20)] + [("b", 5, 7)], "k string, i int, n int")
    got = running_total(rows, ["k"], ["i"], F.floor(F.col("i") / 3), "n")
    assert {(r.k, r.i): r.running_total for r in got.collect()} == {("a", i): i * (i + 1) // 2 for i in range(20)} | {("b", 5): 7}


def test_study_readings_carry_no_identifier(spark):
    r = readings(spark, [(70001, "10:00:00", "FiO2 mesuree", 40.0, 0), (70001, "10:00:00", "O2 Concentration Setting", 50.0, 0), (70001, "23:30:00", "FC", 1.0, 0),
                         (70002, "23:30:00", "FC", 1.0, 0), (70003, "11:00:00", "FC", None, 0)])
    stays = spark.createDataFrame([(70001, "80001"), (70002, "80001"), (70003, "80002")], ENCOUNTERS)
    roster = spark.createDataFrame([(p, "study/1", "2024-03-01T00:00", "2024-03-01T23:00") for p in ("80001", "80001", "80002")], ROSTER_TEXT)
    rows = research.study_readings(r, stays, roster, CAT)
    assert found(rows) == [("study/1", 1, at("10:00:00"), "fio2", 0.5), ("study/1", 2, at("11:00:00"), "hr", None)]
    path = tempfile.mkdtemp(prefix="study-") + "/out"
    research.write_study_readings(rows, path)
    assert len([d for d in os.listdir(path) if d.startswith("study_id=")]) == 1
    assert set(spark.read.parquet(path).columns) == {"study_id", "stay_no", "ts", "metric", "value"}


def test_audit_lines_back_to_instants(spark):
    line = lambda who, study, time: f"{who} avec StudyID {study} a envoyé un JSON le {time}"
    lines = [line("007", "S 1", "2025-11-02 00:59:59"), line("007", "S 1", "2025-11-02 01:30:00"), line("007", "S 1", "2025-11-02 01:30:00"),
             line("007", "S 1", "2025-11-02 02:00:00"), line("1", "a avec StudyID b a envoyé un JSON le c", "2025-07-01 12:00:00"),
             line("1", "s", "2025-03-09 02:30:00"), line("1", "s", "2025-02-30 12:00:00"), line("1", "s", "2025-07-01 12:00:00 "), "", "something else"]
    good, bad = parse_audit_log(spark.createDataFrame([(x,) for x in lines], "value string"))
    assert found(good) == sorted([("007", "S 1", at("04:59:59", "2025-11-02"), False, 1), ("007", "S 1", at("05:30:00", "2025-11-02"), True, 2),
                                  ("007", "S 1", at("07:00:00", "2025-11-02"), False, 1),
                                  ("1", "a avec StudyID b a envoyé un JSON le c", at("16:00:00", "2025-07-01"), False, 1)], key=str)
    assert sorted(r.value for r in bad.collect()) == sorted(lines[5:])


def test_suggestions_for_mistyped_record_numbers(spark):
    day = ("2024-03-01T00:00", "2024-03-01T12:00")
    typed = ["0123", "1243", "1235", "234", "12345", "9999", "1234", "aB", "1"]
    roster = spark.createDataFrame([(t, "s", *day) for t in typed * 2] + [("9999", "s2", *day)], ROSTER_TEXT)
    stays = spark.createDataFrame([(1, "1234"), (2, "1234"), (3, "123"), (4, "ab"), (5, None), (6, "1324")], ENCOUNTERS)
    r = readings(spark, [(2, "11:00:00", "FC", 1.0, 0), (2, "11:00:00", "FC", 1.0, 0), (3, "13:00:00", "FC", 1.0, 0)])
    got = {(a, b, c, d) for a, _, b, c, d in roster_slips.roster_suggestions(roster, stays, r).collect()}
    assert got == {("0123", "123", "zeros", False), ("1243", "1234", "swapped", True), ("1243", "123", "extra", False), ("1235", "1234", "replaced", True),
                   ("1235", "123", "extra", False), ("234", "1234", "missing", True), ("12345", "1234", "extra", True), ("9999", None, None, None),
                   ("aB", "ab", "replaced", False), ("1", None, None, None)}
    assert roster_slips.roster_suggestions(roster, stays, r).count() == 11


def test_dispatches_that_broke_privacy(spark):
    roster = spark.createDataFrame([("R1", "s", "2024-03-01T12:00", "2024-03-01T12:05")], ROSTER_TEXT)
    stays = spark.createDataFrame([(70001, "R1"), (70002, None)], ENCOUNTERS)
    rows = [("R1", "s", at("12:09:59"), '[{"studyID":"s"}]'), ("R1", "s", at("12:10:00"), "[]"), ("R1", "s", at("12:10:00"), "broken"),
            ("R1", "s", at("12:01:00"), '[{"studyID":" 70002 "}]'), ("R2", "s", at("12:01:00"), '[{"studyID":"R1"}]')]
    got = privacy.privacy_audit(spark.createDataFrame(rows, LEDGER), roster, stays)
    assert found(got) == sorted([("R1", "s", at("12:10:00"), "not_enrolled", 2), ("R1", "s", at("12:01:00"), "identifier", 1),
                                 ("R2", "s", at("12:01:00"), "not_enrolled", 1), ("R2", "s", at("12:01:00"), "identifier", 1)], key=str)


def test_responses_to_a_setting(spark):
    r = readings(spark, [(1, t, "PEEP Setting", v, 0) for t, v in [("10:00:00", 5.0), ("10:10:00", 8.0), ("10:25:00", 6.0)] * 2]
                 + [(1, t, "SpO2", v, 0) for t, v in [("10:05:00", 90.0), ("10:10:00", 92.0), ("10:25:00", 97.0)]] + [(9, "10:00:00", "PEEP Setting", 1.0, 0), (9, "10:01:00", "PEEP Setting", 2.0, 0)])
    stays = spark.createDataFrame([(1, "R1")], ENCOUNTERS)
    got = research.setting_response(clinical.setting_changes(r, CAT), r, stays, CAT).select("ts", "n_other", "spo2_before", "spo2_after", "hr_before")
    assert found(got) == [(at("10:10:00"), 1, 91.0, 97.0, None), (at("10:25:00"), 0, 97.0, None, None)]


def gas_rows(spark, own_value):
    columns = ["patient long", "bloodgastime timestamp", *(f"{c} double" for c in (*estimates.PLAUSIBLE, *estimates.SITE_PCO2.values()))]
    rows = []
    for i in range(400):
        etco2 = 30.0 + i % 20
        value = own_value if i % 40 == 0 else etco2 + 5
        rows.append((i % 40, at("00:00:00") + timedelta(minutes=i), *(None if c != "etco2" else etco2 for c in estimates.PLAUSIBLE), value, None, float("nan")))
    return spark.createDataFrame(rows, ", ".join(columns))


def test_estimates_learn_from_other_stays_alone(spark):
    folder = tempfile.mkdtemp(prefix="model-")
    a, b = ({(r.patient, r.bloodgastime): r for r in estimates.pco2_estimates(spark, gas_rows(spark, v), f"{folder}/{v}").collect()} for v in (35.0, 900.0))
    assert len(a) == 400
    assert all(a[k].estimate == b[k].estimate for k in a if k[0] == 0)
    errors = [abs(r.estimate - r.pco2) for k, r in a.items() if k[0]]
    assert sum(errors) / len(errors) < 2
    assert LinearRegressionModel.load(f"{folder}/35.0").numFeatures == len(estimates.site_inputs() | estimates.vital_inputs())
    alone = gas_rows(spark, 35.0).filter("patient = 1")
    assert [r.estimate for r in estimates.pco2_estimates(spark, alone, f"{folder}/alone").collect()] == [None] * 10


def test_risk_of_desaturation(spark):
    """Stays whose saturation is near the limit desaturate 30 minutes later, others never."""
    grid, episodes = [], []
    for stay in range(30):
        low = stay % 3 == 0
        for k in range(12):
            grid.append((stay, at("10:00:00") + timedelta(minutes=5 * k), *(None if c != "spo2" else 91.0 if low else 98.0 for c in estimates.PLAUSIBLE)))
        if low:
            episodes.append((stay, at("10:30:00")))
    ticks = spark.createDataFrame(grid, "patient long, tick timestamp, " + ", ".join(f"{c} double" for c in estimates.PLAUSIBLE))
    seen = spark.createDataFrame([(s, at("11:15:00")) for s in range(30)], "encounter_id long, last_ts timestamp")
    starts = spark.createDataFrame(episodes, "encounter_id long, started timestamp")
    got = {(r.patient, r.tick): r for r in estimates.desaturation_risks(spark, ticks, starts, seen, tempfile.mkdtemp(prefix="model-") + "/m", 30).collect()}
    assert len(got) == 360
    happened = [got[0, at("10:00:00") + timedelta(minutes=5 * k)].happened for k in range(12)]
    assert happened == [True] * 6 + [False] * 4 + [None] * 2
    assert {r.happened for (stay, _), r in got.items() if stay % 3} == {False, None}
    assert min(r.risk for (stay, _), r in got.items() if stay % 3 == 0) > 0.3 > 0.1 > max(r.risk for (stay, _), r in got.items() if stay % 3)


@pytest.fixture(scope="module")
def empty_tables(spark, sf001):
    folder = tempfile.mkdtemp(prefix="empty-")
    for name in ("readings", "labs", "encounters", "roster", "ledger", "resp_orders"):
        spark.read.parquet(f"{sf001}/{name}.parquet").limit(0).write.parquet(f"{folder}/{name}.parquet")
    spark.read.parquet(f"{sf001}/label_catalogue.parquet").write.parquet(f"{folder}/label_catalogue.parquet")
    return folder


@pytest.mark.parametrize("name", ["study_feed", "periodic_feed", "latest_lab_asof", "study_extract", "feed_corrections", "gas_with_vitals", "vitals_refresh",
                                  "pco2_estimate", "desaturation_episodes", "enrolment_coverage", "study_readings", "feed_own_status", "feed_catch_up", "status_history",
                                  "vitals_grid", "setting_response", "catalogue_impact", "privacy_audit", "roster_suggestions", "desaturation_risk"])
def test_empty_tables_give_no_rows(spark, empty_tables, name):
    assert getattr(jobs, name)(spark, empty_tables).count() == 0


def test_matched_controls_by_hand(spark):
    """Stay 1 is enrolled; 2 and 3 are as near as each other, 4 lacks the saturation, 5 differs most."""
    rows = [(1, "08:00:00", "FC", 100.0, 0), (1, "08:00:00", "SpO2", 95.0, 0), (2, "08:00:00", "FC", 110.0, 0), (2, "08:00:00", "SpO2", 95.0, 0),
            (3, "08:00:00", "FC", 90.0, 0), (3, "08:00:00", "FC", 90.0, 0), (3, "08:00:00", "SpO2", 95.0, 0), (4, "08:00:00", "FC", 100.0, 0),
            (4, "08:01:00", "SpO2", float("nan"), 0), (5, "08:00:00", "FC", 150.0, 0), (5, "08:00:00", "SpO2", 95.0, 0), (6, "08:00:00", "FC", 100.0, 0)]
    late = spark.createDataFrame([(1, at("08:00:01", "2024-03-02"), "FC", 500.0, at("09:00:00", "2024-03-02"))], READINGS)  # after the first day
    stays = spark.createDataFrame([(n, f"R{n}") for n in range(1, 6)] + [(6, None), (7, "R7")], ENCOUNTERS)
    roster = spark.createDataFrame([(" R1 ", "S1", "2020-01-01T00:00", "2020-01-02T00:00")], ROSTER_TEXT)
    profiles = research.stay_profiles(readings(spark, rows).union(late), stays, roster, CAT)
    spread = 440 ** 0.5  # heart rates 100, 110, 90, 100, 150
    expected = [(1, 1, 2, round(10 / spread, 6)), (1, 2, 3, round(10 / spread, 6)), (1, 3, 4, 1.0), (1, 4, 5, round(50 / spread, 6))]
    assert found(research.matched_controls(profiles, k=9)) == expected
    assert found(research.matched_controls(profiles, k=1)) == expected[:1]
    assert found(research.matched_controls(profiles.filter("enrolled"))) == []


def test_nearest_profiles_do_not_depend_on_blocks(spark):
    """Whole numbers, so that there are many ties, and missing values."""
    def profile(n):
        return float(n % 5), None if n % 7 == 0 else float(n % 3)

    cases, others = ([(n, *profile(n)) for n in ids] for ids in (range(1, 12), range(100, 160)))

    def apart(a, b):
        return round(sum((x != y) if x is None or y is None else (x - y) ** 2 for x, y in zip(a, b, strict=True)) ** 0.5, 6)

    expected = []
    for n, *a in cases:
        nearest = sorted((apart(a, b), other) for other, *b in others)[:4]
        expected += [(n, other, near, place) for place, (near, other) in enumerate(nearest, 1)]
    a, b = (spark.createDataFrame(rows, "id long, x double, y double") for rows in (cases, others))
    for block_rows in (1000, 7):
        got = nearest_profiles(a, b, "id", ["x", "y"], 4, block_rows)
        assert found(got) == sorted(expected, key=str)
