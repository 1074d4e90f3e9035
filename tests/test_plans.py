"""Physical plans: filters reach the scan, no Python in the feed's hot path,
no Cartesian products."""

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from wardflow import jobs
from wardflow.plans import research
from wardflow.plans.periodic import enrolment_ticks
from wardflow.schemas import ROSTER_TEXT
from wardflow.sources.tables import load_tables


def plan(df):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_snapshot_pushes_window_and_labels_into_scan(spark, sf001):
    p = plan(jobs.encounter_snapshot(spark, sf001, "2025-11-02T12:00:00"))
    assert "PushedFilters: [IsNotNull(ts), GreaterThanOrEqual(ts" in p or "GreaterThanOrEqual(ts," in p
    assert "In(label" in p
    assert "ReadSchema: struct<encounter_id:bigint,ts:timestamp,label:string,value:double>" in p


def test_feed_plans_stay_in_the_jvm(spark, sf001):
    for df in [jobs.study_feed(spark, sf001, "2025-11-02T12:00:00"),
               jobs.periodic_feed(spark, sf001, "2025-11-02T00:00:00", "2025-11-02T06:00:00")]:
        p = plan(df)
        assert "PythonUDF" not in p and "ArrowEvalPython" not in p and "BatchEvalPython" not in p
        assert "CartesianProduct" not in p and "BroadcastNestedLoopJoin" not in p


def broadcasts_generated_rows(df):
    """Whether rows made by exploding others, whose size Spark can't estimate, are gathered for a broadcast."""
    inside = None
    for line in plan(df).split("\n\n")[0].splitlines():
        depth = len(line) - len(line.lstrip(" :+-*"))
        if inside is not None and depth <= inside:
            inside = None
        if "BroadcastExchange" in line and inside is None:
            inside = depth
        if "Generate" in line and inside is not None:
            return True
    return False


@pytest.mark.parametrize("job", [jobs.periodic_feed, jobs.feed_completeness, jobs.feed_corrections, jobs.ledger_reconcile, jobs.venous_masked_ticks, jobs.catalogue_impact])
def test_gas_samples_shown_to_ticks_are_not_broadcast(spark, sf001, job):
    assert not broadcasts_generated_rows(job(spark, sf001))


def shuffles(df):
    return plan(df).split("\n\n")[0].replace("BroadcastExchange", "").count("Exchange")


def test_streamed_readings_of_one_batch_are_not_moved_again(spark, sf001):
    assert shuffles(jobs.stream_readings_load(spark, sf001)) == 0


def test_refreshed_hours_are_computed_once(spark, sf001):
    assert shuffles(jobs.vitals_refresh(spark, sf001)) == 0


def test_more_study_readings_make_more_tasks(spark, sf001, monkeypatch):
    t = load_tables(spark, sf001)
    monkeypatch.setattr(research, "READINGS_PER_TASK", t.readings.count() // 6)
    assert ", 7), REPARTITION_BY_NUM" in plan(research.study_readings(t.readings, t.encounters, t.roster, t.catalogue))


def test_medians_of_a_period_merge_no_lists(spark, sf001):
    for job in (jobs.periodic_feed, jobs.minute_ventilation_trend):
        assert "ObjectHashAggregate" not in plan(job(spark, sf001))


def test_active_ticks_of_overlapping_enrolments_count_once(spark):
    times = [("08:00", "08:20"), ("08:05", "08:10"), ("08:10", "08:32"), ("08:40", "08:40"), ("09:00", "08:30"), ("08:00", "08:20")]
    roster = spark.createDataFrame([("R1", "S1", f"2025-11-02T{a}", f"2025-11-02T{b}") for a, b in times], ROSTER_TEXT)
    ticks = enrolment_ticks(roster, "2025-11-02T08:05:00", "2025-11-02T09:30:00")
    assert [r.at for r in ticks.select(F.date_format("tick", "HH:mm").alias("at")).orderBy("at").collect()] == [
        "08:05", "08:10", "08:15", "08:20", "08:25", "08:30", "08:40"]
    assert "tick" not in "".join(x for x in plan(ticks).splitlines() if "Aggregate" in x)
