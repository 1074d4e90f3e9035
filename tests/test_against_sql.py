"""Every query with reference SQL returns the same rows as DuckDB running that
SQL over the same tables."""

import importlib

import pytest

from oracle import assert_same
from wardflow import jobs

SQL_MODULES = ["snapshot_sql", "periodic_sql", "ledger_sql", "quality_sql", "clinical_sql", "research_sql"]


def reference_sql():
    out = {}
    for m in SQL_MODULES:
        mod = importlib.import_module(f"wardflow.plans.{m}")
        for name in dir(mod):
            if name.endswith("_SQL") and isinstance(getattr(mod, name), str):
                out[name[:-4].lower()] = getattr(mod, name)
    return out


SQL = reference_sql()
SLOW = {"stream_feed", "feed_completeness", "ledger_reconcile"}
ODD = ["periodic_feed", "roster_load", "roster_issues", "payload_validation",
       "payload_decode", "unmapped_labels", "readings_load", "labs_load", "dispatch_status", "shared_study_ids",
       "enrolment_overlaps", "setting_changes", "patient_timeline", "skipped_enrolments", "stream_readings_load",
       "gas_with_vitals", "gas_turnaround", "desaturation_episodes", "enrolment_coverage", "study_readings", "vitals_refresh", "feed_corrections",
       "catalogue_impact", "vitals_grid", "privacy_audit", "matched_controls", "daily_vitals", "status_history",
       "periodic_snapshot"]


@pytest.mark.parametrize("name", sorted(n for n in SQL if n not in SLOW))
def test_query_matches_sql(spark, sf001, name):
    assert_same(getattr(jobs, name)(spark, sf001), sf001, SQL[name])


@pytest.mark.parametrize("name", ODD)
def test_query_matches_sql_on_odd_rows(spark, odd, name):
    assert_same(getattr(jobs, name)(spark, odd), odd, SQL[name])


@pytest.mark.parametrize("name", sorted(SLOW))
def test_slow_query_matches_sql(spark, sf001, name):
    assert_same(getattr(jobs, name)(spark, sf001), sf001, SQL[name])
