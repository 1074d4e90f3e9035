"""Reports on blood gases alone cover every gas, also those from before the first reading."""

import pytest
from pyspark.sql import functions as F

from wardflow import jobs


@pytest.mark.parametrize("name", ["latest_lab_asof", "venous_masked_ticks"])
def test_default_period_begins_with_the_first_gas(spark, sf001, name):
    job = getattr(jobs, name)
    found = job(spark, sf001)
    last = found.agg(F.max("tick").cast("string")).first()[0]
    assert found.count() == job(spark, sf001, start="2025-01-01 00:00:00", end=last).count()
