"""Approximate queries checked against exact brute-force answers."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from wardflow import jobs
from wardflow.operators.vitals import accepted_readings, harmonised_readings, in_closed_window, pivot_vitals
from wardflow.plans import anomaly
from wardflow.schemas import VITAL_COLUMNS


def exact_quantile_bounds(values, q, err):
    v = np.sort(np.asarray(values, dtype=float))
    n = len(v)
    lo = v[max(0, math.ceil((q - err) * n) - 1)]
    hi = v[min(n - 1, math.ceil((q + err) * n) - 1)]
    return lo, hi


def test_approx_window_medians_within_rank_bounds(spark, sf001):
    t = jobs._tables(spark, sf001)
    as_of = jobs.latest_tick(t)
    approx = {r.patient: r for r in jobs.approx_window_medians(spark, sf001, as_of).collect()}
    exact = {r.patient: r for r in jobs.window_medians(spark, sf001, as_of).collect()}
    assert approx.keys() == exact.keys()
    r = accepted_readings(t.readings, t.catalogue).filter(in_closed_window(F.col("ts"), as_of, 5 * 60_000_000))
    piv = pivot_vitals(r, t.catalogue, ["encounter_id", "ts"]).toPandas()
    for patient, row in approx.items():
        assert row.minimumtime == exact[patient].minimumtime
        for c in VITAL_COLUMNS:
            a, e = getattr(row, c), getattr(exact[patient], c)
            assert (a is None) == (e is None)
            if a is None:
                continue
            vals = piv.loc[piv.encounter_id == patient, c].dropna()
            lo, hi = exact_quantile_bounds(vals, 0.5, 0.01)
            assert lo <= a <= hi


def test_metric_quantiles_rank_error(spark, sf001):
    t = jobs._tables(spark, sf001)
    got = jobs.metric_quantiles(spark, sf001).toPandas()
    h = harmonised_readings(t.readings, t.catalogue).toPandas()
    h = h[h.value.notna() & ~h.value.isna()]
    for metric, grp in got.groupby("metric"):
        vals = h.loc[h.metric == metric, "value"].to_numpy()
        vals = vals[~np.isnan(vals)]
        assert int(grp.n.iloc[0]) == len(vals)
        for _, r in grp.iterrows():
            lo, hi = exact_quantile_bounds(vals, r.q, 0.01)
            assert lo <= r.value <= hi


def test_approx_active_stays_within_two_percent(spark, sf001):
    t = jobs._tables(spark, sf001)
    got = jobs.approx_active_stays(spark, sf001).toPandas().set_index("hour")
    r = t.readings.select("encounter_id", F.date_trunc("hour", "ts").alias("hour"))
    exact_stays = r.groupBy("hour").agg(F.count_distinct("encounter_id").alias("n")).toPandas().set_index("hour")
    for hour, row in exact_stays.iterrows():
        assert abs(got.loc[hour, "stays"] - row.n) <= 0.02 * row.n


def test_top_labels_thresholds(spark, sf001):
    t = jobs._tables(spark, sf001)
    counts = t.readings.groupBy("label").count().toPandas().set_index("label")["count"]
    total = counts.sum()
    got = jobs.approx_top_labels(spark, sf001).toPandas().set_index("label")["count"]
    for label, n in counts.items():
        if n >= 0.01 * total:
            assert label in got.index
        if n < 0.005 * total:
            assert label not in got.index
    for label, n in got.items():
        assert abs(n - counts[label]) <= 0.005 * total


def test_anomaly_scores_match_brute_force(spark):
    # Made-up windows: one metric with an obvious outlier.
    pdf = pd.DataFrame({"patient": [1, 1, 2, 2, 3], "tick": pd.to_datetime(["2024-01-01 00:05"] * 5),
                        **{c: [None] * 5 for c in VITAL_COLUMNS}})
    pdf["hr"] = [80.0, 82.0, 84.0, 86.0, 200.0]
    windows = spark.createDataFrame(pdf, "patient long, tick timestamp, " + ", ".join(f"{c} double" for c in VITAL_COLUMNS))
    model = anomaly.learn_robust_scales(windows)
    med, scale = model["hr"]
    assert med == 84.0
    scores = {r.patient: r for r in anomaly.score_windows(windows, model, ["patient", "tick"]).collect()}
    assert max(scores.values(), key=lambda r: r.score).patient == 3
    assert scores[3].worst_metric == "hr"
    assert scores[3].score == pytest.approx(abs(200.0 - med) / scale)


def test_nan_ranks_above_numbers_in_sketches(spark):
    from wardflow.plans.approximate import sketched_median

    rows = [(k, v) for k in range(300) for v in (1.0, 2.0, 3.0, 4.0, float("nan"))] + [(-1, float("nan")), (-2, None)]
    got = spark.createDataFrame(rows, "k long, v double").repartition(8).groupBy("k").agg(sketched_median("v").alias("m"))
    found = {r.k: r.m for r in got.collect()}
    assert {found[k] for k in range(300)} == {3.0}
    assert found[-1] != found[-1] and found[-2] is None


def test_a_catalogue_of_many_labels(spark):
    from wardflow.catalogue import Catalogue
    from wardflow.operators.vitals import harmonised_readings

    table = spark.range(6000).selectExpr("concat('label ', id) AS label", "element_at(array('hr', 'fio2', null), int(id % 3) + 1) AS metric", "id % 2 = 0 AS accepted")
    readings = spark.range(6001).selectExpr("id AS encounter_id", "concat('label ', id) AS label", "100.0D AS value")
    got = harmonised_readings(readings, Catalogue.from_table(table)).groupBy("metric").agg({"value": "sum"}).collect()
    assert sorted(map(tuple, got)) == [("fio2", 2000.0), ("hr", 200000.0)]
