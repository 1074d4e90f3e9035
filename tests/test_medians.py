"""Medians of the few rows of a window."""

from pyspark.sql import functions as F

from wardflow.operators.vitals import medians_of_few


def test_medians_of_few_rows_are_exact(spark):
    nan, inf = float("nan"), float("inf")
    groups = [[], [None], [3.0], [1.0, None, 2.0], [5.0, 1.0, 2.0, 2.5], [nan, 1.0], [nan, 1.0, 2.0], [inf, 1.0], [-inf, inf, 4.0], [2.0, 2.0, 9.0, None]]
    rows = spark.createDataFrame([(k, v, 1.0) for k, values in enumerate(groups) for v in values], "k int, a double, b double")
    few = medians_of_few(rows, ["k"], ["a", "b"], F.count("*").alias("n"))
    exact = rows.groupBy("k").agg(F.count("*").alias("n"), F.median("a").alias("a"), F.median("b").alias("b"))
    assert few.columns == exact.columns
    assert sorted(map(str, few.collect())) == sorted(map(str, exact.collect()))
