"""Anomaly scores for stay-windows from a model learned on the population.

The model is robust: per metric, the population median and the median
absolute deviation of five-minute window medians, learned with bounded-error
quantile sketches over every stay-window of the period.  A window's score is
its largest robust z-score; device artifact codes are flagged separately.
Learning and scoring are plain aggregates and column expressions, so both
run distributed and inside generated code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schemas import VITAL_COLUMNS

# Values monitors write when a measurement failed, not physiology.
ARTIFACT_CODES = [0.0, -1.0, -999.0, 9999.0]
MAD_TO_SIGMA = 1.4826
ACCURACY = 10_000


def learn_robust_scales(windows: DataFrame, columns: list[str] = VITAL_COLUMNS) -> dict:
    """Per metric (median, scale) over the windows; a small model held on the driver.  NaN medians don't count."""
    number = {c: F.when(~F.isnan(c), F.col(c)) for c in columns}
    meds = windows.agg(*[F.percentile_approx(number[c], 0.5, ACCURACY).alias(c) for c in columns]).first().asDict()
    dev = windows.agg(*[F.percentile_approx(F.abs(number[c] - F.lit(meds[c])), 0.5, ACCURACY).alias(c)
                        for c in columns if meds[c] is not None] or [F.lit(0)]).first().asDict()
    model = {}
    for c in columns:
        if meds.get(c) is None or dev.get(c) is None:
            continue
        scale = MAD_TO_SIGMA * dev[c]
        model[c] = (meds[c], scale if scale > 0 else 1.0)
    return model


def score_windows(windows: DataFrame, model: dict, keys: list[str]) -> DataFrame:
    """Largest robust z-score of each window, the metric behind it and artifact flags."""
    zs = [F.struct(F.abs((F.col(c) - F.lit(m)) / F.lit(s)).alias("z"), F.lit(c).alias("metric"))
          for c, (m, s) in sorted(model.items())]
    zs = [F.when(F.col(c).isNotNull() & ~F.isnan(c), z) for (c, _), z in zip(sorted(model.items()), zs)]
    zs = zs or [F.lit(None).cast("struct<z:double,metric:string>")]
    worst = F.array_max(F.filter(F.array(*zs), lambda x: x.isNotNull()))
    artifact = F.greatest(*[F.coalesce(F.col(c).isin(ARTIFACT_CODES) | F.isnan(c), F.lit(False))
                            for c in VITAL_COLUMNS])
    return windows.select(
        *keys, worst["z"].alias("score"), worst["metric"].alias("worst_metric"),
        F.size(F.filter(F.array(*zs), lambda x: x.isNotNull() & (x["z"] > 4.0))).alias("n_outlying"),
        artifact.alias("artifact"))
