"""Models of bedside vitals: blood pCO2, and the risk of a low oxygen saturation.

They are linear and logistic regressions trained with Spark ML.  To judge them
fairly, each stay is estimated by a model trained on other stays alone.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timefns import covered_ticks, minutes, shift
from ..session import work_dir

# Lowest and highest value of each vital that a patient can have; others are artifacts and count as missing.
PLAUSIBLE = {
    "spo2": (50.0, 100.0), "resp_rate": (4.0, 80.0), "hr": (30.0, 250.0), "peep": (0.0, 25.0), "fio2": (0.21, 1.0),
    "map_value": (1.0, 40.0), "setvte": (5.0, 1000.0), "vt": (5.0, 1000.0), "inspiratory_time": (0.2, 3.0), "p01": (0.0, 15.0),
    "pip": (5.0, 60.0), "vent_rate": (4.0, 80.0), "etco2": (10.0, 100.0),
}
SITE_PCO2 = {"ARTERIEL": "abg_pco2", "CAPILLAIRE": "cbg_pco2", "VEINEUX": "vbg_pco2"}
FOLDS = 5


def site_inputs() -> dict[str, Column]:
    return {f"is_{s.lower()}": (F.col("site") == s).cast("double") for s in list(SITE_PCO2)[1:]}


def vital_inputs() -> dict[str, Column]:
    """What a model sees of the vitals: each on a scale from -1 to 1, and which are missing."""
    out = {}
    for vital, (lo, hi) in PLAUSIBLE.items():
        known = F.coalesce(F.col(vital).between(lo, hi), F.lit(False))
        out[f"{vital}_scaled"] = F.when(known, (F.col(vital) - (lo + hi) / 2) / ((hi - lo) / 2)).otherwise(0.0)
        out[f"{vital}_missing"] = (~known).cast("double")
    return out


def with_inputs(rows: DataFrame, inputs: dict[str, Column]) -> DataFrame:
    """Rows plus the vector ``features`` that the saved models take."""
    return VectorAssembler(inputCols=list(inputs), outputCol="features").transform(rows.withColumns(inputs)).drop(*inputs)


def by_other_stays(rows: DataFrame, learner, label: str, answer: Column, name: str, model_path: str, folds: int = FOLDS) -> DataFrame:
    """Add ``name``: the ``answer`` of a model that has seen no row of the same ``patient``.

    It is null only if no other stay has a ``label``.  Stays are dealt to ``folds``
    ranges of a hash, which reaches from the smallest to the largest one with a label, so
    that no range holds all of these.  A model of all stays is saved at ``model_path``,
    which must be new.
    """
    place = F.shiftright(F.xxhash64("patient"), 12)
    unknown = rows.withColumn(name, F.lit(None).cast("double"))
    taught = rows.filter(F.col(label).isNotNull())
    ends = taught.agg(F.min(place).alias("lo"), F.max(place).alias("hi")).first()
    if ends.lo is None:
        return unknown
    learner.fit(taught).write().save(model_path)
    share = F.least(F.greatest((place - ends.lo) / F.lit(float(ends.hi - ends.lo or 1)), F.lit(0.0)), F.lit(1.0))
    fold = F.floor(share * (folds - 1e-6)) if ends.lo < ends.hi else (place != ends.lo).cast("int")
    dealt = rows.withColumn("_fold", fold)
    sizes = {r._fold: r.n for r in dealt.groupBy("_fold").agg(F.count(label).alias("n")).collect()}  # at most ``folds``
    out = unknown.limit(0)
    for k, n in sizes.items():
        mine = dealt.filter(F.col("_fold") == k).drop("_fold")
        if n == sum(sizes.values()):
            out = out.unionByName(mine.withColumn(name, F.lit(None).cast("double")))
            continue
        model = learner.fit(dealt.filter((F.col("_fold") != k) & F.col(label).isNotNull()))
        # Sums over tasks differ in their last digits from run to run.
        out = out.unionByName(model.transform(mine).withColumn(name, F.round(answer, 6)).select(*out.columns))
    return out


def stored(spark: SparkSession, rows: DataFrame, name: str) -> DataFrame:
    """Rows written to a working folder, as training reads them many times."""
    path = f"{work_dir(spark, name)}/rows"
    rows.write.parquet(path)
    return spark.read.parquet(path)


def gas_values(gases: DataFrame) -> DataFrame:
    """One row per gas and site with a pCO2."""
    sites = F.array(*[F.struct(F.lit(s).alias("site"), F.col(c).alias("pco2")) for s, c in SITE_PCO2.items()])
    return (gases.select("patient", "bloodgastime", *PLAUSIBLE, F.inline(sites))
            .filter(F.col("pco2").isNotNull() & ~F.isnan("pco2")))


def pco2_estimates(spark: SparkSession, gases: DataFrame, model_path: str) -> DataFrame:
    """The pCO2 of each gas and site, and its estimate from the vitals by a model of other stays."""
    inputs = site_inputs() | vital_inputs()
    rows = stored(spark, with_inputs(gas_values(gases), inputs).select("patient", "bloodgastime", "site", "pco2", "features"), "pco2_estimate")
    learner = LinearRegression(labelCol="pco2", regParam=0.1)
    return by_other_stays(rows, learner, "pco2", F.col("prediction"), "estimate", model_path).drop("features")


def desaturation_risks(spark: SparkSession, grid: DataFrame, episodes: DataFrame, last_seen: DataFrame, model_path: str, horizon_minutes: int = 60) -> DataFrame:
    """At each tick with a saturation, how likely an episode is to start within the horizon, and whether one did.

    ``grid`` are rows of ``vitals_grid``, ``episodes`` of ``desaturation_episodes`` and
    ``last_seen`` has each stay's last instant (``encounter_id``, ``last_ts``).  ``happened`` is
    null where the stay wasn't observed long enough to tell.
    """
    horizon = minutes(horizon_minutes)
    ahead = covered_ticks(shift(F.col("started"), -horizon), shift(F.col("started"), -1))
    warned = episodes.select(F.col("encounter_id").alias("patient"), F.explode(ahead).alias("tick")).distinct().withColumn("_low", F.lit(True))
    seen = last_seen.withColumnRenamed("encounter_id", "patient")
    outcome = F.when(F.col("_low"), True).when(F.unix_micros("last_ts") >= F.unix_micros("tick") + F.lit(horizon), False)
    rows = (grid.filter(F.col("spo2").isNotNull()).join(warned, ["patient", "tick"], "left").join(seen, "patient")
            .withColumns({"happened": outcome, "label": outcome.cast("double")}))
    rows = stored(spark, with_inputs(rows, vital_inputs()).select("patient", "tick", "happened", "label", "features"), "desaturation_risk")
    learner = LogisticRegression(regParam=0.01)
    return by_other_stays(rows, learner, "label", vector_to_array("probability")[1], "risk", model_path).select("patient", "tick", "risk", "happened")
