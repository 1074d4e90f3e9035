"""Data-quality reports over the feed's inputs: labels, repeats, conflicts,
orphans, lateness, sites, roster faults and implausible values."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..catalogue import VENTILATOR_METRICS, Catalogue
from ..functions.text import literal_lookup, loose_key, loose_key_col
from ..functions.timefns import ceil_tick, utc_date, whole_seconds_between
from ..operators.enrolments import parse_roster, roster_load
from ..operators.vitals import harmonised_readings
from ..schemas import RECOGNISED_SITES


def unmapped_labels(readings: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Labels the catalogue does not know, with the catalogue label they
    probably meant (equal once trimmed, NFC-normalised and lower-cased)."""
    counts = (readings.filter(~catalogue.is_known(F.col("label")))
              .groupBy("label")
              .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("encounter_id").alias("n_stays"),
                   F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")))
    near: dict[str, str] = {}
    for lab in catalogue.labels:
        k = loose_key(lab)
        if k not in near or lab < near[k]:
            near[k] = lab
    return counts.withColumn("near_label", literal_lookup(near, loose_key_col(F.col("label"))))


def label_usage(readings: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Readings per catalogue label and UTC day, with null, NaN and stay counts."""
    metric = {lab: m for lab, m, _ in catalogue.entries if m is not None}
    accepted = {lab: ("true" if ok else "false") for lab, _, ok in catalogue.entries}
    return (readings.filter(catalogue.is_known(F.col("label")))
            .withColumn("day", utc_date(F.col("ts")))
            .groupBy("label", "day")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count(F.when(F.col("value").isNull(), 1)).alias("n_null"),
                 F.count(F.when(F.isnan("value"), 1)).alias("n_nan"),
                 F.count_distinct("encounter_id").alias("n_stays"))
            .select("label", "day", literal_lookup(metric, F.col("label")).alias("metric"),
                    (literal_lookup(accepted, F.col("label")) == F.lit("true")).alias("accepted"),
                    "n_rows", "n_null", "n_nan", "n_stays"))


def duplicate_readings(readings: DataFrame) -> DataFrame:
    """Readings repeated exactly (null equals null, NaN equals NaN)."""
    return (readings.groupBy("encounter_id", "ts", "label", "value")
            .agg(F.count(F.lit(1)).alias("copies"), F.min("stored_at").alias("first_stored"),
                 F.max("stored_at").alias("last_stored"))
            .filter(F.col("copies") > 1))


def conflicting_readings(readings: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Instants where one stay's metric carries several different values."""
    h = harmonised_readings(readings, catalogue).filter(F.col("value").isNotNull())
    return (h.groupBy("encounter_id", "ts", "metric")
            .agg(F.count_distinct("value").alias("n_values"), F.min("value").alias("min_value"),
                 F.max("value").alias("max_value"))
            .filter(F.col("n_values") >= 2))


def orphan_readings(readings: DataFrame, labs: DataFrame, resp_orders: DataFrame, encounters: DataFrame) -> DataFrame:
    """Rows of each source that name stays missing from the encounter table.

    Each source is pre-aggregated per stay before the anti-join, so only one
    row per stay meets the encounter table.
    """
    known = encounters.select("encounter_id").distinct().withColumn("_known", F.lit(True))

    def per_stay(df: DataFrame, source: str, ts: str) -> DataFrame:
        agg = df.groupBy("encounter_id").agg(F.count(F.lit(1)).alias("n_rows"), F.min(ts).alias("first_ts"),
                                             F.max(ts).alias("last_ts"))
        # An outer join plus a null test, not an anti-join: the optimizer would
        # push an anti-join below the per-stay aggregation.
        return agg.join(known, "encounter_id", "left").filter(F.col("_known").isNull()).select(
            F.lit(source).alias("source"), "encounter_id", "n_rows", "first_ts", "last_ts")

    return (per_stay(readings, "readings", "ts")
            .unionByName(per_stay(labs, "labs", "ts"))
            .unionByName(per_stay(resp_orders, "resp_orders", "ordered_at")))


def late_readings(readings: DataFrame) -> DataFrame:
    """Per stay and UTC day, readings stored after their feed tick had closed."""
    r = readings.withColumn("_tick", ceil_tick(F.col("ts"))).withColumn("_late", F.col("stored_at") > F.col("_tick"))
    return (r.groupBy("encounter_id", utc_date(F.col("ts")).alias("day"))
            .agg(F.count(F.when(F.col("_late"), 1)).alias("n_late"),
                 F.max(F.when(F.col("_late"), whole_seconds_between(F.col("stored_at"), F.col("_tick"))))
                 .alias("max_delay_s"),
                 F.count(F.lit(1)).alias("n_rows"))
            .filter(F.col("n_late") > 0))


def lab_site_values(labs: DataFrame) -> DataFrame:
    return (labs.groupBy("site")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("encounter_id").alias("n_stays"))
            .withColumn("recognised", F.coalesce(F.col("site").isin(RECOGNISED_SITES), F.lit(False))))


def roster_issues(roster_text: DataFrame) -> DataFrame:
    """Roster rows the loader rejects or that behave unexpectedly, one reason each.

    Row order is the file's order, taken when the roster is read.
    """
    raw = ["record_no_text", "study_id_text", "start_text", "end_text"]
    p = parse_roster(roster_text.withColumn("_row", F.monotonically_increasing_id()), keep=("_row",))
    w = Window.partitionBy(*raw).orderBy("_row")
    p = p.withColumn("_nth", F.row_number().over(w))
    reason = (F.when(F.col("record_no").isNull(), F.lit("missing_record_no"))
              .when(F.col("study_id").isNull(), F.lit("missing_study_id"))
              .when(F.col("start_ts").isNull(), F.lit("bad_start"))
              .when(F.col("end_ts").isNull(), F.lit("bad_end"))
              .when(F.col("end_ts") < F.col("start_ts"), F.lit("end_before_start"))
              .when(F.col("_nth") > 1, F.lit("repeated"))
              .when(F.col("record_no_text") != F.col("record_no"), F.lit("padded")))
    return (p.select(F.col("record_no_text").alias("record_no"), F.col("study_id_text").alias("study_id"),
                     "start_text", "end_text", reason.alias("reason"))
            .filter(F.col("reason").isNotNull()))


def shared_study_ids(roster_text: DataFrame) -> DataFrame:
    return (roster_load(roster_text).groupBy("study_id")
            .agg(F.count_distinct("record_no").alias("n_patients"),
                 F.array_sort(F.collect_set("record_no")).alias("record_nos"))
            .filter(F.col("n_patients") >= 2))


def fio2_unit_suspects(readings: DataFrame, catalogue: Catalogue) -> DataFrame:
    """FiO2 readings that look like fractions (0 < value <= 1) per stay and UTC day."""
    fio2 = readings.filter(F.col("label").isin(catalogue.labels_for("fio2", accepted_only=False)))
    suspect = (F.col("value") > 0) & (F.col("value") <= 1) & ~F.isnan("value")
    return (fio2.groupBy("encounter_id", utc_date(F.col("ts")).alias("day"))
            .agg(F.count(F.when(suspect, 1)).alias("n_suspect"), F.count("value").alias("n_fio2"))
            .filter(F.col("n_suspect") > 0))


def stay_extremes(readings: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Per stay and metric: counts of nulls, NaN, non-positive and huge values,
    and the range of the real values."""
    h = harmonised_readings(readings, catalogue)
    real = F.col("value").isNotNull() & ~F.isnan("value")
    return (h.groupBy("encounter_id", "metric")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.count(F.when(F.col("value").isNull(), 1)).alias("n_null"),
                 F.count(F.when(F.isnan("value"), 1)).alias("n_nan"),
                 F.min(F.when(real, F.col("value"))).alias("min"),
                 F.max(F.when(real, F.col("value"))).alias("max"),
                 F.count(F.when(real & (F.col("value") <= 0), 1)).alias("n_nonpositive"),
                 F.count(F.when(real & (F.col("value") > 1000), 1)).alias("n_over")))


def ventilated_without_order(readings: DataFrame, resp_orders: DataFrame, encounters: DataFrame,
                             catalogue: Catalogue) -> DataFrame:
    """Known stays with ventilator readings but no order, or orders but no ventilator readings."""
    vent_labels = sorted({lab for lab, m, _ in catalogue.entries if m in VENTILATOR_METRICS})
    vent = readings.filter(F.col("label").isin(vent_labels)).select("encounter_id").distinct() \
        .withColumn("_vent", F.lit(True))
    orders = resp_orders.select("encounter_id").distinct().withColumn("_order", F.lit(True))
    e = encounters.select("encounter_id").join(vent, "encounter_id", "left").join(orders, "encounter_id", "left")
    v = F.coalesce(F.col("_vent"), F.lit(False))
    o = F.coalesce(F.col("_order"), F.lit(False))
    return e.filter(v != o).select("encounter_id",
                                   F.when(v, F.lit("no_order")).otherwise(F.lit("no_ventilation")).alias("kind"))
