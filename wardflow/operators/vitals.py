"""Readings: label filter, harmonisation, long-to-wide pivot and window medians."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..catalogue import METRIC_COLUMN, PERCENT_METRICS, Catalogue
from ..functions.timefns import epoch_micros, minutes, shift, within
from ..schemas import VITAL_COLUMNS


def accepted_readings(readings: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Readings whose label passes the feed's filter (exact text match).

    The accepted labels are literals, so the ``IN`` list is pushed into the
    Parquet scan.
    """
    return readings.filter(catalogue.is_accepted(F.col("label")))


def scaled_value(metric: Column, value: Column | None = None) -> Column:
    """Device value in feed units: percent metrics become fractions."""
    value = F.col("value") if value is None else value
    return F.when(metric.isin(list(PERCENT_METRICS)), value / F.lit(100.0)).otherwise(value)


def harmonised_readings(readings: DataFrame, catalogue: Catalogue, accepted_only: bool = False) -> DataFrame:
    """Readings tagged with the metric their label feeds; unmapped labels dropped."""
    labels = sorted({lab for lab, m, ok in catalogue.entries if m is not None and (ok or not accepted_only)})
    metric = catalogue.metric_of(F.col("label"), accepted_only=accepted_only)
    return (
        readings.filter(F.col("label").isin(labels))
        .withColumn("metric", metric)
        .withColumn("value", scaled_value(F.col("metric")))
    )


def in_closed_window(ts: Column, as_of, length_us: int) -> Column:
    """``as_of - length <= ts <= as_of``, both ends included."""
    from ..functions.timefns import instant

    end = instant(as_of)
    return ts.between(shift(end, -length_us), end)


def vital_aggregates(catalogue: Catalogue, of: Column | None = None, prefix: str = "") -> list[Column]:
    """One ``max(CASE label ...)`` per snapshot metric: synonyms and repeats
    resolve to the maximum (NaN ranks above every number); percent metrics are
    scaled before the maximum.  ``of`` restricts them to some readings."""
    out = []
    for metric, column in METRIC_COLUMN.items():
        labels = catalogue.labels_for(metric, accepted_only=True)
        value = F.col("value") / F.lit(100.0) if metric in PERCENT_METRICS else F.col("value")
        if labels:
            wanted = F.col("label").isin(labels)
            out.append(F.max(F.when(wanted if of is None else wanted & of, value)).alias(prefix + column))
        else:
            out.append(F.lit(None).cast("double").alias(prefix + column))
    return out


def pivot_vitals(accepted: DataFrame, catalogue: Catalogue, keys: list[str]) -> DataFrame:
    """Long accepted readings to one wide row per ``keys`` (which include the
    instant ``ts``).  A conditional aggregate needs one shuffle, where
    ``.pivot()`` would need two."""
    return accepted.groupBy(*keys).agg(*vital_aggregates(catalogue))


def medians_of_few(rows: DataFrame, keys: list[str], columns: list[str], *others: Column) -> DataFrame:
    """Exact interpolated medians per group, plus the aggregates ``others``, for groups of few rows.

    A group's rows are listed once for all columns, where ``median`` would keep a table of
    counts for each column.  That is several times faster for the few instants of a
    window, but a group must fit in memory.
    """
    listed = rows.groupBy(*keys).agg(*others, F.collect_list(F.struct(*columns)).alias("_rows"), *[F.count(c).alias(f"_n_{c}") for c in columns])

    return listed.withColumns({c: _listed_median(c) for c in columns}).drop("_rows", *[f"_n_{c}" for c in columns])


def _listed_median(c: str) -> Column:
    """The median of the ``_n_<c>`` known values of ``c`` in the list ``_rows``."""
    values, n = F.sort_array(F.col("_rows")[c], asc=False), F.col(f"_n_{c}")  # nulls come last
    return F.get(values, F.shiftright(n - 1, 1).cast("int")) * 0.5 + F.get(values, F.shiftright(n, 1).cast("int")) * 0.5


def median_vitals(pivot: DataFrame, keys: list[str], ts_col: str = "ts") -> DataFrame:
    """Exact interpolated median of every metric over the instants of each
    group, a window of some minutes, plus the earliest instant (``minimumtime``).

    A period has very many groups of an instant or two.  They are sorted once and listed
    where they lie, which takes half the time of an aggregation that merges lists.  Each
    instant carries its group's list for a moment, so groups must be small.
    """
    place = Window.partitionBy(*keys).orderBy(ts_col)
    group = place.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    listed = pivot.select(*keys, F.row_number().over(place).alias("_place"), F.min(ts_col).over(group).alias("minimumtime"),
                          F.collect_list(F.struct(*VITAL_COLUMNS)).over(group).alias("_rows"),
                          *[F.count(c).over(group).alias(f"_n_{c}") for c in VITAL_COLUMNS])
    return listed.filter(F.col("_place") == 1).select(*keys, "minimumtime", *[_listed_median(c).alias(c) for c in VITAL_COLUMNS])


def known_stays_only(per_stay: DataFrame, encounters: DataFrame, key: str = "encounter_id") -> DataFrame:
    """Keep rows of stays present in the encounter table.

    Written as an inner join with the distinct stay numbers rather than a
    semi-join: the optimizer pushes a semi-join below an aggregation on the
    same key, which would join every raw reading with the encounter table;
    an inner join stays where it is written, after readings are reduced.
    """
    ids = encounters.select(F.col("encounter_id").alias(key)).filter(F.col(key).isNotNull()).distinct()
    return per_stay.join(ids, key)


def window_medians(readings: DataFrame, encounters: DataFrame, catalogue: Catalogue, as_of,
                   length_minutes: int = 5) -> DataFrame:
    """Per known stay, median vitals over the closed window ending at ``as_of``.

    The window filter and the label filter reach the scan; readings are reduced
    to one row per stay before the (semi) join with the encounter table, which
    is safe because membership is per stay.
    """
    end = epoch_micros(as_of)
    r = within(accepted_readings(readings, catalogue), end - minutes(length_minutes), end)
    piv = pivot_vitals(r, catalogue, ["encounter_id", "ts"])
    med = median_vitals(piv, ["encounter_id"])
    med = known_stays_only(med, encounters)
    return med.select(F.col("encounter_id").alias("patient"), "minimumtime", *VITAL_COLUMNS)
