"""What the feed would have sent otherwise: with late readings, or with a mended label catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..catalogue import MAX_LITERAL_LABELS, Catalogue
from ..functions.timefns import LOOKBACK_MINUTES, WINDOW_MINUTES, as_datetime_utc, minutes, tick_range, window_ticks, within
from ..operators.enrolments import enrolled_stays, of_stays, roster_load
from ..operators.feed import feed_values
from ..operators.labs import with_latest_lab
from ..operators.vitals import accepted_readings, known_stays_only, vital_aggregates
from ..schemas import VITAL_COLUMNS
from .periodic import periodic_feed
from .quality import unmapped_labels


def feed_corrections(readings: DataFrame, labs: DataFrame, encounters: DataFrame, roster_text: DataFrame, catalogue: Catalogue,
                     start, end, lookback_minutes: int = LOOKBACK_MINUTES) -> DataFrame:
    """One row per field of a tick's record that differs between then and now.

    ``sent_value`` follows from the readings stored by the tick, ``final_value`` from
    all of them.  Both are computed in one pass over the readings.  An enrolment can
    also get another stay's record, or a record where there was none (``record_sent``).
    """
    lo, hi = tick_range(start, end)
    stays = enrolled_stays(roster_load(roster_text), encounters)
    length = minutes(WINDOW_MINUTES)
    r = within(accepted_readings(of_stays(readings, stays), catalogue), lo - length, hi)
    r = r.withColumn("tick", F.explode(window_ticks(F.col("ts"), length))).filter(F.unix_micros("tick").between(lo, hi))

    in_time = F.col("stored_at") <= F.col("tick")
    instants = r.groupBy("encounter_id", "tick", "ts").agg(
        F.max(in_time).alias("in_time"), *vital_aggregates(catalogue), *vital_aggregates(catalogue, in_time, "sent_"))
    both = [c for v in VITAL_COLUMNS for c in (v, f"sent_{v}")]
    med = known_stays_only(instants.groupBy("encounter_id", "tick").agg(F.max("in_time").alias("in_time"), *[F.median(c).alias(c) for c in both]), encounters)

    snap = with_latest_lab(med, of_stays(labs, stays), as_datetime_utc(lo), as_datetime_utc(hi), lookback_minutes, "encounter_id")
    named = snap.join(stays, "encounter_id").filter(F.col("tick").between(F.col("start_ts"), F.col("end_ts")))

    final = F.struct(*[c.alias(n) for n, c in sorted(feed_values().items())])
    sent = F.struct(*[c.alias(n) for n, c in sorted(feed_values(lambda c: F.col(f"sent_{c}" if c in VITAL_COLUMNS else c)).items())])
    # The feed keeps the stay with the latest gas, then the higher stay number; a null is the smallest.
    order = F.struct("bloodgastime", "encounter_id")
    records = named.groupBy("tick", "record_no", F.col("study_id").alias("studyID")).agg(
        F.max_by(final, order).alias("final"), F.max_by(sent, F.when(F.col("in_time"), order)).alias("sent"))
    fields = F.array(*[F.struct(F.lit(n).alias("field"), F.col(f"sent.{n}").alias("sent_value"), F.col(f"final.{n}").alias("final_value"))
                       for n in sorted(feed_values())])
    return (records.select("tick", "record_no", "studyID", F.col("sent").isNotNull().alias("record_sent"), F.inline(fields))
            .filter(~F.col("sent_value").eqNullSafe(F.col("final_value")))
            .select("tick", "record_no", "studyID", "field", "sent_value", "final_value", "record_sent"))


def mended_catalogue(readings: DataFrame, catalogue: Catalogue) -> Catalogue:
    """The catalogue with every mapped label accepted, and with the misspelt labels that
    occur in the readings standing for the label that was probably meant.

    A catalogue has a limit; more misspellings than it allows are an error.
    """
    known = {label: (metric, ok or metric is not None) for label, metric, ok in catalogue.entries}
    slips = unmapped_labels(readings, catalogue).filter(F.col("near_label").isNotNull()).select("label", "near_label")
    found = slips.limit(MAX_LITERAL_LABELS + 1).collect()
    if len(found) + len(known) > MAX_LITERAL_LABELS:
        raise ValueError(f"more than {MAX_LITERAL_LABELS} labels and misspellings")
    return Catalogue(tuple((label, *facts) for label, facts in (known | {r.label: known[r.near_label] for r in found}).items()))


def catalogue_impact(readings: DataFrame, labs: DataFrame, encounters: DataFrame, roster_text: DataFrame, catalogue: Catalogue, start, end) -> DataFrame:
    """Per enrolment and feed field, the ticks at which the mended catalogue would add, remove or change a value."""
    keys = ["tick", "record_no", "studyID"]
    names = sorted(feed_values())

    def values(c: Catalogue, name: str) -> DataFrame:
        feed = periodic_feed(readings, labs, encounters, roster_text, c, start, end)
        return feed.select(*keys, F.struct(*names).alias(name))

    both = values(catalogue, "old").join(values(mended_catalogue(readings, catalogue), "new"), keys, "full")
    fields = F.array(*[F.struct(F.lit(n).alias("field"), F.col(f"old.{n}").alias("old"), F.col(f"new.{n}").alias("new")) for n in names])
    old, new = F.col("old"), F.col("new")
    return (both.select(*keys, F.inline(fields)).filter(~old.eqNullSafe(new)).groupBy("record_no", "studyID", "field")
            .agg(F.count_if(old.isNull()).alias("n_added"), F.count_if(new.isNull()).alias("n_removed"), F.count_if(old.isNotNull() & new.isNotNull()).alias("n_changed")))
