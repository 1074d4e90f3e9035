"""Enrolments whose record number matches no patient, and the patients probably meant."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.enrolments import roster_load

GAP = "\0"  # stands for a character that can be any
SLIPS = ["zeros", "replaced", "missing", "extra", "swapped"]


def _each_place(text: Column, make, but_last: int = 0) -> Column:
    """One variant of a text per character, which ``make(before, at, after)`` writes."""
    places = F.sequence(F.lit(1), F.length(text) - but_last)
    variants = F.transform(places, lambda i: make(F.substring(text, F.lit(1), i - 1), F.substring(text, i, F.lit(1)), F.substring(text, i + 1, F.length(text))))
    return F.when(F.length(text) > but_last, variants).otherwise(F.array().cast("array<string>"))


def _keys(**kinds: Column) -> Column:
    """Texts to be compared, as (slip, key); a patient is meant where both sides have the same."""
    def listed(slip: str, texts: Column) -> Column:
        return F.transform(texts, lambda t: F.struct(F.lit(slip).alias("slip"), t.alias("key")))

    return F.inline(F.concat(*[listed(slip, texts) for slip, texts in kinds.items()]))


def roster_suggestions(roster_text: DataFrame, encounters: DataFrame, readings: DataFrame) -> DataFrame:
    """Known record numbers that differ from an unknown one by leading zeros or one slip.

    Both sides list the texts that they could have come from, so that the search is an
    equi-join: no number is compared with all others.  ``charted`` tells whether the
    suggested patient has readings during the enrolment.  An enrolment without
    suggestions gives one row.
    """
    known = encounters.select(F.col("record_no").alias("suggested_no")).filter(F.col("suggested_no").isNotNull()).distinct()
    lost = roster_load(roster_text).join(known, F.col("record_no") == F.col("suggested_no"), "left_anti")
    typed, real = F.col("record_no"), F.col("suggested_no")

    def without(a, _, b):
        return F.concat(a, b)

    def any_at(a, _, b):
        return F.concat(a, F.lit(GAP), b)

    def swapped(a, at, b):
        return F.concat(a, F.substring(b, 1, 1), at, F.substring(b, F.lit(2), F.length(b)))

    asked = lost.select("record_no").distinct().select("record_no", _keys(
        zeros=F.array(F.ltrim(typed, F.lit("0"))), replaced=_each_place(typed, any_at), missing=F.array(typed),
        extra=_each_place(typed, without), swapped=_each_place(typed, swapped, but_last=1)))
    offered = known.select("suggested_no", _keys(
        zeros=F.array(F.ltrim(real, F.lit("0"))), replaced=_each_place(real, any_at), missing=_each_place(real, without),
        extra=F.array(real), swapped=F.array(real)))
    order = F.array_position(F.array(*[F.lit(s) for s in SLIPS]), F.col("slip"))
    found = asked.join(offered, ["slip", "key"]).groupBy("record_no", "suggested_no").agg(F.min_by("slip", order).alias("slip"))

    meant = lost.join(found, "record_no")
    stays = meant.join(encounters.withColumnRenamed("record_no", "suggested_no"), "suggested_no").select("encounter_id", "record_no", "study_id", "suggested_no", "start_ts", "end_ts")
    charted = (readings.select("encounter_id", "ts").join(stays, "encounter_id").filter(F.col("ts").between(F.col("start_ts"), F.col("end_ts")))
               .select("record_no", "study_id", "suggested_no").distinct().withColumn("_charted", F.lit(True)))
    return (lost.select("record_no", "study_id").distinct().join(found, "record_no", "left")
            .join(charted, ["record_no", "study_id", "suggested_no"], "left")
            .select("record_no", "study_id", "suggested_no", "slip", F.when(real.isNotNull(), F.coalesce("_charted", F.lit(False))).alias("charted")))
