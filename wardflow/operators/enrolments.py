"""Study enrolments: roster parsing, activity at an instant, enrolled stays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.timefns import instant

# Roster times: yyyy-MM-ddTHH:mm, optional :ss, optional zone (Z or +HH:mm /
# -HH:mm); without a zone the time is UTC.
ROSTER_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2})?(Z|[+-][0-9]{2}:[0-9]{2})?$"
ROSTER_TIME_PATTERN = "yyyy-MM-dd'T'HH:mm[:ss][XXX]"


def blank_to_null(c: Column) -> Column:
    t = F.regexp_replace(c, r"(?U)^\s+|\s+$", "")
    return F.when(t == F.lit(""), F.lit(None).cast("string")).otherwise(t)


def parse_roster_time(text: Column) -> Column:
    """Parse a roster time; null when blank or not in the roster format.

    The session zone must be UTC, which is what a zone-less roster time means.
    """
    return F.when(
        text.rlike(ROSTER_TIME_SHAPE), F.try_to_timestamp(text, F.lit(ROSTER_TIME_PATTERN))
    )


def parse_roster(roster_text: DataFrame, keep: tuple = ()) -> DataFrame:
    """Typed roster rows with a rejection reason (null for usable rows).

    ``end before start`` is usable but never active.  ``keep`` names extra
    input columns to carry along.
    """
    return (
        roster_text.select(
            *keep,
            F.col("record_no").alias("record_no_text"),
            F.col("study_id").alias("study_id_text"),
            "start_text", "end_text",
            blank_to_null(F.col("record_no")).alias("record_no"),
            blank_to_null(F.col("study_id")).alias("study_id"),
            parse_roster_time(F.col("start_text")).alias("start_ts"),
            parse_roster_time(F.col("end_text")).alias("end_ts"),
        )
        .withColumn(
            "reject_reason",
            F.when(F.col("record_no").isNull(), F.lit("missing_record_no"))
            .when(F.col("study_id").isNull(), F.lit("missing_study_id"))
            .when(F.col("start_ts").isNull(), F.lit("bad_start"))
            .when(F.col("end_ts").isNull(), F.lit("bad_end")),
        )
    )


def roster_load(roster_text: DataFrame) -> DataFrame:
    """Usable enrolments, repeats collapsed."""
    return (
        parse_roster(roster_text)
        .filter(F.col("reject_reason").isNull())
        .select("record_no", "study_id", "start_ts", "end_ts")
        .distinct()
    )


def roster_quarantine(roster_text: DataFrame) -> DataFrame:
    return (
        parse_roster(roster_text)
        .filter(F.col("reject_reason").isNotNull())
        .select(F.col("record_no_text").alias("record_no"), F.col("study_id_text").alias("study_id"),
                "start_text", "end_text", F.col("reject_reason").alias("reason"))
    )


def active_enrolments(enrolments: DataFrame, as_of) -> DataFrame:
    """Enrolments with ``start_ts <= as_of <= end_ts`` (compared as instants)."""
    return enrolments.filter(instant(as_of).between(F.col("start_ts"), F.col("end_ts")))


def of_stays(rows: DataFrame, stays: DataFrame) -> DataFrame:
    """The readings or samples of some stays, picked before anything is computed from them."""
    return rows.join(stays.select("encounter_id").distinct(), "encounter_id", "left_semi")


def enrolled_stays(enrolments: DataFrame, encounters: DataFrame) -> DataFrame:
    """Every stay of each enrolled patient: the roster loop as one equi-join on
    the record number (exact text)."""
    return encounters.filter(F.col("record_no").isNotNull()).join(enrolments, "record_no")
