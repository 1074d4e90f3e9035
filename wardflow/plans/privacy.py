"""Privacy: dispatches without an enrolment or with an identifier in them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.payloads import decode_payloads
from ..functions.timefns import floor_tick
from ..operators.enrolments import blank_to_null, roster_load


def privacy_audit(ledger: DataFrame, roster_text: DataFrame, encounters: DataFrame) -> DataFrame:
    """One row per dispatch and finding, with the ledger rows it has.

    ``not_enrolled``: no enrolment of this patient in this study was active at the
    dispatch's tick.  ``identifier``: the payload names a patient or a stay where the
    pseudonym belongs.
    """
    keys = ["record_no", "study_id", "sent_at"]
    sent = ledger.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"))
    e = roster_load(roster_text).select(F.col("record_no").alias("_record"), F.col("study_id").alias("_study"), "start_ts", "end_ts")
    active = (F.col("record_no") == F.col("_record")) & (F.col("study_id") == F.col("_study")) & floor_tick(F.col("sent_at")).between(F.col("start_ts"), F.col("end_ts"))
    strangers = sent.join(e, active, "left_anti").select(*keys, F.lit("not_enrolled").alias("finding"), "n_rows")

    named = decode_payloads(ledger, keys).select(*keys, blank_to_null(F.col("studyID")).alias("_id")).filter(F.col("_id").isNotNull()).distinct()
    identifiers = encounters.select(F.explode(F.array("record_no", F.col("encounter_id").cast("string"))).alias("_id")).distinct()
    leaks = named.join(identifiers, "_id", "left_semi").select(*keys).distinct()
    return strangers.unionByName(sent.join(leaks, keys).select(*keys, F.lit("identifier").alias("finding"), "n_rows"))
