"""The text audit log read back as a table of dispatches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timefns import LOCAL_ZONE, shift

# record, study and local time; the first " avec StudyID " and the last " a envoyé un JSON le " separate them.
AUDIT_LINE = r"(?s)^(.*?) avec StudyID (.*) a envoyé un JSON le ([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2})$"
DAY_US = 86_400_000_000


def instants_of_local_time(local: Column, zone: str = LOCAL_ZONE) -> tuple[Column, Column]:
    """The earlier and the later instant at which clocks in ``zone`` show ``local``.

    They differ only when clocks are set back.  Both are null for a time that clocks
    leave out.  The session zone must be UTC.
    """
    def if_shown(instant: Column) -> Column:
        return F.when(F.from_utc_timestamp(instant, zone) == local, instant)

    def by_offset_at(day: Column) -> Column:  # the instant, if the zone's offset were that of ``day``
        return F.timestamp_micros(F.unix_micros(local) - (F.unix_micros(F.from_utc_timestamp(day, zone)) - F.unix_micros(day)))

    before, after = (if_shown(by_offset_at(shift(local, d))) for d in (-DAY_US, DAY_US))
    return F.least(before, after), F.greatest(before, after)


def parse_audit_log(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Dispatches of the log's lines (column ``value``), and the lines that can't be read.

    One row per different line, with ``n_lines`` copies.  A repeated local time gives
    the earlier instant and ``ambiguous``.
    """
    part = lambda k: F.regexp_extract("value", AUDIT_LINE, k)
    parsed = lines.withColumn("local", F.try_to_timestamp(F.when(F.col("value").rlike(AUDIT_LINE), part(3)), F.lit("yyyy-MM-dd HH:mm:ss")))
    first, last = instants_of_local_time(F.col("local"))
    parsed = parsed.withColumns({"sent_at": first, "ambiguous": first != last})
    good = parsed.filter(F.col("sent_at").isNotNull()).groupBy(
        part(1).alias("record_no"), part(2).alias("study_id"), "sent_at", "ambiguous").agg(F.count(F.lit(1)).alias("n_lines"))
    return good, parsed.filter(F.col("sent_at").isNull()).select("value")


def read_audit_log(spark: SparkSession, path: str) -> DataFrame:
    """The log's lines as they are; only a line feed ends one."""
    return spark.read.option("lineSep", "\n").text(path).select("value")
