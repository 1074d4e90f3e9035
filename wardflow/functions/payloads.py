"""The partner payload: a JSON array of 18-field feed records.

Encoding keeps explicit nulls, writes NaN as null, rounds numbers to 10
decimals and writes instants as ``yyyy-MM-ddTHH:mm:ss.SSS`` (UTC, no
suffix).  Decoding is the inverse; payloads are compared as parsed values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schemas import FEED_FIELDS, FEED_RECORD_JSON

TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS"
READ_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSS][XXX]"  # without a zone: UTC
TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}$"
DECIMALS = 10
JSON_OPTIONS = {"ignoreNullFields": "false", "timestampFormat": TIME_FORMAT}


def _field(name: str, dtype) -> Column:
    c = F.col(name)
    if isinstance(dtype, T.DoubleType):
        c = F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(F.round(c, DECIMALS))
    return c.alias(name)


def record_struct() -> Column:
    """The 18 feed columns of a row as one struct, in contract order."""
    return F.struct(*[_field(n, t) for n, t in FEED_FIELDS])


def encode_record(row_struct: Column | None = None) -> Column:
    """A one-element JSON array holding the row's feed record."""
    return F.to_json(F.array(row_struct if row_struct is not None else record_struct()), JSON_OPTIONS)


def one_json_value(payload: Column) -> Column:
    """Whether the text is a single JSON value with nothing after it."""
    wrapped = F.concat(F.lit("["), payload, F.lit("]"))
    return F.coalesce(F.try_parse_json(wrapped).isNotNull() & (F.json_array_length(wrapped) == 1), F.lit(False))


def parsed_records(payload: Column) -> Column:
    """Array of feed structs with times still as text; null when the payload
    is not a JSON array."""
    return F.when(one_json_value(payload) & F.json_array_length(payload).isNotNull(),
                  F.from_json(payload, T.ArrayType(FEED_RECORD_JSON)))


def decode_payloads(ledger: DataFrame, keep: list[str] = ("record_no", "study_id", "sent_at")) -> DataFrame:
    """One typed row per record of each parseable payload; empty arrays give none."""
    parsed = ledger.select(*keep, parsed_records(F.col("payload")).alias("_recs"))
    rows = parsed.select(*keep, F.explode("_recs").alias("_r")).filter(F.col("_r").isNotNull())
    out = []
    for name, dtype in FEED_FIELDS:
        c = F.col(f"_r.{name}")
        if isinstance(dtype, T.TimestampType):
            c = F.try_to_timestamp(c, F.lit(READ_TIME_FORMAT))
        out.append(c.cast(dtype).alias(name))
    return rows.select(*keep, *out)


def unparseable_payloads(ledger: DataFrame) -> DataFrame:
    """Ledger rows whose payload is not a JSON array of records."""
    return ledger.filter(parsed_records(F.col("payload")).isNull())
