"""Payload encoding: explicit nulls, NaN as null, millisecond times, and an
exact round trip through decoding.  The records are made up for the test."""

import json
import math
from datetime import datetime

from pyspark.sql import functions as F

from wardflow.functions.payloads import decode_payloads, encode_record, unparseable_payloads
from wardflow.schemas import FEED_COLUMNS, FEED_FIELDS, LEDGER


def feed_frame(spark, rows):
    schema = "record_no string, " + ", ".join(
        f"`{n}` {'string' if n == 'studyID' else 'timestamp' if 'Time' in n else 'double'}" for n, _ in FEED_FIELDS)
    return spark.createDataFrame(rows, schema)


def test_encode_keeps_nulls_order_and_times(spark):
    row = ("R1", "ST1", datetime(2024, 3, 1, 11, 55, 0, 123000), None, 0.5, 115.5, None, 6.25, None, None, 25.0,
           float("nan"), 0.25, datetime(2024, 3, 1, 9, 0), None, None, None, None, None)
    payload = feed_frame(spark, [row]).select(encode_record().alias("p")).first().p
    parsed = json.loads(payload)
    assert isinstance(parsed, list) and len(parsed) == 1
    rec = parsed[0]
    assert list(rec) == FEED_COLUMNS
    assert rec["minimumTime"] == "2024-03-01T11:55:00.123"
    assert rec["BloodGasTime"] == "2024-03-01T09:00:00.000"
    assert rec["spo2"] is None and rec["etco2"] is None and rec["vbg_po2"] is None
    assert rec["mve"] == 6.25


def test_round_trip(spark):
    rows = [("R1", "ST1", datetime(2024, 3, 1, 11, 55), 35.0, 0.5, 115.5, 9.0, 6.25, 5.0, 20.0, 25.0, 97.0, 0.25,
             None, None, None, 45.0, 7.35, None),
            ("R2", "ST2", datetime(2024, 3, 1, 11, 57), None, None, None, None, None, None, None, None, 95.0, None,
             datetime(2024, 3, 1, 8, 0), None, None, None, None, None)]
    feed = feed_frame(spark, rows)
    ledger = feed.select("record_no", F.col("studyID").alias("study_id"),
                         F.lit(datetime(2024, 3, 1, 12, 0)).alias("sent_at"), encode_record().alias("payload"))
    back = decode_payloads(ledger).select("record_no", *FEED_COLUMNS)
    assert sorted(map(tuple, back.collect())) == sorted(rows)


def test_unparseable_payloads_are_set_aside(spark):
    # Made-up ledger rows: one truncated payload, one empty array, one object.
    ledger = spark.createDataFrame([
        ("R1", "ST1", datetime(2024, 3, 1, 12, 0), '[{"studyID":"ST1","minimum'),
        ("R1", "ST1", datetime(2024, 3, 1, 12, 5), "[]"),
        ("R1", "ST1", datetime(2024, 3, 1, 12, 10), '{"studyID":"ST1"}'),
    ], LEDGER)
    assert decode_payloads(ledger).count() == 0
    assert unparseable_payloads(ledger).count() == 2


def test_nan_is_never_written(spark):
    row = ("R1", "ST1", None, *([float("nan")] * 10), None, None, None, None, None, None)
    payload = json.loads(feed_frame(spark, [row]).select(encode_record().alias("p")).first().p)[0]
    assert all(not (isinstance(v, float) and math.isnan(v)) for v in payload.values())
