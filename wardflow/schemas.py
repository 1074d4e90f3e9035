"""Declared schemas of the source tables and of the feed's outputs.

Nothing is inferred: record numbers stay text (leading zeros matter), every
measurement is a double and every instant a UTC timestamp.
"""

from __future__ import annotations

from pyspark.sql import types as T

READINGS = T.StructType([
    T.StructField("encounter_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("label", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("stored_at", T.TimestampType()),
])

LABS = T.StructType([
    T.StructField("encounter_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("site", T.StringType()),
    T.StructField("ph", T.DoubleType()),
    T.StructField("pco2", T.DoubleType()),
    T.StructField("hco3", T.DoubleType()),
    T.StructField("po2", T.DoubleType()),
])

ENCOUNTERS = T.StructType([
    T.StructField("encounter_id", T.LongType()),
    T.StructField("record_no", T.StringType()),
])

RESP_ORDERS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("encounter_id", T.LongType()),
    T.StructField("ordered_at", T.TimestampType()),
    T.StructField("order_type", T.StringType()),
])

ROSTER_TEXT = T.StructType([
    T.StructField("record_no", T.StringType()),
    T.StructField("study_id", T.StringType()),
    T.StructField("start_text", T.StringType()),
    T.StructField("end_text", T.StringType()),
])

LEDGER = T.StructType([
    T.StructField("record_no", T.StringType()),
    T.StructField("study_id", T.StringType()),
    T.StructField("sent_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])

LABEL_CATALOGUE = T.StructType([
    T.StructField("label", T.StringType()),
    T.StructField("metric", T.StringType()),
    T.StructField("accepted", T.BooleanType()),
])

# A study's readings as handed to researchers: stays are numbered within the study.
STUDY_READINGS = T.StructType([
    T.StructField("study_id", T.StringType()),
    T.StructField("stay_no", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("metric", T.StringType()),
    T.StructField("value", T.DoubleType()),
])

SOURCE_SCHEMAS = {
    "readings": READINGS,
    "labs": LABS,
    "encounters": ENCOUNTERS,
    "resp_orders": RESP_ORDERS,
    "roster": ROSTER_TEXT,
    "ledger": LEDGER,
    "label_catalogue": LABEL_CATALOGUE,
}

# The 13 reading medians of the snapshot, in snapshot order.
VITAL_COLUMNS = [
    "spo2", "resp_rate", "hr", "peep", "fio2", "map_value", "setvte", "vt",
    "inspiratory_time", "p01", "pip", "vent_rate", "etco2",
]

# The 10 blood-gas columns: (column, site, analyte).
LAB_COLUMNS = [
    ("abg_ph", "ARTERIEL", "ph"),
    ("abg_pco2", "ARTERIEL", "pco2"),
    ("abg_hco3", "ARTERIEL", "hco3"),
    ("abg_pao2", "ARTERIEL", "po2"),
    ("cbg_ph", "CAPILLAIRE", "ph"),
    ("cbg_pco2", "CAPILLAIRE", "pco2"),
    ("cbg_hco3", "CAPILLAIRE", "hco3"),
    ("vbg_ph", "VEINEUX", "ph"),
    ("vbg_pco2", "VEINEUX", "pco2"),
    ("vbg_hco3", "VEINEUX", "hco3"),
]
LAB_COLUMN_NAMES = [c for c, _, _ in LAB_COLUMNS]
RECOGNISED_SITES = ["ARTERIEL", "CAPILLAIRE", "VEINEUX"]

SNAPSHOT_COLUMNS = ["patient", "minimumtime", *VITAL_COLUMNS, *LAB_COLUMN_NAMES, "bloodgastime"]

# The partner's 18-field record, in the order it is sent.
FEED_FIELDS = [
    ("studyID", T.StringType()),
    ("minimumTime", T.TimestampType()),
    ("etco2", T.DoubleType()),
    ("fio2", T.DoubleType()),
    ("hr", T.DoubleType()),
    ("map_value", T.DoubleType()),
    ("mve", T.DoubleType()),
    ("peep", T.DoubleType()),
    ("pip", T.DoubleType()),
    ("rr", T.DoubleType()),
    ("spo2", T.DoubleType()),
    ("vt", T.DoubleType()),
    ("BloodGasTime", T.TimestampType()),
    ("vbg_be", T.DoubleType()),
    ("vbg_o2sat", T.DoubleType()),
    ("vbg_pco2", T.DoubleType()),
    ("vbg_ph", T.DoubleType()),
    ("vbg_po2", T.DoubleType()),
]
FEED_COLUMNS = [n for n, _ in FEED_FIELDS]
FEED_RECORD = T.StructType([T.StructField(n, t) for n, t in FEED_FIELDS])
# In the JSON payload the two instants travel as text.
FEED_RECORD_JSON = T.StructType([
    T.StructField(n, T.StringType() if isinstance(t, T.TimestampType) else t)
    for n, t in FEED_FIELDS
])
