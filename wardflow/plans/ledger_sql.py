"""Reference SQL (DuckDB) for the ledger reports and ledger sinks."""

from .periodic_sql import PERIODIC_FEED
from .sqlparts import LEDGER, P_END, P_START, ROSTER_LOAD

FEED_NAMES = ["studyID", "minimumTime", "etco2", "fio2", "hr", "map_value", "mve", "peep", "pip", "rr", "spo2",
              "vt", "BloodGasTime", "vbg_be", "vbg_o2sat", "vbg_pco2", "vbg_ph", "vbg_po2"]

# The ledger's own period: every tick from the first to the last dispatch.
L_START = "(SELECT make_timestamp((min(epoch_us(sent_at)) // 300000000) * 300000000) FROM ledger)"
L_END = "(SELECT make_timestamp(((max(epoch_us(sent_at)) + 299999999) // 300000000) * 300000000) FROM ledger)"

DISPATCH_STATUS_SQL = f"""
SELECT study_id, record_no, sent_at, payload FROM (
  SELECT *, row_number() OVER (PARTITION BY study_id ORDER BY sent_at DESC, record_no ASC, payload ASC) AS rn
  FROM {LEDGER} l) WHERE rn = 1
"""

AUDIT_LOG_SQL = """
SELECT record_no, make_timestamp(epoch_us(sent_at)) AS sent_at,
       record_no || ' avec StudyID ' || study_id || ' a envoyé un JSON le '
       || strftime(timezone('America/Montreal', sent_at), '%Y-%m-%d %H:%M:%S') AS line
FROM ledger
"""

DISPATCH_COUNTS_DAILY_SQL = """
SELECT study_id, CAST(timezone('America/Montreal', sent_at) AS DATE) AS day, count(*) AS n,
       count(DISTINCT (record_no, sent_at)) AS n_distinct,
       make_timestamp(epoch_us(min(sent_at))) AS first_sent, make_timestamp(epoch_us(max(sent_at))) AS last_sent
FROM ledger GROUP BY ALL
"""

DISPATCH_GAPS_SQL = f"""
SELECT record_no, study_id, sent_at AS gap_start, nxt AS gap_end,
       CAST(floor((epoch_us(nxt) - epoch_us(sent_at)) / 1e6 / 300 + 0.5) AS BIGINT) - 1 AS missed_ticks
FROM (SELECT record_no, study_id, sent_at,
             lead(sent_at) OVER (PARTITION BY record_no, study_id ORDER BY sent_at) AS nxt
      FROM (SELECT DISTINCT record_no, study_id, sent_at FROM {LEDGER} l))
WHERE nxt IS NOT NULL AND (epoch_us(nxt) - epoch_us(sent_at)) / 1e6 > 450
"""

DISPATCH_DUPLICATES_SQL = f"""
SELECT study_id, sent_at, count(*) AS n_rows, count(DISTINCT record_no) AS n_patients,
       min(payload) = max(payload) AS same_payload
FROM {LEDGER} l GROUP BY study_id, sent_at HAVING count(*) > 1
"""

_KEYS = "[" + ", ".join(f"'{c}'" for c in FEED_NAMES) + "]"
_TIME_OK = ("({v} IS NULL OR (regexp_full_match({v}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}[.][0-9]{{3}}')"
            " AND try_strptime({v}, '%Y-%m-%dT%H:%M:%S.%g') IS NOT NULL))")

PAYLOAD_VALIDATION_SQL = f"""
WITH l AS (SELECT record_no, study_id, make_timestamp(epoch_us(sent_at)) AS sent_at, payload,
                  json_valid(payload) AS ok FROM ledger),
e AS (SELECT l.*, CASE WHEN ok AND json_type(payload) = 'ARRAY' THEN CAST(json(payload) AS JSON[]) END AS elems
      FROM l),
f AS (SELECT e.*,
        CASE WHEN NOT ok THEN 'invalid_json'
             WHEN json_type(payload) <> 'ARRAY' THEN 'not_array'
             WHEN len(elems) = 0 THEN 'empty'
             WHEN len(list_filter(elems, lambda x: json_type(x) <> 'OBJECT')) > 0 THEN 'missing_field'
             WHEN len(list_filter(elems, lambda x: len(list_filter({_KEYS}, lambda k: NOT list_contains(json_keys(x), k))) > 0)) > 0
               THEN 'missing_field'
             WHEN len(list_filter(elems, lambda x: len(list_filter(json_keys(x), lambda k: NOT list_contains({_KEYS}, k))) > 0)) > 0
               THEN 'extra_field'
             WHEN len(list_filter(elems, lambda x: (x->>'studyID') IS DISTINCT FROM study_id)) > 0 THEN 'study_mismatch'
             WHEN len(list_filter(elems, lambda x: NOT ({_TIME_OK.format(v="(x->>'minimumTime')")}
                                              AND {_TIME_OK.format(v="(x->>'BloodGasTime')")}))) > 0 THEN 'bad_time'
        END AS fault FROM e)
SELECT record_no, study_id, sent_at, fault FROM f WHERE fault IS NOT NULL
"""

_DECODED = """
  SELECT record_no, study_id, make_timestamp(epoch_us(sent_at)) AS sent_at,
    x->>'studyID' AS "studyID", try_strptime(x->>'minimumTime', '%Y-%m-%dT%H:%M:%S.%g') AS "minimumTime",
    CAST(x->>'etco2' AS DOUBLE) AS etco2, CAST(x->>'fio2' AS DOUBLE) AS fio2, CAST(x->>'hr' AS DOUBLE) AS hr,
    CAST(x->>'map_value' AS DOUBLE) AS map_value, CAST(x->>'mve' AS DOUBLE) AS mve,
    CAST(x->>'peep' AS DOUBLE) AS peep, CAST(x->>'pip' AS DOUBLE) AS pip, CAST(x->>'rr' AS DOUBLE) AS rr,
    CAST(x->>'spo2' AS DOUBLE) AS spo2, CAST(x->>'vt' AS DOUBLE) AS vt,
    try_strptime(x->>'BloodGasTime', '%Y-%m-%dT%H:%M:%S.%g') AS "BloodGasTime",
    CAST(x->>'vbg_be' AS DOUBLE) AS vbg_be, CAST(x->>'vbg_o2sat' AS DOUBLE) AS vbg_o2sat,
    CAST(x->>'vbg_pco2' AS DOUBLE) AS vbg_pco2, CAST(x->>'vbg_ph' AS DOUBLE) AS vbg_ph,
    CAST(x->>'vbg_po2' AS DOUBLE) AS vbg_po2
  FROM (SELECT *, unnest(CAST(json(payload) AS JSON[])) AS x FROM ledger
        WHERE json_valid(payload) AND json_type(payload) = 'ARRAY')
  WHERE json_type(x) = 'OBJECT'"""

PAYLOAD_DECODE_SQL = f"SELECT * FROM ({_DECODED}) d"

STUDY_EXTRACT_SQL = f"""
SELECT DISTINCT * EXCLUDE (record_no) FROM ({_DECODED}) d
WHERE sent_at BETWEEN {L_START} AND {L_END}
"""

STATUS_HISTORY_SQL = f"""
WITH t AS (SELECT unnest(generate_series({L_START}, {L_END}, INTERVAL 5 MINUTE)) AS tick)
SELECT tick, study_id, record_no, sent_at FROM (
  SELECT t.tick, l.study_id, l.record_no, l.sent_at,
         row_number() OVER (PARTITION BY t.tick, l.study_id ORDER BY l.sent_at DESC, l.record_no ASC) AS rn
  FROM t JOIN {LEDGER} l ON l.sent_at <= t.tick) WHERE rn = 1
"""

STUDY_SUMMARY_SQL = f"""
WITH r AS (SELECT study_id, count(DISTINCT record_no) AS n_patients, min(start_ts) AS first_start,
                  max(end_ts) AS last_end FROM {ROSTER_LOAD} x GROUP BY study_id),
l AS (SELECT study_id, count(*) AS n_dispatches, max(sent_at) AS last_sent FROM {LEDGER} y GROUP BY study_id)
SELECT coalesce(r.study_id, l.study_id) AS study_id, coalesce(n_patients, 0) AS n_patients, first_start, last_end,
       coalesce(n_dispatches, 0) AS n_dispatches, last_sent
FROM r FULL JOIN l ON r.study_id = l.study_id
"""

LEDGER_RECONCILE_SQL = f"""
WITH d AS (SELECT DISTINCT record_no, "studyID" AS study_id, tick FROM {PERIODIC_FEED} p),
s AS (SELECT DISTINCT record_no, study_id, make_timestamp((epoch_us(sent_at) // 300000000) * 300000000) AS tick
      FROM ledger),
s2 AS (SELECT * FROM s WHERE tick BETWEEN {P_START} AND {P_END})
SELECT coalesce(d.record_no, s2.record_no) AS record_no, coalesce(d.study_id, s2.study_id) AS study_id,
       coalesce(d.tick, s2.tick) AS tick,
       CASE WHEN d.tick IS NOT NULL AND s2.tick IS NOT NULL THEN 'both'
            WHEN d.tick IS NOT NULL THEN 'due_only' ELSE 'sent_only' END AS status
FROM d FULL JOIN s2 ON d.record_no = s2.record_no AND d.study_id = s2.study_id AND d.tick = s2.tick
"""

OUTBOX_WRITE_SQL = f"SELECT DISTINCT study_id, sent_at AS tick, payload FROM {LEDGER} l"

LEDGER_MERGE_SQL = f"""
SELECT record_no, study_id, sent_at, min(payload) AS payload FROM {LEDGER} l GROUP BY record_no, study_id, sent_at
"""


STREAM_STATUS_SQL = DISPATCH_STATUS_SQL

STREAM_AUDIT_LOG_SQL = AUDIT_LOG_SQL

STREAM_DISPATCH_MONITOR_SQL = f"""
SELECT study_id, sent_at AS silence_start, nxt AS resumed_at
FROM (SELECT study_id, sent_at, lead(sent_at) OVER (PARTITION BY study_id ORDER BY sent_at) AS nxt
      FROM (SELECT DISTINCT study_id, sent_at FROM {LEDGER} l))
WHERE nxt IS NOT NULL AND epoch_us(nxt) - epoch_us(sent_at) > 900000000
"""

DISPATCH_LATENCY_SQL = """
WITH l AS (SELECT study_id, make_timestamp((epoch_us(sent_at) // 300000000) * 300000000) AS tick,
                  (epoch_us(sent_at) % 300000000) / 1e6 AS delay FROM ledger)
SELECT study_id, CAST(tick AS DATE) AS day, count(*) AS n, avg(delay) AS mean_delay_s, max(delay) AS max_delay_s,
       count(*) FILTER (WHERE delay > 60) AS n_late
FROM l GROUP BY study_id, CAST(tick AS DATE)
"""
