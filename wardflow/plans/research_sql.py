"""Reference SQL (DuckDB) for gases with vitals, desaturations, coverage, corrections and research data sets."""

from .ledger_sql import PAYLOAD_DECODE_SQL
from .sqlparts import (ACCEPTED, HARMONISED, LAB_MAXIMA, LAB_NAMES, LABS, LEDGER, READINGS, ROSTER_LOAD, VITAL_MAXIMA,
                       VITAL_MEDIANS, VITAL_NAMES)

_VITALS = ", ".join(VITAL_NAMES)
_GASES = ", ".join(LAB_NAMES)

GAS_WITH_VITALS_SQL = f"""
WITH g AS (SELECT l.encounter_id, l.ts AS bloodgastime, {LAB_MAXIMA.format(p='')}
           FROM {LABS} l JOIN encounters e ON e.encounter_id = l.encounter_id GROUP BY l.encounter_id, l.ts),
x AS (SELECT g.encounter_id, g.bloodgastime, a.ts, {VITAL_MAXIMA.format(v='a.value')}
      FROM g JOIN {ACCEPTED} a ON a.encounter_id = g.encounter_id AND a.ts BETWEEN g.bloodgastime - INTERVAL 5 MINUTE AND g.bloodgastime
      GROUP BY ALL),
m AS (SELECT encounter_id, bloodgastime, min(ts) AS minimumtime, {VITAL_MEDIANS} FROM x GROUP BY encounter_id, bloodgastime)
SELECT m.encounter_id AS patient, bloodgastime, minimumtime, {_VITALS}, {_GASES} FROM m JOIN g USING (encounter_id, bloodgastime)
"""

GAS_TURNAROUND_SQL = f"""
WITH v AS (SELECT DISTINCT r.encounter_id, r.ts FROM {READINGS} r JOIN label_catalogue c ON c.label = r.label
           WHERE c.metric IN ('peep', 'setvte', 'vt', 'inspiratory_time', 'p01', 'pip', 'ventrate')),
s AS (SELECT *, CASE WHEN ts - lag(ts) OVER w <= INTERVAL 60 MINUTE THEN 0 ELSE 1 END AS starts FROM v WINDOW w AS (PARTITION BY encounter_id ORDER BY ts)),
n AS (SELECT *, sum(starts) OVER (PARTITION BY encounter_id ORDER BY ts) AS period FROM s),
p AS (SELECT encounter_id, min(ts) AS lo, max(ts) AS hi FROM n GROUP BY encounter_id, period),
g AS (SELECT encounter_id, lag(ts) OVER (PARTITION BY encounter_id ORDER BY ts) AS prev_ts, ts
      FROM (SELECT DISTINCT encounter_id, ts FROM {LABS} l WHERE encounter_id IN (SELECT encounter_id FROM encounters)))
SELECT g.encounter_id, prev_ts, ts, (epoch_us(ts) - epoch_us(prev_ts)) / 60e6 AS minutes
FROM g JOIN p ON p.encounter_id = g.encounter_id AND prev_ts >= lo AND ts <= hi
"""

DESATURATION_EPISODES_SQL = f"""
WITH x AS (SELECT encounter_id, ts, max(CASE WHEN metric = 'spo2' THEN value END) AS spo2 FROM {ACCEPTED} a GROUP BY encounter_id, ts),
v AS (SELECT * FROM x WHERE spo2 > 0 AND spo2 <= 100),
s AS (SELECT *, CASE WHEN lag(spo2) OVER w < 90 AND ts - lag(ts) OVER w <= INTERVAL 10 MINUTE THEN 0 ELSE 1 END AS starts
      FROM v WINDOW w AS (PARTITION BY encounter_id ORDER BY ts)),
n AS (SELECT *, sum(starts) OVER (PARTITION BY encounter_id ORDER BY ts) AS run FROM s WHERE spo2 < 90)
SELECT encounter_id, min(ts) AS started, max(ts) AS ended, count(*) AS n_instants, min(spo2) AS lowest_spo2 FROM n GROUP BY encounter_id, run
"""

ENROLMENT_COVERAGE_SQL = f"""
WITH t AS (SELECT e.*, unnest(generate_series(to_timestamp(ceil(epoch(start_ts) / 300) * 300)::TIMESTAMP, end_ts, INTERVAL 5 MINUTE)) AS tick
           FROM {ROSTER_LOAD} e WHERE start_ts <= end_ts),
l AS (SELECT DISTINCT record_no, study_id, make_timestamp(epoch_us(sent_at) // 300000000 * 300000000) AS tick FROM {LEDGER} l),
n AS (SELECT t.record_no, t.study_id, start_ts, end_ts, count(*) AS ticks_active, count(l.tick) AS ticks_sent
      FROM t LEFT JOIN l ON l.record_no = t.record_no AND l.study_id = t.study_id AND l.tick = t.tick GROUP BY ALL)
SELECT record_no, study_id, start_ts, end_ts, coalesce(ticks_active, 0) AS ticks_active, coalesce(ticks_sent, 0) AS ticks_sent, ticks_sent / ticks_active AS share
FROM {ROSTER_LOAD} e LEFT JOIN n USING (record_no, study_id, start_ts, end_ts)
"""

STUDY_READINGS_SQL = f"""
WITH x AS (SELECT r.study_id, h.encounter_id, h.ts, h.metric, max(h.value) AS value
           FROM {HARMONISED} h JOIN encounters e ON e.encounter_id = h.encounter_id
           JOIN {ROSTER_LOAD} r ON r.record_no = e.record_no AND h.ts BETWEEN r.start_ts AND r.end_ts GROUP BY ALL)
SELECT study_id, dense_rank() OVER (PARTITION BY study_id ORDER BY encounter_id) AS stay_no, ts, metric, value FROM x
"""

# Readings as landed: a re-sent copy keeps the time it was first stored.
_LANDED = f"""(SELECT r.encounter_id, r.ts, r.label, r.value, c.metric, min(r.stored_at) AS stored_at
  FROM {READINGS} r JOIN label_catalogue c ON c.label = r.label AND c.accepted GROUP BY ALL)"""

VITALS_REFRESH_SQL = f"""
WITH l AS (SELECT *, date_trunc('hour', ts) AS hour FROM {_LANDED} x),
u AS (SELECT max(stored_at) AS until FROM (SELECT min(stored_at) AS stored_at FROM {READINGS} r GROUP BY encounter_id, ts, label, value)),
c AS (SELECT DISTINCT encounter_id, hour FROM l, u WHERE stored_at > until - INTERVAL 24 HOUR AND stored_at <= until),
x AS (SELECT l.encounter_id, l.hour, l.ts, {VITAL_MAXIMA.format(v='l.value')} FROM l JOIN c USING (encounter_id, hour)
      JOIN encounters e ON e.encounter_id = l.encounter_id GROUP BY l.encounter_id, l.hour, l.ts)
SELECT encounter_id AS patient, hour, count(*) AS n_instants, {VITAL_MEDIANS} FROM x GROUP BY encounter_id, hour
"""


def _records(known: str, accepted: str = "(SELECT * FROM label_catalogue WHERE accepted)") -> str:
    """The feed's records at every tick of the readings' span, from the readings that satisfy ``known`` under the labels ``accepted``."""
    return f"""(
  WITH s AS (SELECT make_timestamp((min(epoch_us(ts)) + 299999999) // 300000000 * 300000000) AS lo, max(ts) AS hi FROM readings),
  t AS (SELECT unnest(generate_series(lo, hi::TIMESTAMP, INTERVAL 5 MINUTE)) AS tick FROM s),
  en AS (SELECT r.record_no, r.study_id, e.encounter_id, r.start_ts, r.end_ts FROM {ROSTER_LOAD} r JOIN encounters e ON e.record_no = r.record_no),
  a AS (SELECT r.*, c.metric FROM {READINGS} r JOIN {accepted} c ON c.label = r.label),
  x AS (SELECT a.encounter_id, t.tick, a.ts, {VITAL_MAXIMA.format(v='a.value')} FROM a JOIN t ON a.ts BETWEEN t.tick - INTERVAL 5 MINUTE AND t.tick
        WHERE {known} AND a.encounter_id IN (SELECT encounter_id FROM en) GROUP BY a.encounter_id, t.tick, a.ts),
  m AS (SELECT encounter_id, tick, {VITAL_MEDIANS} FROM x GROUP BY encounter_id, tick),
  g AS (SELECT encounter_id, ts, {LAB_MAXIMA.format(p='')} FROM {LABS} l GROUP BY encounter_id, ts),
  j AS (SELECT m.*, g.ts AS gas, vbg_pco2, vbg_ph FROM m LEFT JOIN g ON g.encounter_id = m.encounter_id AND g.ts BETWEEN m.tick - INTERVAL 60 HOUR AND m.tick)
  SELECT tick, record_no, study_id, unnest([
      {{'field': 'etco2', 'v': etco2}}, {{'field': 'fio2', 'v': fio2}}, {{'field': 'hr', 'v': hr}}, {{'field': 'map_value', 'v': map_value}},
      {{'field': 'mve', 'v': resp_rate * (vt / 1000)}}, {{'field': 'peep', 'v': peep}}, {{'field': 'pip', 'v': pip}}, {{'field': 'rr', 'v': resp_rate}},
      {{'field': 'spo2', 'v': spo2}}, {{'field': 'vt', 'v': vt / 1000}}, {{'field': 'vbg_pco2', 'v': vbg_pco2}}, {{'field': 'vbg_ph', 'v': vbg_ph}}], recursive := true)
  FROM (SELECT j.*, en.record_no, en.study_id FROM j JOIN en ON en.encounter_id = j.encounter_id AND j.tick BETWEEN en.start_ts AND en.end_ts
        QUALIFY row_number() OVER (PARTITION BY record_no, study_id, tick ORDER BY gas DESC NULLS LAST, j.encounter_id DESC) = 1))"""


FEED_CORRECTIONS_SQL = f"""
SELECT tick, record_no, study_id AS "studyID", field, s.v AS sent_value, f.v AS final_value, s.field IS NOT NULL AS record_sent
FROM {_records('true')} f LEFT JOIN {_records('a.stored_at <= t.tick')} s USING (tick, record_no, study_id, field)
WHERE s.v IS DISTINCT FROM f.v
"""

_MENDED = """(
  SELECT label, metric FROM label_catalogue WHERE accepted OR metric IS NOT NULL
  UNION ALL SELECT u.label, c.metric
  FROM (SELECT DISTINCT label FROM readings WHERE label NOT IN (SELECT label FROM label_catalogue)) u
  JOIN (SELECT lower(nfc_normalize(trim(label))) AS k, min(label) AS label FROM label_catalogue GROUP BY k) n ON n.k = lower(nfc_normalize(trim(u.label)))
  JOIN label_catalogue c ON c.label = n.label AND (c.accepted OR c.metric IS NOT NULL))"""

CATALOGUE_IMPACT_SQL = f"""
SELECT record_no, study_id AS "studyID", field, count(*) FILTER (WHERE o.v IS NULL) AS n_added, count(*) FILTER (WHERE n.v IS NULL) AS n_removed,
       count(*) FILTER (WHERE o.v IS NOT NULL AND n.v IS NOT NULL) AS n_changed
FROM {_records('true')} o FULL JOIN {_records('true', _MENDED)} n USING (tick, record_no, study_id, field)
WHERE o.v IS DISTINCT FROM n.v GROUP BY ALL
"""

_HELD = ", ".join(f"arg_max(x.{c}, x.ts) FILTER (WHERE x.{c} IS NOT NULL AND NOT isnan(x.{c})) AS {c}" for c in VITAL_NAMES)
_AGES = ", ".join(f"(epoch_us(tick) - epoch_us(max(x.ts) FILTER (WHERE x.{c} IS NOT NULL AND NOT isnan(x.{c})))) // 1000000 AS {c}_age" for c in VITAL_NAMES)

VITALS_GRID_SQL = f"""
WITH x AS (SELECT a.encounter_id, a.ts, {VITAL_MAXIMA.format(v='a.value')} FROM {ACCEPTED} a JOIN encounters e ON e.encounter_id = a.encounter_id GROUP BY a.encounter_id, a.ts),
t AS (SELECT unnest(generate_series(make_timestamp(min(epoch_us(ts)) // 300000000 * 300000000), make_timestamp(max(epoch_us(ts)) + 3600000000), INTERVAL 5 MINUTE)) AS tick FROM readings)
SELECT x.encounter_id AS patient, tick, {_HELD}, {_AGES}
FROM x JOIN t ON x.ts BETWEEN t.tick - INTERVAL 60 MINUTE AND t.tick GROUP BY x.encounter_id, tick
"""

PRIVACY_AUDIT_SQL = f"""
WITH d AS (SELECT record_no, study_id, sent_at, count(*) AS n_rows FROM {LEDGER} l GROUP BY ALL),
p AS ({PAYLOAD_DECODE_SQL}),
i AS (SELECT record_no AS id FROM encounters UNION SELECT CAST(encounter_id AS VARCHAR) FROM encounters)
SELECT record_no, study_id, sent_at, 'not_enrolled' AS finding, n_rows FROM d WHERE NOT EXISTS (
  SELECT 1 FROM {ROSTER_LOAD} r WHERE r.record_no = d.record_no AND r.study_id = d.study_id
  AND make_timestamp(epoch_us(d.sent_at) // 300000000 * 300000000) BETWEEN r.start_ts AND r.end_ts)
UNION ALL
SELECT record_no, study_id, sent_at, 'identifier', n_rows FROM d WHERE EXISTS (
  SELECT 1 FROM p WHERE p.record_no = d.record_no AND p.study_id = d.study_id AND p.sent_at = d.sent_at AND trim(p."studyID") IN (SELECT id FROM i WHERE id IS NOT NULL))
"""

_FINITE_MEDIANS = ", ".join(f"quantile_cont(CASE WHEN isfinite({v}) THEN {v} END, 0.5) AS {v}" for v in VITAL_NAMES)
_DEVIATIONS = ", ".join(f"stddev_pop({v}) AS {v}" for v in VITAL_NAMES)
_APART = " + ".join(f"""CASE WHEN a.{v} IS NULL AND b.{v} IS NULL THEN 0 WHEN a.{v} IS NULL OR b.{v} IS NULL THEN 1
    WHEN s.{v} = 0 THEN 0 ELSE pow(a.{v} / s.{v} - b.{v} / s.{v}, 2) END""" for v in VITAL_NAMES)

MATCHED_CONTROLS_SQL = f"""
WITH x AS (SELECT encounter_id, ts, {VITAL_MAXIMA.format(v='value')} FROM {ACCEPTED} a GROUP BY encounter_id, ts),
f AS (SELECT encounter_id, min(ts) AS first_ts FROM x GROUP BY encounter_id),
p AS (SELECT x.encounter_id, e.record_no IN (SELECT record_no FROM {ROSTER_LOAD} r) AS enrolled, {_FINITE_MEDIANS}
      FROM x JOIN f USING (encounter_id) JOIN encounters e ON e.encounter_id = x.encounter_id
      WHERE e.record_no IS NOT NULL AND x.ts <= first_ts + INTERVAL 24 HOUR GROUP BY x.encounter_id, e.record_no),
s AS (SELECT {_DEVIATIONS} FROM p),
d AS (SELECT a.encounter_id, b.encounter_id AS control_id, round(sqrt({_APART}), 6) AS distance
      FROM p a, p b, s WHERE a.enrolled AND NOT b.enrolled),
r AS (SELECT *, row_number() OVER (PARTITION BY encounter_id ORDER BY distance, control_id) AS match_no FROM d)
SELECT encounter_id, match_no, control_id, distance FROM r WHERE match_no <= 3
"""
