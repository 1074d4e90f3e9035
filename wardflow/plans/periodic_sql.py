"""Reference SQL (DuckDB) for the period plans, over the jobs' default period.

Ticks are generated, readings range-joined to the closed windows, and the
latest gas found with an ``ASOF`` join: an independent formulation of the
Spark plans, which explode readings and samples into ticks.
"""

from .snapshot_sql import BUSIEST_RECENT_PATIENT
from .sqlparts import (ACCEPTED, FEED_SELECT, GAS_END, GAS_START, LAB_MAXIMA, LAB_NAMES, LABS, P_END, P_START,
                       ROSTER_LOAD, VITAL_MAXIMA, VITAL_MEDIANS, VITAL_NAMES)

TICKS = f"(SELECT unnest(generate_series({P_START}, {P_END}, INTERVAL 5 MINUTE)) AS tick)"
GAS_TICKS = f"(SELECT unnest(generate_series({GAS_START}, {GAS_END}, INTERVAL 5 MINUTE)) AS tick)"

TICK_MEDIANS = f"""(
  WITH w AS (
    SELECT a.*, t.tick FROM {ACCEPTED} a
    JOIN encounters e ON e.encounter_id = a.encounter_id
    JOIN {TICKS} t ON a.ts BETWEEN t.tick - INTERVAL 5 MINUTE AND t.tick),
  x AS (SELECT encounter_id, tick, ts, {VITAL_MAXIMA.format(v='value')}
        FROM w GROUP BY encounter_id, tick, ts)
  SELECT encounter_id AS patient, tick, min(ts) AS minimumtime,
    {VITAL_MEDIANS}
  FROM x GROUP BY encounter_id, tick)"""

LAB_ROWS = f"(SELECT encounter_id, ts, {LAB_MAXIMA.format(p='')} FROM {LABS} l GROUP BY encounter_id, ts)"

_LAB_IF_RECENT = ",\n    ".join(
    f"CASE WHEN lp.ts >= m.tick - INTERVAL 3600 MINUTE THEN lp.{c} END AS {c}" for c in LAB_NAMES)

def latest_snapshot(medians: str) -> str:
    """Per (stay, tick) medians with the latest gas sample of the lookback."""
    return f"""(
  SELECT m.*, CASE WHEN lp.ts >= m.tick - INTERVAL 3600 MINUTE THEN lp.ts END AS bloodgastime,
    {_LAB_IF_RECENT}
  FROM {medians} m ASOF LEFT JOIN {LAB_ROWS} lp ON lp.encounter_id = m.patient AND m.tick >= lp.ts)"""

PERIODIC_SNAPSHOT_SQL = f"""
SELECT m.tick, m.patient, m.minimumtime, {', '.join('m.' + c for c in VITAL_NAMES)},
       {', '.join('lp.' + c for c in LAB_NAMES)}, lp.ts AS bloodgastime
FROM {TICK_MEDIANS} m
LEFT JOIN {LAB_ROWS} lp ON lp.encounter_id = m.patient AND lp.ts BETWEEN m.tick - INTERVAL 3600 MINUTE AND m.tick
"""

def feed_of(medians: str) -> str:
    """Feed records per tick from per-(stay, tick) medians."""
    return f"""(
  SELECT tick, record_no, "studyID", {FEED_SELECT} FROM (
    SELECT s.*, st.record_no, st.study_id AS "studyID",
           row_number() OVER (PARTITION BY st.record_no, st.study_id, s.tick
                              ORDER BY s.bloodgastime DESC NULLS LAST, s.patient DESC) AS rn
    FROM {latest_snapshot(medians)} s
    JOIN (SELECT e.encounter_id, r.record_no, r.study_id, r.start_ts, r.end_ts
            FROM {ROSTER_LOAD} r JOIN encounters e ON e.record_no = r.record_no) st
      ON st.encounter_id = s.patient AND s.tick BETWEEN st.start_ts AND st.end_ts)
  WHERE rn = 1)"""


PERIODIC_FEED = feed_of(TICK_MEDIANS)

PERIODIC_FEED_SQL = f"SELECT * FROM {PERIODIC_FEED} f"

MINUTE_VENTILATION_TREND_SQL = f"""
SELECT patient, tick, resp_rate AS rr, vt / 1000 AS vt, resp_rate * (vt / 1000) AS mve FROM {TICK_MEDIANS} m
"""

METRIC_COVERAGE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS metric, count(*) AS windows, count({c}) AS filled, "
    f"count({c}) / count(*) AS share FROM {TICK_MEDIANS} m{i}"
    for i, c in enumerate(VITAL_NAMES))

ENROLMENT_TICKS = f"""(
  SELECT DISTINCT r.record_no, r.study_id, t.tick FROM {ROSTER_LOAD} r
  JOIN {TICKS} t ON t.tick BETWEEN r.start_ts AND r.end_ts)"""

FEED_COMPLETENESS_SQL = f"""
WITH a AS (SELECT record_no, study_id, CAST(timezone('America/Montreal', timezone('UTC', tick)) AS DATE) AS day,
                  count(*) AS ticks_active
           FROM {ENROLMENT_TICKS} e GROUP BY ALL),
f AS (SELECT record_no, "studyID" AS study_id,
             CAST(timezone('America/Montreal', timezone('UTC', tick)) AS DATE) AS day,
             count(*) AS ticks_sent, count(spo2) AS n_spo2, count(hr) AS n_hr, count(rr) AS n_rr,
             count(vt) AS n_vt, count("BloodGasTime") AS n_gas
      FROM {PERIODIC_FEED} p GROUP BY ALL)
SELECT a.record_no, a.study_id AS "studyID", a.day, a.ticks_active,
       coalesce(f.ticks_sent, 0) AS ticks_sent, coalesce(f.n_spo2, 0) AS n_spo2, coalesce(f.n_hr, 0) AS n_hr,
       coalesce(f.n_rr, 0) AS n_rr, coalesce(f.n_vt, 0) AS n_vt, coalesce(f.n_gas, 0) AS n_gas
FROM a LEFT JOIN f USING (record_no, study_id, day)
"""

LATEST_LAB_ASOF_SQL = f"""
SELECT t.encounter_id, t.tick, lp.ts AS bloodgastime, {', '.join('lp.' + c for c in LAB_NAMES)}
FROM (SELECT DISTINCT l.encounter_id, t.tick FROM {LABS} l
        JOIN {GAS_TICKS} t ON l.ts BETWEEN t.tick - INTERVAL 3600 MINUTE AND t.tick) t
ASOF JOIN {LAB_ROWS} lp ON lp.encounter_id = t.encounter_id AND t.tick >= lp.ts
"""

VENOUS_MASKED_TICKS_SQL = f"""
WITH latest AS ({LATEST_LAB_ASOF_SQL}),
v AS (SELECT DISTINCT encounter_id, ts FROM {LABS} l
      WHERE site = 'VEINEUX' AND (ph IS NOT NULL OR pco2 IS NOT NULL))
SELECT latest.encounter_id, latest.tick, latest.bloodgastime AS masked_by, max(v.ts) AS venous_ts
FROM latest JOIN v ON v.encounter_id = latest.encounter_id
 AND v.ts BETWEEN latest.tick - INTERVAL 3600 MINUTE AND latest.tick
WHERE latest.vbg_ph IS NULL AND latest.vbg_pco2 IS NULL
GROUP BY latest.encounter_id, latest.tick, latest.bloodgastime
"""

PATIENT_HISTORY_SQL = f"""
SELECT s.tick, {BUSIEST_RECENT_PATIENT} AS record_no, CAST(s.patient AS VARCHAR) AS "studyID", {FEED_SELECT},
       s.patient AS encounter_id
FROM ({PERIODIC_SNAPSHOT_SQL}) s
WHERE s.patient IN (SELECT encounter_id FROM encounters WHERE record_no = {BUSIEST_RECENT_PATIENT})
"""

# Streams: a reading counts for a tick when stored by tick + 10 minutes; a tick
# is final when a reading was stored after tick + 10 minutes.
STREAM_MEDIANS = f"""(
  WITH w AS (
    SELECT a.*, t.tick FROM (SELECT r.encounter_id, make_timestamp(epoch_us(r.ts)) AS ts, r.label, r.value,
                                    make_timestamp(epoch_us(r.stored_at)) AS stored_at, c.metric
                               FROM readings r JOIN label_catalogue c ON r.label = c.label AND c.accepted) a
    JOIN encounters e ON e.encounter_id = a.encounter_id
    JOIN (SELECT unnest(generate_series(
            (SELECT make_timestamp((min(epoch_us(ts)) // 300000000) * 300000000) FROM readings),
            (SELECT make_timestamp(max(epoch_us(stored_at))) FROM readings) - INTERVAL 10 MINUTE
              - INTERVAL 1 MICROSECOND,
            INTERVAL 5 MINUTE)) AS tick) t
      ON a.ts BETWEEN t.tick - INTERVAL 5 MINUTE AND t.tick AND a.stored_at <= t.tick + INTERVAL 10 MINUTE),
  x AS (SELECT encounter_id, tick, ts, {VITAL_MAXIMA.format(v='value')}
        FROM w GROUP BY encounter_id, tick, ts)
  SELECT encounter_id AS patient, tick, min(ts) AS minimumtime,
    {VITAL_MEDIANS}
  FROM x GROUP BY encounter_id, tick)"""

STREAM_WINDOW_MEDIANS_SQL = f"SELECT * FROM {STREAM_MEDIANS} m"

STREAM_FEED_SQL = f"SELECT * FROM {feed_of(STREAM_MEDIANS)} f"
