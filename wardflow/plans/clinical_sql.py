"""Reference SQL (DuckDB) for the clinical reports and exact label counts."""

from .sqlparts import ACCEPTED, AS_OF, LABS, READINGS, ROSTER_LOAD, VITAL_MAXIMA, VITAL_MEDIANS, VITAL_NAMES

GAS_STALENESS_SQL = f"""
WITH a AS (SELECT DISTINCT record_no, study_id FROM {ROSTER_LOAD} r WHERE {AS_OF} BETWEEN start_ts AND end_ts),
g AS (SELECT e.record_no, max(l.ts) AS last_gas FROM {LABS} l JOIN encounters e USING (encounter_id)
      WHERE l.ts <= {AS_OF} AND e.record_no IS NOT NULL GROUP BY e.record_no)
SELECT a.record_no, a.study_id, g.last_gas,
       CAST(floor((epoch_us({AS_OF}) - epoch_us(g.last_gas)) / 60e6) AS BIGINT) AS age_min,
       floor((epoch_us({AS_OF}) - epoch_us(g.last_gas)) / 60e6) <= 3600 AS in_lookback
FROM a LEFT JOIN g USING (record_no)
"""

HOURLY_VITALS_SQL = f"""
WITH x AS (SELECT a.encounter_id, date_trunc('hour', a.ts) AS hour, a.ts, {VITAL_MAXIMA.format(v='a.value')}
           FROM {ACCEPTED} a JOIN encounters e ON e.encounter_id = a.encounter_id GROUP BY ALL)
SELECT encounter_id AS patient, hour, count(*) AS n_instants,
  {VITAL_MEDIANS}
FROM x GROUP BY encounter_id, hour
"""

_LONG = " UNION ALL ".join(
    f"SELECT record_no, day, '{c}' AS metric, {c} AS value FROM p" for c in VITAL_NAMES)

DAILY_VITALS_SQL = f"""
WITH x AS (SELECT encounter_id, ts, {VITAL_MAXIMA.format(v='value')} FROM {ACCEPTED} a GROUP BY encounter_id, ts),
p AS (SELECT e.record_no, CAST(timezone('America/Montreal', timezone('UTC', x.ts)) AS DATE) AS day, x.*
      FROM x JOIN encounters e USING (encounter_id) WHERE e.record_no IS NOT NULL),
l AS ({_LONG})
SELECT record_no, day, metric, quantile_cont(value, 0.5) AS median, min(value) AS "min", max(value) AS "max",
       count(*) AS n
FROM l WHERE value IS NOT NULL GROUP BY record_no, day, metric
"""

_SETTINGS = ["peep", "fio2", "setvte", "inspiratory_time", "vent_rate"]
_SLONG = " UNION ALL ".join(
    f"SELECT encounter_id, ts, '{c}' AS setting, {c} AS value FROM x WHERE {c} IS NOT NULL" for c in _SETTINGS)

SETTING_CHANGES_SQL = f"""
WITH x AS (SELECT encounter_id, ts, {VITAL_MAXIMA.format(v='value')} FROM {ACCEPTED} a GROUP BY encounter_id, ts),
l AS ({_SLONG}),
s AS (SELECT *, lag(value) OVER (PARTITION BY encounter_id, setting ORDER BY ts) AS prev_value FROM l)
SELECT encounter_id, setting, ts, prev_value, value AS new_value FROM s
WHERE prev_value IS NOT NULL AND prev_value IS DISTINCT FROM value
"""

PATIENT_TIMELINE_SQL = f"""
WITH r AS (SELECT e.record_no, r.encounter_id, r.ts FROM {READINGS} r JOIN encounters e USING (encounter_id)
           WHERE e.record_no IS NOT NULL),
d AS (SELECT DISTINCT record_no, ts FROM r),
g AS (SELECT record_no, ts,
             CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS s
      FROM d WINDOW w AS (PARTITION BY record_no ORDER BY ts)),
p AS (SELECT record_no, ts, sum(s) OVER (PARTITION BY record_no ORDER BY ts) AS period FROM g)
SELECT p.record_no, min(p.ts) AS period_start, max(p.ts) AS period_end, count(*) AS n_rows,
       count(DISTINCT r.encounter_id) AS n_stays
FROM r JOIN p USING (record_no, ts) GROUP BY p.record_no, p.period
"""

STAY_SUMMARY_SQL = f"""
WITH r AS (SELECT encounter_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_readings,
                  bool_or(label IN (SELECT label FROM label_catalogue
                                    WHERE metric IN ('peep', 'setvte', 'vt', 'inspiratory_time', 'p01', 'pip',
                                                     'ventrate'))) AS vent
           FROM {READINGS} x GROUP BY encounter_id),
g AS (SELECT encounter_id, count(DISTINCT ts) AS n_gases FROM labs GROUP BY encounter_id)
SELECT e.encounter_id, e.record_no, r.first_ts, r.last_ts, coalesce(r.n_readings, 0) AS n_readings,
       coalesce(r.vent, false) OR e.encounter_id IN (SELECT encounter_id FROM resp_orders) AS ventilated,
       coalesce(g.n_gases, 0) AS n_gases
FROM encounters e LEFT JOIN r USING (encounter_id) LEFT JOIN g USING (encounter_id)
"""

ENROLMENT_OVERLAPS_SQL = f"""
WITH e AS (SELECT * FROM {ROSTER_LOAD} r)
SELECT a.record_no, a.study_id AS study_a, b.study_id AS study_b,
       greatest(a.start_ts, b.start_ts) AS overlap_start, least(a.end_ts, b.end_ts) AS overlap_end
FROM e a JOIN e b ON a.record_no = b.record_no
 AND (a.study_id, a.start_ts, a.end_ts) < (b.study_id, b.start_ts, b.end_ts)
WHERE greatest(a.start_ts, b.start_ts) <= least(a.end_ts, b.end_ts)
"""

APPROX_TOP_LABELS_SQL = """
SELECT label, count(*) AS "count" FROM readings GROUP BY label
HAVING count(*) >= 0.01 * (SELECT count(*) FROM readings)
"""

VENTILATION_EPISODES_SQL = f"""
WITH v AS (SELECT DISTINCT r.encounter_id, r.ts FROM {READINGS} r
           JOIN label_catalogue c ON c.label = r.label
           WHERE c.metric IN ('peep', 'setvte', 'vt', 'inspiratory_time', 'p01', 'pip', 'ventrate')
             AND r.encounter_id IN (SELECT encounter_id FROM encounters)),
n AS (SELECT r.encounter_id, r.ts, count(*) AS k FROM {READINGS} r
      JOIN label_catalogue c ON c.label = r.label
      WHERE c.metric IN ('peep', 'setvte', 'vt', 'inspiratory_time', 'p01', 'pip', 'ventrate')
      GROUP BY r.encounter_id, r.ts),
g AS (SELECT encounter_id, ts,
             CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > INTERVAL 60 MINUTE THEN 1 ELSE 0 END AS s
      FROM v WINDOW w AS (PARTITION BY encounter_id ORDER BY ts)),
p AS (SELECT encounter_id, ts, sum(s) OVER (PARTITION BY encounter_id ORDER BY ts) AS episode FROM g)
SELECT p.encounter_id, min(p.ts) AS episode_start, max(p.ts) AS episode_end, sum(n.k) AS n_rows,
       CAST(floor((epoch_us(max(p.ts)) - epoch_us(min(p.ts))) / 60e6) AS BIGINT) AS duration_min
FROM p JOIN n USING (encounter_id, ts) GROUP BY p.encounter_id, p.episode
"""
