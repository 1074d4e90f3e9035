"""Reference SQL (DuckDB) for window medians and skipped enrolments, at the jobs' default instant."""

from .sqlparts import ACCEPTED, AS_OF, ROSTER_LOAD, VITAL_MAXIMA, VITAL_MEDIANS

WINDOW_MEDIANS_SQL = f"""
WITH w AS (
  SELECT a.* FROM {ACCEPTED} a JOIN encounters e ON e.encounter_id = a.encounter_id
   WHERE a.ts BETWEEN {AS_OF} - INTERVAL 5 MINUTE AND {AS_OF}),
x AS (SELECT encounter_id, ts, {VITAL_MAXIMA.format(v='value')} FROM w GROUP BY encounter_id, ts)
SELECT encounter_id AS patient, min(ts) AS minimumtime,
  {VITAL_MEDIANS}
FROM x GROUP BY encounter_id
"""

# Default patient of the jobs: the record number of the known stay with the newest reading.
BUSIEST_RECENT_PATIENT = """(SELECT e.record_no FROM readings r JOIN encounters e USING (encounter_id)
  WHERE e.record_no IS NOT NULL ORDER BY r.ts DESC, r.encounter_id DESC LIMIT 1)"""

SKIPPED_ENROLMENTS_SQL = f"""
WITH act AS (SELECT DISTINCT record_no, study_id FROM {ROSTER_LOAD} r WHERE {AS_OF} BETWEEN start_ts AND end_ts),
w AS (SELECT DISTINCT a.encounter_id FROM {ACCEPTED} a JOIN encounters e ON e.encounter_id = a.encounter_id
       WHERE a.ts BETWEEN {AS_OF} - INTERVAL 5 MINUTE AND {AS_OF}),
fed AS (SELECT DISTINCT act.record_no, act.study_id FROM act
        JOIN encounters e ON e.record_no = act.record_no JOIN w ON w.encounter_id = e.encounter_id)
SELECT act.record_no, act.study_id,
       CASE WHEN EXISTS (SELECT 1 FROM encounters e WHERE e.record_no = act.record_no)
            THEN 'no_readings' ELSE 'no_stay' END AS reason
FROM act WHERE NOT EXISTS (SELECT 1 FROM fed WHERE fed.record_no = act.record_no AND fed.study_id = act.study_id)
"""
