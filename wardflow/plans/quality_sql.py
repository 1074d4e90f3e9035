"""Reference SQL (DuckDB) for the building blocks, loaders and data-quality reports."""

from .sqlparts import (ACCEPTED, AS_OF, HARMONISED, LAB_MAXIMA, LABS, READINGS, ROSTER_LOAD, ROSTER_PARSED,
                       VITAL_MAXIMA)

ACCEPTED_READINGS_SQL = f"SELECT encounter_id, ts, label, value FROM {ACCEPTED} a"

WINDOW_READINGS_SQL = f"""
SELECT encounter_id, ts, label, value FROM {READINGS} r
WHERE ts BETWEEN {AS_OF} - INTERVAL 5 MINUTE AND {AS_OF}
"""

HARMONISED_READINGS_SQL = f"SELECT encounter_id, ts, metric, value FROM {HARMONISED} h"

KNOWN_STAY_READINGS_SQL = f"""
SELECT r.encounter_id, r.ts, r.label, r.value, e.record_no FROM {READINGS} r JOIN encounters e USING (encounter_id)
"""

VITALS_PIVOT_SQL = f"""
SELECT encounter_id, ts, {VITAL_MAXIMA.format(v='value')} FROM {ACCEPTED} a GROUP BY encounter_id, ts
"""

LAB_PIVOT_SQL = f"SELECT encounter_id, ts, {LAB_MAXIMA.format(p='')} FROM {LABS} l GROUP BY encounter_id, ts"

ACTIVE_ENROLMENTS_SQL = f"""
SELECT record_no, study_id, start_ts, end_ts FROM {ROSTER_LOAD} r WHERE {AS_OF} BETWEEN start_ts AND end_ts
"""

READINGS_WITH_RECENT_LABS_SQL = f"""
SELECT a.encounter_id, a.ts, a.label, a.value, b.ts AS lab_ts, b.site, b.ph, b.pco2, b.hco3, b.po2
FROM {ACCEPTED} a
LEFT JOIN {LABS} b ON b.encounter_id = a.encounter_id
  AND b.ts BETWEEN {AS_OF} - INTERVAL 3600 MINUTE AND {AS_OF}
WHERE a.ts BETWEEN {AS_OF} - INTERVAL 5 MINUTE AND {AS_OF}
  AND a.encounter_id IN (SELECT encounter_id FROM encounters)
"""

ROSTER_LOAD_SQL = f"SELECT * FROM {ROSTER_LOAD} r"

READINGS_LOAD_SQL = f"""
SELECT encounter_id, ts, label, value, min(stored_at) AS stored_at, CAST(ts AS DATE) AS day
FROM {READINGS} r WHERE encounter_id IS NOT NULL AND ts IS NOT NULL
GROUP BY encounter_id, ts, label, value
"""

LABS_LOAD_SQL = f"""
SELECT DISTINCT encounter_id, ts, site, ph, pco2, hco3, po2, CAST(ts AS DATE) AS day
FROM {LABS} l WHERE encounter_id IS NOT NULL AND ts IS NOT NULL
"""

SOURCE_EXTRACT_SQL = """
SELECT 'readings' AS "table", count(*) AS "rows" FROM readings
UNION ALL SELECT 'labs', count(*) FROM labs
UNION ALL SELECT 'encounters', count(*) FROM encounters
UNION ALL SELECT 'resp_orders', count(*) FROM resp_orders
"""

UNMAPPED_LABELS_SQL = f"""
WITH u AS (SELECT label, count(*) AS n_rows, count(DISTINCT encounter_id) AS n_stays,
                  min(ts) AS first_ts, max(ts) AS last_ts
           FROM {READINGS} r WHERE label NOT IN (SELECT label FROM label_catalogue) GROUP BY label),
c AS (SELECT lower(nfc_normalize(trim(label))) AS k, min(label) AS near_label FROM label_catalogue GROUP BY k)
SELECT u.*, c.near_label FROM u LEFT JOIN c ON c.k = lower(nfc_normalize(trim(u.label)))
"""

LABEL_USAGE_SQL = f"""
SELECT r.label, CAST(r.ts AS DATE) AS day, c.metric, c.accepted, count(*) AS n_rows,
       count(*) FILTER (WHERE r.value IS NULL) AS n_null, count(*) FILTER (WHERE isnan(r.value)) AS n_nan,
       count(DISTINCT r.encounter_id) AS n_stays
FROM {READINGS} r JOIN label_catalogue c ON c.label = r.label
GROUP BY r.label, CAST(r.ts AS DATE), c.metric, c.accepted
"""

DUPLICATE_READINGS_SQL = f"""
SELECT encounter_id, ts, label, value, count(*) AS copies, min(stored_at) AS first_stored,
       max(stored_at) AS last_stored
FROM {READINGS} r GROUP BY encounter_id, ts, label, value HAVING count(*) > 1
"""

CONFLICTING_READINGS_SQL = f"""
SELECT encounter_id, ts, metric, count(DISTINCT value) AS n_values, min(value) AS min_value, max(value) AS max_value
FROM {HARMONISED} h WHERE value IS NOT NULL
GROUP BY encounter_id, ts, metric HAVING count(DISTINCT value) >= 2
"""

ORPHAN_READINGS_SQL = f"""
SELECT 'readings' AS source, encounter_id, count(*) AS n_rows, min(ts) AS first_ts, max(ts) AS last_ts
FROM {READINGS} r WHERE encounter_id NOT IN (SELECT encounter_id FROM encounters) GROUP BY encounter_id
UNION ALL
SELECT 'labs', encounter_id, count(*), min(ts), max(ts)
FROM {LABS} l WHERE encounter_id NOT IN (SELECT encounter_id FROM encounters) GROUP BY encounter_id
UNION ALL
SELECT 'resp_orders', encounter_id, count(*), make_timestamp(epoch_us(min(ordered_at))),
       make_timestamp(epoch_us(max(ordered_at)))
FROM resp_orders WHERE encounter_id NOT IN (SELECT encounter_id FROM encounters) GROUP BY encounter_id
"""

LATE_READINGS_SQL = f"""
WITH r AS (SELECT *, make_timestamp(((epoch_us(ts) + 299999999) // 300000000) * 300000000) AS tick FROM {READINGS} x)
SELECT encounter_id, CAST(ts AS DATE) AS day, count(*) FILTER (WHERE stored_at > tick) AS n_late,
       max(CAST(floor((epoch_us(stored_at) - epoch_us(tick)) / 1e6) AS BIGINT)) FILTER (WHERE stored_at > tick)
         AS max_delay_s,
       count(*) AS n_rows
FROM r GROUP BY encounter_id, CAST(ts AS DATE) HAVING count(*) FILTER (WHERE stored_at > tick) > 0
"""

LAB_SITE_VALUES_SQL = """
SELECT site, count(*) AS n_rows, count(DISTINCT encounter_id) AS n_stays,
       coalesce(site IN ('ARTERIEL', 'CAPILLAIRE', 'VEINEUX'), false) AS recognised
FROM labs GROUP BY site
"""

ROSTER_ISSUES_SQL = f"""
WITH p AS (SELECT *, row_number() OVER (PARTITION BY record_no_text, study_id_text, start_text, end_text
                                        ORDER BY rid) AS nth
           FROM (SELECT *, row_number() OVER () AS rid FROM {ROSTER_PARSED} x)),
q AS (SELECT record_no_text AS record_no, study_id_text AS study_id, start_text, end_text,
        CASE WHEN record_no IS NULL THEN 'missing_record_no'
             WHEN study_id IS NULL THEN 'missing_study_id'
             WHEN start_ts IS NULL THEN 'bad_start'
             WHEN end_ts IS NULL THEN 'bad_end'
             WHEN end_ts < start_ts THEN 'end_before_start'
             WHEN nth > 1 THEN 'repeated'
             WHEN record_no_text <> record_no THEN 'padded' END AS reason FROM p)
SELECT * FROM q WHERE reason IS NOT NULL
"""

SHARED_STUDY_IDS_SQL = f"""
SELECT study_id, count(DISTINCT record_no) AS n_patients, list_sort(list(DISTINCT record_no)) AS record_nos
FROM {ROSTER_LOAD} r GROUP BY study_id HAVING count(DISTINCT record_no) >= 2
"""

FIO2_UNIT_SUSPECTS_SQL = f"""
SELECT r.encounter_id, CAST(r.ts AS DATE) AS day,
       count(*) FILTER (WHERE r.value > 0 AND r.value <= 1 AND NOT isnan(r.value)) AS n_suspect,
       count(r.value) AS n_fio2
FROM {READINGS} r JOIN label_catalogue c ON c.label = r.label AND c.metric = 'fio2'
GROUP BY r.encounter_id, CAST(r.ts AS DATE)
HAVING count(*) FILTER (WHERE r.value > 0 AND r.value <= 1 AND NOT isnan(r.value)) > 0
"""

STAY_EXTREMES_SQL = f"""
SELECT encounter_id, metric, count(*) AS n, count(*) FILTER (WHERE value IS NULL) AS n_null,
       count(*) FILTER (WHERE isnan(value)) AS n_nan,
       min(value) FILTER (WHERE NOT isnan(value)) AS "min", max(value) FILTER (WHERE NOT isnan(value)) AS "max",
       count(*) FILTER (WHERE NOT isnan(value) AND value <= 0) AS n_nonpositive,
       count(*) FILTER (WHERE NOT isnan(value) AND value > 1000) AS n_over
FROM {HARMONISED} h GROUP BY encounter_id, metric
"""

VENTILATED_WITHOUT_ORDER_SQL = f"""
WITH v AS (SELECT DISTINCT encounter_id FROM {HARMONISED} h
           WHERE metric IN ('peep', 'setvte', 'vt', 'inspiratory_time', 'p01', 'pip', 'ventrate')),
o AS (SELECT DISTINCT encounter_id FROM resp_orders)
SELECT e.encounter_id, CASE WHEN v.encounter_id IS NOT NULL THEN 'no_order' ELSE 'no_ventilation' END AS kind
FROM encounters e LEFT JOIN v USING (encounter_id) LEFT JOIN o USING (encounter_id)
WHERE (v.encounter_id IS NOT NULL) <> (o.encounter_id IS NOT NULL)
"""

STREAM_READINGS_LOAD_SQL = READINGS_LOAD_SQL

STREAM_LATE_READINGS_SQL = f"""
SELECT encounter_id, tick, count(*) AS n_late
FROM (SELECT *, make_timestamp(((epoch_us(ts) + 299999999) // 300000000) * 300000000) AS tick FROM {READINGS} r)
WHERE stored_at > tick GROUP BY encounter_id, tick
"""

STREAM_LABEL_COUNTS_SQL = f"""
SELECT label, date_trunc('hour', ts) AS hour, count(*) AS n, count(*) FILTER (WHERE value IS NULL) AS n_null
FROM {READINGS} r GROUP BY label, date_trunc('hour', ts)
"""
