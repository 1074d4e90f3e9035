"""Shared fragments of the reference SQL (DuckDB dialect) that the tests run
against the same tables to check each Spark plan independently.

The source tables are registered as views under their own names.  Instants
are turned into zone-less UTC timestamps with ``make_timestamp(epoch_us(..))``
so that no fragment depends on the SQL session's zone.
"""

# Latest tick at or before the newest reading: the jobs' default ``as_of`` (a scalar).
AS_OF = "(SELECT make_timestamp((max(epoch_us(ts)) // 300000000) * 300000000) FROM readings)"

# Every tick the readings cover: the jobs' default period (scalars).
P_START = "(SELECT make_timestamp((min(epoch_us(ts)) // 300000000) * 300000000) FROM readings)"
P_END = "(SELECT make_timestamp(((max(epoch_us(ts)) + 299999999) // 300000000) * 300000000) FROM readings)"

# Every tick the readings or the blood gases cover: the default period of reports on gases alone.
GAS_START = P_START.replace("readings", "(SELECT ts FROM readings UNION ALL SELECT ts FROM labs)")
GAS_END = P_END.replace("readings", "(SELECT ts FROM readings UNION ALL SELECT ts FROM labs)")

# Roster rows parsed as the loader does: trimmed text, blank as null, times in
# the roster format with an optional zone, UTC without one.
_TIME = """CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}(:[0-9]{{2}})?(Z|[+-][0-9]{{2}}:[0-9]{{2}})?')
      THEN try_strptime(regexp_extract({c}, '^([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}(:[0-9]{{2}})?)', 1),
                        ['%Y-%m-%dT%H:%M:%S', '%Y-%m-%dT%H:%M'])
           - CASE WHEN regexp_matches({c}, '[+-][0-9]{{2}}:[0-9]{{2}}$')
                  THEN (CASE WHEN substr({c}, -6, 1) = '-' THEN -1 ELSE 1 END)
                       * (CAST(substr({c}, -5, 2) AS INTEGER) * 60 + CAST(substr({c}, -2, 2) AS INTEGER))
                       * INTERVAL 1 MINUTE
                  ELSE INTERVAL 0 MINUTE END
      END"""

ROSTER_PARSED = f"""(SELECT record_no AS record_no_text, study_id AS study_id_text, start_text, end_text,
        NULLIF(trim(record_no), '') AS record_no, NULLIF(trim(study_id), '') AS study_id,
        {_TIME.format(c='start_text')} AS start_ts,
        {_TIME.format(c='end_text')} AS end_ts
   FROM roster)"""

ROSTER_LOAD = f"""(SELECT DISTINCT record_no, study_id, start_ts, end_ts FROM {ROSTER_PARSED}
  WHERE record_no IS NOT NULL AND study_id IS NOT NULL AND start_ts IS NOT NULL AND end_ts IS NOT NULL)"""

# Readings with zone-less UTC instants and the catalogue facts of their label.
READINGS = """(SELECT r.encounter_id, make_timestamp(epoch_us(r.ts)) AS ts, r.label, r.value,
        make_timestamp(epoch_us(r.stored_at)) AS stored_at
   FROM readings r)"""

ACCEPTED = """(SELECT r.encounter_id, make_timestamp(epoch_us(r.ts)) AS ts, r.label, r.value, c.metric
   FROM readings r JOIN label_catalogue c ON r.label = c.label AND c.accepted)"""

HARMONISED = """(SELECT r.encounter_id, make_timestamp(epoch_us(r.ts)) AS ts, c.metric,
        CASE WHEN c.metric = 'fio2' THEN r.value / 100 ELSE r.value END AS value
   FROM readings r JOIN label_catalogue c ON r.label = c.label AND c.metric IS NOT NULL)"""

LABS = """(SELECT encounter_id, make_timestamp(epoch_us(ts)) AS ts, site, ph, pco2, hco3, po2 FROM labs)"""

LEDGER = """(SELECT record_no, study_id, make_timestamp(epoch_us(sent_at)) AS sent_at, payload FROM ledger)"""

# Per-instant maxima of the 13 metrics, by catalogue metric; {v} is the value.
VITAL_MAXIMA = """
    max(CASE WHEN metric = 'spo2' THEN {v} END) AS spo2,
    max(CASE WHEN metric = 'resp_rate' THEN {v} END) AS resp_rate,
    max(CASE WHEN metric = 'hr' THEN {v} END) AS hr,
    max(CASE WHEN metric = 'peep' THEN {v} END) AS peep,
    max(CASE WHEN metric = 'fio2' THEN {v} / 100 END) AS fio2,
    max(CASE WHEN metric = 'map_value' THEN {v} END) AS map_value,
    max(CASE WHEN metric = 'setvte' THEN {v} END) AS setvte,
    max(CASE WHEN metric = 'vt' THEN {v} END) AS vt,
    max(CASE WHEN metric = 'inspiratory_time' THEN {v} END) AS inspiratory_time,
    max(CASE WHEN metric = 'p01' THEN {v} END) AS p01,
    max(CASE WHEN metric = 'pip' THEN {v} END) AS pip,
    max(CASE WHEN metric = 'ventrate' THEN {v} END) AS vent_rate,
    max(CASE WHEN metric = 'etco2' THEN {v} END) AS etco2"""

VITAL_NAMES = ["spo2", "resp_rate", "hr", "peep", "fio2", "map_value", "setvte", "vt",
               "inspiratory_time", "p01", "pip", "vent_rate", "etco2"]

VITAL_MEDIANS = ",\n    ".join(f"quantile_cont({c}, 0.5) AS {c}" for c in VITAL_NAMES)

LAB_MAXIMA = """
    max(CASE WHEN {p}site = 'ARTERIEL' THEN {p}ph END) AS abg_ph,
    max(CASE WHEN {p}site = 'ARTERIEL' THEN {p}pco2 END) AS abg_pco2,
    max(CASE WHEN {p}site = 'ARTERIEL' THEN {p}hco3 END) AS abg_hco3,
    max(CASE WHEN {p}site = 'ARTERIEL' THEN {p}po2 END) AS abg_pao2,
    max(CASE WHEN {p}site = 'CAPILLAIRE' THEN {p}ph END) AS cbg_ph,
    max(CASE WHEN {p}site = 'CAPILLAIRE' THEN {p}pco2 END) AS cbg_pco2,
    max(CASE WHEN {p}site = 'CAPILLAIRE' THEN {p}hco3 END) AS cbg_hco3,
    max(CASE WHEN {p}site = 'VEINEUX' THEN {p}ph END) AS vbg_ph,
    max(CASE WHEN {p}site = 'VEINEUX' THEN {p}pco2 END) AS vbg_pco2,
    max(CASE WHEN {p}site = 'VEINEUX' THEN {p}hco3 END) AS vbg_hco3"""

LAB_NAMES = ["abg_ph", "abg_pco2", "abg_hco3", "abg_pao2", "cbg_ph", "cbg_pco2", "cbg_hco3",
             "vbg_ph", "vbg_pco2", "vbg_hco3"]

FEED_SELECT = """minimumtime AS "minimumTime", etco2, fio2, hr, map_value,
    resp_rate * (vt / 1000) AS mve, peep, pip, resp_rate AS rr, spo2, vt / 1000 AS vt,
    bloodgastime AS "BloodGasTime", CAST(NULL AS DOUBLE) AS vbg_be, CAST(NULL AS DOUBLE) AS vbg_o2sat,
    vbg_pco2, vbg_ph, CAST(NULL AS DOUBLE) AS vbg_po2"""
