"""Reference SQL (DuckDB dialect) stating what the staging operators and the loads
return, over views named like the tables. Tests compare the Spark jobs with them."""


def _clean(x: str) -> str:
    t = f"replace(regexp_replace({x}, '[^0-9,.\\-]', '', 'g'), ',', '.')"
    return (f"(CASE WHEN regexp_full_match({t}, '-?([0-9]+\\.?[0-9]*|\\.[0-9]+)') "
            f"THEN TRY_CAST({t} AS DOUBLE) END)")


def _volt(x: str) -> str:
    d = f"regexp_replace({x}, '[^0-9]', '', 'g')"
    return f"(CASE WHEN {d} <> '' THEN CAST(TRY_CAST({d} AS DECIMAL(38,0)) / 1000 AS DOUBLE) END)"


def _int(x: str) -> str:
    t = f"trim({x}, ' ')"
    return f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS INTEGER) END)"


DATA_ROWS = "agente IS NOT NULL AND agente <> '' AND idx IS NOT NULL AND idx <> '#'"

_DIMENSIONS = f"""
new_area AS (
  SELECT (SELECT coalesce(max(id_area), 0) FROM area) + row_number() OVER (ORDER BY v) AS id_area,
         v AS nm_area, v AS acr_area
  FROM (SELECT DISTINCT area AS v FROM metadados_raw WHERE area IS NOT NULL AND area <> '') c
  WHERE NOT EXISTS (SELECT 1 FROM area a WHERE a.nm_area = c.v AND a.acr_area = c.v)),
all_area AS (SELECT id_area, acr_area FROM area UNION ALL SELECT id_area, acr_area FROM new_area),
per_state AS (
  SELECT s.state, min(a.id_area) AS id_area FROM metadados_raw s JOIN all_area a ON s.area = a.acr_area
  WHERE s.state IS NOT NULL GROUP BY s.state),
new_state AS (
  SELECT (SELECT coalesce(max(id_unidade_federativa), 0) FROM unidade_federativa)
           + row_number() OVER (ORDER BY state) AS id_unidade_federativa,
         state AS nm_unidade_federativa, state AS acr_unidade_federativa, id_area
  FROM per_state p WHERE NOT EXISTS (SELECT 1 FROM unidade_federativa u
    WHERE u.nm_unidade_federativa = p.state AND u.acr_unidade_federativa = p.state)),
all_state AS (
  SELECT id_unidade_federativa, acr_unidade_federativa FROM unidade_federativa
  UNION ALL SELECT id_unidade_federativa, acr_unidade_federativa FROM new_state),
state_ids AS (SELECT DISTINCT acr_unidade_federativa AS state, id_unidade_federativa FROM all_state
  WHERE acr_unidade_federativa IS NOT NULL AND id_unidade_federativa IS NOT NULL),
cleaned AS (SELECT *, {_clean('lat')} AS c_lat, {_clean('long')} AS c_long, {_volt('voltlevel')} AS c_volt
  FROM metadados_raw),
points AS (
  SELECT DISTINCT si.id_unidade_federativa, c.c_lat AS latitude, c.c_long AS longitude
  FROM cleaned c JOIN state_ids si ON c.state = si.state
  WHERE c.lat IS NOT NULL AND c.lat <> '' AND c.c_lat IS NOT NULL AND c.c_long IS NOT NULL),
new_location AS (
  SELECT (SELECT coalesce(max(id_localizacao), 0) FROM localizacao)
           + row_number() OVER (ORDER BY id_unidade_federativa, latitude, longitude) AS id_localizacao,
         latitude, longitude, id_unidade_federativa FROM points),
all_location AS (
  SELECT id_localizacao, latitude, longitude, id_unidade_federativa FROM localizacao
  UNION ALL SELECT id_localizacao, latitude, longitude, id_unidade_federativa FROM new_location),
terminal_tuples AS (
  SELECT DISTINCT c.idname AS nm_terminal, c.c_volt AS tensao_base, c.agente, l.id_localizacao,
         c.station_name AS codigo_estacao
  FROM cleaned c JOIN state_ids si ON c.state = si.state
  JOIN all_location l ON l.id_unidade_federativa = si.id_unidade_federativa
   AND l.latitude = c.c_lat AND l.longitude = c.c_long
  WHERE c.idname IS NOT NULL AND c.c_volt IS NOT NULL AND l.id_localizacao IS NOT NULL),
new_terminal AS (
  SELECT (SELECT coalesce(max(id_terminal), 0) FROM terminal) + row_number() OVER (
           ORDER BY nm_terminal NULLS LAST, id_localizacao NULLS LAST, tensao_base NULLS LAST,
                    agente NULLS LAST, codigo_estacao NULLS LAST) AS id_terminal,
         tensao_base, nm_terminal, id_localizacao, agente, codigo_estacao FROM terminal_tuples)
"""

_EVENTS = f"""
keyed AS (
  SELECT (SELECT coalesce(max(id_evento), 0) FROM evento) + row_number() OVER (
           ORDER BY {_int('idx')} NULLS LAST, src_file, src_line) AS id_evento,
         e.src_file, e.src_line, e.agente, e.link_oscilo,
         (SELECT min(t.id_terminal) FROM terminal t WHERE t.agente = e.agente) AS id_terminal
  FROM eventos_raw e WHERE {DATA_ROWS})
"""

LOAD_AREAS_SQL = f"WITH {_DIMENSIONS} SELECT * FROM new_area"
LOAD_STATES_SQL = f"WITH {_DIMENSIONS} SELECT * FROM new_state"
LOAD_LOCATIONS_SQL = f"WITH {_DIMENSIONS} SELECT * FROM new_location"
LOAD_TERMINALS_SQL = f"WITH {_DIMENSIONS} SELECT * FROM new_terminal"

LOAD_EVENTS_SQL = f"""WITH {_EVENTS}
SELECT id_evento, 'TIPO1' AS tipo_gatilho, CAST(NULL AS BIGINT) AS id_evento_validado, id_terminal,
       src_file, src_line FROM keyed"""

LOAD_EVENT_LINKS_SQL = f"""WITH {_EVENTS}
SELECT (SELECT coalesce(max(id_evento_og), 0) FROM evento_og) + row_number() OVER (ORDER BY id_evento)
         AS id_evento_og, link_oscilo AS link_og, id_evento
FROM keyed WHERE link_oscilo IS NOT NULL AND link_oscilo <> ''"""

LOAD_EVENT_MARKERS_SQL = f"""WITH {_EVENTS}
SELECT (SELECT coalesce(max(id_evento_cf), 0) FROM evento_cf) + row_number() OVER (ORDER BY id_evento)
         AS id_evento_cf, id_evento FROM keyed"""

EVENT_COUNTS_BY_HIERARCHY_SQL = f"""WITH
area AS (SELECT * FROM area WHERE false),
unidade_federativa AS (SELECT * FROM unidade_federativa WHERE false),
localizacao AS (SELECT * FROM localizacao WHERE false),
terminal AS (SELECT * FROM terminal WHERE false),
{_DIMENSIONS},
ev AS (SELECT e.agente, e.link_oscilo,
         (SELECT min(t.id_terminal) FROM new_terminal t WHERE t.agente = e.agente) AS id_terminal
       FROM eventos_raw e WHERE {DATA_ROWS})
SELECT a.nm_area, s.acr_unidade_federativa, ev.agente, count(*) AS events,
       count(CASE WHEN ev.link_oscilo IS NOT NULL AND ev.link_oscilo <> '' THEN 1 END) AS links
FROM ev LEFT JOIN new_terminal t ON t.id_terminal = ev.id_terminal
LEFT JOIN new_location l ON l.id_localizacao = t.id_localizacao
LEFT JOIN new_state s ON s.id_unidade_federativa = l.id_unidade_federativa
LEFT JOIN new_area a ON a.id_area = s.id_area
GROUP BY ALL"""

FILTER_HEADER_ROWS_SQL = f"SELECT * FROM eventos_raw WHERE {DATA_ROWS}"

DROPPED_EVENT_ROWS_SQL = """
SELECT src_file, src_line, reason, count(*) AS copies FROM (
  SELECT src_file, src_line, CASE WHEN idx = '#' THEN 'header' WHEN idx IS NULL THEN 'no_index'
    WHEN agente IS NULL OR agente = '' THEN 'no_agent' END AS reason FROM eventos_raw) r
WHERE reason IS NOT NULL GROUP BY ALL"""

CLEAN_DECIMAL_TEXT_SQL = f"""
SELECT raw, {_clean('raw')} AS value, {_clean('raw')} IS NULL AS rejected FROM (
  SELECT lat AS raw FROM metadados_raw WHERE lat IS NOT NULL
  UNION SELECT long FROM metadados_raw WHERE long IS NOT NULL) v"""

CLEAN_SCALED_DIGITS_SQL = f"""
SELECT raw, {_volt('raw')} AS tensao_base, {_volt('raw')} IS NULL AS rejected FROM (
  SELECT DISTINCT voltlevel AS raw FROM metadados_raw WHERE voltlevel IS NOT NULL) v"""

CLEAN_OPTIONAL_INT_SQL = f"""
SELECT raw, {_int('raw')} AS value, raw <> '' AND {_int('raw')} IS NULL AS rejected FROM (
  SELECT DISTINCT idx AS raw FROM eventos_raw WHERE idx IS NOT NULL) v"""

DISTINCT_METADATA_ROWS_SQL = """
SELECT agente, station_name, idname, idfluxo, idcode, voltlevel, area, state, station, lat, long,
       count(*) AS rows FROM metadados_raw GROUP BY ALL"""

SORT_NUMERIC_TEXT_SQL = f"""
SELECT src_file, src_line, idx, row_number() OVER (ORDER BY {_int('idx')} NULLS LAST, src_file, src_line)
  AS position FROM eventos_raw WHERE {DATA_ROWS}"""

ASSIGN_SURROGATE_KEYS_SQL = f"""
SELECT src_file, src_line, (SELECT coalesce(max(id_evento), 0) FROM evento)
  + row_number() OVER (ORDER BY {_int('idx')} NULLS LAST, src_file, src_line) AS id_evento
FROM eventos_raw WHERE {DATA_ROWS}"""

JOIN_FIRST_MATCH_SQL = f"""
SELECT d.agente, t.id_terminal, coalesce(t.terminals, 0) AS terminals, d.data_rows FROM
  (SELECT agente, count(*) AS data_rows FROM eventos_raw WHERE {DATA_ROWS} GROUP BY agente) d
LEFT JOIN (SELECT agente, min(id_terminal) AS id_terminal, count(DISTINCT id_terminal) AS terminals
           FROM terminal WHERE agente IS NOT NULL GROUP BY agente) t ON t.agente = d.agente"""

_KNOWN_STATE = ("(m.state IS NOT NULL AND m.state IN (SELECT acr_unidade_federativa FROM all_state "
                "WHERE acr_unidade_federativa IS NOT NULL))")

METADATA_ROW_OUTCOMES_SQL = f"""WITH {_DIMENSIONS}
SELECT src_file, src_line, outcome, count(*) AS copies FROM (
  SELECT m.src_file, m.src_line, CASE
    WHEN NOT {_KNOWN_STATE} THEN 'no_state'
    WHEN m.lat IS NULL OR m.lat = '' THEN 'blank_latitude'
    WHEN m.c_lat IS NULL THEN 'bad_latitude'
    WHEN m.c_long IS NULL THEN 'bad_longitude'
    WHEN m.idname IS NULL THEN 'missing_name'
    WHEN m.c_volt IS NULL THEN 'bad_voltage'
    ELSE 'loaded' END AS outcome
  FROM cleaned m) v GROUP BY ALL"""

VALIDATE_METADATA_STRICT_SQL = f"""WITH {_DIMENSIONS},
checked AS (SELECT * FROM cleaned m WHERE {_KNOWN_STATE})
SELECT src_file, src_line, reason, count(*) AS copies FROM (
  SELECT src_file, src_line, 'bad_latitude' AS reason FROM checked
    WHERE lat IS NOT NULL AND lat <> '' AND c_lat IS NULL
  UNION ALL SELECT src_file, src_line, 'bad_longitude' FROM checked
    WHERE lat IS NOT NULL AND lat <> '' AND c_long IS NULL
  UNION ALL SELECT src_file, src_line, 'missing_name' FROM checked
    WHERE idname IS NULL AND c_lat IS NOT NULL AND c_long IS NOT NULL
  UNION ALL SELECT src_file, src_line, 'bad_voltage' FROM checked
    WHERE c_volt IS NULL AND c_lat IS NOT NULL AND c_long IS NOT NULL) v
GROUP BY ALL"""

LOAD_TERMINAL_METADATA_SQL = f"""WITH {_DIMENSIONS},
loc_rejects AS (SELECT count(*) AS n FROM cleaned m
  WHERE m.lat IS NOT NULL AND m.lat <> '' AND {_KNOWN_STATE} AND (m.c_lat IS NULL OR m.c_long IS NULL)),
matched_keys AS (SELECT DISTINCT si.state, l.latitude, l.longitude FROM state_ids si
  JOIN all_location l ON l.id_unidade_federativa = si.id_unidade_federativa WHERE l.id_localizacao IS NOT NULL),
term_rejects AS (SELECT count(*) AS n FROM cleaned m
  WHERE (m.idname IS NULL OR m.c_volt IS NULL)
    AND EXISTS (SELECT 1 FROM matched_keys k WHERE k.state = m.state AND k.latitude = m.c_lat
                AND k.longitude = m.c_long))
SELECT 'area' AS table_name, (SELECT count(*) FROM new_area) AS rows_added, 0 AS rows_rejected
UNION ALL SELECT 'unidade_federativa', (SELECT count(*) FROM new_state), 0
UNION ALL SELECT 'localizacao', (SELECT count(*) FROM new_location), (SELECT n FROM loc_rejects)
UNION ALL SELECT 'terminal', (SELECT count(*) FROM new_terminal), (SELECT n FROM term_rejects)"""

LOAD_EVENT_LOG_SQL = f"""WITH d AS (
  SELECT count(*) AS total,
         count(*) FILTER (WHERE {DATA_ROWS}) AS events,
         count(*) FILTER (WHERE {DATA_ROWS} AND link_oscilo IS NOT NULL AND link_oscilo <> '') AS links
  FROM eventos_raw)
SELECT 'evento' AS table_name, events AS rows_added, total - events AS rows_dropped FROM d
UNION ALL SELECT 'evento_og', links, events - links FROM d
UNION ALL SELECT 'evento_cf', events, 0 FROM d"""
