"""Reference SQL (DuckDB dialect) for the jobs over dated metadata, redelivered files and
duplicates of repeated loads, over views named like the tables. Tests compare the jobs with it."""

from gridstage.model import EVENT_FILE_COLUMNS
from gridstage.plans.loads_sql import _clean, _volt

_VERSIONS = f"""
cleaned AS (
  SELECT src_file, src_line, valid_from, agente, idname AS nm_terminal, {_volt('voltlevel')} AS tensao_base,
         {_clean('lat')} AS latitude, {_clean('long')} AS longitude, state, station_name AS codigo_estacao
  FROM metadados_datados),
dated AS (
  SELECT *, row(tensao_base, latitude, longitude, state, codigo_estacao) AS data FROM cleaned
  WHERE nm_terminal IS NOT NULL AND tensao_base IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY agente, nm_terminal, valid_from
                             ORDER BY src_file DESC NULLS LAST, src_line DESC NULLS LAST) = 1),
numbered AS (
  SELECT *, row_number() OVER w AS n, lag(data) OVER w AS before FROM dated
  WINDOW w AS (PARTITION BY agente, nm_terminal ORDER BY valid_from)),
versions AS (
  SELECT agente, nm_terminal, valid_from,
         lead(valid_from) OVER (PARTITION BY agente, nm_terminal ORDER BY valid_from) AS valid_to,
         tensao_base, latitude, longitude, state, codigo_estacao
  FROM numbered WHERE n = 1 OR data IS DISTINCT FROM before)"""

TERMINAL_HISTORY_SQL = f"WITH {_VERSIONS} SELECT * FROM versions"

EVENT_TERMINAL_IN_FORCE_SQL = f"""
WITH {_VERSIONS},
named AS (
  SELECT DISTINCT e.id_evento, t.nm_terminal, t.agente, i.inicio_utc
  FROM evento e LEFT JOIN terminal t ON t.id_terminal = e.id_terminal
  LEFT JOIN (SELECT id_evento, max(inicio_utc) AS inicio_utc FROM evento_instante GROUP BY 1) i ON i.id_evento = e.id_evento)
SELECT n.id_evento, n.nm_terminal, n.agente, n.inicio_utc, v.valid_from, v.tensao_base, v.latitude, v.longitude, v.state
FROM named n LEFT JOIN versions v
  ON v.nm_terminal = n.nm_terminal AND v.agente IS NOT DISTINCT FROM n.agente
 AND v.valid_from <= n.inicio_utc AND (v.valid_to > n.inicio_utc OR v.valid_to IS NULL)"""

TERMINAL_MOVES_SQL = f"""
WITH {_VERSIONS},
steps AS (
  SELECT *, lag(latitude) OVER w AS lat0, lag(longitude) OVER w AS long0 FROM versions
  WINDOW w AS (PARTITION BY agente, nm_terminal ORDER BY valid_from)),
measured AS (
  SELECT *, lat0 IS NOT NULL AND (lat0 <> latitude OR long0 <> longitude) AS moved,
         2 * 6371.0 * asin(sqrt(least(1.0, pow(sin(radians(latitude - lat0) / 2), 2)
           + cos(radians(latitude)) * cos(radians(lat0)) * pow(sin(radians(longitude - long0) / 2), 2)))) AS km
  FROM steps)
SELECT agente, nm_terminal, count(*) AS versions, count(*) FILTER (moved) AS moves,
       coalesce(sum(km) FILTER (moved), 0) AS total_km, coalesce(max(km) FILTER (moved), 0) AS longest_km,
       max(valid_from) FILTER (moved) AS last_moved_at
FROM measured GROUP BY agente, nm_terminal"""

_DIFFERING = ", ".join(f"CASE WHEN a.{c} IS DISTINCT FROM b.{c} THEN '{c}' END" for c in EVENT_FILE_COLUMNS)

REDELIVERED_LINES_SQL = f"""
WITH lines AS (SELECT DISTINCT * FROM eventos_entregas),
pairs AS (
  SELECT src_file, delivered_at, lag(delivered_at) OVER (PARTITION BY src_file ORDER BY delivered_at) AS previous_at
  FROM (SELECT DISTINCT src_file, delivered_at FROM lines)),
later AS (SELECT p.previous_at, l.* FROM pairs p JOIN lines l USING (src_file, delivered_at) WHERE p.previous_at IS NOT NULL),
earlier AS (
  SELECT p.delivered_at AS next_at, l.* FROM pairs p
  JOIN lines l ON l.src_file = p.src_file AND l.delivered_at = p.previous_at),
compared AS (
  SELECT coalesce(a.src_file, b.src_file) AS src_file, coalesce(a.delivered_at, b.next_at) AS delivered_at,
         coalesce(a.src_line, b.src_line) AS src_line, coalesce(a.previous_at, b.delivered_at) AS previous_at,
         CASE WHEN b.src_file IS NULL THEN 'added' WHEN a.src_file IS NULL THEN 'removed' ELSE 'changed' END AS change,
         list_filter([{_DIFFERING}], lambda c: c IS NOT NULL) AS differing
  FROM later a FULL JOIN earlier b
    ON a.src_file = b.src_file AND a.delivered_at = b.next_at AND a.src_line = b.src_line)
SELECT src_file, delivered_at, src_line, previous_at, change,
       CASE WHEN change = 'changed' THEN differing ELSE [] END AS changed_columns
FROM compared WHERE change <> 'changed' OR len(differing) > 0"""

MERGED_DUPLICATES_SQL = """
WITH points AS (
  SELECT id_localizacao AS id, any_value(row(id_unidade_federativa, latitude, longitude)) AS k
  FROM localizacao WHERE id_localizacao IS NOT NULL GROUP BY 1
  HAVING count(DISTINCT row(id_unidade_federativa, latitude, longitude)) = 1
     AND count(*) = count(latitude) AND count(*) = count(longitude)),
merged_points AS (SELECT id, min(id) OVER (PARTITION BY k) AS kept FROM points),
moved AS (
  SELECT t.id_terminal AS id, t.nm_terminal, t.tensao_base,
         row(t.nm_terminal, t.tensao_base, t.agente, coalesce(p.kept, t.id_localizacao), t.codigo_estacao) AS k
  FROM terminal t LEFT JOIN merged_points p ON p.id = t.id_localizacao WHERE t.id_terminal IS NOT NULL),
terminals AS (
  SELECT id, any_value(k) AS k FROM moved GROUP BY 1
  HAVING count(DISTINCT k) = 1 AND count(*) = count(nm_terminal) AND count(*) = count(tensao_base)),
merged_terminals AS (SELECT id, min(id) OVER (PARTITION BY k) AS kept FROM terminals)
SELECT 'localizacao' AS table_name, id AS removed_id, kept AS kept_id,
       (SELECT count(*) FROM terminal t WHERE t.id_localizacao = m.id) AS repointed
FROM merged_points m WHERE id <> kept
UNION ALL
SELECT 'terminal', id, kept, (SELECT count(*) FROM evento e WHERE e.id_terminal = m.id)
FROM merged_terminals m WHERE id <> kept"""
