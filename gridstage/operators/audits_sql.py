"""Reference SQL (DuckDB dialect) for the constraint audits and warehouse reports,
over views named like the tables. Tests compare the Spark jobs with them."""

AUDIT_NOT_NULL_SQL = """
SELECT table_name, column_name, row_id, count(*) AS rows FROM (
  SELECT 'area' AS table_name, 'nm_area' AS column_name, id_area AS row_id FROM area WHERE nm_area IS NULL
  UNION ALL SELECT 'unidade_federativa', 'nm_unidade_federativa', id_unidade_federativa FROM unidade_federativa
    WHERE nm_unidade_federativa IS NULL
  UNION ALL SELECT 'unidade_federativa', 'acr_unidade_federativa', id_unidade_federativa FROM unidade_federativa
    WHERE acr_unidade_federativa IS NULL
  UNION ALL SELECT 'localizacao', 'latitude', id_localizacao FROM localizacao WHERE latitude IS NULL
  UNION ALL SELECT 'localizacao', 'longitude', id_localizacao FROM localizacao WHERE longitude IS NULL
  UNION ALL SELECT 'terminal', 'tensao_base', id_terminal FROM terminal WHERE tensao_base IS NULL
  UNION ALL SELECT 'terminal', 'nm_terminal', id_terminal FROM terminal WHERE nm_terminal IS NULL
  UNION ALL SELECT 'evento', 'tipo_gatilho', id_evento FROM evento WHERE tipo_gatilho IS NULL) v
GROUP BY ALL"""

_PK = """SELECT '{t}' AS table_name, {k} AS key_value, count(*) AS rows,
  count(DISTINCT ({cols})) AS distinct_rows FROM {t} GROUP BY {k} HAVING {k} IS NULL OR count(*) > 1"""

_COLUMNS = {
    "area": "id_area, nm_area, acr_area",
    "unidade_federativa": "id_unidade_federativa, nm_unidade_federativa, acr_unidade_federativa, id_area",
    "localizacao": "id_localizacao, latitude, longitude, id_unidade_federativa",
    "terminal": "id_terminal, tensao_base, nm_terminal, id_localizacao, agente, codigo_estacao",
    "evento": "id_evento, tipo_gatilho, id_evento_validado, id_terminal",
    "evento_sp": "id_evento_sp, soc_inicial, soc_final, taxa, total_frames_faltantes, id_evento",
    "evento_og": "id_evento_og, link_og, id_evento",
    "evento_cf": "id_evento_cf, id_evento",
}

AUDIT_PRIMARY_KEY_SQL = "\nUNION ALL\n".join(
    _PK.format(t=t, k=cols.split(",")[0], cols=cols) for t, cols in _COLUMNS.items())

AUDIT_UNIQUE_SQL = """
SELECT 'area' AS table_name, nm_area AS name, acr_area AS acronym, count(*) AS rows FROM area
WHERE nm_area IS NOT NULL AND acr_area IS NOT NULL GROUP BY 2, 3 HAVING count(*) > 1
UNION ALL
SELECT 'unidade_federativa', nm_unidade_federativa, acr_unidade_federativa, count(*) FROM unidade_federativa
WHERE nm_unidade_federativa IS NOT NULL AND acr_unidade_federativa IS NOT NULL GROUP BY 2, 3 HAVING count(*) > 1"""

AUDIT_DOMAIN_SQL = """
SELECT id_evento, tipo_gatilho, count(*) AS rows FROM evento
WHERE tipo_gatilho IS NOT NULL AND tipo_gatilho NOT IN ('TIPO1', 'TIPO2') GROUP BY ALL"""

_FK = """SELECT '{c}' AS table_name, '{col}' AS column_name, {col} AS missing_id, count(*) AS rows FROM {c}
WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {pk} FROM {p} WHERE {pk} IS NOT NULL) GROUP BY {col}"""

AUDIT_FOREIGN_KEY_SQL = "\nUNION ALL\n".join(_FK.format(c=c, col=col, p=p, pk=pk) for c, col, p, pk in [
    ("unidade_federativa", "id_area", "area", "id_area"),
    ("localizacao", "id_unidade_federativa", "unidade_federativa", "id_unidade_federativa"),
    ("terminal", "id_localizacao", "localizacao", "id_localizacao"),
    ("evento", "id_terminal", "terminal", "id_terminal"),
    ("evento_sp", "id_evento", "evento", "id_evento"),
    ("evento_og", "id_evento", "evento", "id_evento"),
    ("evento_cf", "id_evento", "evento", "id_evento"),
])

AUDIT_DUPLICATE_POINTS_SQL = """
SELECT id_unidade_federativa, latitude, longitude, count(DISTINCT id_localizacao) AS ids,
       min(id_localizacao) AS lowest_id
FROM localizacao GROUP BY ALL HAVING count(DISTINCT id_localizacao) > 1"""

AUDIT_DUPLICATE_TERMINALS_SQL = """
SELECT nm_terminal, tensao_base, agente, id_localizacao, codigo_estacao,
       count(DISTINCT id_terminal) AS ids, min(id_terminal) AS lowest_id
FROM terminal GROUP BY ALL HAVING count(DISTINCT id_terminal) > 1"""

CAPTURE_QUALITY_SUMMARY_SQL = """
SELECT id_evento, count(*) AS captures, sum(total_frames_faltantes) AS missing_frames, max(taxa) AS max_taxa,
       count(CASE WHEN soc_final < soc_inicial THEN 1 END) AS soc_drops
FROM evento_sp WHERE id_evento IS NOT NULL GROUP BY id_evento"""

CAPTURE_RATE_BY_VOLTAGE_SQL = """
WITH per_event AS (
  SELECT id_evento, count(*) AS captures, sum(taxa) AS taxa_sum, count(taxa) AS taxa_n,
         sum(total_frames_faltantes) AS frames_missing
  FROM evento_sp GROUP BY id_evento),
ev AS (
  SELECT id_evento, min(id_terminal) AS id_terminal FROM evento
  WHERE id_evento IS NOT NULL AND id_terminal IS NOT NULL GROUP BY id_evento),
tv AS (
  SELECT id_terminal, min(tensao_base) AS tensao_base FROM terminal
  WHERE id_terminal IS NOT NULL AND tensao_base IS NOT NULL GROUP BY id_terminal)
SELECT tv.tensao_base, sum(p.captures) AS captures, count(p.id_evento) AS events,
       count(DISTINCT ev.id_terminal) AS terminals,
       sum(p.taxa_sum) / NULLIF(sum(p.taxa_n), 0) AS avg_taxa, sum(p.frames_missing) AS frames_missing
FROM per_event p LEFT JOIN ev ON p.id_evento = ev.id_evento LEFT JOIN tv ON ev.id_terminal = tv.id_terminal
GROUP BY tv.tensao_base"""

BUSIEST_TERMINALS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY events DESC, id_terminal) AS INTEGER) AS rank, id_terminal, events FROM (
  SELECT id_terminal, count(DISTINCT id_evento) AS events FROM evento
  WHERE id_terminal IS NOT NULL AND id_evento IS NOT NULL GROUP BY id_terminal)
QUALIFY rank <= 20"""

VOLTAGE_LEVEL_PROFILE_SQL = """
SELECT tensao_base, count(DISTINCT id_terminal) AS terminals, count(DISTINCT agente) AS agents,
       count(*) AS rows FROM terminal GROUP BY tensao_base"""

VALIDATION_STATUS_COUNTS_SQL = """
SELECT tipo_gatilho, CASE WHEN id_evento_validado IS NULL THEN 'none'
  WHEN id_evento_validado = id_evento THEN 'self'
  WHEN id_evento_validado IN (SELECT id_evento FROM evento WHERE id_evento IS NOT NULL) THEN 'existing'
  ELSE 'missing' END AS status, count(*) AS rows
FROM (SELECT DISTINCT * FROM evento) e GROUP BY ALL"""

STATE_AREA_CONFLICTS_SQL = """
SELECT state, count(DISTINCT CASE WHEN area <> '' THEN area END) AS areas,
  coalesce(list_sort(list(DISTINCT area) FILTER (WHERE area IS NOT NULL AND area <> '')), []) AS area_list
FROM metadados_raw WHERE state IS NOT NULL GROUP BY state
HAVING count(DISTINCT CASE WHEN area <> '' THEN area END) <> 1"""

AGENT_TERMINAL_COVERAGE_SQL = """
SELECT d.agente, d.data_rows, coalesce(m.n, 0) AS metadata_rows, coalesce(m.n, 0) > 0 AS covered FROM
  (SELECT agente, count(*) AS data_rows FROM eventos_raw
   WHERE agente IS NOT NULL AND agente <> '' AND idx IS NOT NULL AND idx <> '#' GROUP BY agente) d
LEFT JOIN (SELECT agente, count(*) AS n FROM metadados_raw GROUP BY agente) m ON m.agente = d.agente"""

DUPLICATE_FILE_DELIVERIES_SQL = """
SELECT 'eventos_raw' AS table_name, src_file, count(*) AS lines, max(c) AS copies FROM
  (SELECT src_file, src_line, count(*) AS c FROM eventos_raw GROUP BY ALL) GROUP BY src_file HAVING max(c) > 1
UNION ALL
SELECT 'metadados_raw', src_file, count(*), max(c) FROM
  (SELECT src_file, src_line, count(*) AS c FROM metadados_raw GROUP BY ALL) GROUP BY src_file HAVING max(c) > 1"""

EVENT_DETAIL_VIEW_SQL = """
SELECT e.id_evento, e.tipo_gatilho, e.id_terminal, t.nm_terminal, t.tensao_base, t.agente,
       l.latitude, l.longitude, u.acr_unidade_federativa, a.nm_area,
       coalesce((SELECT bool_or(link_og IS NOT NULL AND link_og <> '') FROM evento_og o
                 WHERE o.id_evento = e.id_evento), false) AS has_link,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM evento_sp) s WHERE s.id_evento = e.id_evento) AS captures
FROM (SELECT DISTINCT * FROM evento) e
LEFT JOIN (SELECT DISTINCT * FROM terminal) t ON t.id_terminal = e.id_terminal
LEFT JOIN (SELECT DISTINCT * FROM localizacao) l ON l.id_localizacao = t.id_localizacao
LEFT JOIN (SELECT DISTINCT * FROM unidade_federativa) u ON u.id_unidade_federativa = l.id_unidade_federativa
LEFT JOIN (SELECT DISTINCT * FROM area) a ON a.id_area = u.id_area"""

TERMINAL_SILENCE_SQL = """
WITH latest AS (
    SELECT e.id_terminal, max(i.inicio_utc) AS last_event
    FROM evento e JOIN evento_instante i USING (id_evento)
    GROUP BY e.id_terminal
)
SELECT DISTINCT t.id_terminal, t.nm_terminal, t.agente, l.last_event
FROM terminal t LEFT JOIN latest l USING (id_terminal)
WHERE l.last_event IS NULL
   OR l.last_event < (SELECT max(inicio_utc) FROM evento_instante) - INTERVAL 6 MONTH
"""
