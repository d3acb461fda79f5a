-- uses: balance_entries, balance_measurements
SELECT m.fecha, m.system, m.id AS tecnologia_id, m.value AS generacion_mwh, n.technology_title AS tecnologia_nombre, n.group_id AS grupo_energia_id
FROM (
  SELECT fecha_day AS fecha, nullif(regexp_extract(source_file, '/data-([^/]*)\.json$', 1), '') AS system, technology_id AS id, value
  FROM balance_measurements WHERE is_composite = false AND technology_id IS NOT NULL AND fecha_day IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY fecha_day, system, technology_id
    ORDER BY file_day DESC NULLS LAST, source_file DESC, value DESC NULLS LAST) = 1
) m JOIN (
  SELECT nullif(regexp_extract(source_file, '/data-([^/]*)\.json$', 1), '') AS system, technology_id AS id, technology_title, group_id
  FROM balance_entries WHERE is_composite = false AND technology_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY system, technology_id
    ORDER BY file_day DESC NULLS LAST, source_file DESC, group_id DESC NULLS LAST, technology_title DESC NULLS LAST) = 1
) n ON m.system IS NOT DISTINCT FROM n.system AND m.id = n.id
