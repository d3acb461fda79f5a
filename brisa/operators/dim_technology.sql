-- uses: balance_entries
SELECT technology_id AS tecnologia_id, technology_title AS tecnologia_nombre, group_id AS grupo_energia_id,
  group_title AS grupo_energia_nombre, group_id = 'Renovable' AS es_renovable, group_id = 'Almacenamiento' AS es_almacenamiento
FROM balance_entries
WHERE is_composite = false AND technology_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY technology_id ORDER BY file_day DESC NULLS LAST, source_file DESC NULLS LAST,
  technology_title ASC NULLS LAST, group_id ASC NULLS LAST, group_title ASC NULLS LAST) = 1
