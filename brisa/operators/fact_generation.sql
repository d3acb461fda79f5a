-- uses: balance_measurements
SELECT fecha_day AS fecha, technology_id AS tecnologia_id, value AS generacion_mwh, percentage AS porcentaje_grupo, source_file
FROM balance_measurements
WHERE is_composite = false AND fecha_day IS NOT NULL AND technology_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY fecha_day, technology_id ORDER BY file_day DESC NULLS LAST, source_file DESC NULLS LAST,
  value DESC NULLS LAST, percentage DESC NULLS LAST) = 1
