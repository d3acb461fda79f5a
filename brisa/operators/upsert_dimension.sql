-- uses: weather_days
WITH w AS (
  SELECT *, file_day < (SELECT min(file_day) + CAST((max(file_day) - min(file_day)) // 2 AS INTEGER) FROM weather_days) AS before_split
  FROM weather_days WHERE indicativo IS NOT NULL
), d AS (
  SELECT before_split, indicativo AS estacion_id, nombre AS estacion_nombre, provincia,
    CASE WHEN regexp_full_match(trim(altitud), '[+-]?[0-9]+') THEN TRY_CAST(trim(altitud) AS INTEGER) END AS altitud_metros
  FROM w
  QUALIFY row_number() OVER (PARTITION BY before_split, indicativo ORDER BY file_day DESC NULLS LAST, source_file DESC NULLS LAST,
    fecha DESC NULLS LAST, nombre ASC NULLS LAST, provincia ASC NULLS LAST, altitud ASC NULLS LAST) = 1
)
SELECT estacion_id, estacion_nombre, provincia, altitud_metros FROM d WHERE NOT before_split
UNION ALL
SELECT estacion_id, estacion_nombre, provincia, altitud_metros FROM d t
WHERE before_split AND NOT EXISTS (SELECT 1 FROM d s WHERE NOT s.before_split AND s.estacion_id = t.estacion_id)
