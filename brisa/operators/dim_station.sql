-- uses: weather_days
SELECT indicativo AS estacion_id, nombre AS estacion_nombre, provincia,
  CASE WHEN regexp_full_match(trim(altitud), '[+-]?[0-9]+') THEN TRY_CAST(trim(altitud) AS INTEGER) END AS altitud_metros
FROM weather_days
WHERE indicativo IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY indicativo ORDER BY file_day DESC NULLS LAST, source_file DESC NULLS LAST,
  fecha DESC NULLS LAST, nombre ASC NULLS LAST, provincia ASC NULLS LAST, altitud ASC NULLS LAST) = 1
