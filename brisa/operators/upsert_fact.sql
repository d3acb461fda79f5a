-- uses: weather_split
WITH t AS (
  SELECT * EXCLUDE (file_day, before_split), TIMESTAMP '2026-01-01 06:00:00' AS loaded_at FROM weather_split
  WHERE before_split AND fecha IS NOT NULL AND estacion_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY fecha, estacion_id ORDER BY file_day DESC NULLS LAST, source_file DESC NULLS LAST,
    temperatura_media_c DESC NULLS LAST, temperatura_minima_c DESC NULLS LAST, temperatura_maxima_c DESC NULLS LAST,
    precipitacion_mm DESC NULLS LAST, velocidad_media_viento DESC NULLS LAST, racha_maxima_viento DESC NULLS LAST,
    direccion_viento DESC NULLS LAST, humedad_media_pct DESC NULLS LAST, humedad_minima_pct DESC NULLS LAST,
    humedad_maxima_pct DESC NULLS LAST, horas_sol DESC NULLS LAST) = 1
), s AS (
  SELECT * EXCLUDE (file_day, before_split), TIMESTAMP '2026-01-02 06:00:00' AS loaded_at FROM weather_split
  WHERE NOT before_split AND fecha IS NOT NULL AND estacion_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY fecha, estacion_id ORDER BY file_day DESC NULLS LAST, source_file DESC NULLS LAST,
    temperatura_media_c DESC NULLS LAST, temperatura_minima_c DESC NULLS LAST, temperatura_maxima_c DESC NULLS LAST,
    precipitacion_mm DESC NULLS LAST, velocidad_media_viento DESC NULLS LAST, racha_maxima_viento DESC NULLS LAST,
    direccion_viento DESC NULLS LAST, humedad_media_pct DESC NULLS LAST, humedad_minima_pct DESC NULLS LAST,
    humedad_maxima_pct DESC NULLS LAST, horas_sol DESC NULLS LAST) = 1
)
SELECT * FROM t WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.fecha = t.fecha AND s.estacion_id = t.estacion_id)
UNION ALL
SELECT s.* EXCLUDE (loaded_at), CASE WHEN t.fecha IS NULL THEN s.loaded_at ELSE t.loaded_at END AS loaded_at
FROM s LEFT JOIN t ON s.fecha = t.fecha AND s.estacion_id = t.estacion_id
