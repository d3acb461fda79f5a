-- uses: weather_typed
SELECT fecha, estacion_id, temperatura_media_c, temperatura_minima_c, temperatura_maxima_c, precipitacion_mm,
  velocidad_media_viento, racha_maxima_viento, direccion_viento, humedad_media_pct, humedad_minima_pct,
  humedad_maxima_pct, horas_sol, source_file
FROM weather_typed
WHERE fecha IS NOT NULL AND estacion_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY fecha, estacion_id ORDER BY file_day DESC NULLS LAST, source_file DESC NULLS LAST,
  temperatura_media_c DESC NULLS LAST, temperatura_minima_c DESC NULLS LAST, temperatura_maxima_c DESC NULLS LAST,
  precipitacion_mm DESC NULLS LAST, velocidad_media_viento DESC NULLS LAST, racha_maxima_viento DESC NULLS LAST,
  direccion_viento DESC NULLS LAST, humedad_media_pct DESC NULLS LAST, humedad_minima_pct DESC NULLS LAST,
  humedad_maxima_pct DESC NULLS LAST, horas_sol DESC NULLS LAST) = 1
