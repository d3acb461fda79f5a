-- uses: fact_weather
SELECT fecha,
  avg(temperatura_media_c) AS temperatura_media_espana_c,
  avg(temperatura_minima_c) AS temperatura_minima_media_espana_c,
  avg(temperatura_maxima_c) AS temperatura_maxima_media_espana_c,
  avg(precipitacion_mm) AS precipitacion_media_mm,
  avg(velocidad_media_viento) AS velocidad_media_viento,
  avg(racha_maxima_viento) AS racha_maxima_media_viento,
  avg(horas_sol) AS horas_sol_media,
  count(DISTINCT estacion_id) AS num_estaciones
FROM fact_weather GROUP BY fecha
