-- uses: fact_weather
SELECT CAST(year(fecha) AS INTEGER) AS anio, CAST(month(fecha) AS INTEGER) AS mes, count(*) AS rows,
  count(*) FILTER (WHERE temperatura_media_c IS NULL) AS tmed_nulls,
  count(*) FILTER (WHERE precipitacion_mm IS NULL) AS prec_nulls,
  count(*) FILTER (WHERE velocidad_media_viento IS NULL) AS velmedia_nulls,
  count(*) FILTER (WHERE racha_maxima_viento IS NULL) AS racha_nulls,
  count(*) FILTER (WHERE horas_sol IS NULL) AS sol_nulls
FROM fact_weather GROUP BY 1, 2
