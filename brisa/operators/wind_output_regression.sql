-- uses: daily_mart
SELECT CAST(quarter(fecha) AS INTEGER) AS trimestre, count(*) AS n,
  CASE WHEN var_pop(velocidad_media_viento) > 0 THEN regr_slope(generacion_eolica_mwh, velocidad_media_viento) END AS slope,
  CASE WHEN var_pop(velocidad_media_viento) > 0 THEN regr_intercept(generacion_eolica_mwh, velocidad_media_viento) END AS intercept,
  CASE WHEN var_pop(velocidad_media_viento) > 0 THEN regr_r2(generacion_eolica_mwh, velocidad_media_viento) END AS r2
FROM daily_mart WHERE generacion_eolica_mwh IS NOT NULL AND velocidad_media_viento IS NOT NULL
GROUP BY 1
