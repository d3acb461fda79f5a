-- uses: daily_mart
SELECT CAST(year(fecha) AS INTEGER) AS anio, CAST(month(fecha) AS INTEGER) AS mes, count(*) AS days,
  CASE WHEN regr_sxx(generacion_eolica_mwh, velocidad_media_viento) > 0 AND regr_syy(generacion_eolica_mwh, velocidad_media_viento) > 0
    THEN regr_sxy(generacion_eolica_mwh, velocidad_media_viento) / sqrt(regr_sxx(generacion_eolica_mwh, velocidad_media_viento) * regr_syy(generacion_eolica_mwh, velocidad_media_viento)) END AS corr_eolica_viento,
  CASE WHEN regr_sxx(generacion_solar_fotovoltaica_mwh, horas_sol_media) > 0 AND regr_syy(generacion_solar_fotovoltaica_mwh, horas_sol_media) > 0
    THEN regr_sxy(generacion_solar_fotovoltaica_mwh, horas_sol_media) / sqrt(regr_sxx(generacion_solar_fotovoltaica_mwh, horas_sol_media) * regr_syy(generacion_solar_fotovoltaica_mwh, horas_sol_media)) END AS corr_solar_sol,
  CASE WHEN regr_sxx(generacion_pura_mwh, temperatura_media_espana_c) > 0 AND regr_syy(generacion_pura_mwh, temperatura_media_espana_c) > 0
    THEN regr_sxy(generacion_pura_mwh, temperatura_media_espana_c) / sqrt(regr_sxx(generacion_pura_mwh, temperatura_media_espana_c) * regr_syy(generacion_pura_mwh, temperatura_media_espana_c)) END AS corr_generacion_temperatura
FROM daily_mart GROUP BY 1, 2
