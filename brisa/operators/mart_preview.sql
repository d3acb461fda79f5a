-- uses: daily_mart
SELECT fecha, generacion_eolica_mwh, velocidad_media_viento, generacion_solar_fotovoltaica_mwh, horas_sol_media,
  generacion_pura_mwh, temperatura_media_espana_c
FROM daily_mart ORDER BY fecha LIMIT 50
