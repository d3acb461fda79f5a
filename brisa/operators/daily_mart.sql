-- uses: daily_energy, daily_weather
SELECT e.fecha, e.generacion_pura_mwh, e.generacion_renovable_mwh, e.generacion_no_renovable_mwh, e.saldo_almacenamiento_mwh,
  e.saldo_intercambios_mwh, e.generacion_eolica_mwh, e.generacion_solar_fotovoltaica_mwh, e.porcentaje_renovable,
  w.temperatura_media_espana_c, w.temperatura_minima_media_espana_c, w.temperatura_maxima_media_espana_c,
  w.precipitacion_media_mm, w.velocidad_media_viento, w.racha_maxima_media_viento, w.horas_sol_media, w.num_estaciones
FROM daily_energy e JOIN daily_weather w ON e.fecha = w.fecha
