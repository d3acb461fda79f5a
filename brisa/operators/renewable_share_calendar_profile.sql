-- uses: daily_mart
SELECT CAST(month(fecha) AS INTEGER) AS mes, CAST(dayofweek(fecha) + 1 AS INTEGER) AS dia_semana_num, count(*) AS days,
  avg(porcentaje_renovable) AS mean_share, avg(generacion_eolica_mwh) AS mean_wind_mwh,
  avg(generacion_solar_fotovoltaica_mwh) AS mean_solar_mwh, avg(temperatura_media_espana_c) AS mean_temperature_c
FROM daily_mart GROUP BY 1, 2
