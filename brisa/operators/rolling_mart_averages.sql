-- uses: daily_mart
SELECT a.fecha, CAST(count(*) AS INTEGER) AS days_in_window,
  avg(b.generacion_renovable_mwh) AS renovable_7d_mwh, avg(b.porcentaje_renovable) AS porcentaje_renovable_7d,
  avg(b.velocidad_media_viento) AS viento_7d, avg(b.horas_sol_media) AS sol_7d, avg(b.temperatura_media_espana_c) AS temperatura_7d_c
FROM daily_mart a JOIN daily_mart b ON b.fecha BETWEEN a.fecha - INTERVAL 6 DAY AND a.fecha
GROUP BY a.fecha
