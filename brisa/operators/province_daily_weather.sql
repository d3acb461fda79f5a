-- uses: fact_weather, dim_station
SELECT f.fecha, s.provincia, avg(f.temperatura_media_c) AS temperatura_media_c, avg(f.precipitacion_mm) AS precipitacion_media_mm,
  avg(f.velocidad_media_viento) AS velocidad_media_viento, avg(f.horas_sol) AS horas_sol_media, count(DISTINCT f.estacion_id) AS num_estaciones
FROM fact_weather f LEFT JOIN dim_station s ON f.estacion_id = s.estacion_id
GROUP BY 1, 2
