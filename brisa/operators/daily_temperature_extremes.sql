-- uses: fact_weather, dim_station
SELECT x.fecha, x.kind, x.estacion_id, s.provincia, x.temperatura_c FROM (
  SELECT fecha, 'hottest' AS kind, estacion_id, temperatura_maxima_c AS temperatura_c FROM fact_weather WHERE temperatura_maxima_c IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY fecha ORDER BY temperatura_maxima_c DESC, estacion_id ASC) = 1
  UNION ALL
  SELECT fecha, 'coldest', estacion_id, temperatura_minima_c FROM fact_weather WHERE temperatura_minima_c IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY fecha ORDER BY temperatura_minima_c ASC, estacion_id ASC) = 1
) x LEFT JOIN dim_station s ON x.estacion_id = s.estacion_id
