-- uses: check_not_null, dim_technology, dim_station, daily_mart, check_share_range, check_additive
SELECT table_name, check_name, column_name, failures, failures = 0 AS passed FROM (
  SELECT table_name, 'not_null' AS check_name, column_name, nulls AS failures FROM check_not_null
  UNION ALL
  SELECT 'dim_tecnologia_energia', 'unique', 'tecnologia_id', count(tecnologia_id) - count(DISTINCT tecnologia_id) FROM dim_technology
  UNION ALL
  SELECT 'dim_estacion_meteorologica', 'unique', 'estacion_id', count(estacion_id) - count(DISTINCT estacion_id) FROM dim_station
  UNION ALL
  SELECT 'mart_energia_clima_diario', 'unique', 'fecha', count(fecha) - count(DISTINCT fecha) FROM daily_mart
  UNION ALL
  SELECT 'mart_energia_clima_diario', 'share_range', 'porcentaje_renovable', count(*) FROM check_share_range
  UNION ALL
  SELECT 'mart_energia_clima_diario', 'additive', 'generacion_pura_mwh', count(*) FROM check_additive
)
