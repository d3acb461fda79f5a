-- uses: fact_weather, fact_generation
SELECT 'fct_climatologia_diaria' AS table_name, 'fecha' AS column_name, count(*) AS rows, count(*) FILTER (WHERE fecha IS NULL) AS nulls,
  CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE fecha IS NULL))::DOUBLE / count(*) END AS null_ratio FROM fact_weather
UNION ALL
SELECT 'fct_climatologia_diaria' AS table_name, 'estacion_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE estacion_id IS NULL) AS nulls,
  CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE estacion_id IS NULL))::DOUBLE / count(*) END AS null_ratio FROM fact_weather
UNION ALL
SELECT 'fct_climatologia_diaria' AS table_name, 'temperatura_media_c' AS column_name, count(*) AS rows, count(*) FILTER (WHERE temperatura_media_c IS NULL) AS nulls,
  CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE temperatura_media_c IS NULL))::DOUBLE / count(*) END AS null_ratio FROM fact_weather
UNION ALL
SELECT 'fct_climatologia_diaria' AS table_name, 'temperatura_minima_c' AS column_name, count(*) AS rows, count(*) FILTER (WHERE temperatura_minima_c IS NULL) AS nulls,
  CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE temperatura_minima_c IS NULL))::DOUBLE / count(*) END AS null_ratio FROM fact_weather
UNION ALL
SELECT 'fct_climatologia_diaria' AS table_name, 'temperatura_maxima_c' AS column_name, count(*) AS rows, count(*) FILTER (WHERE temperatura_maxima_c IS NULL) AS nulls,
  CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE temperatura_maxima_c IS NULL))::DOUBLE / count(*) END AS null_ratio FROM fact_weather
UNION ALL
SELECT 'fct_climatologia_diaria' AS table_name, 'precipitacion_mm' AS column_name, count(*) AS rows, count(*) FILTER (WHERE precipitacion_mm IS NULL) AS nulls,
  CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE precipitacion_mm IS NULL))::DOUBLE / count(*) END AS null_ratio FROM fact_weather
UNION ALL
SELECT 'fct_climatologia_diaria' AS table_name, 'velocidad_media_viento' AS column_name, count(*) AS rows, count(*) FILTER (WHERE velocidad_media_viento IS NULL) AS nulls,
  CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE velocidad_media_viento IS NULL))::DOUBLE / count(*) END AS null_ratio FROM fact_weather
UNION ALL
SELECT 'fct_climatologia_diaria' AS table_name, 'racha_maxima_viento' AS column_name, count(*) AS rows, count(*) FILTER (WHERE racha_maxima_viento IS NULL) AS nulls,
  CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE racha_maxima_viento IS NULL))::DOUBLE / count(*) END AS null_ratio FROM fact_weather
UNION ALL
SELECT 'fct_climatologia_diaria' AS table_name, 'direccion_viento' AS column_name, count(*) AS rows, count(*) FILTER (WHERE direccion_viento IS NULL) AS nulls,
  CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE direccion_viento IS NULL))::DOUBLE / count(*) END AS null_ratio FROM fact_weather
UNION ALL
SELECT 'fct_climatologia_diaria' AS table_name, 'humedad_media_pct' AS column_name, count(*) AS rows, count(*) FILTER (WHERE humedad_media_pct IS NULL) AS nulls,
  CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE humedad_media_pct IS NULL))::DOUBLE / count(*) END AS null_ratio FROM fact_weather
UNION ALL
SELECT 'fct_climatologia_diaria' AS table_name, 'humedad_minima_pct' AS column_name, count(*) AS rows, count(*) FILTER (WHERE humedad_minima_pct IS NULL) AS nulls,
  CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE humedad_minima_pct IS NULL))::DOUBLE / count(*) END AS null_ratio FROM fact_weather
UNION ALL
SELECT 'fct_climatologia_diaria' AS table_name, 'humedad_maxima_pct' AS column_name, count(*) AS rows, count(*) FILTER (WHERE humedad_maxima_pct IS NULL) AS nulls,
  CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE humedad_maxima_pct IS NULL))::DOUBLE / count(*) END AS null_ratio FROM fact_weather
UNION ALL
SELECT 'fct_climatologia_diaria' AS table_name, 'horas_sol' AS column_name, count(*) AS rows, count(*) FILTER (WHERE horas_sol IS NULL) AS nulls,
  CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE horas_sol IS NULL))::DOUBLE / count(*) END AS null_ratio FROM fact_weather
UNION ALL
SELECT 'fct_climatologia_diaria' AS table_name, 'source_file' AS column_name, count(*) AS rows, count(*) FILTER (WHERE source_file IS NULL) AS nulls,
  CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE source_file IS NULL))::DOUBLE / count(*) END AS null_ratio FROM fact_weather
UNION ALL
SELECT 'fct_generacion_energia_diaria' AS table_name, 'fecha' AS column_name, count(*) AS rows, count(*) FILTER (WHERE fecha IS NULL) AS nulls,
  CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE fecha IS NULL))::DOUBLE / count(*) END AS null_ratio FROM fact_generation
UNION ALL
SELECT 'fct_generacion_energia_diaria' AS table_name, 'tecnologia_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tecnologia_id IS NULL) AS nulls,
  CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE tecnologia_id IS NULL))::DOUBLE / count(*) END AS null_ratio FROM fact_generation
UNION ALL
SELECT 'fct_generacion_energia_diaria' AS table_name, 'generacion_mwh' AS column_name, count(*) AS rows, count(*) FILTER (WHERE generacion_mwh IS NULL) AS nulls,
  CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE generacion_mwh IS NULL))::DOUBLE / count(*) END AS null_ratio FROM fact_generation
UNION ALL
SELECT 'fct_generacion_energia_diaria' AS table_name, 'porcentaje_grupo' AS column_name, count(*) AS rows, count(*) FILTER (WHERE porcentaje_grupo IS NULL) AS nulls,
  CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE porcentaje_grupo IS NULL))::DOUBLE / count(*) END AS null_ratio FROM fact_generation
UNION ALL
SELECT 'fct_generacion_energia_diaria' AS table_name, 'source_file' AS column_name, count(*) AS rows, count(*) FILTER (WHERE source_file IS NULL) AS nulls,
  CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE source_file IS NULL))::DOUBLE / count(*) END AS null_ratio FROM fact_generation
