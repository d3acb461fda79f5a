-- uses: dim_technology, fact_generation, dim_station, fact_weather, daily_mart
SELECT 'dim_tecnologia_energia' AS table_name, count(*) AS rows FROM dim_technology
UNION ALL SELECT 'fct_generacion_energia_diaria', count(*) FROM fact_generation
UNION ALL SELECT 'dim_estacion_meteorologica', count(*) FROM dim_station
UNION ALL SELECT 'fct_climatologia_diaria', count(*) FROM fact_weather
UNION ALL SELECT 'mart_energia_clima_diario', count(*) FROM daily_mart
