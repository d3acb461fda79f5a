-- uses: fact_generation, fact_weather, daily_mart
SELECT 'fct_generacion_energia_diaria' AS table_name, count(*) AS rows, count(DISTINCT fecha) AS days, min(fecha) AS first_day, max(fecha) AS last_day FROM fact_generation
UNION ALL
SELECT 'fct_climatologia_diaria', count(*), count(DISTINCT fecha), min(fecha), max(fecha) FROM fact_weather
UNION ALL
SELECT 'mart_energia_clima_diario', count(*), count(DISTINCT fecha), min(fecha), max(fecha) FROM daily_mart
