-- uses: dim_technology, dim_station, daily_mart
SELECT 'dim_tecnologia_energia' AS table_name, tecnologia_id AS key_value, count(*) AS count
FROM dim_technology WHERE tecnologia_id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'dim_estacion_meteorologica', estacion_id, count(*) FROM dim_station WHERE estacion_id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'mart_energia_clima_diario', strftime(fecha, '%Y-%m-%d'), count(*) FROM daily_mart WHERE fecha IS NOT NULL GROUP BY 2 HAVING count(*) > 1
