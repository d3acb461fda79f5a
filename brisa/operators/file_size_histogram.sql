-- uses: balance_measurements, fact_weather
SELECT 'balance_rows_per_file' AS measure, n, count(*) AS groups
FROM (SELECT source_file, count(*) AS n FROM balance_measurements GROUP BY 1) GROUP BY 2
UNION ALL
SELECT 'weather_rows_per_day', n, count(*) FROM (SELECT fecha, count(*) AS n FROM fact_weather GROUP BY 1) GROUP BY 2
