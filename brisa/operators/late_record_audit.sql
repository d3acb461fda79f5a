-- uses: weather_days
SELECT fecha_day AS fecha, CAST(file_day - fecha_day AS INTEGER) AS delay_days, count(*) AS records, count(DISTINCT indicativo) AS stations
FROM weather_days WHERE fecha_day IS NOT NULL GROUP BY 1, 2
