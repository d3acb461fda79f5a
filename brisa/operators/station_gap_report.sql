-- uses: fact_weather
SELECT estacion_id, prev + 1 AS gap_start, fecha - 1 AS gap_end, CAST(fecha - prev - 1 AS INTEGER) AS days
FROM (SELECT estacion_id, fecha, lag(fecha) OVER (PARTITION BY estacion_id ORDER BY fecha) AS prev FROM fact_weather)
WHERE fecha - prev > 1
