-- uses: fact_weather
SELECT estacion_id, min(fecha) AS first_day, max(fecha) AS last_day, CAST(max(fecha) - min(fecha) + 1 AS INTEGER) AS span_days,
  count(*) AS days_reported, count(*) / (max(fecha) - min(fecha) + 1) AS completeness,
  avg(CASE WHEN temperatura_media_c IS NOT NULL THEN 1.0 ELSE 0.0 END) AS tmed_ratio,
  avg(CASE WHEN precipitacion_mm IS NOT NULL THEN 1.0 ELSE 0.0 END) AS prec_ratio,
  avg(CASE WHEN horas_sol IS NOT NULL THEN 1.0 ELSE 0.0 END) AS sol_ratio
FROM fact_weather GROUP BY 1
