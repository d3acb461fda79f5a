-- uses: system_generation
SELECT system, count(*) AS days, sum(pure) AS pure_mwh, sum(renewable) AS renewable_mwh,
  CASE WHEN sum(pure) <> 0 THEN sum(renewable) / sum(pure) END AS share_of_totals,
  avg(CASE WHEN pure <> 0 THEN renewable / pure END) AS mean_daily_share
FROM (
  SELECT system, fecha, sum(CASE WHEN grupo_energia_id IN ('Renovable', 'No-Renovable') THEN generacion_mwh ELSE 0 END) AS pure,
    sum(CASE WHEN grupo_energia_id = 'Renovable' THEN generacion_mwh ELSE 0 END) AS renewable
  FROM system_generation GROUP BY system, fecha
) GROUP BY system
