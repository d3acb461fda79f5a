-- uses: daily_mart
SELECT min(porcentaje_renovable) AS min_share, max(porcentaje_renovable) AS max_share,
  count(*) FILTER (WHERE porcentaje_renovable IS NULL) AS null_days
FROM daily_mart
