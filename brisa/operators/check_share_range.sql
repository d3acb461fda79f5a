-- uses: daily_mart
SELECT fecha, porcentaje_renovable FROM daily_mart
WHERE porcentaje_renovable IS NULL OR porcentaje_renovable < 0 OR porcentaje_renovable > 1
