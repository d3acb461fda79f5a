-- uses: daily_mart
SELECT side, CAST(rank AS INTEGER) AS rank, fecha, porcentaje_renovable, generacion_eolica_mwh, generacion_solar_fotovoltaica_mwh,
  velocidad_media_viento, horas_sol_media
FROM (
  SELECT 'high' AS side, row_number() OVER (ORDER BY porcentaje_renovable DESC, fecha ASC) AS rank, *
  FROM daily_mart WHERE porcentaje_renovable IS NOT NULL
  UNION ALL
  SELECT 'low' AS side, row_number() OVER (ORDER BY porcentaje_renovable ASC, fecha ASC) AS rank, *
  FROM daily_mart WHERE porcentaje_renovable IS NOT NULL
) WHERE rank <= 10
