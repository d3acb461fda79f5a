-- uses: daily_mart
SELECT CAST(year(fecha) * 10000 + month(fecha) * 100 + day(fecha) AS INTEGER) AS fecha_id, fecha,
  CAST(year(fecha) AS INTEGER) AS anio, CAST(month(fecha) AS INTEGER) AS mes, CAST(day(fecha) AS INTEGER) AS dia,
  CAST(quarter(fecha) AS INTEGER) AS trimestre, CAST(weekofyear(fecha) AS INTEGER) AS semana_anio,
  CAST(dayofweek(fecha) + 1 AS INTEGER) AS dia_semana_num, dayofweek(fecha) IN (0, 6) AS es_fin_de_semana
FROM (SELECT DISTINCT fecha FROM daily_mart)
