-- uses: enrich_generation, daily_energy
SELECT m.anio, m.mes, m.grupo_energia_id, m.tecnologia_nombre, m.mwh,
  CASE WHEN p.pure <> 0 THEN m.mwh / p.pure END AS share_of_pure
FROM (
  SELECT CAST(year(fecha) AS INTEGER) AS anio, CAST(month(fecha) AS INTEGER) AS mes, grupo_energia_id, tecnologia_nombre,
    coalesce(sum(generacion_mwh), 0.0) AS mwh
  FROM enrich_generation GROUP BY ALL
) m LEFT JOIN (
  SELECT CAST(year(fecha) AS INTEGER) AS anio, CAST(month(fecha) AS INTEGER) AS mes, sum(generacion_pura_mwh) AS pure FROM daily_energy GROUP BY ALL
) p ON m.anio = p.anio AND m.mes = p.mes
