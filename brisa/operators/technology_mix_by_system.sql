-- uses: system_generation
SELECT anio, mes, system, tecnologia_id, tecnologia_nombre, grupo_energia_id, mwh, CASE WHEN pure <> 0 THEN mwh / pure END AS share_of_pure
FROM (
  SELECT *, sum(CASE WHEN grupo_energia_id IN ('Renovable', 'No-Renovable') THEN mwh END) OVER (PARTITION BY anio, mes, system) AS pure
  FROM (
    SELECT CAST(year(fecha) AS INTEGER) AS anio, CAST(month(fecha) AS INTEGER) AS mes, system, tecnologia_id, tecnologia_nombre, grupo_energia_id,
      coalesce(sum(generacion_mwh), 0) AS mwh
    FROM system_generation GROUP BY ALL
  )
)
