-- uses: enrich_generation
SELECT fecha, pura AS generacion_pura_mwh, renovable AS generacion_renovable_mwh, no_renovable AS generacion_no_renovable_mwh,
  almacenamiento AS saldo_almacenamiento_mwh, intercambios AS saldo_intercambios_mwh, eolica AS generacion_eolica_mwh,
  solar AS generacion_solar_fotovoltaica_mwh,
  CASE WHEN pura <> 0 THEN renovable / pura END AS porcentaje_renovable
FROM (
  SELECT fecha,
    sum(CASE WHEN grupo_energia_id IN ('Renovable', 'No-Renovable') THEN generacion_mwh ELSE 0 END) AS pura,
    sum(CASE WHEN grupo_energia_id = 'Renovable' THEN generacion_mwh ELSE 0 END) AS renovable,
    sum(CASE WHEN grupo_energia_id = 'No-Renovable' THEN generacion_mwh ELSE 0 END) AS no_renovable,
    sum(CASE WHEN grupo_energia_id = 'Almacenamiento' THEN generacion_mwh ELSE 0 END) AS almacenamiento,
    sum(CASE WHEN grupo_energia_id = 'Demanda' THEN generacion_mwh ELSE 0 END) AS intercambios,
    sum(CASE WHEN tecnologia_nombre = 'Eólica' THEN generacion_mwh ELSE 0 END) AS eolica,
    sum(CASE WHEN tecnologia_nombre = 'Solar fotovoltaica' THEN generacion_mwh ELSE 0 END) AS solar
  FROM enrich_generation GROUP BY fecha
)
