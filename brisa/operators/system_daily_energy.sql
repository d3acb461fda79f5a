-- uses: fact_generation, dim_technology
SELECT fecha, system, pura AS generacion_pura_mwh, renovable AS generacion_renovable_mwh, no_renovable AS generacion_no_renovable_mwh,
  almacenamiento AS saldo_almacenamiento_mwh, intercambios AS saldo_intercambios_mwh, eolica AS generacion_eolica_mwh,
  solar AS generacion_solar_fotovoltaica_mwh, CASE WHEN pura <> 0 THEN renovable / pura END AS porcentaje_renovable
FROM (
  SELECT f.fecha, CASE WHEN regexp_matches(f.source_file, '/data-([^/]*)\.json$') THEN regexp_extract(f.source_file, '/data-([^/]*)\.json$', 1) END AS system,
    sum(CASE WHEN d.grupo_energia_id IN ('Renovable', 'No-Renovable') THEN f.generacion_mwh ELSE 0 END) AS pura,
    sum(CASE WHEN d.grupo_energia_id = 'Renovable' THEN f.generacion_mwh ELSE 0 END) AS renovable,
    sum(CASE WHEN d.grupo_energia_id = 'No-Renovable' THEN f.generacion_mwh ELSE 0 END) AS no_renovable,
    sum(CASE WHEN d.grupo_energia_id = 'Almacenamiento' THEN f.generacion_mwh ELSE 0 END) AS almacenamiento,
    sum(CASE WHEN d.grupo_energia_id = 'Demanda' THEN f.generacion_mwh ELSE 0 END) AS intercambios,
    sum(CASE WHEN d.tecnologia_nombre = 'Eólica' THEN f.generacion_mwh ELSE 0 END) AS eolica,
    sum(CASE WHEN d.tecnologia_nombre = 'Solar fotovoltaica' THEN f.generacion_mwh ELSE 0 END) AS solar
  FROM fact_generation f LEFT JOIN dim_technology d ON f.tecnologia_id = d.tecnologia_id
  GROUP BY 1, 2
)
