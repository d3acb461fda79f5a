-- uses: fact_generation, dim_technology
SELECT f.fecha, f.tecnologia_id, f.generacion_mwh, d.tecnologia_nombre, d.grupo_energia_id, d.grupo_energia_nombre,
  d.es_renovable, d.es_almacenamiento
FROM fact_generation f LEFT JOIN dim_technology d ON f.tecnologia_id = d.tecnologia_id
