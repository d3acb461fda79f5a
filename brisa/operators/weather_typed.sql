-- uses: weather_days
SELECT fecha_day AS fecha, indicativo AS estacion_id,
  CASE WHEN tmed = 'Ip' THEN 0.0 WHEN regexp_full_match(trim(replace(tmed, ',', '.')), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trim(replace(tmed, ',', '.')) AS DOUBLE) END AS temperatura_media_c,
  CASE WHEN tmin = 'Ip' THEN 0.0 WHEN regexp_full_match(trim(replace(tmin, ',', '.')), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trim(replace(tmin, ',', '.')) AS DOUBLE) END AS temperatura_minima_c,
  CASE WHEN tmax = 'Ip' THEN 0.0 WHEN regexp_full_match(trim(replace(tmax, ',', '.')), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trim(replace(tmax, ',', '.')) AS DOUBLE) END AS temperatura_maxima_c,
  CASE WHEN prec = 'Ip' THEN 0.0 WHEN regexp_full_match(trim(replace(prec, ',', '.')), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trim(replace(prec, ',', '.')) AS DOUBLE) END AS precipitacion_mm,
  CASE WHEN velmedia = 'Ip' THEN 0.0 WHEN regexp_full_match(trim(replace(velmedia, ',', '.')), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trim(replace(velmedia, ',', '.')) AS DOUBLE) END AS velocidad_media_viento,
  CASE WHEN racha = 'Ip' THEN 0.0 WHEN regexp_full_match(trim(replace(racha, ',', '.')), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trim(replace(racha, ',', '.')) AS DOUBLE) END AS racha_maxima_viento,
  dir AS direccion_viento,
  CASE WHEN regexp_full_match(trim(hrMedia), '[+-]?[0-9]+') THEN TRY_CAST(trim(hrMedia) AS INTEGER) END AS humedad_media_pct,
  CASE WHEN regexp_full_match(trim(hrMin), '[+-]?[0-9]+') THEN TRY_CAST(trim(hrMin) AS INTEGER) END AS humedad_minima_pct,
  CASE WHEN regexp_full_match(trim(hrMax), '[+-]?[0-9]+') THEN TRY_CAST(trim(hrMax) AS INTEGER) END AS humedad_maxima_pct,
  CASE WHEN sol = 'Ip' THEN 0.0 WHEN regexp_full_match(trim(replace(sol, ',', '.')), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trim(replace(sol, ',', '.')) AS DOUBLE) END AS horas_sol,
  source_file, file_day
FROM weather_days
