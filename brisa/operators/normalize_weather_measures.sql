SELECT source_file, fecha, indicativo,
  CASE WHEN tmed = 'Ip' THEN 0.0 WHEN regexp_full_match(trim(replace(tmed, ',', '.')), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trim(replace(tmed, ',', '.')) AS DOUBLE) END AS tmed,
  CASE WHEN tmin = 'Ip' THEN 0.0 WHEN regexp_full_match(trim(replace(tmin, ',', '.')), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trim(replace(tmin, ',', '.')) AS DOUBLE) END AS tmin,
  CASE WHEN tmax = 'Ip' THEN 0.0 WHEN regexp_full_match(trim(replace(tmax, ',', '.')), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trim(replace(tmax, ',', '.')) AS DOUBLE) END AS tmax,
  CASE WHEN prec = 'Ip' THEN 0.0 WHEN regexp_full_match(trim(replace(prec, ',', '.')), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trim(replace(prec, ',', '.')) AS DOUBLE) END AS prec,
  CASE WHEN velmedia = 'Ip' THEN 0.0 WHEN regexp_full_match(trim(replace(velmedia, ',', '.')), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trim(replace(velmedia, ',', '.')) AS DOUBLE) END AS velmedia,
  CASE WHEN racha = 'Ip' THEN 0.0 WHEN regexp_full_match(trim(replace(racha, ',', '.')), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trim(replace(racha, ',', '.')) AS DOUBLE) END AS racha,
  CASE WHEN sol = 'Ip' THEN 0.0 WHEN regexp_full_match(trim(replace(sol, ',', '.')), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trim(replace(sol, ',', '.')) AS DOUBLE) END AS sol,
  CASE WHEN presMax = 'Ip' THEN 0.0 WHEN regexp_full_match(trim(replace(presMax, ',', '.')), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trim(replace(presMax, ',', '.')) AS DOUBLE) END AS presMax,
  CASE WHEN presMin = 'Ip' THEN 0.0 WHEN regexp_full_match(trim(replace(presMin, ',', '.')), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trim(replace(presMin, ',', '.')) AS DOUBLE) END AS presMin
FROM weather_records
