-- uses: weather_days
WITH v AS (
  SELECT DISTINCT * FROM weather_days WHERE fecha_day IS NOT NULL AND indicativo IS NOT NULL
), n AS (
  SELECT *, CASE WHEN tmed = 'Ip' THEN 0.0 WHEN regexp_full_match(trim(replace(tmed, ',', '.')), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trim(replace(tmed, ',', '.')) AS DOUBLE) END AS n_tmed,
    CASE WHEN tmin = 'Ip' THEN 0.0 WHEN regexp_full_match(trim(replace(tmin, ',', '.')), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trim(replace(tmin, ',', '.')) AS DOUBLE) END AS n_tmin,
    CASE WHEN tmax = 'Ip' THEN 0.0 WHEN regexp_full_match(trim(replace(tmax, ',', '.')), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trim(replace(tmax, ',', '.')) AS DOUBLE) END AS n_tmax,
    CASE WHEN prec = 'Ip' THEN 0.0 WHEN regexp_full_match(trim(replace(prec, ',', '.')), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trim(replace(prec, ',', '.')) AS DOUBLE) END AS n_prec,
    CASE WHEN velmedia = 'Ip' THEN 0.0 WHEN regexp_full_match(trim(replace(velmedia, ',', '.')), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trim(replace(velmedia, ',', '.')) AS DOUBLE) END AS n_velmedia,
    CASE WHEN racha = 'Ip' THEN 0.0 WHEN regexp_full_match(trim(replace(racha, ',', '.')), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trim(replace(racha, ',', '.')) AS DOUBLE) END AS n_racha,
    CASE WHEN sol = 'Ip' THEN 0.0 WHEN regexp_full_match(trim(replace(sol, ',', '.')), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trim(replace(sol, ',', '.')) AS DOUBLE) END AS n_sol, CASE WHEN regexp_full_match(trim(hrMedia), '[+-]?[0-9]+') THEN TRY_CAST(trim(hrMedia) AS INTEGER) END AS n_hrMedia,
    CASE WHEN regexp_full_match(trim(hrMin), '[+-]?[0-9]+') THEN TRY_CAST(trim(hrMin) AS INTEGER) END AS n_hrMin,
    CASE WHEN regexp_full_match(trim(hrMax), '[+-]?[0-9]+') THEN TRY_CAST(trim(hrMax) AS INTEGER) END AS n_hrMax FROM v
), r AS (
  SELECT *, count(*) OVER (PARTITION BY fecha_day, indicativo) AS versions,
    row_number() OVER (PARTITION BY fecha_day, indicativo ORDER BY file_day NULLS FIRST, source_file NULLS FIRST, n_tmed NULLS FIRST, n_tmin NULLS FIRST, n_tmax NULLS FIRST, n_prec NULLS FIRST, n_velmedia NULLS FIRST, n_racha NULLS FIRST, dir NULLS FIRST, n_hrMedia NULLS FIRST, n_hrMin NULLS FIRST, n_hrMax NULLS FIRST, n_sol NULLS FIRST, tmed NULLS FIRST, tmin NULLS FIRST, tmax NULLS FIRST, prec NULLS FIRST, velmedia NULLS FIRST, racha NULLS FIRST, sol NULLS FIRST, hrMedia NULLS FIRST, hrMin NULLS FIRST, hrMax NULLS FIRST) AS nth
  FROM n
), k AS (
  SELECT a.fecha_day, a.indicativo, a.versions, unnest([
    {'field': 'tmed', 'first_value': a.tmed, 'last_value': b.tmed},
    {'field': 'tmin', 'first_value': a.tmin, 'last_value': b.tmin},
    {'field': 'tmax', 'first_value': a.tmax, 'last_value': b.tmax},
    {'field': 'prec', 'first_value': a.prec, 'last_value': b.prec},
    {'field': 'velmedia', 'first_value': a.velmedia, 'last_value': b.velmedia},
    {'field': 'racha', 'first_value': a.racha, 'last_value': b.racha},
    {'field': 'sol', 'first_value': a.sol, 'last_value': b.sol},
    {'field': 'hrMedia', 'first_value': a.hrMedia, 'last_value': b.hrMedia},
    {'field': 'hrMin', 'first_value': a.hrMin, 'last_value': b.hrMin},
    {'field': 'hrMax', 'first_value': a.hrMax, 'last_value': b.hrMax}
  ], recursive := true)
  FROM r a JOIN r b ON a.fecha_day = b.fecha_day AND a.indicativo = b.indicativo AND a.nth = 1 AND b.nth = b.versions
  WHERE a.versions > 1
)
SELECT fecha_day AS fecha, indicativo, field, first_value, last_value, versions
FROM k WHERE first_value IS DISTINCT FROM last_value
