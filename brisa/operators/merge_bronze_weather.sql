-- uses: weather_days
WITH w AS (
  SELECT *, file_day < (SELECT min(file_day) + CAST((max(file_day) - min(file_day)) // 2 AS INTEGER) FROM weather_days) AS before_split
  FROM weather_days
), t AS (
  SELECT source_file, fecha, indicativo, nombre, provincia, altitud, tmed, prec, tmin, tmax, velmedia, racha, sol, dir,
    hrMedia, hrMax, hrMin, TIMESTAMP '2026-01-01 06:00:00' AS loaded_at
  FROM w WHERE before_split
), s AS (
  SELECT source_file, fecha, indicativo, nombre, provincia, altitud, tmed, prec, tmin, tmax, velmedia, racha, sol, dir,
    hrMedia, hrMax, hrMin, TIMESTAMP '2026-01-02 06:00:00' AS loaded_at
  FROM w WHERE NOT before_split
  QUALIFY row_number() OVER (PARTITION BY fecha, indicativo ORDER BY file_day DESC NULLS LAST, source_file DESC NULLS LAST,
    nombre DESC NULLS LAST, provincia DESC NULLS LAST, altitud DESC NULLS LAST, tmed DESC NULLS LAST, prec DESC NULLS LAST,
    tmin DESC NULLS LAST, horatmin DESC NULLS LAST, tmax DESC NULLS LAST, horatmax DESC NULLS LAST, dir DESC NULLS LAST,
    velmedia DESC NULLS LAST, racha DESC NULLS LAST, horaracha DESC NULLS LAST, sol DESC NULLS LAST, presMax DESC NULLS LAST,
    presMin DESC NULLS LAST, hrMedia DESC NULLS LAST, hrMax DESC NULLS LAST, hrMin DESC NULLS LAST) = 1
)
SELECT * FROM t WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.fecha IS NOT DISTINCT FROM t.fecha AND s.indicativo IS NOT DISTINCT FROM t.indicativo)
UNION ALL
SELECT s.* EXCLUDE (loaded_at),
  CASE WHEN EXISTS (SELECT 1 FROM t WHERE s.fecha IS NOT DISTINCT FROM t.fecha AND s.indicativo IS NOT DISTINCT FROM t.indicativo)
       THEN TIMESTAMP '2026-01-01 06:00:00' ELSE s.loaded_at END AS loaded_at
FROM s
