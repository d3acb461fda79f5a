WITH bad AS (
SELECT 'tmed' AS field, tmed AS text FROM weather_records WHERE tmed IS NOT NULL AND tmed <> 'Ip' AND NOT regexp_full_match(trim(replace(tmed, ',', '.')), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
UNION ALL
SELECT 'tmin' AS field, tmin AS text FROM weather_records WHERE tmin IS NOT NULL AND tmin <> 'Ip' AND NOT regexp_full_match(trim(replace(tmin, ',', '.')), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
UNION ALL
SELECT 'tmax' AS field, tmax AS text FROM weather_records WHERE tmax IS NOT NULL AND tmax <> 'Ip' AND NOT regexp_full_match(trim(replace(tmax, ',', '.')), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
UNION ALL
SELECT 'prec' AS field, prec AS text FROM weather_records WHERE prec IS NOT NULL AND prec <> 'Ip' AND NOT regexp_full_match(trim(replace(prec, ',', '.')), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
UNION ALL
SELECT 'velmedia' AS field, velmedia AS text FROM weather_records WHERE velmedia IS NOT NULL AND velmedia <> 'Ip' AND NOT regexp_full_match(trim(replace(velmedia, ',', '.')), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
UNION ALL
SELECT 'racha' AS field, racha AS text FROM weather_records WHERE racha IS NOT NULL AND racha <> 'Ip' AND NOT regexp_full_match(trim(replace(racha, ',', '.')), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
UNION ALL
SELECT 'sol' AS field, sol AS text FROM weather_records WHERE sol IS NOT NULL AND sol <> 'Ip' AND NOT regexp_full_match(trim(replace(sol, ',', '.')), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
UNION ALL
SELECT 'presMax' AS field, presMax AS text FROM weather_records WHERE presMax IS NOT NULL AND presMax <> 'Ip' AND NOT regexp_full_match(trim(replace(presMax, ',', '.')), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
UNION ALL
SELECT 'presMin' AS field, presMin AS text FROM weather_records WHERE presMin IS NOT NULL AND presMin <> 'Ip' AND NOT regexp_full_match(trim(replace(presMin, ',', '.')), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
UNION ALL
SELECT 'hrMedia' AS field, hrMedia AS text FROM weather_records WHERE hrMedia IS NOT NULL AND (NOT regexp_full_match(trim(hrMedia), '[+-]?[0-9]+') OR TRY_CAST(trim(hrMedia) AS INTEGER) IS NULL)
UNION ALL
SELECT 'hrMin' AS field, hrMin AS text FROM weather_records WHERE hrMin IS NOT NULL AND (NOT regexp_full_match(trim(hrMin), '[+-]?[0-9]+') OR TRY_CAST(trim(hrMin) AS INTEGER) IS NULL)
UNION ALL
SELECT 'hrMax' AS field, hrMax AS text FROM weather_records WHERE hrMax IS NOT NULL AND (NOT regexp_full_match(trim(hrMax), '[+-]?[0-9]+') OR TRY_CAST(trim(hrMax) AS INTEGER) IS NULL)
UNION ALL
SELECT 'altitud' AS field, altitud AS text FROM weather_records WHERE altitud IS NOT NULL AND (NOT regexp_full_match(trim(altitud), '[+-]?[0-9]+') OR TRY_CAST(trim(altitud) AS INTEGER) IS NULL)
)
SELECT f.field, count(b.text) AS bad_values, count(DISTINCT b.text) AS distinct_bad, min(b.text) AS example
FROM (VALUES ('tmed'), ('tmin'), ('tmax'), ('prec'), ('velmedia'), ('racha'), ('sol'), ('presMax'), ('presMin'), ('hrMedia'), ('hrMin'), ('hrMax'), ('altitud')) AS f(field) LEFT JOIN bad b ON b.field = f.field
GROUP BY f.field
