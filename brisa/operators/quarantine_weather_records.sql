-- uses: weather_days
SELECT source_file, fecha, indicativo,
  CASE WHEN indicativo IS NULL THEN 'no_station' WHEN fecha_day IS NULL THEN 'bad_date'
       WHEN fecha_day > file_day THEN 'outside_span' END AS reason
FROM weather_days
WHERE indicativo IS NULL OR fecha_day IS NULL OR fecha_day > file_day
