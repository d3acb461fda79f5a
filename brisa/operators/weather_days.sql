SELECT w.*,
  CASE WHEN regexp_matches(source_file, '/year=[0-9]{4}/month=[0-9]{2}/day=[0-9]{2}/')
    THEN TRY_CAST(
      regexp_extract(source_file, '/year=([0-9]{4})/month=([0-9]{2})/day=([0-9]{2})/', 1) || '-' ||
      regexp_extract(source_file, '/year=([0-9]{4})/month=([0-9]{2})/day=([0-9]{2})/', 2) || '-' ||
      regexp_extract(source_file, '/year=([0-9]{4})/month=([0-9]{2})/day=([0-9]{2})/', 3) AS DATE)
  END AS file_day,
  CASE WHEN regexp_full_match(fecha, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(fecha AS DATE) END AS fecha_day
FROM weather_records w
