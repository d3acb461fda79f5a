SELECT download_id, source, dataset, scope, requested_date,
  CASE WHEN payload IS NULL OR NOT coalesce(json_valid(payload), false) THEN 'not_json'
       WHEN source = 'aemet' AND dataset = 'climatologia-diaria' THEN CASE WHEN json_type(payload) = 'ARRAY' THEN 'valid' ELSE 'wrong_shape' END
       WHEN json_type(payload) = 'OBJECT' AND list_contains(json_keys(payload), 'data') AND list_contains(json_keys(payload), 'included') THEN 'valid'
       ELSE 'wrong_shape' END AS status,
  coalesce(regexp_full_match(requested_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(requested_date AS DATE) IS NOT NULL, false) AS date_ok
FROM downloads
