-- uses: landing_selection
SELECT source, dataset, scope, strftime(requested_date, '%Y-%m-%d') AS requested_date,
  strftime(downloaded_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ') AS downloaded_at,
  CAST(octet_length(encode(document)) AS BIGINT) AS content_length
FROM landing_selection
