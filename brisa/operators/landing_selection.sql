-- uses: validate_payloads
SELECT v.source, v.dataset, v.scope, CAST(v.requested_date AS DATE) AS requested_date,
  v.source || '/' || v.dataset || '/year=' || strftime(CAST(v.requested_date AS DATE), '%Y') || '/month=' || strftime(CAST(v.requested_date AS DATE), '%m')
    || '/day=' || strftime(CAST(v.requested_date AS DATE), '%d') || '/data-' || v.scope || '.json' AS path,
  CASE WHEN v.source = 'aemet' AND v.dataset = 'climatologia-diaria' THEN '{"data": ' || d.payload || '}' ELSE d.payload END AS document,
  v.download_id, d.downloaded_at
FROM validate_payloads v JOIN downloads d ON v.download_id = d.download_id
WHERE v.status = 'valid' AND v.date_ok AND v.scope IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY v.source, v.dataset, v.scope, v.requested_date ORDER BY d.downloaded_at DESC, v.download_id DESC) = 1
