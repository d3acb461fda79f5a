-- uses: validate_payloads
SELECT v.source, v.dataset, v.requested_date, count(*) AS attempts, count(*) FILTER (WHERE v.status = 'valid') AS valid,
  count(DISTINCT v.scope) AS scopes,
  count(DISTINCT v.scope) FILTER (WHERE v.scope NOT IN (SELECT scope FROM validate_payloads w WHERE w.status = 'valid'
     AND w.source = v.source AND w.dataset = v.dataset AND w.requested_date = v.requested_date AND w.scope IS NOT NULL)) AS scopes_without_valid,
  min(d.downloaded_at) FILTER (WHERE v.status = 'valid') AS first_valid_at
FROM validate_payloads v JOIN downloads d ON v.download_id = d.download_id
GROUP BY 1, 2, 3
