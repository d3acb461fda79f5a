-- uses: raw_inventory
SELECT o.path, o.size_bytes, o.modified_at,
  CASE WHEN NOT EXISTS (SELECT 1 FROM feeds f WHERE f.active
                        AND f.source = regexp_extract(o.path, '^[^:/]+://[^/]+/([^/]+)/([^/]+)/', 1)
                        AND f.dataset = regexp_extract(o.path, '^[^:/]+://[^/]+/([^/]+)/([^/]+)/', 2)) THEN 'other_feed'
       WHEN regexp_matches(o.path, '/year=([0-9]+)/month=([0-9]{2})/day=([0-9]{2})/')
            AND TRY_CAST(regexp_extract(o.path, '/year=([0-9]+)/month=([0-9]{2})/day=([0-9]{2})/', 1) || '-' ||
                         regexp_extract(o.path, '/year=([0-9]+)/month=([0-9]{2})/day=([0-9]{2})/', 2) || '-' ||
                         regexp_extract(o.path, '/year=([0-9]+)/month=([0-9]{2})/day=([0-9]{2})/', 3) AS DATE) IS NULL THEN 'bad_date'
       ELSE 'not_data' END AS reason
FROM lake_objects o
WHERE o.path NOT IN (SELECT path FROM raw_inventory)
  AND NOT (ends_with(o.path, '.metadata.json') AND regexp_replace(o.path, '\.metadata\.json$', '.json') IN (SELECT path FROM raw_inventory))
  AND NOT (ends_with(o.path, '/metadata.json') AND regexp_replace(o.path, '/metadata\.json$', '/data.json') IN (SELECT path FROM raw_inventory))
