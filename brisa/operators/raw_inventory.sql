SELECT i.source, i.dataset, i.scope, i.raw_date, i.path FROM (
  SELECT regexp_extract(path, '/([^/]+)/([^/]+)/year=([0-9]{4})/month=([0-9]{2})/day=([0-9]{2})/([^/]+)$', 1) AS source,
    regexp_extract(path, '/([^/]+)/([^/]+)/year=([0-9]{4})/month=([0-9]{2})/day=([0-9]{2})/([^/]+)$', 2) AS dataset,
    regexp_extract(path, '/([^/]+)/([^/]+)/year=([0-9]{4})/month=([0-9]{2})/day=([0-9]{2})/([^/]+)$', 6) AS name,
    CASE WHEN starts_with(name, 'data-') THEN regexp_extract(name, '^data-(.*)\.json$', 1) END AS scope,
    TRY_CAST(regexp_extract(path, '/([^/]+)/([^/]+)/year=([0-9]{4})/month=([0-9]{2})/day=([0-9]{2})/([^/]+)$', 3) || '-' ||
             regexp_extract(path, '/([^/]+)/([^/]+)/year=([0-9]{4})/month=([0-9]{2})/day=([0-9]{2})/([^/]+)$', 4) || '-' ||
             regexp_extract(path, '/([^/]+)/([^/]+)/year=([0-9]{4})/month=([0-9]{2})/day=([0-9]{2})/([^/]+)$', 5) AS DATE) AS raw_date,
    path
  FROM lake_objects
  WHERE regexp_matches(path, '/([^/]+)/([^/]+)/year=([0-9]{4})/month=([0-9]{2})/day=([0-9]{2})/([^/]+)$')
) i JOIN feeds f ON f.source = i.source AND f.dataset = i.dataset
WHERE i.raw_date IS NOT NULL
  AND (i.name = 'data.json' OR (starts_with(i.name, 'data-') AND ends_with(i.name, '.json') AND NOT ends_with(i.name, '.metadata.json')))
