-- uses: raw_inventory
SELECT s.source, s.dataset, s.scope, CAST(d.day AS DATE) AS day
FROM (SELECT DISTINCT i.source, i.dataset, i.scope FROM raw_inventory i JOIN feeds f ON f.source = i.source AND f.dataset = i.dataset WHERE f.active) s,
  (SELECT unnest(generate_series((SELECT min(raw_date) FROM raw_inventory), (SELECT max(raw_date) FROM raw_inventory), INTERVAL 1 DAY)) AS day) d
WHERE NOT EXISTS (SELECT 1 FROM raw_inventory i WHERE i.source = s.source AND i.dataset = s.dataset
                  AND i.scope IS NOT DISTINCT FROM s.scope AND i.raw_date = CAST(d.day AS DATE))
