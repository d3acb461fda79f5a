-- uses: raw_inventory
SELECT source, dataset, scope, prev + 1 AS gap_start, raw_date - 1 AS gap_end, CAST(raw_date - prev - 1 AS INTEGER) AS days
FROM (SELECT source, dataset, scope, raw_date, lag(raw_date) OVER (PARTITION BY source, dataset, scope ORDER BY raw_date) AS prev
      FROM (SELECT DISTINCT source, dataset, scope, raw_date FROM raw_inventory))
WHERE raw_date - prev > 1
