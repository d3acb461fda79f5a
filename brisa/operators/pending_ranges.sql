-- uses: latest_raw_date, raw_inventory
SELECT source, dataset, latest_raw_date, target_end_date,
  CASE WHEN start_date <= target_end_date THEN start_date END AS start_date,
  CASE WHEN start_date <= target_end_date THEN target_end_date END AS end_date,
  start_date <= target_end_date AS has_work
FROM (
  SELECT f.source, f.dataset, l.latest_raw_date,
    CAST((SELECT max(raw_date) FROM raw_inventory) + 1 - greatest(f.lag_days, 0) AS DATE) AS target_end_date,
    CAST(coalesce(l.latest_raw_date + 1, f.bootstrap_date) AS DATE) AS start_date
  FROM feeds f LEFT JOIN latest_raw_date l ON f.source = l.source AND f.dataset = l.dataset
  WHERE f.active
)
