-- uses: raw_inventory
SELECT source, dataset,
  CAST((SELECT max(raw_date) FROM raw_inventory) + 1 - (lag_days + lookback_days - 1) AS DATE) AS window_start,
  CAST((SELECT max(raw_date) FROM raw_inventory) + 1 - lag_days AS DATE) AS window_end
FROM feeds WHERE active
