-- uses: raw_inventory
SELECT CAST(unnest(generate_series((SELECT min(raw_date) FROM raw_inventory), (SELECT max(raw_date) FROM raw_inventory), INTERVAL 1 DAY)) AS DATE) AS day
