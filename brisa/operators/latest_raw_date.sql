-- uses: raw_inventory
SELECT f.source, f.dataset, max(i.raw_date) AS latest_raw_date
FROM feeds f LEFT JOIN raw_inventory i ON f.source = i.source AND f.dataset = i.dataset
GROUP BY 1, 2
