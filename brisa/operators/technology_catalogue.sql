-- uses: balance_measurements
SELECT group_id, group_title, technology_id, technology_title, is_composite, count(DISTINCT source_file) AS files, count(*) AS rows
FROM balance_measurements GROUP BY ALL
