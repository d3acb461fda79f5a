-- uses: balance_measurements
SELECT source_file, is_composite, count(*) AS rows FROM balance_measurements GROUP BY 1, 2
