-- uses: weather_typed
SELECT *, file_day < (SELECT min(file_day) + CAST((max(file_day) - min(file_day)) // 2 AS INTEGER) FROM weather_typed) AS before_split
FROM weather_typed
