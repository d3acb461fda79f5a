-- uses: balance_entries
SELECT be.*, m.datetime AS datetime, m.value AS value, m.percentage AS percentage,
  CASE WHEN regexp_full_match(left(m.datetime, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(left(m.datetime, 10) AS DATE) END AS fecha_day
FROM balance_entries be, unnest(be.measurements) AS u3(m)
