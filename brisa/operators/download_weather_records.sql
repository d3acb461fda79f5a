-- uses: landing_selection
SELECT download_id, scope, strftime(requested_date, '%Y-%m-%d') AS requested_date,
  e->>'fecha' AS fecha, e->>'indicativo' AS indicativo, e->>'nombre' AS nombre, e->>'provincia' AS provincia,
  e->>'altitud' AS altitud, e->>'tmed' AS tmed, e->>'prec' AS prec, e->>'tmin' AS tmin, e->>'tmax' AS tmax,
  e->>'velmedia' AS velmedia, e->>'racha' AS racha, e->>'sol' AS sol, e->>'dir' AS dir, e->>'hrMedia' AS hrMedia,
  e->>'hrMax' AS hrMax, e->>'hrMin' AS hrMin
FROM (SELECT download_id, scope, requested_date, unnest(json_extract(document, '$.data[*]')) AS e
      FROM landing_selection WHERE source = 'aemet' AND dataset = 'climatologia-diaria')
