-- uses: landing_selection
SELECT path, e->>'fecha' AS fecha, e->>'indicativo' AS indicativo, e->>'nombre' AS nombre, e->>'provincia' AS provincia, e->>'altitud' AS altitud, e->>'tmed' AS tmed, e->>'prec' AS prec, e->>'tmin' AS tmin, e->>'horatmin' AS horatmin, e->>'tmax' AS tmax, e->>'horatmax' AS horatmax, e->>'dir' AS dir, e->>'velmedia' AS velmedia, e->>'racha' AS racha, e->>'horaracha' AS horaracha, e->>'sol' AS sol, e->>'presMax' AS presMax, e->>'presMin' AS presMin, e->>'hrMedia' AS hrMedia, e->>'hrMax' AS hrMax, e->>'hrMin' AS hrMin
FROM (SELECT path, unnest(json_extract(document, '$.data[*]')) AS e FROM landing_selection
      WHERE source = 'aemet' AND dataset = 'climatologia-diaria')
