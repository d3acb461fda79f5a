-- uses: validate_payloads
SELECT field, count(*) AS elements, count(DISTINCT download_id) AS payloads,
  field IN ('fecha', 'indicativo', 'nombre', 'provincia', 'altitud', 'tmed', 'tmin', 'tmax', 'prec', 'velmedia', 'racha', 'sol', 'dir', 'hrMedia', 'hrMin', 'hrMax') AS declared
FROM (
  SELECT download_id, unnest(json_keys(e)) AS field FROM (
    SELECT v.download_id, unnest(json_extract(d.payload, '$[*]')) AS e
    FROM validate_payloads v JOIN downloads d ON v.download_id = d.download_id
    WHERE v.status = 'valid' AND v.source = 'aemet' AND v.dataset = 'climatologia-diaria')
) GROUP BY field
