-- uses: landing_selection
SELECT source, dataset, scope, requested_date, path, document, download_id FROM landing_selection
