-- uses: balance_measurements
SELECT source_file, data.type AS dataset_type, data.id AS dataset_id, data.attributes.title AS dataset_title,
  data.attributes."last-update" AS dataset_last_update, group_id, group_type, group_title, technology_id, technology_type,
  technology_group_id, technology_title, is_composite, total, total_percentage, datetime, value, percentage
FROM balance_measurements WHERE is_composite = false
