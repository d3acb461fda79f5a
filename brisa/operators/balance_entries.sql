SELECT b.source_file, b.data,
  make_date(b.year, b.month, b.day) AS file_day,
  g.id AS group_id, g.type AS group_type, g.attributes.title AS group_title,
  e.id AS technology_id, e.type AS technology_type, e.groupId AS technology_group_id,
  e.attributes.title AS technology_title, e.attributes.composite AS is_composite,
  e.attributes.total AS total, e.attributes."total-percentage" AS total_percentage,
  e.attributes."values" AS measurements
FROM balance_docs b, unnest(b.included) AS u1(g), unnest(g.attributes.content) AS u2(e)
