-- Organisations by type property whose description contains 'ka'; first 50 by id.
WITH kept AS (
  SELECT id, name, description, type FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY ingested_at, name NULLS FIRST, description NULLS FIRST, type NULLS FIRST) AS rn
    FROM entities WHERE id <> '' AND NOT starts_with(id, 'type:')
  ) WHERE rn = 1
)
SELECT * FROM kept WHERE type = 'Organization' AND contains(description, 'ka') ORDER BY id LIMIT 50
