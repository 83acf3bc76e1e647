-- Kept entities: no empty or 'type:' ids; per id the earliest ingested_at row.
SELECT id, name, description, type FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY ingested_at, name NULLS FIRST, description NULLS FIRST, type NULLS FIRST) AS rn
  FROM entities WHERE id <> '' AND NOT starts_with(id, 'type:')
) WHERE rn = 1
