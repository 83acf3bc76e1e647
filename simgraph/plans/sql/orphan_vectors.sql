-- Stored vectors whose id is no kept entity.
SELECT id FROM vectors
WHERE id NOT IN (SELECT id FROM entities WHERE id <> '' AND NOT starts_with(id, 'type:'))
