-- One row per membership edge: declared type and kept entity.
SELECT DISTINCT type_name, entity_id FROM memberships
WHERE entity_id IN (SELECT id FROM entities WHERE id <> '' AND NOT starts_with(id, 'type:'))
  AND type_name IN (SELECT name FROM kg_types)
