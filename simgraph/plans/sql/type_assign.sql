-- Membership edges between kept entities and declared types.
SELECT DISTINCT entity_id || '/HAS_TYPE/type:' || type_name AS id, entity_id, type_name FROM memberships
WHERE entity_id IN (SELECT id FROM entities WHERE id <> '' AND NOT starts_with(id, 'type:'))
  AND type_name IN (SELECT name FROM kg_types)
