-- Types left after deleting Meeting and Skill, with distinct member entities per type.
WITH kept AS (SELECT DISTINCT id FROM entities WHERE id <> '' AND NOT starts_with(id, 'type:')),
types AS (SELECT DISTINCT name FROM kg_types WHERE name NOT IN ('Meeting', 'Skill')),
mem AS (
  SELECT DISTINCT entity_id, type_name FROM memberships
  WHERE entity_id IN (SELECT id FROM kept) AND type_name IN (SELECT name FROM types)
)
SELECT t.name, count(m.entity_id) AS members FROM types t LEFT JOIN mem m ON m.type_name = t.name GROUP BY t.name
