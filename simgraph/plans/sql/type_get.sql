-- Declared types named by membership requests.
SELECT DISTINCT 'type:' || name AS id, name FROM kg_types
WHERE name IN (SELECT type_name FROM memberships)
