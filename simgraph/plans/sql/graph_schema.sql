-- Vertex labels and edge labels in use, plus the built-in ones.
WITH kept AS (SELECT DISTINCT id FROM entities WHERE id <> '' AND NOT starts_with(id, 'type:'))
SELECT 'vertex' AS kind, 'Entity' AS label
UNION SELECT 'vertex', 'kg_type'
UNION SELECT 'edge', 'HAS_TYPE'
UNION SELECT DISTINCT 'edge', label FROM relationships
  WHERE src IN (SELECT id FROM kept) AND dst IN (SELECT id FROM kept)
