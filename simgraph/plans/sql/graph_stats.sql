-- Vertex and edge counts of the loaded graph; relationships count non-loop edges twice.
WITH kept AS (SELECT DISTINCT id FROM entities WHERE id <> '' AND NOT starts_with(id, 'type:')),
types AS (SELECT DISTINCT name FROM kg_types),
acc AS (
  SELECT * FROM relationships WHERE src IN (SELECT id FROM kept) AND dst IN (SELECT id FROM kept)
),
rel AS (
  SELECT src, dst FROM (
    SELECT src, dst, row_number() OVER (PARTITION BY id ORDER BY created_at, label, src, dst) AS rn
    FROM acc WHERE id IS NOT NULL
  ) WHERE rn = 1
  UNION ALL
  SELECT src, dst FROM (SELECT DISTINCT src, dst, label, props::VARCHAR, created_at FROM acc WHERE id IS NULL)
),
mem AS (
  SELECT DISTINCT entity_id AS src, 'type:' || type_name AS dst FROM memberships
  WHERE entity_id IN (SELECT id FROM kept) AND type_name IN (SELECT name FROM types)
),
e AS (SELECT * FROM rel UNION ALL SELECT * FROM mem)
SELECT (SELECT count(*) FROM kept) + (SELECT count(*) FROM types) AS nodes,
       (SELECT count(*) FROM e) AS edges,
       (SELECT sum(CASE WHEN src = dst THEN 1 ELSE 2 END) FROM e) AS relationships
