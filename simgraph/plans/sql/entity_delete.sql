-- Delete kept entities with an inactive people row, and every edge touching them.
WITH kept AS (SELECT DISTINCT id FROM entities WHERE id <> '' AND NOT starts_with(id, 'type:')),
acc AS (SELECT * FROM relationships WHERE src IN (SELECT id FROM kept) AND dst IN (SELECT id FROM kept)),
won AS (
  SELECT id, src, dst, label, props FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY created_at, label, src, dst) AS rn
    FROM acc WHERE id IS NOT NULL
  ) WHERE rn = 1
),
nulls AS (SELECT DISTINCT src, dst, label, props::VARCHAR AS p, created_at FROM acc WHERE id IS NULL),
rel AS (SELECT src, dst FROM won UNION ALL SELECT src, dst FROM nulls),
mem AS (
  SELECT DISTINCT entity_id AS src, 'type:' || type_name AS dst FROM memberships
  WHERE entity_id IN (SELECT id FROM kept) AND type_name IN (SELECT name FROM kg_types)
),
e AS (SELECT * FROM rel UNION ALL SELECT * FROM mem),
gone AS (SELECT DISTINCT id FROM people WHERE active = false AND id IN (SELECT id FROM kept))
SELECT (SELECT count(*) FROM gone) AS entities_deleted,
       (SELECT count(*) FROM e WHERE src IN (SELECT id FROM gone) OR dst IN (SELECT id FROM gone)) AS edges_deleted,
       (SELECT count(*) FROM kept) - (SELECT count(*) FROM gone) AS entities_left,
       (SELECT count(*) FROM e WHERE src NOT IN (SELECT id FROM gone) AND dst NOT IN (SELECT id FROM gone)) AS edges_left
