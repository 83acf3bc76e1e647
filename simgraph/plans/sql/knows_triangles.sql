-- Directed three-cycles of KNOWS edges with three different edges, one row per edge triple.
WITH kept AS (SELECT DISTINCT id FROM entities WHERE id <> '' AND NOT starts_with(id, 'type:')),
acc AS (SELECT * FROM relationships WHERE src IN (SELECT id FROM kept) AND dst IN (SELECT id FROM kept)),
rel AS (
  SELECT id, src, dst, label FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY created_at, label, src, dst) AS rn
    FROM acc WHERE id IS NOT NULL
  ) WHERE rn = 1
  UNION ALL
  SELECT DISTINCT md5(src || '|' || dst || '|' || label || '|' || coalesce(props::VARCHAR, '') || '|' || created_at::VARCHAR), src, dst, label
  FROM acc WHERE id IS NULL
),
k AS (SELECT * FROM rel WHERE label = 'KNOWS')
SELECT e1.src AS a, e2.src AS b, e3.src AS c
FROM k e1 JOIN k e2 ON e1.dst = e2.src JOIN k e3 ON e2.dst = e3.src AND e3.dst = e1.src
WHERE e1.id <> e2.id AND e2.id <> e3.id AND e1.id <> e3.id
