-- Entities within two OWNS hops of every kept entity, as trails (no edge used twice).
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
adj AS (
  SELECT src AS a, dst AS b, id AS eid FROM rel WHERE label = 'OWNS'
  UNION ALL SELECT dst, src, id FROM rel WHERE label = 'OWNS' AND src <> dst
)
SELECT DISTINCT a AS seed, b AS neighbor FROM adj
UNION
SELECT DISTINCT x.a, y.b FROM adj x JOIN adj y ON x.b = y.a AND x.eid <> y.eid
