-- Trails of one or two KNOWS or COLLABORATES_WITH edges, either way, from request anchors.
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
seeds AS (SELECT DISTINCT source_id AS seed FROM search_requests WHERE source_id IN (SELECT id FROM kept)),
adj AS (
  SELECT src AS v, dst AS u, id AS eid FROM rel WHERE label IN ('KNOWS', 'COLLABORATES_WITH')
  UNION ALL SELECT dst, src, id FROM rel WHERE label IN ('KNOWS', 'COLLABORATES_WITH') AND src <> dst
)
SELECT s.seed, [s.seed, a.u] AS nodes, 1 AS length FROM seeds s JOIN adj a ON a.v = s.seed
UNION ALL
SELECT s.seed, [s.seed, a.u, b.u], 2 FROM seeds s JOIN adj a ON a.v = s.seed JOIN adj b ON b.v = a.u AND b.eid <> a.eid
