-- Jaccard overlap of depth-1 entity neighbourhoods for collaborating pairs.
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
adj AS (SELECT src AS a, dst AS b FROM rel UNION SELECT dst, src FROM rel),
pairs AS (SELECT DISTINCT src AS a, dst AS b FROM rel WHERE label = 'COLLABORATES_WITH' AND src <> dst),
sizes AS (SELECT a, count(*) AS n FROM adj GROUP BY a),
inter AS (
  SELECT p.a, p.b, count(*) AS i FROM pairs p JOIN adj x ON x.a = p.a JOIN adj y ON y.a = p.b AND y.b = x.b GROUP BY p.a, p.b
)
SELECT p.a, p.b,
       CASE WHEN coalesce(sa.n, 0) + coalesce(sb.n, 0) - coalesce(i.i, 0) = 0 THEN 0.0
            ELSE coalesce(i.i, 0) / (coalesce(sa.n, 0) + coalesce(sb.n, 0) - coalesce(i.i, 0)) END AS jaccard
FROM pairs p LEFT JOIN sizes sa ON sa.a = p.a LEFT JOIN sizes sb ON sb.a = p.b LEFT JOIN inter i ON i.a = p.a AND i.b = p.b
