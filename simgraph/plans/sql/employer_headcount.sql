-- Per entity of type Organization: distinct employees and EMPLOYED_AT edges into it.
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
orgs AS (
  SELECT DISTINCT entity_id AS id FROM memberships
  WHERE type_name = 'Organization' AND entity_id IN (SELECT id FROM kept)
    AND 'Organization' IN (SELECT name FROM kg_types)
)
SELECT dst AS org_id, count(DISTINCT src) AS employees, count(DISTINCT id) AS edges
FROM rel WHERE label = 'EMPLOYED_AT' AND dst IN (SELECT id FROM orgs)
GROUP BY dst
