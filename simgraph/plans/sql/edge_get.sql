-- Accepted edges whose id appears on a REPORTS_TO request row; null props as an empty map.
WITH kept AS (SELECT DISTINCT id FROM entities WHERE id <> '' AND NOT starts_with(id, 'type:')),
acc AS (SELECT * FROM relationships WHERE src IN (SELECT id FROM kept) AND dst IN (SELECT id FROM kept)),
won AS (
  SELECT id, src, dst, label, props FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY created_at, label, src, dst) AS rn
    FROM acc WHERE id IS NOT NULL
  ) WHERE rn = 1
)
SELECT id, src, dst, label, coalesce(props, MAP {}::MAP(VARCHAR, VARCHAR)) AS props FROM won
WHERE id IN (SELECT id FROM relationships WHERE label = 'REPORTS_TO' AND id IS NOT NULL)
