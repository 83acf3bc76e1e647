-- Delete edges whose request rows carry source=crawler; report counts.
WITH kept AS (SELECT DISTINCT id FROM entities WHERE id <> '' AND NOT starts_with(id, 'type:')),
acc AS (SELECT * FROM relationships WHERE src IN (SELECT id FROM kept) AND dst IN (SELECT id FROM kept)),
won AS (
  SELECT id, src, dst, label, props FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY created_at, label, src, dst) AS rn
    FROM acc WHERE id IS NOT NULL
  ) WHERE rn = 1
),
nulls AS (SELECT DISTINCT src, dst, label, props::VARCHAR AS p, created_at FROM acc WHERE id IS NULL),
d AS (SELECT DISTINCT id FROM relationships WHERE id IS NOT NULL AND props['source'] = 'crawler')
SELECT (SELECT count(*) FROM d) AS requested,
       (SELECT count(*) FROM won WHERE id IN (SELECT id FROM d)) AS deleted,
       (SELECT count(*) FROM won WHERE id NOT IN (SELECT id FROM d)) + (SELECT count(*) FROM nulls) AS edges_left
