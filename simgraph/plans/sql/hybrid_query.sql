-- 20 nearest per valid request vector, then people region 'NA', then sorted depth-1 neighbours.
WITH q AS (
  SELECT request_id, query_vector::DOUBLE[] AS qv FROM search_requests
  WHERE query_vector IS NOT NULL AND len(query_vector) = 768
    AND NOT list_bool_or(list_transform(query_vector, lambda x: x IS NULL OR isnan(x) OR isinf(x)))
),
v AS (SELECT id, embedding::DOUBLE[] AS ev FROM vectors),
s AS (
  SELECT q.request_id, v.id,
         CASE WHEN list_inner_product(qv, qv) = 0 OR list_inner_product(ev, ev) = 0 THEN NULL
              ELSE least(greatest(1 - list_inner_product(qv, ev) / (sqrt(list_inner_product(qv, qv)) * sqrt(list_inner_product(ev, ev))), 0), 2) END AS score
  FROM q CROSS JOIN v
),
hits AS (
  SELECT * FROM (
    SELECT request_id, id, score,
           CAST(row_number() OVER (PARTITION BY request_id ORDER BY score ASC NULLS LAST, id) AS INTEGER) AS rank
    FROM s
  ) WHERE rank <= 20
),
p AS (
  SELECT id, region FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, region NULLS FIRST, role NULLS FIRST,
                                 level NULLS FIRST, active NULLS FIRST) AS rn FROM people
  ) WHERE rn = 1
),
kept AS (SELECT DISTINCT id FROM entities WHERE id <> '' AND NOT starts_with(id, 'type:')),
acc AS (SELECT * FROM relationships WHERE src IN (SELECT id FROM kept) AND dst IN (SELECT id FROM kept)),
rel AS (
  SELECT src, dst FROM (
    SELECT src, dst, row_number() OVER (PARTITION BY id ORDER BY created_at, label, src, dst) AS rn
    FROM acc WHERE id IS NOT NULL
  ) WHERE rn = 1
  UNION ALL SELECT src, dst FROM acc WHERE id IS NULL
),
adj AS (SELECT src AS a, dst AS b FROM rel UNION SELECT dst, src FROM rel),
nb AS (SELECT a, list_sort(list_distinct(list(b))) AS neighbors FROM adj GROUP BY a)
SELECT h.request_id, h.rank, h.id, h.score, coalesce(nb.neighbors, []::VARCHAR[]) AS neighbors
FROM hits h JOIN p ON p.id = h.id AND p.region = 'NA'
LEFT JOIN nb ON nb.a = h.id
