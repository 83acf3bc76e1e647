-- For each kept entity with a vector, its 10 nearest other such entities, with names.
WITH kept AS (
  SELECT id, name FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY ingested_at, name NULLS FIRST, description NULLS FIRST, type NULLS FIRST) AS rn
    FROM entities WHERE id <> '' AND NOT starts_with(id, 'type:')
  ) WHERE rn = 1
),
v AS (SELECT id, embedding::DOUBLE[] AS ev FROM vectors WHERE id IN (SELECT id FROM kept)),
s AS (
  SELECT a.id, b.id AS similar_id,
         CASE WHEN list_inner_product(a.ev, a.ev) = 0 OR list_inner_product(b.ev, b.ev) = 0 THEN NULL
              ELSE least(greatest(1 - list_inner_product(a.ev, b.ev) / (sqrt(list_inner_product(a.ev, a.ev)) * sqrt(list_inner_product(b.ev, b.ev))), 0), 2) END AS score
  FROM v a JOIN v b ON a.id <> b.id
)
SELECT r.id, r.rank, r.similar_id, k.name AS similar_name, r.score FROM (
  SELECT id, similar_id, score,
         CAST(row_number() OVER (PARTITION BY id ORDER BY score ASC NULLS LAST, similar_id) AS INTEGER) AS rank
  FROM s
) r JOIN kept k ON k.id = r.similar_id WHERE r.rank <= 10
