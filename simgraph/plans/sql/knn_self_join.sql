-- For every stored vector, its ten nearest other stored vectors.
WITH v AS (SELECT id, embedding::DOUBLE[] AS ev FROM vectors),
s AS (
  SELECT a.id AS id, b.id AS neighbor_id,
         list_inner_product(a.ev, b.ev) AS d, list_inner_product(a.ev, a.ev) AS na, list_inner_product(b.ev, b.ev) AS nb
  FROM v a JOIN v b ON a.id <> b.id
),
r AS (
  SELECT id, neighbor_id,
         CASE WHEN na = 0 OR nb = 0 THEN NULL ELSE least(greatest(1 - d / (sqrt(na) * sqrt(nb)), 0), 2) END AS score
  FROM s
)
SELECT id, rank, neighbor_id, score FROM (
  SELECT id, neighbor_id, score,
         CAST(row_number() OVER (PARTITION BY id ORDER BY score ASC NULLS LAST, neighbor_id) AS INTEGER) AS rank
  FROM r
) WHERE rank <= 10
