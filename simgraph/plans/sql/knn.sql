-- Exact 10 nearest stored vectors per request with a valid 768-value query vector.
WITH q AS (
  SELECT request_id, query_vector::DOUBLE[] AS qv
  FROM search_requests
  WHERE query_vector IS NOT NULL AND len(query_vector) = 768
    AND NOT list_bool_or(list_transform(query_vector, lambda x: x IS NULL OR isnan(x) OR isinf(x)))
),
v AS (SELECT id, embedding::DOUBLE[] AS ev FROM vectors),
s AS (
  SELECT q.request_id, v.id,
         list_inner_product(qv, ev) AS d, list_inner_product(qv, qv) AS nq, list_inner_product(ev, ev) AS nv
  FROM q CROSS JOIN v
),
r AS (
  SELECT request_id, id,
         CASE WHEN nq = 0 OR nv = 0 THEN NULL ELSE least(greatest(1 - d / (sqrt(nq) * sqrt(nv)), 0), 2) END AS score
  FROM s
)
SELECT request_id, rank, id, score FROM (
  SELECT request_id, id, score,
         CAST(row_number() OVER (PARTITION BY request_id ORDER BY score ASC NULLS LAST, id) AS INTEGER) AS rank
  FROM r
) WHERE rank <= 10
