-- knn hits (k = 10) whose latest people row has region 'NA', with that row.
WITH q AS (
  SELECT request_id, query_vector::DOUBLE[] AS qv FROM search_requests
  WHERE query_vector IS NOT NULL AND len(query_vector) = 768
    AND NOT list_bool_or(list_transform(query_vector, lambda x: x IS NULL OR isnan(x) OR isinf(x)))
),
s AS (
  SELECT q.request_id, v.id,
         CASE WHEN list_inner_product(qv, qv) = 0 OR list_inner_product(v.embedding::DOUBLE[], v.embedding::DOUBLE[]) = 0 THEN NULL
              ELSE least(greatest(1 - list_inner_product(qv, v.embedding::DOUBLE[])
                   / (sqrt(list_inner_product(qv, qv)) * sqrt(list_inner_product(v.embedding::DOUBLE[], v.embedding::DOUBLE[]))), 0), 2) END AS score
  FROM q CROSS JOIN vectors v
),
hits AS (
  SELECT * FROM (
    SELECT request_id, id, score,
           CAST(row_number() OVER (PARTITION BY request_id ORDER BY score ASC NULLS LAST, id) AS INTEGER) AS rank
    FROM s
  ) WHERE rank <= 10
),
p AS (
  SELECT id, region, role, level, active, updated_at FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, region NULLS FIRST, role NULLS FIRST,
                                 level NULLS FIRST, active NULLS FIRST) AS rn FROM people
  ) WHERE rn = 1
)
SELECT h.request_id, h.rank, h.id, h.score,
       {'id': p.id, 'region': p.region, 'role': p.role, 'level': p.level, 'active': p.active, 'updated_at': p.updated_at} AS sql_row
FROM hits h JOIN p ON p.id = h.id WHERE p.region = 'NA'
