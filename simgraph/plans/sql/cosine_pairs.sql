-- Cosine similarity between a request's vector and its anchor's stored vector.
WITH p AS (
  SELECT r.request_id, r.source_id, r.query_vector::DOUBLE[] AS a, v.embedding::DOUBLE[] AS b
  FROM search_requests r JOIN vectors v ON v.id = r.source_id
  WHERE r.query_vector IS NOT NULL
)
SELECT request_id, source_id,
       CASE WHEN len(a) <> len(b) THEN NULL
            WHEN list_inner_product(a, a) = 0 OR list_inner_product(b, b) = 0 THEN 0.0
            ELSE list_inner_product(a, b) / (sqrt(list_inner_product(a, a)) * sqrt(list_inner_product(b, b))) END AS similarity,
       len(a) = len(b) AS ok
FROM p
