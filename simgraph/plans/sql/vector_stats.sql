-- Row count and all-zero vectors of the raw vector table, which has no cell index.
SELECT count(*) AS rows,
       count(*) FILTER (WHERE list_bool_and(list_transform(embedding, lambda x: x = 0))) AS zero_vectors,
       false AS has_index
FROM vectors
