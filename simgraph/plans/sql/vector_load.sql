-- Stored vectors with 768 finite values and null-or-object metadata; null metadata as '{}'.
SELECT id, embedding, coalesce(metadata, '{}') AS metadata FROM vectors
WHERE len(embedding) = 768
  AND NOT list_bool_or(list_transform(embedding, lambda x: x IS NULL OR isnan(x) OR isinf(x)))
  AND (metadata IS NULL OR (json_valid(metadata) AND json_type(metadata::JSON) = 'OBJECT'))
