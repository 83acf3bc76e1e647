-- Six fixed filter documents over stored metadata, by JSON type and value.
WITH v AS (SELECT id, CASE WHEN json_valid(metadata) THEN metadata::JSON END AS m FROM vectors),
t AS (SELECT id, m, json_type(m) = 'OBJECT' AS is_obj FROM v)
SELECT 1 AS filter_no, id FROM t WHERE is_obj AND json_type(m, '$.team') = 'VARCHAR' AND m ->> '$.team' = 'eng'
UNION ALL SELECT 2, id FROM t WHERE is_obj AND json_type(m, '$.n') IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND (m ->> '$.n')::DOUBLE = 1
UNION ALL SELECT 3, id FROM t WHERE is_obj AND json_type(m, '$.tags') = 'ARRAY'
  AND list_contains(list_transform(json_extract(m, '$.tags[*]'), lambda e: json_type(e) = 'VARCHAR' AND e ->> '$' = 'x'), true)
UNION ALL SELECT 4, id FROM t WHERE is_obj AND json_type(m, '$.tags') = 'VARCHAR' AND m ->> '$.tags' = 'x'
UNION ALL SELECT 5, id FROM t WHERE is_obj AND json_type(m, '$.geo') = 'OBJECT'
  AND json_type(m, '$.geo.r') = 'VARCHAR' AND m ->> '$.geo.r' = 'EU'
UNION ALL SELECT 6, id FROM t WHERE is_obj AND json_type(m, '$.team') = 'NULL'
