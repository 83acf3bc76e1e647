-- Distinct ids of delete requests, how many were stored, and what remains.
WITH d AS (SELECT DISTINCT id FROM vector_ops WHERE lower(trim(op)) = 'delete' AND id IS NOT NULL)
SELECT (SELECT count(*) FROM d) AS requested,
       (SELECT count(*) FROM d WHERE id IN (SELECT id FROM vectors)) AS deleted,
       (SELECT count(*) FROM vectors WHERE id NOT IN (SELECT id FROM d)) AS remaining
