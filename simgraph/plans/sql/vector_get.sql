-- Stored vectors whose id is a request's anchor id.
SELECT id, embedding, metadata FROM vectors WHERE id IN (SELECT source_id FROM search_requests)
