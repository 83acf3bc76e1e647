-- Distinct declared type names.
SELECT DISTINCT name FROM kg_types
