-- Existing and requested type names; created marks the new ones.
SELECT name, name NOT IN (SELECT name FROM kg_types) AS created FROM (
  SELECT name FROM kg_types UNION SELECT type_name FROM memberships
)
