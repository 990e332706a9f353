-- Self, chained and unknown-target renames (DuckDB).
SELECT old_name, new_name, 'self' AS issue FROM municipality_renames WHERE old_name = new_name
UNION ALL
SELECT r.old_name, r.new_name, 'chain' FROM municipality_renames r
WHERE r.new_name <> r.old_name AND r.new_name IN (SELECT old_name FROM municipality_renames)
UNION ALL
SELECT old_name, new_name, 'unknown_target' FROM municipality_renames
WHERE new_name NOT IN (SELECT municipality FROM municipalities)
