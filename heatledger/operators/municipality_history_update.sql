-- What every municipality snapshot changed against those before it (DuckDB).
SELECT * FROM (
  SELECT d.day AS snapshot_date, c.municipality_code,
         CASE WHEN before IS NULL THEN 'new' WHEN now IS NULL AND just_before THEN 'vanished'
              WHEN now IS NOT NULL AND NOT just_before THEN 'returned' WHEN now <> before THEN 'renamed' END AS change,
         before AS old_name, now AS new_name
  FROM (SELECT DISTINCT snapshot_date AS day, (SELECT max(p.snapshot_date) FROM municipality_snapshots p WHERE p.snapshot_date < s.snapshot_date) AS previous
        FROM municipality_snapshots s) d
  CROSS JOIN (SELECT DISTINCT municipality_code FROM municipality_snapshots) c
  CROSS JOIN LATERAL (
    SELECT max(m.municipality) FILTER (m.snapshot_date = d.day) AS now, arg_max(m.municipality, m.snapshot_date) FILTER (m.snapshot_date < d.day) AS before,
           coalesce(bool_or(m.snapshot_date = d.previous), false) AS just_before
    FROM municipality_snapshots m WHERE m.municipality_code = c.municipality_code AND m.snapshot_date <= d.day)
  WHERE d.previous IS NOT NULL AND (before IS NOT NULL OR now IS NOT NULL))
WHERE change IS NOT NULL
