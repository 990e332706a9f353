-- Type 2 name history from monthly snapshots: runs of equal names per code (DuckDB).
WITH s AS (SELECT DISTINCT snapshot_date, municipality_code, municipality FROM municipality_snapshots),
d AS (
  SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS i, lead(snapshot_date) OVER (ORDER BY snapshot_date) AS next_date
  FROM (SELECT DISTINCT snapshot_date FROM s)
),
x AS (
  SELECT s.*, d.i, d.next_date,
    CASE WHEN lag(d.i) OVER w = d.i - 1 AND lag(s.municipality) OVER w = s.municipality THEN 0 ELSE 1 END AS start
  FROM s JOIN d USING (snapshot_date)
  WINDOW w AS (PARTITION BY s.municipality_code ORDER BY d.i)
),
r AS (SELECT *, sum(start) OVER (PARTITION BY municipality_code ORDER BY i) AS run FROM x),
history AS (
  SELECT municipality_code, any_value(municipality) AS municipality, min(snapshot_date) AS valid_from,
         arg_max_null(next_date, i) AS valid_to
  FROM r GROUP BY municipality_code, run
)
SELECT municipality_code, municipality, valid_from, valid_to, valid_to IS NULL AS is_current FROM history
