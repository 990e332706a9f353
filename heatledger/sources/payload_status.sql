-- ok, error or empty for every distinct landed payload (DuckDB).
WITH wp AS (SELECT DISTINCT payload_seq, body FROM weather_payloads),
pp AS (SELECT DISTINCT payload_seq, body FROM price_payloads),
gp AS (SELECT DISTINCT payload_seq, body FROM grid_payloads),
w AS (
  SELECT payload_seq, json_valid(body) AND json_type(body, '$.hourly') = 'OBJECT' AS has_hourly,
    CASE WHEN json_valid(body) AND json_type(body, '$.hourly') = 'OBJECT'
         THEN least(COALESCE(json_array_length(body, '$.hourly.time'), 0),
                    COALESCE(json_array_length(body, '$.hourly.temperature_2m'), 0)) ELSE 0 END AS n
  FROM wp
),
s AS (
  SELECT 'price' AS feed, payload_seq, body, '$.data.ee' AS arr FROM pp
  UNION ALL SELECT 'grid', payload_seq, body, '$.data.real' FROM gp
),
s2 AS (
  SELECT feed, payload_seq,
    COALESCE(json_valid(body) AND json_type(body, '$.success') = 'BOOLEAN'
             AND CAST(json_extract(body, '$.success') AS BOOLEAN), false) AS ok,
    CASE WHEN json_valid(body) AND json_type(body, arr) = 'ARRAY' THEN json_array_length(body, arr) ELSE 0 END AS n
  FROM s
)
SELECT 'weather' AS feed, payload_seq,
  CASE WHEN NOT has_hourly THEN 'error' WHEN n = 0 THEN 'empty' ELSE 'ok' END AS status,
  CAST(n AS INTEGER) AS entries FROM w
UNION ALL
SELECT feed, payload_seq, CASE WHEN NOT ok THEN 'error' WHEN n = 0 THEN 'empty' ELSE 'ok' END,
  CAST(CASE WHEN ok THEN n ELSE 0 END AS INTEGER) FROM s2
