-- Daily national consumption per local day in Europe/Tallinn (DuckDB).
WITH sp AS (
  SELECT DISTINCT payload_seq, body FROM grid_payloads WHERE json_valid(body)
), ok AS (
  SELECT payload_seq, body FROM sp
  WHERE json_type(body, '$.success') = 'BOOLEAN' AND CAST(json_extract(body, '$.success') AS BOOLEAN)
    AND json_type(body, '$.data.real') = 'ARRAY'
), entries AS (
  SELECT payload_seq, pos, json_extract(body, '$.data.real[' || pos || ']') AS e
  FROM (SELECT *, unnest(range(CAST(json_array_length(body, '$.data.real') AS BIGINT))) AS pos FROM ok)
), typed AS (
  SELECT payload_seq, pos,
         CASE WHEN json_type(e, '$.timestamp') IN ('BIGINT', 'UBIGINT')
                OR (json_type(e, '$.timestamp') = 'DOUBLE'
                    AND CAST(json_extract(e, '$.timestamp') AS DOUBLE) = floor(CAST(json_extract(e, '$.timestamp') AS DOUBLE)))
              THEN to_timestamp(CAST(CAST(json_extract(e, '$.timestamp') AS DOUBLE) AS BIGINT)) END AS ts,
         TRY_CAST(CASE WHEN json_type(e, '$.consumption') = 'VARCHAR'
                       THEN CAST(TRY_CAST(json_extract_string(e, '$.consumption') AS DOUBLE) AS VARCHAR)
                       ELSE json_extract_string(e, '$.consumption') END AS DECIMAL(38,18)) AS x
  FROM entries
), decoded AS (
  SELECT payload_seq, pos, ts,
         CAST(CASE WHEN x * 100 - floor(x * 100) > 0.5 THEN floor(x * 100) + 1
                   WHEN x * 100 - floor(x * 100) < 0.5 THEN floor(x * 100)
                   WHEN floor(x * 100) % 2 = 0 THEN floor(x * 100)
                   ELSE floor(x * 100) + 1 END / 100 AS DECIMAL(8,2)) AS consumption_mwh
  FROM typed WHERE ts IS NOT NULL
), series AS (
  SELECT ts, consumption_mwh FROM (
    SELECT *, row_number() OVER (PARTITION BY ts ORDER BY payload_seq, pos) AS rn FROM decoded)
  WHERE rn = 1
)
SELECT CAST(timezone('Europe/Tallinn', ts) AS DATE) AS day, CAST(sum(consumption_mwh) AS DECIMAL(18,2)) AS consumption_mwh
FROM series WHERE consumption_mwh IS NOT NULL GROUP BY 1
