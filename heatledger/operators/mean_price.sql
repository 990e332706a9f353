-- Unweighted mean of the rounded daily prices over all days (DuckDB).
WITH sp AS (
  SELECT DISTINCT payload_seq, body FROM price_payloads WHERE json_valid(body)
), ok AS (
  SELECT payload_seq, body FROM sp
  WHERE json_type(body, '$.success') = 'BOOLEAN' AND CAST(json_extract(body, '$.success') AS BOOLEAN)
    AND json_type(body, '$.data.ee') = 'ARRAY'
), entries AS (
  SELECT payload_seq, pos, json_extract(body, '$.data.ee[' || pos || ']') AS e
  FROM (SELECT *, unnest(range(CAST(json_array_length(body, '$.data.ee') AS BIGINT))) AS pos FROM ok)
), typed AS (
  SELECT payload_seq, pos,
         CASE WHEN json_type(e, '$.timestamp') IN ('BIGINT', 'UBIGINT')
                OR (json_type(e, '$.timestamp') = 'DOUBLE'
                    AND CAST(json_extract(e, '$.timestamp') AS DOUBLE) = floor(CAST(json_extract(e, '$.timestamp') AS DOUBLE)))
              THEN to_timestamp(CAST(CAST(json_extract(e, '$.timestamp') AS DOUBLE) AS BIGINT)) END AS ts,
         TRY_CAST(CASE WHEN json_type(e, '$.price') = 'VARCHAR'
                       THEN CAST(TRY_CAST(json_extract_string(e, '$.price') AS DOUBLE) AS VARCHAR)
                       ELSE json_extract_string(e, '$.price') END AS DECIMAL(38,18)) AS x
  FROM entries
), decoded AS (
  SELECT payload_seq, pos, ts,
         CAST(CASE WHEN x * 100 - floor(x * 100) > 0.5 THEN floor(x * 100) + 1
                   WHEN x * 100 - floor(x * 100) < 0.5 THEN floor(x * 100)
                   WHEN floor(x * 100) % 2 = 0 THEN floor(x * 100)
                   ELSE floor(x * 100) + 1 END / 100 AS DECIMAL(6,2)) AS price_eur_mwh
  FROM typed WHERE ts IS NOT NULL
), series AS (
  SELECT ts, price_eur_mwh FROM (
    SELECT *, row_number() OVER (PARTITION BY ts ORDER BY payload_seq, pos) AS rn FROM decoded)
  WHERE rn = 1
)
, daily_price AS (
  SELECT CAST(timezone('Europe/Tallinn', ts) AS DATE) AS day,
         CAST(sign(sum(CAST(price_eur_mwh * 100 AS BIGINT))) * ((2 * abs(sum(CAST(price_eur_mwh * 100 AS BIGINT))) + count(*)) // (2 * count(*))) / 100
              AS DECIMAL(6,2)) AS mean_price_eur_mwh
  FROM series WHERE price_eur_mwh IS NOT NULL GROUP BY 1
)
SELECT count(*) AS days, CAST(sum(mean_price_eur_mwh) AS DOUBLE) / NULLIF(count(*), 0) AS mean_price_eur_mwh FROM daily_price
