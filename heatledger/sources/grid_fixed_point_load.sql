-- Valid measured grid entries as epoch seconds, production and consumption x 10,000 (DuckDB).
WITH pp AS (SELECT DISTINCT payload_seq, body FROM price_payloads WHERE json_valid(body)),
gp AS (SELECT DISTINCT payload_seq, body FROM grid_payloads WHERE json_valid(body)),
pe AS (
  SELECT payload_seq, pos, json_extract(body, '$.data.ee[' || pos || ']') AS e
  FROM (SELECT *, unnest(range(CAST(COALESCE(json_array_length(body, '$.data.ee'), 0) AS BIGINT))) AS pos FROM pp)
),
ge AS (
  SELECT payload_seq, pos, json_extract(body, '$.data.real[' || pos || ']') AS e
  FROM (SELECT *, unnest(range(CAST(COALESCE(json_array_length(body, '$.data.real'), 0) AS BIGINT))) AS pos FROM gp)
),
checked AS (
  SELECT 'price' AS feed, payload_seq, pos, e,
    CASE WHEN json_type(e, '$.timestamp') IS NULL THEN 'timestamp'
         WHEN json_type(e, '$.price') IS NULL THEN 'price'
         WHEN json_type(e, '$.timestamp') NOT IN ('BIGINT', 'UBIGINT') THEN 'timestamp'
         WHEN json_type(e, '$.price') <> 'DOUBLE' THEN 'price' END AS reason
  FROM pe
  UNION ALL
  SELECT 'grid', payload_seq, pos, e,
    CASE WHEN json_type(e, '$.timestamp') IS NULL THEN 'timestamp'
         WHEN json_type(e, '$.production') IS NULL THEN 'production'
         WHEN json_type(e, '$.consumption') IS NULL THEN 'consumption'
         WHEN json_type(e, '$.timestamp') NOT IN ('BIGINT', 'UBIGINT') THEN 'timestamp'
         WHEN json_type(e, '$.production') <> 'DOUBLE' THEN 'production'
         WHEN json_type(e, '$.consumption') <> 'DOUBLE' THEN 'consumption' END
  FROM ge
),
valid AS (
  SELECT payload_seq, pos, CAST(json_extract(e, '$.timestamp') AS BIGINT) AS epoch,
    CAST(CASE WHEN (CAST(CAST(CAST(json_extract(e, '$.production') AS DOUBLE) AS VARCHAR) AS DECIMAL(38,18)) * 10000) - floor((CAST(CAST(CAST(json_extract(e, '$.production') AS DOUBLE) AS VARCHAR) AS DECIMAL(38,18)) * 10000)) > 0.5 THEN floor((CAST(CAST(CAST(json_extract(e, '$.production') AS DOUBLE) AS VARCHAR) AS DECIMAL(38,18)) * 10000)) + 1 WHEN (CAST(CAST(CAST(json_extract(e, '$.production') AS DOUBLE) AS VARCHAR) AS DECIMAL(38,18)) * 10000) - floor((CAST(CAST(CAST(json_extract(e, '$.production') AS DOUBLE) AS VARCHAR) AS DECIMAL(38,18)) * 10000)) < 0.5 THEN floor((CAST(CAST(CAST(json_extract(e, '$.production') AS DOUBLE) AS VARCHAR) AS DECIMAL(38,18)) * 10000)) WHEN floor((CAST(CAST(CAST(json_extract(e, '$.production') AS DOUBLE) AS VARCHAR) AS DECIMAL(38,18)) * 10000)) % 2 = 0 THEN floor((CAST(CAST(CAST(json_extract(e, '$.production') AS DOUBLE) AS VARCHAR) AS DECIMAL(38,18)) * 10000)) ELSE floor((CAST(CAST(CAST(json_extract(e, '$.production') AS DOUBLE) AS VARCHAR) AS DECIMAL(38,18)) * 10000)) + 1 END AS BIGINT) AS production_e4, CAST(CASE WHEN (CAST(CAST(CAST(json_extract(e, '$.consumption') AS DOUBLE) AS VARCHAR) AS DECIMAL(38,18)) * 10000) - floor((CAST(CAST(CAST(json_extract(e, '$.consumption') AS DOUBLE) AS VARCHAR) AS DECIMAL(38,18)) * 10000)) > 0.5 THEN floor((CAST(CAST(CAST(json_extract(e, '$.consumption') AS DOUBLE) AS VARCHAR) AS DECIMAL(38,18)) * 10000)) + 1 WHEN (CAST(CAST(CAST(json_extract(e, '$.consumption') AS DOUBLE) AS VARCHAR) AS DECIMAL(38,18)) * 10000) - floor((CAST(CAST(CAST(json_extract(e, '$.consumption') AS DOUBLE) AS VARCHAR) AS DECIMAL(38,18)) * 10000)) < 0.5 THEN floor((CAST(CAST(CAST(json_extract(e, '$.consumption') AS DOUBLE) AS VARCHAR) AS DECIMAL(38,18)) * 10000)) WHEN floor((CAST(CAST(CAST(json_extract(e, '$.consumption') AS DOUBLE) AS VARCHAR) AS DECIMAL(38,18)) * 10000)) % 2 = 0 THEN floor((CAST(CAST(CAST(json_extract(e, '$.consumption') AS DOUBLE) AS VARCHAR) AS DECIMAL(38,18)) * 10000)) ELSE floor((CAST(CAST(CAST(json_extract(e, '$.consumption') AS DOUBLE) AS VARCHAR) AS DECIMAL(38,18)) * 10000)) + 1 END AS BIGINT) AS consumption_e4
  FROM checked WHERE feed = 'grid' AND reason IS NULL
)
SELECT epoch, production_e4, consumption_e4 FROM (
  SELECT *, row_number() OVER (PARTITION BY epoch ORDER BY payload_seq, pos) AS rn FROM valid) WHERE rn = 1
