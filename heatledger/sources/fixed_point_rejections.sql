-- Entries the strict fixed-point loaders refuse (DuckDB).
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
)
SELECT feed, payload_seq, CAST(pos AS INTEGER) AS position, reason FROM checked WHERE reason IS NOT NULL
